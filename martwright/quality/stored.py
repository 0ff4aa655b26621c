"""Data quality checks on tables already stored in the warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.exact import money, money_or_zero
from martwright.marts import definitions
from martwright.operators.constraints import find_orphan_keys, find_duplicate_keys
from martwright.operators.grouping import union_all
from martwright.operators.joins import join_dimension
from martwright.operators.periods import latest_day
from martwright.session import materialize
from martwright.storage.snapshot import Snapshot
from martwright.tables import FOREIGN_KEYS, WAREHOUSE_TABLES, Table

FUNNEL_RULES = {
    "null_measure": "impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL",
    "negative_measure": "impressions < 0 OR clicks < 0 OR cost < 0 OR conversions < 0",
    "clicks_over_impressions": "clicks > impressions",
    "conversions_over_clicks": "conversions > clicks",
    "cost_without_clicks": "clicks = 0 AND cost > 0",
    "before_start": "report_date < start_date",
}


def find_funnel_violations(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per advertising fact and violated rule. Comparisons with null do not count as violations."""
    with_start_date = join_dimension(
        facts, campaigns, "campaign_id", ["start_date"], how="left", spread_by=["id"]
    )
    rule_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in FUNNEL_RULES.items()
    )
    invalid_facts = with_start_date.where(
        " OR ".join(f"({condition})" for condition in FUNNEL_RULES.values())
    )
    violations = invalid_facts.selectExpr(
        "report_date", "campaign_id", f"explode(array({rule_exprs})) AS rule", "cost"
    )
    return violations.where("rule IS NOT NULL")


def monitoring_gaps(checks: DataFrame, clients: DataFrame) -> DataFrame:
    """Find missing date ranges between each client's checks and, for active clients, after the last check."""
    check_days = checks.select("client_id", "check_date").distinct()
    next_check_date = F.lead("check_date").over(
        Window.partitionBy("client_id").orderBy("check_date")
    )
    gaps = check_days.withColumn("next_check", next_check_date).select(
        "client_id",
        F.date_add("check_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("next_check", 1), latest_day(checks, "check_date")).alias(
            "gap_end"
        ),
        F.col("next_check").isNull().alias("is_open"),
    )
    client_gaps = join_dimension(
        gaps.where("gap_start <= gap_end"),
        clients,
        "client_id",
        ["is_active"],
        how="left",
    )
    return client_gaps.where("NOT is_open OR is_active").selectExpr(
        "client_id",
        "gap_start",
        "gap_end",
        "datediff(gap_end, gap_start) + 1 AS missing_days",
        "is_open",
    )


def reconcile_marts(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame
) -> DataFrame:
    """Reconcile monthly fact cost against the totals of both monthly marts.

    Also reports the expected differences: cost not attributed to any client, and per-manager commission rounding.
    """
    campaign_months = materialize(
        definitions.aggregate_campaign_months(facts).select(
            "report_month", "campaign_id", "cost", "conversions"
        )
    )
    with_client = join_dimension(
        campaign_months, campaigns, "campaign_id", ["client_id"], how="left"
    )
    client_costs = with_client.groupBy("report_month", "client_id").agg(
        F.sum("cost").alias("cost")
    )
    flagged_costs = join_dimension(
        client_costs, clients, "client_id", ["true AS is_known"], how="left"
    )
    client_months = definitions.roll_up_to_clients(campaign_months, campaigns, clients)
    amounts = union_all(
        [
            flagged_costs.selectExpr(
                "report_month",
                "cost AS fact_cost",
                "if(is_known, NULL, cost) AS unattributed_cost",
            ),
            definitions.compute_client_kpi(client_months).selectExpr(
                "report_month", "total_spend AS kpi_spend"
            ),
            definitions.compute_agency_finance(client_months).selectExpr(
                "report_month",
                "turnover AS finance_turnover",
                "commission AS finance_commission",
            ),
        ],
        fill_missing=True,
    )
    totals = (money_or_zero(F.sum(name)).alias(name) for name in amounts.columns[1:])
    commission_gap = F.col("finance_commission") - definitions.compute_commission(
        F.col("finance_turnover")
    )
    return (
        amounts.groupBy("report_month")
        .agg(*totals)
        .withColumn("commission_gap", money(commission_gap))
    )


def repeated_orders(orders: DataFrame) -> DataFrame:
    """Find orders that differ only by id, and the amount by which they overstate spend if entered by mistake."""
    dedup_key = ["client_id", "order_date", "amount"]
    grouped = orders.dropna(subset=dedup_key).groupBy(*dedup_key)
    order_counts = grouped.agg(
        F.count("*").alias("order_count"), F.min("id").alias("first_order_id")
    )
    return order_counts.where("order_count > 1").withColumn(
        "surplus_amount", money(F.expr("(order_count - 1) * amount"))
    )


def audit_constraints(snapshot: Snapshot) -> DataFrame:
    """Audit the unique key, foreign key, not-null and max-length constraints of every existing table.

    Returns one row per constraint with its `columns` and the number of violating rows. Daily loads never publish
    such rows, but imported tables are not validated.
    """
    return union_all(
        result
        for table in WAREHOUSE_TABLES
        if snapshot.has(table)
        for result in _audit_table(snapshot, table)
    )


def _audit_table(snapshot: Snapshot, table: Table) -> Iterator[DataFrame]:
    def count_violations(
        df: DataFrame, count_exprs: Mapping[tuple[str, str], str]
    ) -> DataFrame:
        stack_args = (
            f"'{table.name}', '{kind}', '{columns}', n[{i}]"
            for i, (kind, columns) in enumerate(count_exprs)
        )
        unpivot = f"stack({len(count_exprs)}, {', '.join(stack_args)}) AS (table_name, constraint_name, columns, violations)"
        return df.selectExpr(
            f"array({', '.join(count_exprs.values())}) AS n"
        ).selectExpr(unpivot)

    df = snapshot.read(table)
    row_count_expr = "coalesce(sum(row_count), 0)"
    null_checks = {
        ("not_null", name): f"count_if({name} IS NULL)" for name in table.required
    }
    length_checks = {
        ("max_length", name): f"count_if(length({name}) > {limit})"
        for name, limit in table.max_lengths.items()
    }
    yield count_violations(df, null_checks | length_checks)
    for key in table.keys:
        yield count_violations(
            find_duplicate_keys(df, key),
            {("unique_key", ", ".join(key)): row_count_expr},
        )
    column, parent = FOREIGN_KEYS.get(table, (None, None))
    if parent and snapshot.has(parent):
        yield count_violations(
            find_orphan_keys(df, column, snapshot.read(parent)),
            {("foreign_key", column): row_count_expr},
        )
