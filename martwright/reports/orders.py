"""Reports on the order database. Orders are pre-aggregated per client before any join or window to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.exact import money
from martwright.marts.definitions import compute_client_spend
from martwright.operators.joins import join_dimension
from martwright.operators.periods import latest_day
from martwright.operators.ranking import with_rank_and_cumulative_sum

_ORDER_TOTALS = "count(1) AS orders", "sum(amount) AS amount"


def spend_ranking(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Rank all client names by descending spend and add cumulative spend. Ties share both values."""
    totals = compute_client_spend(orders, clients).drop("order_count")
    ranked, grand_total = with_rank_and_cumulative_sum(totals, "total_spent")
    report = ranked.select(
        "client_name",
        "total_spent",
        F.col("rank").alias("spend_rank"),
        money(F.col("sum_so_far")).alias("cumulative_spent"),
        F.try_divide(
            F.col("sum_so_far").cast("double"), F.lit(float(grand_total))
        ).alias("cumulative_share"),
    )
    return report.orderBy("spend_rank", "client_name")


def order_summary(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return recency, frequency and spend (RFM) per client id, including clients with no orders."""
    daily_totals = orders.groupBy("client_id", "order_date").agg(
        *map(F.expr, _ORDER_TOTALS)
    )
    prev_order_date = F.lag("order_date").over(
        Window.partitionBy("client_id").orderBy("order_date")
    )
    by_client = daily_totals.withColumn(
        "pause", F.datediff("order_date", prev_order_date)
    ).groupBy("client_id")
    order_metrics = by_client.agg(
        F.sum("orders").alias("order_count"),
        money(F.sum("amount")).alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("pause").alias("longest_pause"),
    )
    summary = clients.selectExpr("id AS client_id", "name").join(
        order_metrics, "client_id", "left"
    )
    days_since_last = F.datediff(
        latest_day(orders, "order_date"), "last_order_date"
    ).alias("days_since_last")
    return summary.fillna({"order_count": 0}).select(
        *summary.columns[:-1], days_since_last, "longest_pause"
    )


def order_cohorts(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ordering clients, order count and spend by monthly registration cohort and months since registration."""
    client_cohorts = clients.where("registration_date IS NOT NULL").selectExpr(
        "id", "trunc(registration_date, 'month') AS cohort_month"
    )
    dated_orders = orders.where("order_date IS NOT NULL").withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    monthly_totals = dated_orders.groupBy("client_id", "order_month").agg(
        *map(F.expr, _ORDER_TOTALS)
    )
    month_number = F.expr(
        "int(months_between(order_month, cohort_month)) AS month_number"
    )
    activity = (
        join_dimension(monthly_totals, client_cohorts, "client_id", ["cohort_month"])
        .groupBy("cohort_month", month_number)
        .agg(
            F.count("*").alias("ordering_clients"),
            F.sum("orders").alias("order_count"),
            money(F.sum("amount")).alias("total_spent"),
        )
    )
    cohort_sizes = client_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        *activity.columns[:2], "cohort_size", *activity.columns[2:]
    )
