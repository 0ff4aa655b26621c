"""Reports on the health of client sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import truncate_to_month
from martwright.marts.definitions import site_reliability
from martwright.operators.joins import join_dimension

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def incident_episodes(checks: DataFrame, clients: DataFrame) -> DataFrame:
    """Group each website's consecutive PROBLEM days into incidents. `recovered` is true if the next day was OK.

    Checks are aggregated per website and day first, so a site shared by many clients does not skew the window.
    """
    site_days = site_reliability(
        checks, clients, F.max("load_time_ms").alias("worst_load_time")
    )
    site_window = Window.partitionBy("website").orderBy("report_date")
    is_problem = F.col("status") == "PROBLEM"
    next_ok_day = F.lead(F.when(~is_problem, F.col("report_date"))).over(site_window)
    with_episode = site_days.withColumns(
        {
            # Gaps and islands: the date minus the running count of problem days is constant within an incident.
            "episode": F.unix_date("report_date")
            - F.count_if(is_problem).over(site_window),
            "recovers": next_ok_day.eqNullSafe(F.date_add("report_date", 1)),
        }
    )
    episodes = with_episode.where(is_problem).groupBy("website", "episode")
    return episodes.agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.sum("total_errors").alias("total_errors"),
        F.max("worst_load_time").alias("worst_load_time"),
        F.bool_or("recovers").alias("recovered"),
    ).drop("episode")


def monthly_service(checks: DataFrame) -> DataFrame:
    """Return check count, days with errors, uptime and exact p95 load time per client and month."""
    return checks.groupBy("client_id", truncate_to_month("check_date")).agg(
        F.count("*").alias("checks"),
        F.expr("count_if(server_errors > 0) AS problem_days"),
        F.expr(
            "CAST(try_divide(sum(uptime_pct), count(uptime_pct)) AS decimal(5,2)) AS avg_uptime"
        ),
        F.min("uptime_pct").alias("min_uptime"),
        F.expr(
            "int(percentile_disc(0.95) WITHIN GROUP (ORDER BY load_time_ms)) AS p95_load_time"
        ),
    )


def load_time_percentiles(checks: DataFrame, clients: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 load times per month and industry."""
    valid_checks = checks.where("load_time_ms IS NOT NULL")
    with_industry = join_dimension(
        valid_checks, clients, "client_id", ["industry"], spread_by=["id"]
    )
    percentiles = F.percentile_approx(
        "load_time_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    ).alias("p")
    stats = with_industry.groupBy(truncate_to_month("check_date"), "industry").agg(
        F.count("*").alias("checks"), percentiles
    )
    return stats.selectExpr(
        "report_month",
        "industry",
        "checks",
        "p[0] AS p50",
        "p[1] AS p95",
        "p[2] AS p99",
    )
