"""CLI command handlers. Each takes the Spark session and the parsed options, and may return a summary."""

from __future__ import annotations

import inspect
import os
from argparse import Namespace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import WarehouseError
from martwright.loads import queries as load_queries
from martwright.loads.orders import reload_order_database, reload_raw_tables
from martwright.marts import queries as mart_queries
from martwright.models import queries as model_queries
from martwright.plans import queries as plan_queries
from martwright.plans.backfill import run_backfill
from martwright.plans.bootstrap import create_warehouse, import_tables
from martwright.plans.catch_up import run_catch_up
from martwright.plans.client_spend import run_client_spend, run_client_spend_in_database
from martwright.plans.compaction import run_compaction
from martwright.plans.corrections import run_corrections
from martwright.plans.daily import (
    resume_daily,
    run_daily,
    run_daily_from_files,
    stage_all_days,
)
from martwright.plans.serving import expose_marts, serve_marts
from martwright.plans.steps import last_completed_date
from martwright.quality import queries as quality_queries
from martwright.reports import queries as report_queries
from martwright.sources import queries as source_queries
from martwright.sources import samples
from martwright.sources.catalog import open_tables, read_tables
from martwright.sources.extracts import export_tables
from martwright.sources.jdbc import Database
from martwright.storage.runs import LeasePolicy, attempts
from martwright.storage.warehouse import ACTIVE_RUN, Warehouse
from martwright.streaming import loading, marts, runner, watching
from martwright.streaming import queries as streaming_queries
from martwright.tables import RAW_TABLES

PASSWORD_ENV_VAR = "MARTWRIGHT_DATABASE_PASSWORD"

STREAMING_JOBS = {job.name: job for job in (*loading.JOBS, *marts.JOBS, *watching.JOBS)}

QUERIES = {
    name: func
    for module in (
        plan_queries,
        load_queries,
        mart_queries,
        quality_queries,
        report_queries,
        model_queries,
        streaming_queries,
        source_queries,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}


def init(spark: SparkSession, options: Namespace) -> dict:
    """Create missing tables and optionally populate empty ones from a location or a database."""
    warehouse = Warehouse(spark, options.warehouse)
    create_warehouse(warehouse)
    if options.catalog:
        expose_marts(warehouse, options.catalog)
    if options.database:
        return import_tables(warehouse, _build_database(spark, options))
    return (
        import_tables(warehouse, open_tables(spark, options.source))
        if options.source
        else {}
    )


def daily(spark: SparkSession, options: Namespace) -> dict:
    """Run the daily load: staging, dimensions, facts and the four marts."""
    warehouse = Warehouse(spark, options.warehouse)
    policy = _build_lease_policy(options)
    if options.resume:
        return resume_daily(warehouse, options.date, options.strict, policy)
    if options.files:
        return run_daily_from_files(
            warehouse, options.files, options.date, options.strict, policy
        )
    return run_daily(
        warehouse,
        open_tables(spark, options.staged),
        options.date,
        options.strict,
        policy,
    )


def backfill(spark: SparkSession, options: Namespace) -> dict:
    """Load a date range using the latest extracts and rebuild the marts for all history."""
    warehouse = Warehouse(spark, options.warehouse)
    source = open_tables(spark, options.staged)
    return run_backfill(
        warehouse, source, options.first, options.last, _build_lease_policy(options)
    )


def catch_up(spark: SparkSession, options: Namespace) -> dict:
    """Load each date since the last completed one, using the extracts in effect on that date."""
    backlog = run_catch_up(
        Warehouse(spark, options.warehouse),
        open_tables(spark, options.staged),
        policy=_build_lease_policy(options),
    )
    return {
        "run_dates": backlog.run_dates,
        "skipped": {str(day): names for day, names in backlog.skipped.items()},
    }


def corrections(spark: SparkSession, options: Namespace) -> dict:
    """Merge late-arriving advertising records by event date and refresh the marts for the affected dates."""
    warehouse = Warehouse(spark, options.warehouse)
    source = open_tables(spark, options.staged)
    return run_corrections(
        warehouse, source, options.first, options.last, _build_lease_policy(options)
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates tables as files land in a directory."""
    job = STREAMING_JOBS[options.job]
    if options.landing:
        stream_df = runner.read_parquet_stream(
            spark, options.landing, job.source, options.files_per_batch
        )
    elif job is loading.CSV_STAGING:
        stream_df = runner.read_upload_stream(
            spark, options.files, options.files_per_batch
        )
    else:
        raise WarehouseError(f"the job {job.name} reads Parquet, not CSV")
    warehouse = Warehouse(spark, options.warehouse)
    interval = timedelta(minutes=options.every)
    runner.start(
        job, warehouse, stream_df, options.available_now, interval
    ).awaitTermination()


def reload_orders(spark: SparkSession, options: Namespace) -> dict:
    """Atomically replace the raw client and order tables in a warehouse or a database."""
    if options.sample:
        clients = samples.make_buyers(spark, options.sample[0], date.today())
        orders = samples.make_orders(clients, options.sample[1], date.today())
    else:
        clients, orders = read_tables(spark, options.source, *RAW_TABLES)
    if options.database:
        return reload_order_database(_build_database(spark, options), clients, orders)
    return reload_raw_tables(Warehouse(spark, options.warehouse), clients, orders)


def client_spend(spark: SparkSession, options: Namespace) -> dict:
    """Append a snapshot of total spend per client name to the report table of a warehouse or a database."""
    if not options.database:
        return {
            "rows": run_client_spend(
                spark, options.source or options.warehouse, options.warehouse
            ).count()
        }
    if options.source:
        raise WarehouseError(
            "a report in a database is made from that database's own raw tables; leave out --source"
        )
    return {"rows": run_client_spend_in_database(_build_database(spark, options))}


def stage(spark: SparkSession, options: Namespace) -> dict:
    """Overwrite staging with a directory's CSV files for all dates, ahead of a backfill, catch-up or quality checks."""
    return stage_all_days(
        Warehouse(spark, options.warehouse),
        options.files,
        options.extract_date,
        _build_lease_policy(options),
    )


def serve(spark: SparkSession, options: Namespace) -> dict:
    """Copy the four marts into a database."""
    return serve_marts(
        Warehouse(spark, options.warehouse).snapshot(),
        _build_database(spark, options),
        options.date,
    )


def export(spark: SparkSession, options: Namespace) -> list:
    """Write the active clients and campaigns and all facts as CSV extracts that the loader can read."""
    return export_tables(open_tables(spark, options.location), options.folder)


def sample(spark: SparkSession, options: Namespace) -> None:
    """Generate synthetic input files for one day, reusing any client and campaign extracts in the directory."""
    samples.write_sample_delivery(
        spark, options.folder, options.date, options.clients, options.campaigns
    )


def compact(spark: SparkSession, options: Namespace) -> dict:
    """Compact the small data directories written by daily runs and streams into one per month."""
    return run_compaction(
        Warehouse(spark, options.warehouse),
        options.max_folders,
        _build_lease_policy(options),
    )


def status(spark: SparkSession, options: Namespace) -> dict:
    """Show recent run attempts, the last completed date, the active run and unused directories."""
    warehouse = Warehouse(spark, options.warehouse)
    attempts(warehouse).drop("counts").orderBy("started_at", ascending=False).show(
        truncate=80
    )
    snapshot = warehouse.snapshot()
    return {
        "last_completed_date": last_completed_date(snapshot),
        "active_run": snapshot.note(ACTIVE_RUN),
        "unused_folders": warehouse.unused_folders(),
    }


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a check, report or model, or dry-run a job on a copy. The source location is not modified."""
    func = QUERIES[options.name]
    parameters = inspect.signature(func).parameters.values()
    date_kwargs = {
        parameter.name: options.date
        for parameter in parameters
        if type(parameter.default) is date
    }
    if options.date and not date_kwargs:
        raise WarehouseError(f"{options.name} takes no date")
    _write_or_show(
        func(spark, options.location, **(date_kwargs if options.date else {})), options
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement on the tables at a location."""
    open_tables(spark, options.location).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _build_lease_policy(options: Namespace) -> LeasePolicy:
    return LeasePolicy(patience=timedelta(minutes=options.wait))


def _build_database(spark: SparkSession, options: Namespace) -> Database:
    properties = dict(options.option)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(spark, options.database, properties, options.connections)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
