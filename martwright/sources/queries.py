"""Exports and sample data for the tables at a location. Files are written to a new subfolder of the shared folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.periods import latest_day
from martwright.session import new_scratch_path
from martwright.sources.catalog import read_tables
from martwright.sources.extracts import ExtractFolder
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    RAW_CLIENTS,
    STG_AD_STATS,
    STG_CLIENTS,
)

SAMPLE_DAY = date(2026, 1, 1)


def ad_facts_csv_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the advertising facts by day, re-export the latest day to simulate a rerun, and read all back as text."""
    [facts_df] = read_tables(spark, location, DDS_FACT_ADVERTISING)
    export_df = facts_df.withColumnRenamed("report_date", "date")
    extracts = ExtractFolder(spark, new_scratch_path(spark, "extracts"))
    extracts.write_days(STG_AD_STATS, export_df)
    extracts.write_days(
        STG_AD_STATS,
        export_df.where(F.col("date") == latest_day(facts_df, "report_date")),
    )
    return extracts.read(STG_AD_STATS)


def client_master_csv_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the active clients and read them back. A second export of all clients is skipped as one already exists."""
    [clients_df] = read_tables(spark, location, DDS_CLIENTS)
    extracts = ExtractFolder(spark, new_scratch_path(spark, "extracts"))
    extracts.write_master(STG_CLIENTS, clients_df.where("is_active"))
    extracts.write_master(STG_CLIENTS, clients_df)
    return extracts.read(STG_CLIENTS)
