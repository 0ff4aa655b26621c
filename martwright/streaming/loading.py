"""Streaming loads: uploads into staging, and staged lines into the client dimension and the advertising facts.

Lines may arrive out of order and more than once. Precedence is determined by file and line id, never by arrival order.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal, is_in_dates
from martwright.loads.dimensions import CLIENTS, judge_clients
from martwright.loads.facts import AD_STATS, validate_lines
from martwright.loads.staging import DAILY_TABLES, OPS_FILE_REPORT, stage_files
from martwright.operators.grouping import latest_per_key
from martwright.operators.periods import distinct_days
from martwright.session import run_concurrently, materialize
from martwright.sources.inbox import FolderInbox, PackedInbox
from martwright.storage.warehouse import Transaction
from martwright.streaming.runner import StreamingJob
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    INBOX_FILES,
    REJ_CLIENTS,
    STG_CLIENTS,
)

# The client dimension with lineage columns for each row's source line. Both are null for pre-existing rows.
CLIENTS_WITH_SOURCE = DDS_CLIENTS.extended(
    source_date="date", source_line="bigint"
).without_limits()

_LATEST_EXTRACT_KEY = "streams/newest_client_extract"


def stage_uploads(transaction: Transaction, files: DataFrame) -> None:
    """Append the records of the daily files to staging. Rejected files are reported and do not stop the stream."""
    inbox = (
        PackedInbox(files)
        if "content" in files.columns
        else FolderInbox.of_batch(files)
    )
    stage_files(transaction, inbox, DAILY_TABLES)


def upsert_ad_facts(transaction: Transaction, lines: DataFrame) -> list[date]:
    """Upsert valid lines, write invalid ones to the rejects table, and return the days whose facts changed.

    The batch is validated once, and a day is rewritten only if it has inserts or updates. New rejects are appended.
    """
    validated_df = materialize(
        validate_lines(AD_STATS, lines, transaction.read(DDS_CAMPAIGNS))
    )
    days = distinct_days(validated_df, "file_date")
    key = list(AD_STATS.table.key)

    def upsert_facts() -> list[date]:
        id_columns = (
            F.col("line_id").alias("id"),
            F.col("file_date").alias(AD_STATS.day),
            AD_STATS.key,
        )
        deduplicate = partial(latest_per_key, key=key, order=["id"])
        facts_df = deduplicate(
            validated_df.where("reason IS NULL").select(
                *id_columns, *AD_STATS.typed_measures()
            )
        )
        existing_df = transaction.read(AD_STATS.table, days).select(
            *key, F.col("id").alias("stored_id")
        )
        changed_days = distinct_days(
            facts_df.join(existing_df, key, "left").where(
                "(id <= stored_id) IS NOT TRUE"
            ),
            AD_STATS.day,
        )
        if changed_days:
            transaction.merge(
                AD_STATS.table,
                facts_df.where(is_in_dates(AD_STATS.day, changed_days)),
                deduplicate,
                changed_days,
            )
        return changed_days

    def append_new_rejects() -> None:
        existing_rejects_df = transaction.read(AD_STATS.rejects, days).select("line_id")
        invalid_df = validated_df.where("reason IS NOT NULL").distinct()
        transaction.append(
            AD_STATS.rejects,
            invalid_df.join(existing_rejects_df, "line_id", "left_anti"),
        )

    return run_concurrently(transaction.spark, upsert_facts, append_new_rejects)[0]


def merge_client_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Merge lines from any extracts into the client dimension, and write invalid ones to the rejects table.

    A client is active if it appears in the latest extract seen so far, even in an invalid line. While that extract is
    only partially ingested, clients whose lines have not yet arrived are therefore inactive.
    """
    days = distinct_days(lines, "file_date")
    latest_date = max(
        [
            *days,
            date.fromisoformat(
                transaction.note(_LATEST_EXTRACT_KEY, date.min.isoformat())
            ),
        ]
    )
    transaction.set_note(_LATEST_EXTRACT_KEY, latest_date.isoformat())

    validated_df = judge_clients(lines)
    invalid_df = validated_df.where("reason IS NOT NULL")
    valid_df = validated_df.where("reason IS NULL").selectExpr(
        "id",
        *CLIENTS.attributes,
        "loaded_at AS updated_at",
        "file_date AS source_date",
        "line_id AS source_line",
    )
    candidates_df = (
        transaction.read(CLIENTS_WITH_SOURCE).drop("is_active").unionByName(valid_df)
    )
    rejects_df = (
        transaction.read(REJ_CLIENTS, [latest_date])
        .unionByName(invalid_df)
        .where(is_in_dates("file_date", [latest_date]))
    )
    rejected_ids_df = rejects_df.selectExpr("id", "true AS is_named").distinct()
    merged_df = latest_per_key(
        candidates_df, ["id"], ["source_date", "source_line"]
    ).join(rejected_ids_df, "id", "left")
    is_active = (
        F.col("source_date").eqNullSafe(date_literal(latest_date))
        | F.col("is_named").isNotNull()
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.overwrite(
            CLIENTS_WITH_SOURCE, merged_df.withColumn("is_active", is_active)
        ),
        lambda: transaction.merge(REJ_CLIENTS, invalid_df, DataFrame.distinct, days),
    )


CSV_STAGING = StreamingJob(
    "csv_staging", INBOX_FILES, (*DAILY_TABLES, OPS_FILE_REPORT), stage_uploads
)
AD_FACTS = StreamingJob(
    "ad_facts", AD_STATS.staging, (AD_STATS.table, AD_STATS.rejects), upsert_ad_facts
)
CLIENT_DIMENSION = StreamingJob(
    "client_dimension", STG_CLIENTS, (DDS_CLIENTS, REJ_CLIENTS), merge_client_lines
)

JOBS = (CSV_STAGING, AD_FACTS, CLIENT_DIMENSION)
