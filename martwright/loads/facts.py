"""Load daily files into the fact tables.

A line is valid if its date matches the file date, it references a known campaign or client (active or not), and all its
measures are well formed. Valid lines are deduplicated by key, keeping the last. A file overwrites its whole day, so a
file with no valid lines leaves the day empty. Every line that is not loaded goes to the reject table with a reason.

The lines are scanned twice. The first pass aggregates them to one row per day and key, which yields the facts and
identifies the few keys with rejected lines. The second pass examines the raw text of only those keys' lines.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import is_in_dates
from martwright.functions.text import (
    are_numbers,
    first_malformed_column,
    has_date_mismatch,
)
from martwright.loads.dimensions import CAMPAIGNS, CLIENTS, Dimension, with_known_flag
from martwright.loads.staged import StagedFiles
from martwright.operators.constraints import count_by_period_and_check_unique
from martwright.operators.joins import join_dimension, selective_lookup_join
from martwright.operators.periods import distinct_days
from martwright.session import gather_counts, materialize
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Transaction
from martwright.tables import (
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
    REJ_AD_STATS,
    REJ_SITE_MONITORING,
    STG_AD_STATS,
    STG_SITE_MONITORING,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A daily file feed: its staging, fact and reject tables, and the dimension it references."""

    staging: Table
    table: Table
    rejects: Table
    dimension: Dimension

    @property
    def day(self) -> str:
        return self.table.period

    @property
    def key(self) -> str:
        return self.table.key[1]

    @property
    def measures(self) -> dict[str, str]:
        """The target data type of each measure, by column name."""
        names = (
            name for name in self.staging.text_columns if name not in ("date", self.key)
        )
        return {name: self.table.columns[name] for name in names}

    @property
    def inputs(self) -> tuple[Table, ...]:
        """The staging tables that a load depends on."""
        return (*self.dimension.inputs, self.staging)

    def file_of(self, source: Snapshot, day: date) -> StagedFiles:
        return StagedFiles(source, self.staging, (day,))

    def typed_measures(self) -> list[Column]:
        return [
            F.expr(f"try_cast(`{name}` AS {data_type}) AS `{name}`")
            for name, data_type in self.measures.items()
        ]


AD_STATS = Feed(STG_AD_STATS, DDS_FACT_ADVERTISING, REJ_AD_STATS, CAMPAIGNS)
SITE_MONITORING = Feed(
    STG_SITE_MONITORING, DDS_FACT_SITE_HEALTH, REJ_SITE_MONITORING, CLIENTS
)
FEEDS = (AD_STATS, SITE_MONITORING)


@dataclass(frozen=True)
class FeedBatch:
    """A batch of a feed's staged files, with their `aggregate_by_key` result."""

    feed: Feed
    files: StagedFiles
    keys: DataFrame

    @classmethod
    def of(cls, feed: Feed, files: StagedFiles) -> FeedBatch:
        """Aggregate the lines in one scan. This needs no dimension, so it can run while the dimensions are merged."""
        return cls(feed, files, materialize(aggregate_by_key(feed, files.lines)))


def aggregate_by_key(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return one row per `file_date` and key, with the `id` and typed measures of its last well-formed line, if any.

    Only lines matching the file date qualify. Also returns the key's `line_count`, whether it has any other lines
    (`has_others`), and whether its correctly dated lines include duplicates (`repeated`) or a `malformed` line.
    Map-side aggregation reduces a skewed key to one row per task before the shuffle.
    """
    validated = lines.withColumn(
        "dated", F.when(~has_date_mismatch(), F.col("line_id"))
    )
    validated = validated.withColumn(
        "readable", F.when(are_numbers(feed.measures), F.col("dated"))
    )
    # Failed casts are slow, so only cast lines that are known to parse.
    is_parseable = F.col("readable").isNotNull()
    casts = {
        name: F.when(is_parseable, F.col(name).try_cast(data_type))
        for name, data_type in feed.measures.items()
    }
    aggregates = (
        "max(readable) AS id",
        *(f"max_by(`{name}`, readable) AS `{name}`" for name in casts),
        "count(1) AS line_count",
        "min(line_id) < max(line_id) OR count(readable) = 0 AS has_others",
        "(min(dated) < max(dated)) IS TRUE AS repeated",
        "count(readable) < count(dated) AS malformed",
    )
    return (
        validated.withColumns(casts)
        .groupBy("file_date", feed.key)
        .agg(*map(F.expr, aggregates))
    )


def facts_from_aggregates(
    feed: Feed, aggregated: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build one fact per day and key from `aggregate_by_key` output. A fact's `id` is its source `line_id`."""
    facts = aggregated.where("id IS NOT NULL").select(
        "id", F.col("file_date").alias(feed.day), feed.key, *feed.measures
    )
    return join_dimension(facts, dimension, feed.key, as_of=feed.day, how="left_semi")


def facts_from_lines(feed: Feed, lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build fact rows from staged lines."""
    return facts_from_aggregates(feed, aggregate_by_key(feed, lines), dimension)


def validate_lines(feed: Feed, lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add a reject `reason` (null for valid lines) and, for malformed lines, the first `bad_column`."""
    return _with_reject_reason(feed, with_known_flag(lines, dimension, feed.key))


def get_rejected_fact_lines(
    batch: FeedBatch, dimension: DataFrame, rejected_days: Collection[date] = ()
) -> DataFrame:
    """Return the distinct lines that produced no fact, with a `repeated` flag for duplicate keys.

    Otherwise valid lines get the reason `superseded`. All lines in the files for `rejected_days` are returned.
    """
    feed = batch.feed
    is_file_rejected = is_in_dates("file_date", rejected_days)
    keys = batch.keys.withColumnRenamed("id", "winner").drop(*feed.measures)
    keys = join_dimension(
        keys, dimension, feed.key, ["true AS is_known"], as_of="file_date", how="left"
    )
    keys = keys.withColumn(
        "winner", F.when(F.col("is_known") & ~is_file_rejected, F.col("winner"))
    )
    keys_with_rejects = (
        keys.where("has_others OR winner IS NULL")
        .fillna({"is_known": False})
        .drop("has_others", "malformed")
    )
    lines = selective_lookup_join(
        batch.files.lines,
        keys_with_rejects,
        ["file_date", feed.key],
        ["line_id"],
        row_counts="line_count",
    )
    return _with_reject_reason(
        feed, lines.where("NOT (line_id <=> winner)").distinct()
    ).fillna({"reason": "superseded"})


def overwrite_days(
    transaction: Transaction, batch: FeedBatch, dimension: DataFrame
) -> None:
    """Overwrite the batch's days in the fact table."""
    transaction.replace(
        batch.feed.table,
        facts_from_aggregates(batch.feed, batch.keys, dimension),
        batch.files.days,
    )


def count_facts(transaction: Transaction, batch: FeedBatch) -> dict[str, int]:
    """Check key uniqueness in the overwritten days. Returns fact counts by table name and by `<table name>/<day>`."""
    table, days = batch.feed.table, batch.files.days
    loaded_counts = count_by_period_and_check_unique(
        transaction.read(table, days), table
    )
    daily_counts = {f"{table.name}/{day}": loaded_counts.get(day, 0) for day in days}
    for name, count in daily_counts.items():
        log.log(
            logging.INFO if count else logging.WARNING,
            "%s: %d rows loaded",
            name,
            count,
        )
    return {table.name: sum(loaded_counts.values()), **daily_counts}


def write_rejected_lines(
    transaction: Transaction, batch: FeedBatch, dimension: DataFrame
) -> dict[str, int]:
    """Overwrite the batch's days in the reject table. Returns the rejected line count by table name."""
    rejected_count = transaction.replace(
        batch.feed.rejects, get_rejected_fact_lines(batch, dimension), batch.files.days
    )
    log.info("%s: %d lines were not loaded", batch.feed.staging.name, rejected_count)
    return {batch.feed.rejects.name: rejected_count}


def load_days(
    transaction: Transaction, feed: Feed, files: StagedFiles, dimension: DataFrame
) -> dict[str, int]:
    """Load any number of daily files, overwriting only their days. Returns the written row counts."""
    return load_feed_batch(transaction, FeedBatch.of(feed, files), dimension)


def load_feed_batch(
    transaction: Transaction,
    batch: FeedBatch,
    dimension: DataFrame,
    *callbacks: Callable[[], Mapping[str, int]],
) -> dict[str, int]:
    """Load a batch like `load_days`. `callbacks` start once the facts are written, and their counts are included."""

    def load_facts() -> dict[str, int]:
        overwrite_days(transaction, batch, dimension)
        return gather_counts(
            transaction.spark, lambda: count_facts(transaction, batch), *callbacks
        )

    return gather_counts(
        transaction.spark,
        load_facts,
        lambda: write_rejected_lines(transaction, batch, dimension),
    )


def load_days_strictly(
    transaction: Transaction, feed: Feed, files: StagedFiles, dimension: DataFrame
) -> list[date]:
    """Load each file all-or-nothing, as a database with typed columns and a unique key would.

    Date-mismatched and orphan lines are dropped as usual. Among the rest, any malformed measure or duplicate key
    rejects the whole file and leaves its day unchanged. The offending lines are recorded as `malformed` or
    `repeated_key`, and the file's valid lines as `file_refused`. Returns the rejected days.
    """
    batch = FeedBatch.of(feed, files)
    violations = batch.keys.where("repeated OR malformed")
    violations = join_dimension(
        violations, dimension, feed.key, as_of="file_date", how="left_semi"
    )
    rejected_days = distinct_days(violations, "file_date")

    accepted_days = set(files.days) - set(rejected_days)
    keys = batch.keys.where(is_in_dates("file_date", accepted_days))
    overwrite_days(
        transaction, FeedBatch(feed, files.only(accepted_days), keys), dimension
    )
    reason = "CASE WHEN reason <> 'superseded' THEN reason WHEN repeated THEN 'repeated_key' ELSE 'file_refused' END"
    rejected_lines = get_rejected_fact_lines(
        batch, dimension, rejected_days
    ).withColumn("reason", F.expr(reason))
    transaction.replace(feed.rejects, rejected_lines, files.days)
    if rejected_days:
        days = ", ".join(map(str, rejected_days))
        log.warning(
            "%s: refused the files of %s; see %s",
            feed.staging.name,
            days,
            feed.rejects.name,
        )
    return rejected_days


def _with_reject_reason(feed: Feed, flagged: DataFrame) -> DataFrame:
    validated = flagged.withColumn(
        "reason",
        F.when(has_date_mismatch(), "off_date").when(~F.col("is_known"), "orphan"),
    )
    validated = validated.withColumn(
        "bad_column",
        F.when(F.col("reason").isNull(), first_malformed_column(feed.measures)),
    )
    return validated.withColumn(
        "reason", F.expr("if(bad_column IS NULL, reason, 'malformed')")
    ).drop("is_known")
