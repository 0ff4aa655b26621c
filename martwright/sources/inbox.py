"""Sources for uploaded CSV files, stored either as rows of a table or as files in folders.

Each office uploads to its own folder, so an upload is identified by `folder` and `file_name`. An extract written by
Spark consists of several part files, each with a header. They are distinguished by `part`, which is otherwise empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.errors import MissingInputError
from martwright.functions.csv import (
    count_fields,
    opens_or_closes_quotes,
    split_fields,
    split_records,
    strip_byte_order_mark,
    strip_carriage_return,
)
from martwright.operators.joins import lookup_join
from martwright.session import materialize
from martwright.sources.extracts import EXPORTED_PART_PATTERN, ExtractFolder
from martwright.storage.files import FileSystem, escape_glob, uri_to_path
from martwright.tables import INBOX_FILES

UPLOAD_KEY = list(INBOX_FILES.key)
FILE_KEY = [*UPLOAD_KEY, "part"]

# Names that Spark skips when listing a folder. A hidden folder is still read if its path is passed explicitly.
HIDDEN_NAME_GLOB = "[_.]*"


@dataclass(frozen=True)
class ParsedFiles:
    """A set of files split into CSV records.

    Attributes:
        outlines: one row per file with its `header`, `record_count`, maximum field count (`widest`), `first_position`
            and `last_position`. The header is null for a file with no records.
        records_of: takes a DataFrame of selected files and returns one row per record, including headers, with the
            file's columns, the record's `text`, and a `position` that increases within the file.
    """

    outlines: DataFrame
    records_of: Callable[[DataFrame], DataFrame]


class Inbox(Protocol):
    """A set of uploaded files."""

    def files(self) -> DataFrame:
        """Return the `folder`, `file_name` and `part` of every file."""

    def parse(self, file_filter: Column) -> ParsedFiles:
        """Parse the files that match a predicate on `file_name`, once. Other files are not read."""


class PackedInbox:
    """Files stored as rows of (`folder`, `file_name`, `content`), which is efficient for many small uploads."""

    def __init__(self, rows: DataFrame):
        self._rows = (
            rows if "part" in rows.columns else rows.withColumn("part", F.lit(""))
        )

    def files(self) -> DataFrame:
        return self._rows.select(*FILE_KEY)

    def parse(self, file_filter: Column) -> ParsedFiles:
        files_df = self._rows.where(file_filter)
        records_col = split_records(strip_byte_order_mark(F.col("content")))
        parsed_df = files_df.withColumn("texts", records_col).select(
            *FILE_KEY,
            split_fields(F.get("texts", 0)).alias("header"),
            F.size("texts").alias("record_count"),
            F.array_max(F.transform("texts", count_fields)).alias("widest"),
            F.lit(0).alias("first_position"),
            (F.size("texts") - 1).alias("last_position"),
            "texts",
        )
        parsed_df = materialize(parsed_df)

        def get_records(selected_df: DataFrame) -> DataFrame:
            joined_df = parsed_df.select(*FILE_KEY, "texts").join(selected_df, FILE_KEY)
            return joined_df.select(
                *selected_df.columns, F.posexplode("texts").alias("position", "text")
            )

        return ParsedFiles(parsed_df.drop("texts"), get_records)


class FolderInbox:
    """Files on disk, defined by a listing (`uri`, `folder`, `file_name`, `part`) and glob patterns that cover them.

    Files are read line by line, so a large file is split across tasks even if it contains multiline fields.
    """

    def __init__(self, listing_df: DataFrame, patterns: Sequence[str]):
        self._listing = listing_df
        self._lines = _read_lines(listing_df.sparkSession, patterns)

    @classmethod
    def below(cls, spark: SparkSession, root: str, paths: Sequence[str]) -> FolderInbox:
        """Create an inbox of all files at or under `paths`, including hidden ones, with folders relative to `root`."""
        patterns = [escape_glob(path) for path in paths]
        hidden_files = []
        for uri, is_folder in list(
            _list_hidden_entries(FileSystem(spark, root), patterns)
        ):
            if is_folder:
                patterns.append(escape_glob(uri_to_path(uri)))
            elif not uri.endswith("/_SUCCESS"):
                hidden_files.append(uri)
        # A scan skips empty files, so take the URIs from Spark's file listing instead.
        uris = pa.array(
            _read_lines(spark, patterns).inputFiles() + hidden_files, pa.string()
        )
        listing_df = spark.createDataFrame(pa.table({"uri": uris}))
        return cls(
            listing_df.select("uri", *file_key_columns(F.col("uri"), root)), patterns
        )

    @classmethod
    def of_batch(cls, listing_df: DataFrame) -> FolderInbox:
        """Create an inbox for one micro-batch. The stream limits the batch size, so its URIs are safe to collect."""
        listing_df = materialize(listing_df)
        return cls(
            listing_df,
            [
                escape_glob(uri_to_path(uri))
                for (uri,) in listing_df.select("uri").collect()
            ],
        )

    def files(self) -> DataFrame:
        return self._listing.select(*FILE_KEY)

    def parse(self, file_filter: Column) -> ParsedFiles:
        records_df = materialize(_lines_to_records(self._numbered_lines(file_filter)))
        file_stats_df = records_df.groupBy(*FILE_KEY).agg(
            split_fields(F.min_by("text", "position")).alias("header"),
            F.count("*").alias("record_count"),
            F.max(count_fields(F.col("text"))).alias("widest"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )

        def get_records(selected_df: DataFrame) -> DataFrame:
            return lookup_join(
                records_df,
                materialize(selected_df),
                FILE_KEY,
                spread_by=["position"],
                row_counts="record_count",
            )

        return ParsedFiles(
            self.files().where(file_filter).join(file_stats_df, FILE_KEY, "left"),
            get_records,
        )

    def _numbered_lines(self, file_filter: Column) -> DataFrame:
        """Return each line with its line number as `position`, and `turn` set to 1 if it opens or closes a quote.

        A task reads a file block sequentially, so the line number is derived from the read order within the block and
        the line counts of preceding blocks. Lines are read only once, as a second scan could split files differently.
        """
        _, file_name, _ = file_key_columns(F.col("_metadata.file_path"), root="")
        text = self._lines.select("value", "_metadata", file_name).where(file_filter)
        lines_df = materialize(
            text.select(
                F.col("_metadata.file_path").alias("uri"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("read_order"),
                F.col("value").alias("text"),
                opens_or_closes_quotes(F.col("value")).cast("int").alias("turn"),
            )
        )
        block_stats_df = lines_df.groupBy("uri", "block").agg(
            F.min("read_order").alias("first_read"),
            F.count("*").alias("lines"),
            F.sum("turn").alias("block_turns"),
        )
        file_window = Window.partitionBy("uri")
        cumulative_window = file_window.orderBy("block")
        file_keys_df = self._listing.select(
            _decoded_path(F.col("uri")).alias("path"), *FILE_KEY
        )
        blocks_df = block_stats_df.join(
            file_keys_df, _decoded_path(F.col("uri")) == F.col("path")
        ).select(
            *block_stats_df.columns,
            *FILE_KEY,
            (F.sum("lines").over(cumulative_window) - F.col("lines")).alias(
                "earlier_lines"
            ),
            (F.sum("block_turns").over(cumulative_window) - F.col("block_turns")).alias(
                "earlier_turns"
            ),
            F.sum("block_turns").over(file_window).alias("file_turns"),
        )
        numbered_df = lines_df.join(materialize(blocks_df), ["uri", "block"])
        numbered_df = numbered_df.withColumn(
            "position", F.expr("earlier_lines + read_order - first_read")
        )
        text = F.when(
            F.col("position") == 0, strip_byte_order_mark(F.col("text"))
        ).otherwise(F.col("text"))
        return numbered_df.withColumn("text", text)


def open_inbox(spark: SparkSession, location: str) -> Inbox:
    """Open a folder's uploads from its `inbox_files.parquet` if present, otherwise from its individual files."""
    fs = FileSystem(spark, location)
    root = fs.absolute(location)
    if not fs.exists(root):
        raise MissingInputError(f"there is no folder {location}")
    packed_path = f"{root}/{INBOX_FILES.name}.parquet"
    if fs.exists(packed_path):
        return PackedInbox(spark.read.schema(INBOX_FILES.ddl).parquet(packed_path))
    return FolderInbox.below(spark, root, ExtractFolder(spark, root).current_paths())


def file_key_columns(uri: Column, root: str) -> list[Column]:
    """Derive `folder`, `file_name` and `part` from the URI of a file under `root`, which must be an absolute path."""
    depth = len(root.split("://")[-1].rstrip("/").split("/"))
    relative_path = F.regexp_replace(_decoded_path(uri), f"^(?:[^/]*/){{{depth}}}", "")
    upload_path = F.regexp_replace(relative_path, EXPORTED_PART_PATTERN, "$1")
    return [
        F.regexp_replace(upload_path, "(^|/)[^/]+$", "").alias("folder"),
        F.substring_index(upload_path, "/", -1).alias("file_name"),
        F.regexp_extract(relative_path, EXPORTED_PART_PATTERN, 2).alias("part"),
    ]


def _decoded_path(uri: Column) -> Column:
    encoded_path = F.regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _read_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    return spark.read.text(list(patterns), lineSep="\n", recursiveFileLookup=True)


def _list_hidden_entries(
    fs: FileSystem, patterns: Sequence[str]
) -> Iterator[tuple[str, bool]]:
    """Recursively yield hidden files and folders. Spark-written exports contain no hidden uploads and are skipped."""
    for parent_glob in (
        pattern
        for pattern in patterns
        if not re.search(EXPORTED_PART_PATTERN, f"{pattern}/*")
    ):
        while fs.has_match(f"{parent_glob}/*"):
            yield from fs.matching(f"{parent_glob}/{HIDDEN_NAME_GLOB}")
            parent_glob += "/*"


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Build one CSV record per non-empty line, merging lines that are spanned by a multiline quoted field.

    A line is inside quotes if an odd number of preceding lines opened or closed a quote. Only blocks that may contain
    such lines are shuffled. An unclosed quote does not merge any lines.
    """
    is_single_line = F.expr("block_turns = 0 AND earlier_turns % 2 = 0")
    window = Window.partitionBy("uri", "block").orderBy("position")
    quoted_df = lines_df.where(~is_single_line).withColumn(
        "turns", F.col("earlier_turns") + F.sum("turn").over(window)
    )
    is_multiline = (
        "(turn = 1 OR turns % 2 = 1) AND (turns + 1) div 2 <= file_turns div 2"
    )
    # A line outside any multiline field gets its own group.
    quoted_df = quoted_df.withColumn(
        "run", F.expr(f"if({is_multiline}, (turns + 1) div 2, -1 - position)")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "text")))["text"], "\n"
    )
    merged_df = quoted_df.groupBy(*FILE_KEY, "run").agg(
        F.min("position").alias("start"), merged_text.alias("text")
    )
    # Split again, as stray quotes may have merged lines that are separate records.
    split_df = merged_df.select(
        *FILE_KEY,
        "start",
        F.posexplode(split_records(F.col("text"))).alias("offset", "text"),
    )

    single_line_df = lines_df.where(is_single_line).select(
        *FILE_KEY, "position", strip_carriage_return(F.col("text")).alias("text")
    )
    return single_line_df.where("text <> ''").unionByName(
        split_df.selectExpr(*FILE_KEY, "start + offset AS position", "text")
    )
