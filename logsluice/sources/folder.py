"""Read a folder of completed log files into numbered lines."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
    zeroifnull,
)

from logsluice import storage
from logsluice.functions.raw_bytes import decode_utf8_line
from logsluice.operators.joins import can_broadcast
from logsluice.operators.line_assembly import POSITION_SCHEMA, assemble_lines
from logsluice.operators.line_cursor import LineAssemblyOptions
from logsluice.operators.running import Ordering
from logsluice.session import default_setting
from logsluice.sources.folder_changes import folder_contents
from logsluice.sources.listings import Folder
from logsluice.sources.tables import create_literal_table

# Spark's text source skips, cannot open or tries to decompress files with names like these.
SPECIAL_NAME_PATTERN = (
    r"^[._]|:|(?i:\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd))$"
)

# Spark's default open cost is megabytes per file, which creates far too many tasks for small logs.
_OPEN_COST_CONF = ("spark.sql.files.openCostInBytes", "128k")
_URI_PREFIX_PATTERN = "^[^/]*(?://[^/]*)?+"


def folder_lines(
    spark: SparkSession,
    folder: str,
    wanted: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the folder's top-level files as ``file_name``, ``line_pos``, and ``line`` or ``bad_bytes``.

    The folder is scanned once, large files in parallel splits, and its lines are not shuffled.

    Args:
        wanted: A filter on ``file_name``; files that do not match are not opened.
        prepare: A transformation, such as parsing, whose result is materialized with the lines. It
            runs before line numbers are assigned and must output at least one row per line.
    """
    wanted = lit(True) if wanted is None else wanted
    lines_df = scan_text(spark, folder, wanted)
    uri = storage.resolve_path(spark, folder)
    if Folder(uri).has_name(SPECIAL_NAME_PATTERN):
        lines_df = lines_df.unionByName(_scan_bytes(spark, uri, wanted))
    # Row ids are only stable within one execution of the scan, so materialize its result.
    with default_setting(spark, *_OPEN_COST_CONF):
        return _assign_line_numbers(
            storage.materialize(prepare(lines_df), "folder-lines")
        )


def scan_text(spark: SparkSession, folder: str, wanted: Column) -> DataFrame:
    """Read the lines of files with ordinary names, each with its ``split`` and a ``row_id``."""
    encoded_name = col("_metadata.file_name")
    split_start = col("_metadata.file_block_start")
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    file_name = when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
    # A subfolder like day=1 would trigger partition discovery and make Spark ignore the top-level
    # files. A recursive lookup prevents that, and nested files are pruned without being opened.
    depth = (
        re.sub(_URI_PREFIX_PATTERN, "", storage.qualify_path(spark, folder))
        .rstrip("/")
        .count("/")
        + 1
    )
    is_top_level = col("_metadata.file_path").rlike(
        f"{_URI_PREFIX_PATTERN}(?:/[^/]+){{{depth}}}$"
    )
    return (
        spark.read.text(storage.escape_glob(folder), recursiveFileLookup=True)
        .filter(is_top_level)
        .select(file_name.alias("file_name"), split_start.alias("split"), "value")
        .filter(wanted & ~col("file_name").rlike(SPECIAL_NAME_PATTERN))
        .select(
            "file_name",
            "split",
            monotonically_increasing_id().alias("row_id"),
            *decode_utf8_line(col("value").cast("binary")),
        )
    )


def _scan_bytes(spark: SparkSession, folder: str, wanted: Column) -> DataFrame:
    """Read files with special names using the same line assembly as tailed files."""
    changes_df = folder_contents(spark, folder, SPECIAL_NAME_PATTERN, wanted)
    empty_positions_df = create_literal_table(spark, [], POSITION_SCHEMA)
    assembly_result = assemble_lines(
        changes_df, empty_positions_df, LineAssemblyOptions(drop_byte_order_mark=True)
    )
    lines_df = storage.materialize(assembly_result.lines(), "special-lines")
    ranked_df = Ordering.by_position(["file_name"], "byte_offset").with_rank(
        lines_df, "row_id"
    )
    return ranked_df.select(
        "file_name", lit(0).alias("split"), "row_id", "line", "bad_bytes"
    )


def _assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert row ids, which are consecutive within a split, to line numbers via per-split offsets."""
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding_lines = zeroifnull(
        F.sum(col("last_id") - col("first_id") + 1).over(preceding_splits_window)
    )
    offsets_df = storage.materialize(
        lines_df.groupBy("file_name", "split")
        .agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
        .select(
            "file_name",
            "split",
            (n_preceding_lines + 1 - col("first_id")).alias("shift"),
        ),
        "line-shifts",
    )
    if can_broadcast(offsets_df):
        offsets_df = broadcast(offsets_df)
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name",
        (col("row_id") + col("shift")).alias("line_pos"),
        *lines_df.drop("file_name", "split", "row_id").columns,
    )
