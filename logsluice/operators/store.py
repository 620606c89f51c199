"""Queries on the message store: restart points, timestamp repair and per-stream sequence checks.

A stream is identified by book and session alias. Rows with the same stream and seq_no are exact
duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    greatest,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
    zeroifnull,
)

from logsluice.config.aliases import Specs
from logsluice.functions import times
from logsluice.functions.csv_bodies import parse_csv_body
from logsluice.operators.routing import case_by_alias
from logsluice.operators.running import Ordering, max_of, min_of, row_count

STREAM = ("book", "session_alias")
MESSAGE_KEY = (*STREAM, "seq_no")
SEQUENCE_ORDER = Ordering.by_position(STREAM, "seq_no")


def deduplicate_messages(store_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per stored message, with its key and the given columns."""
    return store_df.select(*MESSAGE_KEY, *columns).distinct()


def recency_key() -> Column:
    """Return a struct sort key that orders a stream's messages from oldest to latest."""
    return struct("message_ts", "ts_nanos", "seq_no")


def body_bytes() -> Column:
    return zeroifnull(octet_length("body")).cast("bigint")


def get_top_message_per_stream(store_df: DataFrame, sort_key: Column) -> DataFrame:
    """Return each stream's message with the highest ``sort_key``; a null body becomes ``""``."""
    body = coalesce("body", lit("")).alias("body")
    message = struct("seq_no", "direction", "message_ts", "ts_nanos", body)
    top_messages_df = store_df.groupBy(*STREAM).agg(
        max_by(message, sort_key).alias("top")
    )
    return top_messages_df.select(*STREAM, "top.*")


def last_messages(store_df: DataFrame, now: datetime) -> DataFrame:
    """Return each stream's restart point: its latest message at or before ``now``."""
    past_df = store_df.filter(col("message_ts") <= times.instant(now))
    return get_top_message_per_stream(past_df, recency_key())


def enforce_monotonic_timestamps(store_df: DataFrame) -> DataFrame:
    """Assign each message its stream's running maximum timestamp, so timestamps never decrease."""
    messages_df = deduplicate_messages(store_df, "message_ts", "ts_nanos")
    original_ts = struct("message_ts", "ts_nanos")
    fixed_ts = greatest(original_ts, "reached")
    return SEQUENCE_ORDER.with_preceding(
        messages_df, reached=max_of(original_ts)
    ).select(
        *MESSAGE_KEY,
        fixed_ts["message_ts"].alias("fixed_ts"),
        fixed_ts["ts_nanos"].alias("fixed_nanos"),
        (fixed_ts > original_ts).alias("repaired"),
    )


def find_sequence_gaps(store_df: DataFrame) -> DataFrame:
    """Return each stream's ranges of missing sequence numbers, with the surrounding timestamps."""
    messages_df = deduplicate_messages(store_df, "message_ts")
    first_missing = col("previous.seq_no") + 1
    last_missing = col("seq_no") - 1
    return (
        SEQUENCE_ORDER.with_preceding(
            messages_df, previous=max_of(struct("seq_no", "message_ts"))
        )
        .filter(first_missing < col("seq_no"))
        .select(
            *STREAM,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("n_missing"),
            col("previous.message_ts").alias("ts_before"),
            col("message_ts").alias("ts_after"),
        )
    )


def find_republished_messages(store_df: DataFrame) -> DataFrame:
    """Return messages that duplicate an earlier one in their stream by direction, timestamp and body.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    digest = coalesce(unhex(sha2("body", 256)), lit(b"")).alias("digest")
    content_cols = ["direction", "message_ts", "ts_nanos"]
    messages_df = deduplicate_messages(store_df, *content_cols, digest, "stored_at")
    duplicate_ordering = Ordering.by_position(
        [*STREAM, *content_cols, "digest"], "seq_no"
    )
    return (
        duplicate_ordering.with_preceding(
            messages_df,
            copy_no=row_count(),
            original=min_of(struct("seq_no", "stored_at")),
        )
        .filter(col("copy_no") > 0)
        .select(
            *MESSAGE_KEY,
            col("original.seq_no").alias("original_seq_no"),
            "copy_no",
            times.micros_between("original.stored_at", "stored_at").alias("delay_us"),
        )
    )


def build_book_timelines(store_df: DataFrame) -> DataFrame:
    """Number each book's messages in timestamp order and add the time since the previous one."""
    messages_df = deduplicate_messages(store_df, "direction", "message_ts", "ts_nanos")
    sort_cols = ["message_ts", "ts_nanos", "session_alias", "seq_no"]
    timeline_df = Ordering.sampled(store_df, ["book"], sort_cols).with_preceding(
        messages_df, n_before=row_count(), previous_ts=max_of(col("message_ts"))
    )
    return timeline_df.select(
        *MESSAGE_KEY,
        (col("n_before") + 1).alias("timeline_no"),
        *("direction", "message_ts", "ts_nanos"),
        times.micros_between("previous_ts", "message_ts").alias("wait_us"),
    )


def parse_csv_bodies(store_df: DataFrame, specs: Specs) -> DataFrame:
    """Parse the CSV bodies of ``join_groups`` aliases into a ``table`` column; null if malformed."""
    csv_specs = tuple(spec for spec in specs if spec.join_groups)
    csv_messages_df = store_df.filter(
        col("session_alias").isin([spec.name for spec in csv_specs])
    )
    parsed_body = case_by_alias(
        csv_specs,
        lambda spec: spec.join_delimiter,
        lambda delimiter: parse_csv_body(col("body"), delimiter),
        "array<array<string>>",
    )
    table = col("table")
    is_rectangular = forall(table, lambda row: size(row) == size(table[0]))
    return (
        deduplicate_messages(csv_messages_df, "body")
        .withColumn("table", parsed_body)
        .withColumn("table", when(is_rectangular, table))
    )


def explode_csv_cells(messages_df: DataFrame) -> DataFrame:
    """Explode ``parse_csv_bodies`` output to one row per data cell, named by the body's header row."""
    header = col("table")[0].alias("header")
    return (
        messages_df.select(
            *MESSAGE_KEY, header, posexplode("table").alias("match_no", "row")
        )
        .filter(col("match_no") > 0)
        .select(
            *MESSAGE_KEY, "header", "match_no", posexplode("row").alias("index", "cell")
        )
        .select(
            *MESSAGE_KEY,
            "match_no",
            (col("index") + 1).alias("header_no"),
            get("header", "index").alias("header_name"),
            "cell",
        )
    )
