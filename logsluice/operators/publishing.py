"""Prepare extracted messages for publishing: ordering, sequence numbers and output schema."""

from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)

from logsluice.config.aliases import Specs
from logsluice.operators.files import reading_order
from logsluice.operators.parsing import FIRST, alias_has_setting
from logsluice.operators.routing import broadcast_alias_table
from logsluice.operators.running import Key, Ordering, max_of, row_count, sum_of
from logsluice.operators.store import last_messages

# The message property that holds the raw timestamp string from the log.
LOG_TIMESTAMP_PROPERTY = "logTimestamp"

RESTART_POINT_SCHEMA = """
    session_alias string, last_seq_no bigint, resume_after struct<ts: timestamp, ts_nanos: int>"""


def number_messages(
    messages: DataFrame, order: Key | None = None, fix_timestamps: bool = False
) -> DataFrame:
    """Add ``seq_no`` per alias and ``direction_seq_no`` per alias and direction, both 1-based.

    The default is read order: file, line, item. With ``fix_timestamps``, timestamps are clamped
    to be non-decreasing. ``messages`` is scanned several times, so cache or materialize it.
    The result is clustered into contiguous single-alias blocks, a good layout for writing.
    """
    order = order or [*reading_order(), "line_pos", "item_no"]
    is_first_direction = col("direction") == FIRST
    running_aggs = {
        "n_before": row_count(),
        "n_first_before": sum_of(is_first_direction),
    }
    if fix_timestamps:
        running_aggs["latest_before"] = max_of(message_time_key())
    ordering = Ordering.sampled(messages, ["session_alias"], order)
    with_counts = ordering.with_preceding(messages, **running_aggs)
    if fix_timestamps:
        with_counts = clamp_timestamps(with_counts, col("latest_before"))
    n_before = col("n_before")
    n_first_before = col("n_first_before")
    n_same_direction_before = when(is_first_direction, n_first_before).otherwise(
        n_before - n_first_before
    )
    return with_counts.select(
        *messages.columns,
        (n_before + 1).alias("seq_no"),
        (n_same_direction_before + 1).alias("direction_seq_no"),
    )


def clamp_timestamps(messages: DataFrame, lower_bound: Column) -> DataFrame:
    """Clamp each message's timestamp to at least ``lower_bound``; null timestamps stay null."""
    clamped = greatest(message_time_key(), when(col("ts").isNotNull(), lower_bound))
    return messages.withColumns({"ts": clamped["ts"], "ts_nanos": clamped["ts_nanos"]})


def get_restart_points(
    stored_messages: DataFrame, specs: Specs, book: str, now: datetime | None
) -> DataFrame:
    """Return each alias's last stored position as of ``now``, in ``RESTART_POINT_SCHEMA``."""
    book_messages = stored_messages.filter(
        (col("book") == book) & alias_has_setting(specs, "name")
    )
    return last_messages(book_messages, now or datetime.now(UTC)).select(
        "session_alias",
        col("seq_no").alias("last_seq_no"),
        struct(col("message_ts").alias("ts"), "ts_nanos").alias("resume_after"),
    )


def count_bodies_at_restart_points(
    restart_points: DataFrame, stored_messages: DataFrame, book: str
) -> DataFrame:
    """Count stored messages per alias and body (``n_stored``) at the exact restart timestamp."""
    return (
        stored_messages.filter(col("book") == book)
        .join(broadcast_alias_table(restart_points), "session_alias")
        .filter(
            struct(col("message_ts").alias("ts"), "ts_nanos") == col("resume_after")
        )
        .groupBy("session_alias", coalesce("body", lit("")).alias("body"))
        .agg(count_distinct("seq_no").alias("n_stored"))
    )


def filter_after_restart_points(
    messages: DataFrame, restart_points: DataFrame
) -> DataFrame:
    """Drop messages at or before their alias's restart point, and add the restart point columns.

    Messages without a timestamp are kept. ``last_seq_no`` is 0 for an alias with no restart point.
    """
    already_published = col("ts").isNotNull() & (
        message_time_key() <= col("resume_after")
    )
    return (
        messages.join(broadcast_alias_table(restart_points), "session_alias", "left")
        .filter(col("resume_after").isNull() | ~already_published)
        .fillna(0, "last_seq_no")
    )


def message_time_key() -> Column:
    """Return an extracted message's nanosecond-precision timestamp as a sortable struct."""
    return struct("ts", "ts_nanos")


def raw_messages(
    messages: DataFrame, body_as: Literal["bytes", "text"] = "bytes"
) -> DataFrame:
    """Convert messages to the published schema, with ``props`` and a non-null ``message_ts``.

    Messages without a log timestamp get the current timestamp. ``body_as`` selects either the
    binary ``body_utf8`` column or the string ``body`` column.
    """
    body_cols = {
        "bytes": col("body").cast("binary").alias("body_utf8"),
        "text": col("body"),
    }
    properties = create_map(lit(LOG_TIMESTAMP_PROPERTY), col("raw_ts"))
    return messages.select(
        *messages.drop("body", "raw_ts", "ts", "ts_nanos").columns,
        body_cols[body_as],
        when(col("raw_ts").isNotNull(), properties)
        .otherwise(create_map())
        .alias("props"),
        col("ts").isNotNull().alias("time_from_log"),
        coalesce("ts", current_timestamp()).alias("message_ts"),
        "ts_nanos",
    )
