"""Measure how long log writers pause in the middle of a line."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    min_by,
    struct,
    substring,
)

from logsluice.config.aliases import Specs
from logsluice.functions import times
from logsluice.operators.line_cursor import APPEND, TRUNCATE
from logsluice.operators.routing import route_to_aliases
from logsluice.operators.running import Ordering, max_of
from logsluice.storage import materialize


def summarize_mid_line_pauses(
    changes_df: DataFrame, specs: Specs, stale_timeout: timedelta
) -> DataFrame:
    """Summarize, per alias, the pauses between consecutive appends that write text to the same line.

    ``n_too_long`` counts the pauses longer than ``stale_timeout``, each of which could make a reader
    emit a partial line. A timeout of ``max_pause_us`` would have avoided all of them.
    """
    change_kind = col("change_kind")
    is_non_empty_append = (change_kind == APPEND) & (length("payload") > 0)

    def has_text_at(position: int) -> Column:
        return is_non_empty_append & ~substring("payload", position, 1).isin(
            b"\r", b"\n"
        )

    write_flags_df = changes_df.filter(
        is_non_empty_append | (change_kind == TRUNCATE)
    ).select(
        *("file_key", "change_id", "changed_at"),
        has_text_at(1).alias("starts_with_text"),
        has_text_at(-1).alias("ends_with_text"),
    )
    writes_df = materialize(write_flags_df, "writes")
    write_end_state = struct("change_id", "changed_at", "ends_with_text")
    pause_us = times.micros_between("previous.changed_at", "changed_at")
    file_stats_df = (
        Ordering.sampled(writes_df, ["file_key"], ["change_id"])
        .with_preceding(writes_df, previous=max_of(write_end_state))
        .filter(col("previous.ends_with_text") & col("starts_with_text"))
        .groupBy("file_key")
        .agg(
            count("*").alias("n_pauses"),
            count_if(pause_us > times.micros(stale_timeout)).alias("n_too_long"),
            F.max(pause_us).alias("max_pause_us"),
        )
    )
    file_names_df = changes_df.groupBy("file_key").agg(
        min_by("file_name", "change_id").alias("file_name")
    )
    return (
        route_to_aliases(file_stats_df.join(file_names_df, "file_key"), specs)
        .groupBy("session_alias")
        .agg(
            F.sum("n_pauses").alias("n_pauses"),
            F.sum("n_too_long").alias("n_too_long"),
            F.max("max_pause_us").alias("max_pause_us"),
        )
    )
