"""Reports on the events recorded by previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    split,
    struct,
    substr,
    try_element_at,
    when,
)

from logsluice.operators.graphs import resolve_trees
from logsluice.operators.running import Ordering, max_of
from logsluice.operators.store import STREAM, recency_key
from logsluice.sinks.events import CORRUPTED_SOURCE, ERROR, FAILED, RUN, RUN_NAME_PREFIX
from logsluice.storage import materialize


def summarize_run_failures(events: DataFrame) -> DataFrame:
    """Count each run's errors and corrupted sources, and find their most frequent root cause.

    A failure's root cause is the last non-null entry in its cause chain.
    """
    event_type = col("event_type")
    cause = col("cause")
    root_cause = try_element_at(array_compact("body"), lit(-1))
    failures_by_cause = (
        events.filter(event_type.isin(ERROR, CORRUPTED_SOURCE))
        .select(
            "event_id",
            "parent_id",
            "event_type",
            "started_at",
            root_cause.alias("cause"),
        )
        .distinct()
        .groupBy("parent_id", "cause")
        .agg(
            count("*").alias("n_failures"),
            count_if(event_type == ERROR).alias("n_errors"),
            F.min("started_at").alias("first_at"),
        )
    )
    n_with_cause = when(cause.isNotNull(), col("n_failures")).otherwise(0)
    failures_by_run = failures_by_cause.groupBy(col("parent_id").alias("event_id")).agg(
        F.sum("n_errors").alias("n_errors"),
        F.sum(col("n_failures") - col("n_errors")).alias("n_corrupted"),
        F.min("first_at").alias("first_failure_at"),
        min_by(cause, struct(-n_with_cause, cause)).alias("top_cause"),
        F.max(n_with_cause).alias("n_top_cause"),
    )
    runs = events.filter(event_type == RUN).select("event_id", "book").distinct()
    return runs.join(failures_by_run, "event_id", "left").fillna(
        0, ["n_errors", "n_corrupted", "n_top_cause"]
    )


def get_run_restart_points(events: DataFrame, stored_messages: DataFrame) -> DataFrame:
    """For each run and alias, return the latest stored message available when the run started.

    This is an as-of join, implemented as a running maximum over a per-stream timeline of runs and
    messages. A message becomes available at the later of ``stored_at`` and ``message_ts``.
    """
    run_aliases = split(substr("event_name", lit(len(RUN_NAME_PREFIX) + 1)), ",")
    runs = (
        events.filter(
            (col("event_type") == RUN) & col("event_name").startswith(RUN_NAME_PREFIX)
        )
        .select(
            "book",
            explode(array_remove(run_aliases, "")).alias("session_alias"),
            col("started_at").alias("moment"),
            "event_id",
        )
        .distinct()
    )
    available_messages = stored_messages.groupBy(
        *STREAM, greatest("stored_at", "message_ts").alias("moment")
    ).agg(F.max(recency_key()).alias("message"))
    timeline = materialize(
        runs.unionByName(available_messages, allowMissingColumns=True), "time-line"
    )
    # Messages have a null event_id, so they sort before runs with the same timestamp.
    ordering = Ordering.sampled(timeline, STREAM, ["moment", "event_id"])
    return (
        ordering.with_preceding(timeline, point=max_of(col("message")))
        .filter(col("event_id").isNotNull())
        .select(
            *("event_id", "session_alias", "book"),
            col("moment").alias("started_at"),
            *("point.seq_no", "point.message_ts", "point.ts_nanos"),
        )
    )


def build_event_trees(events: DataFrame) -> DataFrame:
    """Return each event's root and depth, and the event and failure counts of its subtree."""
    nodes = events.select(
        col("event_id").alias("node"),
        col("parent_id").alias("parent"),
        lit(1).cast("bigint").alias("n_subtree"),
        (col("event_status") == FAILED).cast("bigint").alias("n_failed"),
    )
    return resolve_trees(nodes.distinct(), ["n_subtree", "n_failed"]).select(
        col("node").alias("event_id"),
        "orphaned",
        col("root").alias("root_id"),
        col("depth").cast("int").alias("tree_depth"),
        "n_subtree",
        "n_failed",
    )
