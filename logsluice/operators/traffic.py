"""Volume, cardinality and latency metrics of stored messages, for sizing batch and rate limits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from logsluice.functions import times
from logsluice.operators.parsing import FIRST, SECOND
from logsluice.operators.store import STREAM, body_bytes, deduplicate_messages

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1/10,000.
PERCENTILE_ACCURACY = 10_000


def compute_traffic_rollup(store_df: DataFrame) -> DataFrame:
    """Roll up messages, bytes and peak messages per clock second by stream DAY, STREAM and BOOK."""
    epoch_second = unix_seconds("message_ts").alias("second")
    messages_df = deduplicate_messages(
        store_df, "direction", epoch_second, body_bytes().alias("n_bytes")
    )
    measures = {
        "n_messages": count("*"),
        "n_first": count_if(col("direction") == FIRST),
        "n_second": count_if(col("direction") == SECOND),
        "body_bytes": F.sum("n_bytes"),
    }
    # A book's peak rate combines all its aliases, so aggregate each second by stream and by book.
    per_second_df = messages_df.groupingSets(
        [[*STREAM, "second"], ["book", "second"]], *STREAM, "second"
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    grains = when(col("session_alias").isNull(), lit(["BOOK"])).otherwise(
        lit(["STREAM", "DAY"])
    )
    day = when(col("grain") == "DAY", times.utc_day(timestamp_seconds("second")))
    return (
        per_second_df.withColumn("grain", explode(grains))
        .groupBy("grain", *STREAM, day.alias("message_day"))
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.max("n_messages").alias("peak_per_second"),
        )
    )


def estimate_distinct_bodies(store_df: DataFrame) -> DataFrame:
    """Estimate distinct body counts per alias and day, plus a per-alias total with a null day."""
    # HLL sketches ignore empty strings, so hash the bodies first.
    daily_sketches_df = (
        store_df.filter(col("body").isNotNull())
        .groupBy("session_alias", times.utc_day("message_ts").alias("day"))
        .agg(hll_sketch_agg(xxhash64("body"), SKETCH_BITS).alias("sketch"))
    )
    return (
        daily_sketches_df.withColumn("message_day", explode(array("day", lit(None))))
        .groupBy("session_alias", "message_day")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_bodies"))
    )


def compute_publication_lag(store_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of each stream's log-to-store lag."""
    lags_df = deduplicate_messages(
        store_df, times.micros_between("message_ts", "stored_at").alias("lag")
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "lag", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return lags_df.groupBy(*STREAM).agg(
        count("*").alias("n_messages"),
        *[
            estimates[i].alias(f"p{percentile}_us")
            for i, percentile in enumerate(percentiles)
        ],
        F.max("lag").alias("max_lag_us"),
    )


def compute_activity_spans(messages_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate messages into tumbling windows of ``max_gap``, so no span contains a longer gap."""
    period = times.period_index("message_ts", max_gap).alias("period")
    spans_df = messages_df.groupBy(*STREAM, period).agg(
        F.min("message_ts").alias("first_ts"),
        F.max("message_ts").alias("last_ts"),
        count("*").alias("n_messages"),
        count_if(col("direction") == FIRST).alias("n_first"),
    )
    return spans_df.drop("period")


def merge_spans_into_sessions(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a stream's spans that overlap or are at most ``max_gap`` apart into sessions.

    The window runs over spans, so its size scales with the time range rather than message volume.
    """
    stream_window = Window.partitionBy(*STREAM).orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        stream_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = times.micros_between(previous_end_ts, "first_ts") > times.micros(
        max_gap
    )
    return (
        spans_df.withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(stream_window))
        .groupBy(*STREAM, "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_first").alias("n_first"),
        )
        .drop("session_no")
    )
