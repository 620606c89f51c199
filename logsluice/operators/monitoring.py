"""Monitoring reports that show how a configuration handles lines and flag likely mistakes."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    median,
    min_by,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    xxhash64,
    zeroifnull,
)

from logsluice.config.aliases import AliasSpec, Specs
from logsluice.functions import times
from logsluice.operators import parsing
from logsluice.operators.parsing import message_count, parse_lines
from logsluice.operators.routing import (
    LINE_KEY,
    broadcast_alias_table,
    deduplicate_lines,
    get_active_aliases,
    route_distinct_lines,
)
from logsluice.storage import materialize

# Every time zone's UTC offset is a multiple of this interval.
ZONE_OFFSET_STEP = timedelta(minutes=15)


def outcome_counts(lines: DataFrame, specs: Specs) -> DataFrame:
    """Count lines, files and messages per alias and outcome, with each outcome's share of lines."""
    counts = (
        parse_lines(lines, specs)
        .groupBy("session_alias", "outcome")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("file_name").alias("n_files"),
            F.sum(message_count()).alias("n_messages"),
        )
    )
    alias_line_count = F.sum("n_lines").over(Window.partitionBy("session_alias"))
    return counts.withColumn("line_share", col("n_lines") / alias_line_count)


def find_unknown_aliases(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return unconfigured aliases with their line and file counts and first and last read times."""
    unknown_alias_lines = lines.filter(~parsing.alias_has_setting(specs, "name"))
    return (
        deduplicate_lines(unknown_alias_lines, "session_alias", "read_at")
        .groupBy("session_alias")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("file_name").alias("n_files"),
            F.min("read_at").alias("first_read_at"),
            F.max("read_at").alias("last_read_at"),
        )
        .withColumn("error_text", parsing.unknown_alias_error_text())
    )


def skew_minutes(logged_at: Column | str, read_at: Column | str) -> Column:
    """Return logged time minus read time in minutes, rounded to ``ZONE_OFFSET_STEP``."""
    step_micros = times.micros(ZONE_OFFSET_STEP)
    n_steps = times.floor_div(
        times.micros_between(read_at, logged_at) + step_micros // 2, step_micros
    )
    return n_steps * (ZONE_OFFSET_STEP // timedelta(minutes=1))


def detect_timezone_skew(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return the most common timestamp skew for each alias.

    A non-zero skew shared by a majority of lines suggests a misconfigured time zone.
    """
    skew_counts = (
        parse_lines(
            lines, tuple(spec for spec in specs if spec.timestamp_format), "read_at"
        )
        .filter(col("outcome") == parsing.EMITTED)
        .groupBy("session_alias", skew_minutes("ts", "read_at").alias("skew"))
        .count()
    )
    summary = skew_counts.groupBy("session_alias").agg(
        F.sum("count").alias("n_lines"),
        min_by("skew", struct(-col("count"), "skew")).alias("skew_minutes"),
        F.max("count").alias("n_agreeing"),
    )
    is_majority = 2 * col("n_agreeing") > col("n_lines")
    return summary.withColumn("suspect", is_majority & (col("skew_minutes") != 0))


def summarize_dropped_patterns(
    lines: DataFrame, specs: Specs, min_share: float
) -> DataFrame:
    """Return patterns that cover at least ``min_share`` of an alias's silently dropped lines.

    A line's pattern (``shape``) is its text with each sequence of digits replaced by ``#``.
    """
    pattern_counts = (
        parse_lines(
            lines.filter(col("line").isNotNull()),
            tuple(map(_without_timestamp_parsing, specs)),
        )
        .filter(col("outcome").isin(parsing.NO_DIRECTION, parsing.NO_MATCH))
        .groupBy("session_alias", regexp_replace("line", "[0-9]+", "#").alias("shape"))
        .agg(count("*").alias("approx_lines"))
    )
    totals = pattern_counts.groupBy("session_alias").agg(
        F.sum("approx_lines").alias("n_dropped")
    )
    return pattern_counts.join(broadcast_alias_table(totals), "session_alias").filter(
        col("approx_lines") >= min_share * col("n_dropped")
    )


def sample_per_outcome(
    lines: DataFrame, specs: Specs, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` lines per alias and outcome, taking the smallest key hashes."""
    strata_cols = ["session_alias", "outcome"]
    outcomes = materialize(
        parse_lines(lines, specs).select(*strata_cols, *LINE_KEY), "outcomes"
    )
    strata_counts = outcomes.groupBy(*strata_cols).agg(count("*").alias("n_population"))
    # Spark applies the row_number limit within each task first, so few rows are shuffled.
    key_hash = xxhash64(lit(seed), "session_alias", *LINE_KEY)
    sample_rank = row_number().over(
        Window.partitionBy(*strata_cols).orderBy(key_hash, *LINE_KEY)
    )
    sampled = outcomes.withColumn("draw_no", sample_rank).filter(col("draw_no") <= size)
    return (
        lines.select(*LINE_KEY, "line")
        .join(
            broadcast_alias_table(sampled.join(strata_counts, strata_cols)),
            list(LINE_KEY),
        )
        .select("session_alias", *LINE_KEY, "outcome", "line", "n_population")
        .distinct()
    )


def score_hourly_anomalies(
    lines: DataFrame, specs: Specs, threshold: float
) -> DataFrame:
    """Score each alias's hourly line count against the median for that hour of the day.

    Scores are in units of the median absolute deviation, with a minimum unit of one line. Every
    day on which any line was read is included, and hours without lines count as zero. Each window
    partition holds one row per such day.
    """
    lines_with_hour = lines.withColumn(
        "hour_no", times.period_index("read_at", timedelta(hours=1))
    )
    active_days = lines_with_hour.agg(
        collect_set(times.floor_div(col("hour_no"), 24))
    ).scalar()
    day_start_hour = col("day_no") * 24
    all_hours = (
        get_active_aliases(lines, specs)
        .withColumn("days", active_days)
        .select("session_alias", explode("days").alias("day_no"))
        .select(
            "session_alias",
            explode(sequence(day_start_hour, day_start_hour + 23)).alias("hour_no"),
        )
    )
    counts = (
        route_distinct_lines(lines_with_hour, specs, "hour_no")
        .groupBy("session_alias", "hour_no")
        .count()
    )
    hour_window = Window.partitionBy("session_alias", "hour_of_day")
    deviation = col("n_lines") - col("usual_lines")
    return (
        all_hours.join(counts, ["session_alias", "hour_no"], "left")
        .select(
            "session_alias",
            pmod("hour_no", 24).alias("hour_of_day"),
            timestamp_seconds(col("hour_no") * 3_600).alias("hour_start"),
            zeroifnull("count").alias("n_lines"),
        )
        .withColumn("usual_lines", median("n_lines").over(hour_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("anomalous", F.abs("score") > threshold)
        .drop("hour_of_day")
    )


def _without_timestamp_parsing(spec: AliasSpec) -> AliasSpec:
    """Disable timestamp parsing, which cannot affect the dropped-patterns report."""
    return replace(spec, timestamp_regexp=None)
