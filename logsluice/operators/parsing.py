"""Parse each line's direction, bodies, timestamp and outcome using its alias's spec.

Parsing is a projection of built-in expressions, so it needs no shuffle and works on both
batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    format_string,
    inline,
    lit,
    posexplode,
    regexp_instr,
    regexp_replace,
    size,
    struct,
    try_to_timestamp,
    unix_micros,
    when,
)

from logsluice.config.aliases import AliasSpec, Specs
from logsluice.functions import regex, time_formats, times
from logsluice.functions.csv_bodies import csv_bodies
from logsluice.functions.time_formats import TimeFormat, extract_sub_micro_nanos
from logsluice.operators.routing import (
    LINE_KEY,
    lookup_alias_setting,
    case_by_alias,
    route_distinct_lines,
)

FIRST, SECOND = "FIRST", "SECOND"

# Line outcomes in order of precedence: the first that applies is used.
UNKNOWN_ALIAS = "UNKNOWN_ALIAS"
INVALID_UTF8 = "INVALID_UTF8"
NO_DIRECTION = "NO_DIRECTION"
NO_MATCH = "NO_MATCH"
NO_TIMESTAMP = "NO_TIMESTAMP"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
SKIPPED_BEFORE = "SKIPPED_BEFORE"
EMITTED = "EMITTED"

ERROR_OUTCOMES = (UNKNOWN_ALIAS, INVALID_UTF8, NO_TIMESTAMP, BAD_TIMESTAMP)

MESSAGE_FIELDS = """
    item_no int, direction string, body string, raw_ts string, ts timestamp, ts_nanos int"""
ERROR_FIELDS = "line string, error_type string, raw_ts string, error_text string"


def parse(lines: DataFrame, specs: Specs) -> DataFrame:
    """Parse ``line`` using the spec for the row's ``session_alias``, keeping every row.

    Adds ``outcome``, ``direction``, ``bodies``, ``raw_ts``, ``ts`` and ``ts_nanos``. Each step
    runs only for lines that passed the previous one. If there is a ``bad_bytes`` column, rows
    where it is non-null are INVALID_UTF8.
    """
    parsed = lines.withColumn("direction", direction(specs)).withColumn(
        "bodies", _extract_bodies(specs)
    )
    parsed = with_timestamps(parsed, specs, size("bodies") > 0)
    outcome = _classify_outcome(specs, "bad_bytes" in lines.columns).alias("outcome")
    result = struct(outcome, "direction", "bodies", "raw_ts", "ts", "ts_nanos")
    # The inline generator blocks predicate pushdown. Without it, a downstream filter on the
    # outcome would be rewritten in terms of the line and would run every regex several times.
    return parsed.select(*lines.columns, inline(array(result)))


def parse_lines(lines: DataFrame, specs: Specs, *extra_cols: str) -> DataFrame:
    """Deduplicate, route and parse a table of delivered lines."""
    return parse(route_distinct_lines(lines, specs, "line", *extra_cols), specs)


def messages_of(
    parsed: DataFrame,
    line_key: Sequence[str] = LINE_KEY,
    *extra_cols: str,
    outcome: str = EMITTED,
) -> DataFrame:
    """Explode lines with the given outcome into one row per body, with a 1-based ``item_no``."""
    exploded = parsed.filter(col("outcome") == outcome).select(
        "*", posexplode("bodies").alias("item_index", "body")
    )
    return exploded.select(
        "session_alias",
        *line_key,
        (col("item_index") + 1).alias("item_no"),
        *("direction", "body", "raw_ts", "ts", "ts_nanos"),
        *extra_cols,
    )


def extract_errors(
    parsed: DataFrame,
    specs: Specs,
    line_key: Sequence[str] = LINE_KEY,
    *extra_cols: str,
) -> DataFrame:
    """Return the lines that failed to parse, with their error type and message."""
    return parsed.filter(col("outcome").isin(*ERROR_OUTCOMES)).select(
        "session_alias",
        *line_key,
        "line",
        col("outcome").alias("error_type"),
        "raw_ts",
        _error_text(specs).alias("error_text"),
        *extra_cols,
    )


def select_output_columns(parsed: DataFrame) -> DataFrame:
    """Keep only the data ``messages_of`` and ``extract_errors`` need, for jobs that cache it."""
    return nullify_non_error_text(
        parsed.filter(col("outcome").isin(EMITTED, *ERROR_OUTCOMES))
    )


def nullify_non_error_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null except in error rows, where the error table needs it."""
    return parsed.withColumn(
        "line", when(col("outcome").isin(*ERROR_OUTCOMES), col("line"))
    )


def message_count() -> Column:
    """Return the number of messages a parsed line emits."""
    return when(col("outcome") == EMITTED, size("bodies")).otherwise(0)


def unknown_alias_error_text() -> Column:
    return format_string("Unknown alias '%s'. No configuration found", "session_alias")


@lru_cache(maxsize=32)
def direction(specs: Specs) -> Column:
    """Return FIRST, SECOND, or null if the line matches neither direction of its alias."""
    line = col("line")

    def classify(patterns: tuple[str | None, str | None]) -> Column:
        if patterns == (None, None):
            return when(line.isNotNull(), FIRST)
        is_first, is_second = (
            lit(False) if pattern is None else line.rlike(pattern)
            for pattern in patterns
        )
        return when(is_first, FIRST).when(is_second, SECOND)

    return case_by_alias(
        specs, lambda spec: (spec.first_regexp, spec.second_regexp), classify
    )


def with_timestamps(
    lines: DataFrame, specs: Specs, condition: Column | None = None
) -> DataFrame:
    """Add ``raw_ts``, ``ts`` and ``ts_nanos``; rows failing ``condition`` get null, null and 0.

    Patterns are looked up per row instead of getting a branch each. That keeps the generated code
    small enough for the JVM to compile, and Spark recompiles a pattern only when it changes.
    """
    timestamp_specs = tuple(spec for spec in specs if spec.timestamp_format)
    normalized_ts = col("standard_ts")
    formats = {spec: TimeFormat.of(spec.timestamp_format) for spec in timestamp_specs}
    normalize_expr = regexp_replace(
        "raw_ts",
        lookup_alias_setting(timestamp_specs, lambda spec: formats[spec].pattern),
        lookup_alias_setting(
            timestamp_specs,
            lambda spec: formats[spec].replacement_in(spec.timestamp_zone),
        ),
    )
    if any(time_format.counts_nanos for time_format in formats.values()):
        normalize_expr = time_formats.nanos_to_fraction(normalize_expr)
    alias_layout = lookup_alias_setting(
        timestamp_specs, lambda spec: formats[spec].layout
    )
    parsed_ts = when(lit(False), lit(None).cast("timestamp"))
    for layout in sorted(
        {time_format.layout for time_format in formats.values()} - {None}
    ):
        parsed_ts = parsed_ts.when(
            alias_layout == layout, try_to_timestamp(normalized_ts, lit(layout))
        )
    if weekday_specs := tuple(
        spec for spec in timestamp_specs if formats[spec].weekday
    ):
        weekday = regexp_replace(
            "raw_ts",
            lookup_alias_setting(weekday_specs, lambda spec: formats[spec].pattern),
            lookup_alias_setting(weekday_specs, lambda spec: formats[spec].weekday),
        )
        zone = lookup_alias_setting(
            weekday_specs, lambda spec: time_formats.zone_id(spec.timestamp_zone)
        )
        parsed_ts = time_formats.validate_weekday(parsed_ts, weekday, zone)
    return (
        _with_raw_timestamp(lines, specs, condition)
        .withColumn("standard_ts", normalize_expr)
        .withColumn("ts", parsed_ts)
        .withColumn(
            "ts_nanos",
            when(
                col("ts").isNotNull(), extract_sub_micro_nanos(normalized_ts)
            ).otherwise(0),
        )
        .drop("standard_ts")
    )


def alias_has_setting(specs: Specs, field: str) -> Column:
    """Check whether ``field`` is set in the spec for the row's alias."""
    alias_names = [spec.name for spec in specs if getattr(spec, field) is not None]
    return col("session_alias").isin(alias_names)


def _with_raw_timestamp(
    lines: DataFrame, specs: Specs, condition: Column | None
) -> DataFrame:
    """Add ``raw_ts``, the first match of the alias's timestamp regex, where ``condition`` holds."""
    line = col("line")
    pattern = lookup_alias_setting(specs, lambda spec: spec.timestamp_regexp)
    search_text = line if condition is None else when(condition, line)
    # regexp_extract stops at the first match, but returns "" for both no match and an empty match.
    extracted = call_function("regexp_extract", search_text, pattern, lit(0))
    is_match = (col("raw_ts") != "") | (regexp_instr(search_text, pattern) > 0)
    return lines.withColumn("raw_ts", extracted).withColumn(
        "raw_ts", when(is_match, col("raw_ts"))
    )


@lru_cache(maxsize=32)
def _extract_bodies(specs: Specs) -> Column:
    line = col("line")

    def get_extraction_rule(spec: AliasSpec) -> tuple:
        if spec.join_groups:
            return csv_bodies, spec.line_regexp, spec.headers, spec.join_delimiter
        groups = regex.resolve_group_selection(spec.line_regexp, spec.groups)
        return regex.group_texts, spec.line_regexp, groups

    bodies = case_by_alias(
        specs,
        get_extraction_rule,
        lambda rule: rule[0](line, *rule[1:]),
        "array<string>",
    )
    return when(col("direction").isNotNull(), bodies).otherwise(array())


@lru_cache(maxsize=32)
def _classify_outcome(specs: Specs, may_be_undecodable: bool) -> Column:
    def get_cutoff(spec: AliasSpec) -> list[int] | None:
        if spec.skip_before is None:
            return None
        return [times.micros(spec.skip_before - times.EPOCH), spec.skip_before_nanos]

    cutoff = lookup_alias_setting(specs, get_cutoff, "array<bigint>")
    is_before_cutoff = cutoff > array(unix_micros("ts"), "ts_nanos")
    outcome = when(
        col("session_alias").isNull() | ~alias_has_setting(specs, "name"), UNKNOWN_ALIAS
    )
    if may_be_undecodable:
        outcome = outcome.when(col("bad_bytes").isNotNull(), INVALID_UTF8)
    return (
        outcome.when(col("direction").isNull(), NO_DIRECTION)
        .when(size("bodies") == 0, NO_MATCH)
        .when(
            col("raw_ts").isNull() & alias_has_setting(specs, "timestamp_regexp"),
            NO_TIMESTAMP,
        )
        .when(
            col("ts").isNull() & alias_has_setting(specs, "timestamp_format"),
            BAD_TIMESTAMP,
        )
        .when(is_before_cutoff, SKIPPED_BEFORE)
        .otherwise(EMITTED)
    )


@lru_cache(maxsize=32)
def _error_text(specs: Specs) -> Column:
    outcome = col("outcome")
    no_timestamp_text = format_string(
        "The pattern '%s' cannot extract the timestamp from the string: %s",
        lookup_alias_setting(specs, lambda spec: spec.timestamp_regexp),
        "line",
    )
    bad_timestamp_text = format_string(
        "The timestamp '%s' cannot be parsed using the '%s' format",
        "raw_ts",
        lookup_alias_setting(specs, lambda spec: spec.timestamp_format),
    )
    return (
        when(outcome == NO_TIMESTAMP, no_timestamp_text)
        .when(outcome == BAD_TIMESTAMP, bad_timestamp_text)
        .when(outcome == INVALID_UTF8, "The line is not valid UTF-8")
        .when(outcome == UNKNOWN_ALIAS, unknown_alias_error_text())
    )
