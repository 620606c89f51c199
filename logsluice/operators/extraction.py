"""Individual parser steps and regex extraction for any DataFrame with a text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    when,
)

from logsluice.config.aliases import AliasSpec, Specs, validate_specs
from logsluice.functions import raw_bytes, regex, times
from logsluice.functions.templates import fill_templates, resolve_group
from logsluice.functions.time_formats import TimeFormat
from logsluice.operators import parsing
from logsluice.operators.routing import (
    LINE_KEY,
    lookup_alias_setting,
    deduplicate_lines,
    case_by_alias,
    route_distinct_lines,
)

ACCESS_LOG_PATTERN = (
    r'(?<client>\S+) (?<who>\S+) \[(?<time>[^\]]*)\] "(?<verb>[A-Z]+) (?<target>[^"]*)" '
    r"(?<code>\d{3}) (?<size>\S+)"
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def split_lines(df: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """Split text into one row per ``line``, with a 1-based ``line_pos``.

    LF, CR and CRLF are line terminators. Empty lines are kept, but a trailing terminator does not
    produce an extra line.
    """
    parts = col("pieces")
    n_lines = F.size(parts) - (element_at(parts, -1) == "").cast("int")
    return (
        df.select(*keep, raw_bytes.split_on_line_endings(text).alias("pieces"))
        .select(*keep, posexplode(F.slice(parts, 1, n_lines)).alias("index", "line"))
        .select(*keep, (col("index").cast("bigint") + 1).alias("line_pos"), "line")
    )


def extract_groups(
    lines: DataFrame,
    pattern: str,
    groups: Sequence[int] = (),
    text_column: str = "line",
) -> DataFrame:
    """Explode the text column into one row per match and selected group (default: all groups).

    Adds ``item_no`` and ``match_no`` (both 1-based within the text), ``group_no`` and ``body``.
    """
    if regex.group_count(pattern) is None:
        raise ValueError(f"'{pattern}' is not a valid regular expression")
    selected_groups = [
        resolve_group(str(g), pattern)
        for g in regex.resolve_group_selection(pattern, groups)
    ]
    keep = lines.drop(text_column).columns
    texts = regex.group_texts(col(text_column), pattern, selected_groups)
    index = col("item_index")
    return lines.select(*keep, posexplode(texts).alias("item_index", "body")).select(
        *keep,
        (index + 1).alias("item_no"),
        ((index / len(selected_groups)).cast("int") + 1).alias("match_no"),
        get(lit(selected_groups), index % len(selected_groups)).alias("group_no"),
        "body",
    )


def extract_named_groups(
    lines: DataFrame, pattern: str, text_column: str = "line"
) -> DataFrame:
    """Filter to rows that fully match the pattern and add a column per named group."""
    anchored_pattern = regex.anchor_pattern(pattern)
    return lines.filter(col(text_column).rlike(anchored_pattern)).withColumns(
        {
            name: regexp_extract(text_column, anchored_pattern, index)
            for name, index in regex.group_indexes(pattern).items()
        }
    )


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse web access log lines into typed columns; invalid values become null."""
    requests = lines.filter(col("line").rlike(regex.anchor_pattern(ACCESS_LOG_PATTERN)))
    request_time = TimeFormat.of(ACCESS_LOG_TIME_FORMAT).instant(col("time"))
    size = col("size")
    return extract_named_groups(
        deduplicate_lines(requests, "line"), ACCESS_LOG_PATTERN
    ).select(
        *LINE_KEY,
        "client",
        nullif("who", lit("-")).alias("user_name"),
        times.to_utc_timestamp_ntz(request_time).alias("local_time"),
        "verb",
        col("target").alias("request_target"),
        col("code").cast("int").alias("status_code"),
        when(size.rlike(r"\A\d+\z"), size.try_cast("bigint")).alias("size_bytes"),
    )


def parse_tagged(lines: DataFrame, specs: Specs) -> DataFrame:
    """Deduplicate lines and parse each one using the spec for its ``session_alias``.

    Bodies and timestamps are populated only for EMITTED lines. Direction is populated for EMITTED
    and NO_MATCH lines.
    """
    parsed = parsing.parse(
        deduplicate_lines(lines, "session_alias", "line"), validate_specs(specs)
    )
    outcome = col("outcome")
    is_emitted = outcome == parsing.EMITTED
    return parsed.select(
        *LINE_KEY,
        "session_alias",
        "outcome",
        when(is_emitted | (outcome == parsing.NO_MATCH), col("direction")).alias(
            "direction"
        ),
        when(is_emitted, col("bodies")).otherwise(array()).alias("bodies"),
        when(is_emitted, col("raw_ts")).alias("raw_ts"),
        when(is_emitted, col("ts")).alias("ts"),
        when(is_emitted, col("ts_nanos")).otherwise(0).alias("ts_nanos"),
    )


def line_directions(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return each alias's lines that have a direction, flagged ``ambiguous`` if both patterns match."""

    def get_competing_pattern(spec: AliasSpec) -> str | None:
        return None if spec.first_regexp is None else spec.second_regexp

    with_direction = route_distinct_lines(lines, specs, "line").withColumn(
        "direction", explode(array(parsing.direction(specs)))
    )
    matches_second = case_by_alias(
        specs, get_competing_pattern, col("line").rlike, "boolean"
    )
    is_ambiguous = (col("direction") == parsing.FIRST) & coalesce(
        matches_second, lit(False)
    )
    return with_direction.filter(col("direction").isNotNull()).select(
        "session_alias", *LINE_KEY, "direction", is_ambiguous.alias("ambiguous")
    )


def line_timestamps(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return each line's timestamp and parse status for aliases with a ``timestamp_regexp``."""
    timestamp_specs = tuple(spec for spec in specs if spec.timestamp_regexp is not None)
    routed = route_distinct_lines(
        lines.filter(col("line").isNotNull()), timestamp_specs, "line"
    )
    status = (
        when(col("raw_ts").isNull(), "NOT_FOUND")
        .when(
            ~parsing.alias_has_setting(timestamp_specs, "timestamp_format"), "RAW_ONLY"
        )
        .when(col("ts").isNull(), "UNPARSABLE")
        .otherwise("PARSED")
    )
    return parsing.with_timestamps(routed, timestamp_specs, lit(True)).select(
        "session_alias",
        *LINE_KEY,
        status.alias("ts_status"),
        "raw_ts",
        "ts",
        "ts_nanos",
    )


def csv_messages(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return the CSV messages and their data row counts for aliases with ``join_groups`` set."""
    csv_specs = tuple(spec for spec in specs if spec.join_groups)
    n_matches = regexp_count(
        "line", lookup_alias_setting(csv_specs, lambda spec: spec.line_regexp)
    )
    messages = parsing.messages_of(
        parsing.parse_lines(lines, csv_specs), LINE_KEY, "line"
    )
    return messages.select(
        "session_alias",
        *LINE_KEY,
        n_matches.alias("n_matches"),
        *("direction", "body", "raw_ts", "ts", "ts_nanos"),
    )


def header_cells(lines: DataFrame, specs: Specs) -> DataFrame:
    """Render the header templates of ``join_groups`` aliases, one row per match and header."""
    csv_specs = tuple(spec for spec in specs if spec.join_groups)
    cells_by_match = case_by_alias(
        csv_specs,
        lambda spec: (
            spec.line_regexp,
            tuple(template for _, template in spec.headers),
        ),
        lambda rule: fill_templates(col("line"), *rule),
        "array<array<string>>",
    )
    header_names = lookup_alias_setting(
        csv_specs, lambda spec: list(dict(spec.headers)), "array<string>"
    )
    key_cols = ["session_alias", *LINE_KEY]
    return (
        route_distinct_lines(lines, csv_specs, "line")
        .select(*key_cols, posexplode(cells_by_match).alias("match_index", "cells"))
        .select(
            *key_cols, "match_index", posexplode("cells").alias("header_index", "cell")
        )
        .select(
            *key_cols,
            (col("match_index") + 1).alias("match_no"),
            (col("header_index") + 1).alias("header_no"),
            get(header_names, "header_index").alias("header_name"),
            "cell",
        )
    )
