"""Infer alias specs for files that are not routed to any alias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    translate,
    when,
)

from logsluice.config.aliases import Specs
from logsluice.functions import regex
from logsluice.functions.time_formats import TimeFormat
from logsluice.operators.monitoring import skew_minutes
from logsluice.operators.routing import is_routed, pack_line_chunks
from logsluice.sources.tables import HEADERS_TYPE
from logsluice.storage import materialize

# Common timestamp formats as (regex, format) pairs, with higher-precision variants first.
TIMESTAMP_FORMATS = [
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{9}", "yyyy-MM-dd HH:mm:ss.SSSSSSSSS"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", "yyyy-MM-dd HH:mm:ss.SSS"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}", "yyyy-MM-dd HH:mm:ss,SSS"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "yyyy-MM-dd HH:mm:ss"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"\d{2} \w{3} \d{4} \d{2}:\d{2}:\d{2},\d{3}", "dd MMM yyyy HH:mm:ss,SSS"),
    (r"\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2}", "dd/MMM/yyyy:HH:mm:ss"),
    (r"\d{8}-\d{2}:\d{2}:\d{2}\.\d{3}", "yyyyMMdd-HH:mm:ss.SSS"),
]
# Direction markers as (received, sent) regex pairs.
DIRECTION_MARKERS = [
    (r"\bincoming\b", r"\boutgoing\b"),
    (r"\brecv\b", r"\bsent\b"),
    (r"\binbound\b", r"\boutbound\b"),
]
# Embedded message patterns: FIX and name={...}. Other logs fall back to publishing whole lines.
MESSAGE_PATTERNS = [r"8=FIX.+?\x0110=\d{3}\x01", r"\b[A-Za-z]+=\{.*\}"]
WHOLE_LINE_PATTERN = ".+"

MAX_ZONE_OFFSET_MINUTES = 14 * 60


def infer_specs(lines_df: DataFrame, specs: Specs, min_share: float = 0.2) -> DataFrame:
    """Return one ``alias_specs`` row per group of unrouted files, with supporting statistics.

    Files are grouped by name prefix (up to the first dot or digit) and suffix (after the last
    digit). Each line counts towards the first timestamp format, direction marker pair and message
    pattern it matches. The most frequent candidate is selected if it covers at least ``min_share``
    of the group's non-empty lines. The time zone is the most common offset between the logged time
    and the read time.
    """
    matches_df = materialize(
        _match_candidate_patterns(
            lines_df.filter(~is_routed(specs) & (col("line") != ""))
        ),
        "votes",
    )

    def most_frequent_candidate(index_col: str, n_candidates: int) -> Column:
        counts = array(*[count_if(col(index_col) == i) for i in range(n_candidates)])
        best_index = (array_position(counts, array_max(counts)) - 1).cast("int")
        return when(array_max(counts) >= min_share * count("*"), best_index).alias(
            index_col
        )

    file_groups_df = matches_df.groupBy("stem", "suffix").agg(
        most_frequent_candidate("layout", len(TIMESTAMP_FORMATS)),
        most_frequent_candidate("markers", len(DIRECTION_MARKERS)),
        most_frequent_candidate("message", len(MESSAGE_PATTERNS)),
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_lines"),
    )
    zones_df = (
        matches_df.groupBy("stem", "suffix", "layout", "skew")
        .count()
        .filter(F.abs("skew") <= MAX_ZONE_OFFSET_MINUTES)
        .groupBy("stem", "suffix", "layout")
        .agg(F.max(struct("count", "skew")).alias("zone"))
    )
    return file_groups_df.join(zones_df, ["stem", "suffix", "layout"], "left").select(
        *_spec_columns(),
        "n_files",
        "n_lines",
        (col("zone.count") / col("n_lines")).alias("zone_share"),
    )


def _match_candidate_patterns(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    file_name = col("file_name")

    def first_match_index(patterns: list[str]) -> Column:
        return coalesce(*[when(line.rlike(p), i) for i, p in enumerate(patterns)])

    def parse_as_utc(pattern: str, time_format: str) -> Column:
        return TimeFormat.of(time_format).instant(regex.first_match(line, pattern))

    indexed_formats = enumerate(TIMESTAMP_FORMATS)
    logged_ts = coalesce(
        *[when(col("layout") == i, parse_as_utc(*fmt)) for i, fmt in indexed_formats]
    )
    after_stem = substr(file_name, length("stem") + 1)
    return (
        pack_line_chunks(lines_df, "line", "read_at")
        .withColumn("stem", regexp_extract(file_name, r"\A[^.0-9]*", 0))
        .select(
            file_name,
            "stem",
            regexp_extract(after_stem, r"[^0-9]*\z", 0).alias("suffix"),
            "run",
        )
        .select(file_name, "stem", "suffix", inline("run"))
        .withColumn(
            "layout", first_match_index([pattern for pattern, _ in TIMESTAMP_FORMATS])
        )
        .select(
            *("file_name", "stem", "suffix", "layout"),
            first_match_index(["|".join(pair) for pair in DIRECTION_MARKERS]).alias(
                "markers"
            ),
            first_match_index(MESSAGE_PATTERNS).alias("message"),
            skew_minutes(logged_ts, "read_at").alias("skew"),
        )
    )


def _spec_columns() -> list[Column]:
    def get_candidate(index_col: str, candidates: list[str]) -> Column:
        return get(lit(candidates), index_col)

    def escape_regex(col_name: str) -> Column:
        return regexp_replace(col_name, regex.SPECIAL_CHARACTER, r"\\$0")

    skew = col("zone.skew")
    sign = when(skew < 0, "-").otherwise("+")
    offset = format_string(
        "%s%02d:%02d", sign, floor(F.abs(skew) / 60), F.abs(skew) % 60
    )
    columns = {
        "session_alias": translate(concat("stem", "suffix"), "-. ", "___"),
        "path_filter": concat(escape_regex("stem"), lit(".*"), escape_regex("suffix")),
        "line_regexp": coalesce(
            get_candidate("message", MESSAGE_PATTERNS), lit(WHOLE_LINE_PATTERN)
        ),
        "first_regexp": get_candidate(
            "markers", [first for first, _ in DIRECTION_MARKERS]
        ),
        "second_regexp": get_candidate(
            "markers", [second for _, second in DIRECTION_MARKERS]
        ),
        "group_list": lit([0]),
        "timestamp_regexp": get_candidate(
            "layout", [pattern for pattern, _ in TIMESTAMP_FORMATS]
        ),
        "timestamp_format": get_candidate(
            "layout", [time_format for _, time_format in TIMESTAMP_FORMATS]
        ),
        "timestamp_zone": when(skew == 0, "UTC").when(skew != 0, offset),
        "skip_before": lit(None).cast("timestamp"),
        "join_groups": lit(False),
        "join_delimiter": lit(","),
        "headers_format": array().cast(HEADERS_TYPE),
    }
    return [column.alias(name) for name, column in columns.items()]
