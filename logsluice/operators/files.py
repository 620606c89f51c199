"""Operators on whole log files, given as rows of ``file_name``, ``modified_at``, ``file_bytes``."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    format_string,
    inline,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    replace,
    size,
    struct,
    substr,
    transform,
    unix_micros,
    when,
)

from logsluice.config.aliases import Specs
from logsluice.functions import raw_bytes, regex, times
from logsluice.functions.time_formats import TimeFormat
from logsluice.operators.extraction import split_lines
from logsluice.operators.routing import broadcast_alias_table, route_to_aliases
from logsluice.operators.running import Ordering, max_of, row_count, sum_of
from logsluice.storage import materialize

MAX_KEY_DIGITS = 38


def reading_order() -> list[Column]:
    """Return the sort columns for an alias's files: case-insensitive name, then exact name."""
    return [lower("file_name").alias("folded_name"), col("file_name")]


def split_file_lines(files: DataFrame) -> DataFrame:
    """Split each file into numbered lines, stored in ``line`` or, if invalid UTF-8, ``bad_bytes``."""
    keep_cols = files.drop("file_bytes", "modified_at").columns
    lines = split_lines(files, _content_without_bom(), keep_cols)
    return lines.select(
        *keep_cols, "line_pos", *raw_bytes.decode_utf8_line(raw_bytes.to_bytes("line"))
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Profile each file's encoding, line endings, blank lines and longest line without a shuffle."""
    text = col("file_bytes").cast("string")
    segments = col("pieces")

    def count_occurrences(substring: str) -> Column:
        removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
        return (removed_bytes / len(substring)).cast("bigint")

    is_unterminated = element_at(segments, -1) != ""
    n_trailing_empty = (~is_unterminated).cast("bigint")
    n_blank_segments = size(
        F.filter(segments, lambda segment: segment.rlike(r"\A[ \t]*\z"))
    )
    max_line_bytes = array_max(transform(segments, lambda segment: length(segment)))
    return files.withColumn(
        "pieces", raw_bytes.split_on_line_endings(_content_without_bom())
    ).select(
        "file_name",
        _file_size().alias("n_bytes"),
        (raw_bytes.byte_order_mark_length(col("file_bytes")) > 0).alias("has_bom"),
        is_valid_utf8(text).alias("valid_utf8"),
        count_occurrences("\r\n").alias("n_crlf"),
        (count_occurrences("\n") - count_occurrences("\r\n")).alias("n_lf"),
        (count_occurrences("\r") - count_occurrences("\r\n")).alias("n_cr"),
        is_unterminated.alias("unterminated"),
        (size(segments) - n_trailing_empty).alias("n_lines"),
        (n_blank_segments - n_trailing_empty).alias("n_blank"),
        max_line_bytes.cast("bigint").alias("max_line_bytes"),
    )


def find_corrupted_sources(lines: DataFrame) -> DataFrame:
    """Return one row per alias and file with undecodable lines; ``line_pos`` is the first such line."""
    is_invalid = col("bad_bytes").isNotNull()
    first_invalid = F.min(when(is_invalid, struct("line_pos", "bad_bytes")))
    summary = lines.groupBy("session_alias", "file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_invalid).alias("n_bad_lines"),
        first_invalid["line_pos"].alias("line_pos"),
        first_invalid["bad_bytes"].alias("bad_bytes"),
    )
    error_text = format_string(
        "%d of %d lines are not valid UTF-8", "n_bad_lines", "n_lines"
    )
    return summary.filter(col("n_bad_lines") > 0).withColumn("error_text", error_text)


def files_in_reading_order(files: DataFrame, specs: Specs) -> DataFrame:
    """Number each alias's files; ``out_of_time`` flags files older than a preceding file."""
    file_sizes = files.select("file_name", "modified_at", _file_size().alias("n_bytes"))
    routed = materialize(route_to_aliases(file_sizes, specs), "routed-files")
    with_running_aggs = Ordering.sampled(
        routed, ["session_alias"], reading_order()
    ).with_preceding(
        routed,
        n_before=row_count(),
        bytes_before=sum_of(col("n_bytes")),
        newest_before=max_of(col("modified_at")),
    )
    is_out_of_order = coalesce(col("newest_before") > col("modified_at"), lit(False))
    return with_running_aggs.select(
        "session_alias",
        "file_name",
        (col("n_before") + 1).alias("file_no"),
        "n_bytes",
        "bytes_before",
        is_out_of_order.alias("out_of_time"),
    )


@dataclass(frozen=True)
class FileNameSortKey:
    """A sort key taken from the first match of ``pattern`` in a file name, with its comparison type."""

    compare_as: Literal["NUMBER", "TIME", "STRING"]
    pattern: str
    time_format: str | None = None

    def of(self, file_name: Column) -> Column:
        """Extract a struct with the raw key and, unless it is compared as text, its numeric value."""
        key = regex.first_match(file_name, self.pattern)
        numeric_key = self._number(key).try_cast(f"decimal({MAX_KEY_DIGITS})")
        valid_key = (
            key if self.compare_as == "STRING" else when(numeric_key.isNotNull(), key)
        )
        return struct(
            lit(self.compare_as).alias("compare_as"),
            valid_key.alias("sort_key"),
            numeric_key.alias("as_number"),
        )

    def _number(self, key: Column) -> Column:
        if self.compare_as == "NUMBER":
            return when(length(key) <= MAX_KEY_DIGITS, key)
        if self.compare_as == "TIME":
            return unix_micros(TimeFormat.of(self.time_format).instant(key))
        return lit(None)


def files_by_name_key(
    files: DataFrame, specs: Specs, sort_keys: list[FileNameSortKey]
) -> DataFrame:
    """Rank each alias's files in ascending and descending order, once per sort key type.

    Files without a valid key sort first, and ties are broken by file name.
    """
    exploded_keys = inline(array(*[key.of(col("file_name")) for key in sort_keys]))
    keyed = materialize(
        route_to_aliases(files.select("file_name"), specs).select("*", exploded_keys),
        "file-keys",
    )
    partition_cols = ["session_alias", "compare_as"]
    text_key = when(col("as_number").isNull(), col("sort_key"))
    ordering = Ordering.sampled(
        keyed, partition_cols, ["as_number", text_key, "file_name"]
    )
    file_counts = keyed.groupBy(*partition_cols).agg(count("*").alias("n_files"))
    reversed_no = (col("n_files") + 1 - col("file_no")).alias("reversed_no")
    return (
        ordering.with_rank(keyed, "file_no")
        .join(broadcast_alias_table(file_counts), partition_cols)
        .select(*partition_cols, "file_name", "sort_key", "file_no", reversed_no)
    )


def last_files(routed: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each alias's last file in reading order."""
    last_file = F.max(struct(*reading_order(), *tie_breakers))
    agg_exprs = [last_file[name].alias(name) for name in ("file_name", *tie_breakers)]
    return routed.groupBy("session_alias").agg(*agg_exprs)


def file_states(files: DataFrame, specs: Specs, stale_timeout: timedelta) -> DataFrame:
    """Classify each alias's files as open or finished.

    A file's unterminated last line is only readable once the file is finished. The latest
    modification time is used as the current time. An alias's last file stays open regardless of age.
    """
    now = files.agg(F.max("modified_at")).scalar()
    partial_line = raw_bytes.trailing_partial_line(raw_bytes.to_byte_text("file_bytes"))
    file_stats = files.select(
        "file_name",
        (times.micros_between("modified_at", now) > times.micros(stale_timeout)).alias(
            "stale"
        ),
        _file_size().alias("n_bytes"),
        length(partial_line).cast("bigint").alias("rest_bytes"),
    )
    state = (
        when(col("file_name") == col("last_file"), "OPEN_LAST")
        .when(col("stale"), "FINISHED")
        .otherwise("OPEN_FRESH")
    )
    pending_bytes = when(state == "FINISHED", 0).otherwise(col("rest_bytes"))
    last_by_alias = last_files(route_to_aliases(files.select("file_name"), specs)).toDF(
        "session_alias", "last_file"
    )
    return (
        route_to_aliases(file_stats, specs)
        .join(broadcast_alias_table(last_by_alias), "session_alias")
        .select(
            "session_alias",
            "file_name",
            state.alias("file_state"),
            "rest_bytes",
            (col("n_bytes") - pending_bytes).alias("readable_bytes"),
        )
    )


def _file_size() -> Column:
    return length("file_bytes").cast("bigint")


def _content_without_bom() -> Column:
    content = col("file_bytes")
    return raw_bytes.to_byte_text(
        substr(content, raw_bytes.byte_order_mark_length(content) + 1)
    )
