"""Operators on neighbouring lines in a file: gap detection, context and multiline merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_instr,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from logsluice.config.aliases import Specs
from logsluice.functions import regex
from logsluice.operators.routing import (
    LINE_KEY,
    lookup_alias_setting,
    is_routed,
    pack_line_chunks,
    route_to_aliases,
)
from logsluice.operators.running import Ordering, max_of, min_of


def find_missing_ranges(lines: DataFrame) -> DataFrame:
    """Return each file's missing line number ranges, between 1 and its highest line number."""
    positions = col("positions")
    chunks = pack_line_chunks(lines.filter(col("line_pos") >= 1)).select(
        "file_name", "run_no", sort_array("run.line_pos").alias("positions")
    )
    with_prev_max = Ordering.by_position(["file_name"], "run_no").with_preceding(
        chunks, reached=max_of(array_max(positions))
    )
    prev_pos = coalesce(get(positions, col("index") - 1), "reached", lit(0))
    gap_start = prev_pos + 1
    gap_end = col("line_pos") - 1
    return (
        with_prev_max.filter(
            array_max(positions) - zeroifnull("reached") > size(positions)
        )
        .select("*", posexplode(positions).alias("index", "line_pos"))
        .filter(gap_start <= gap_end)
        .select(
            "file_name",
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("n_missing"),
        )
    )


def get_context_lines(lines: DataFrame, is_match: Column, reach: int) -> DataFrame:
    """Return the lines within ``reach`` positions of a match, each with its nearest match.

    Ties go to the earlier match.
    """
    distance = col("distance")
    context_positions = (
        lines.filter(is_match)
        .select(
            *LINE_KEY, explode(lit(list(range(-reach, reach + 1)))).alias("distance")
        )
        .groupBy("file_name", try_add("line_pos", distance).alias("line_pos"))
        .agg(
            min_by(distance, 2 * F.abs(distance) - (distance > 0).cast("int")).alias(
                "distance"
            )
        )
    )
    return (
        lines.join(context_positions, list(LINE_KEY))
        .select(
            *LINE_KEY, "line", (col("line_pos") - distance).alias("hit_pos"), "distance"
        )
        .distinct()
    )


def merge_multiline_records(lines: DataFrame, specs: Specs) -> DataFrame:
    """Merge each timestamped line and its continuation lines (no timestamp) into one record.

    This keeps stack traces with their log entry. A file's first line always starts a record.
    Each chunk of lines is split into records locally; only the two fragments at the chunk's
    boundaries are shuffled again, to be merged with the rest of their records.
    """
    timestamp_specs = tuple(spec for spec in specs if spec.timestamp_regexp is not None)
    chunk = col("run")
    starts = col("starts")
    pattern = col("pattern")
    match_indices = transform(
        chunk, lambda row, i: when(regexp_instr(row["line"], pattern) > 0, i)
    )
    chunks = (
        route_to_aliases(
            pack_line_chunks(
                lines.filter(is_routed(timestamp_specs) & col("line").isNotNull()),
                "line",
            ),
            timestamp_specs,
        )
        .withColumn(
            "pattern",
            lookup_alias_setting(timestamp_specs, lambda spec: spec.timestamp_regexp),
        )
        .withColumn("run", sort_array(chunk))
        .withColumn("starts", array_compact(match_indices))
    )

    def build_fragment(start: Column, end: Column) -> Column:
        record = struct(
            chunk[start]["line_pos"].alias("first_pos"),
            chunk[end - 1]["line_pos"].alias("last_pos"),
            (end - start).cast("bigint").alias("n_lines"),
            regex.first_match(chunk[start]["line"], pattern).alias("raw_ts"),
            array_join(F.slice(chunk, start + 1, end - start)["line"], "\n").alias(
                "record_text"
            ),
        )
        return when(start < end, record)

    def explode_fragments(fragments: Column) -> DataFrame:
        return chunks.select(
            "session_alias", "file_name", inline(array_compact(fragments))
        )

    head = build_fragment(lit(0), coalesce(array_min(starts), size(chunk)))
    tail = build_fragment(array_max(starts), size(chunk))
    complete_records = transform(
        starts, lambda start, i: build_fragment(start, get(starts, i + 1))
    )
    return explode_fragments(complete_records).unionByName(
        _merge_record_fragments(explode_fragments(array(head, tail)))
    )


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Append each fragment without a timestamp to the nearest preceding timestamped fragment.

    If there is none, it is merged into the file's first fragment.
    """
    file_key = ["session_alias", "file_name"]
    position = col("first_pos")
    timestamped_start = when(col("raw_ts").isNotNull(), position)
    with_prev_starts = Ordering.by_position(file_key, "first_pos").with_preceding(
        fragments, last_start=max_of(timestamped_start), file_start=min_of(position)
    )
    record_start = coalesce(timestamped_start, "last_start", "file_start", position)
    sorted_texts = sort_array(collect_list(struct(position, "record_text")))[
        "record_text"
    ]
    return with_prev_starts.groupBy(*file_key, record_start.alias("first_pos")).agg(
        F.max("last_pos").alias("last_pos"),
        F.sum("n_lines").alias("n_lines"),
        F.max("raw_ts").alias("raw_ts"),
        array_join(sorted_texts, "\n").alias("record_text"),
    )
