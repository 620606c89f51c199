"""Quality rules: metric thresholds compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logsluice.llm.columns import (
    has_word,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
    extract_words,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with as on be by at this from are have not or
    le la les de des du un une et est en que qui dans pour avec au sur pas ce il par
    der die das und ist in den von zu mit ein eine nicht des im für auf dem als sich
    el la los las de del y que en un una es por con para se al no su lo
    """.split())

_BULLET = r"\A\s*[-*•‣◦]\s"
_ELLIPSIS = r"(?:\.\.\.|…)\s*+\z"


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / greatest(counts[denominator], lit(1))


METRICS: dict[str, Callable[[Column], Column]] = {
    "word_count": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "letter_word_share": _ratio("n_letter_words", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The inclusive range of allowed values for one of the ``METRICS``."""

    measure: str
    low: float = -inf
    high: float = inf

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"Unknown measure '{self.measure}'; known are {sorted(METRICS)}"
            )
        if not self.low <= self.high:
            raise ValueError(f"The range of '{self.measure}' is empty")


PROSE_THRESHOLDS = (
    Threshold("word_count", low=MIN_WORDS),
    Threshold("mean_word_length", low=2.5, high=12),
    Threshold("symbols_per_word", high=0.1),
    Threshold("letter_word_share", low=0.7),
    Threshold("stop_word_share", low=0.03),
    Threshold("duplicate_line_share", high=0.4),
    Threshold("bullet_line_share", high=0.9),
    Threshold("ellipsis_line_share", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts over the full ``text`` and quality flags to each document, without a shuffle.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of ``thresholds``.
    ``failed_rules`` lists the out-of-range metrics. ``kept`` is true when both checks pass.

    A null text is treated as empty: all counts and ratios are 0, and ``kept`` is false. Rows are
    evaluated independently, so duplicates are preserved and nulls in other columns have no effect.
    Output columns overwrite input columns of the same name. Empty input yields an empty result.
    """
    report = let(
        _compute_text_counts(text_or_empty(), stop_words),
        lambda counts: _build_quality_report(counts, thresholds),
    )
    report_df = docs.select(pack_row(), report.alias("report"))
    output_columns = {
        name: col(f"report.{section}.{name}")
        for section in ("counts", "verdict")
        for name in report_df.select(f"report.{section}.*").columns
    }
    return unpack_row(report_df, output_columns)


def _build_quality_report(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    failures = [
        when(~METRICS[rule.measure](counts).between(rule.low, rule.high), rule.measure)
        for rule in thresholds
    ]
    failed_rules = F.filter(
        array(*failures).cast("array<string>"), lambda name: name.isNotNull()
    )
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    verdict = struct(
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )
    return struct(counts.alias("counts"), verdict.alias("verdict"))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": _count_matching(words, lambda word: word.rlike(r"\p{L}")),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(lines, lambda line: line.rlike(_BULLET)),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS)
            ),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), has_word)
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once in the text.

    Most texts have no repeated window, so the sort is skipped when all window hashes are distinct.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(ngram.alias("words"), start.alias("start"))

    repeated_starts = let(
        sort_array(transform(starts, build_window)), _repeated_window_starts
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _repeated_window_starts(sorted_windows: Column) -> Column:
    def matches_adjacent(window: Column, i: Column) -> Column:
        return window["words"].isin(
            *[get(sorted_windows, i + offset)["words"] for offset in (-1, 1)]
        )

    return sort_array(F.filter(sorted_windows, matches_adjacent)["start"])


def _count_covered_words(starts: Column) -> Column:
    gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
    return aggregate(
        gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
    )
