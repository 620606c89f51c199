import random

import pytest
from pyspark.sql.functions import lit

from logsluice.llm.line_dedup import dedup_lines
from logsluice.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted,
    create_docs_df,
    random_words,
    uses_python_worker,
    create_df,
)


def within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if pos is None:
        return True
    suffix_pairs = [
        (a[pos + 1 :], b[pos + 1 :]),
        (a[pos + 1 :], b[pos:]),
        (a[pos:], b[pos + 1 :]),
    ]
    return max_edits > 0 and any(
        within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def brute_force_dedup(texts, max_edits, min_fuzzy_chars):
    seen_lines = []

    def should_keep(line):
        if not WORD_PATTERN.search(line):
            return True
        edit_limits = (
            max_edits * (min(len(line), len(other)) >= min_fuzzy_chars)
            for other in seen_lines
        )
        is_new = not any(
            within_edit_distance(line, other, limit)
            for other, limit in zip(seen_lines, edit_limits)
        )
        seen_lines.append(line)
        return is_new

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def n_lines(text):
    return sum(bool(WORD_PATTERN.search(line)) for line in (text or "").split("\n"))


def apply_random_edits(rng, line):
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force(spark, no_broadcasts, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab é", k=rng.randint(3, 16))) for _ in range(70)
    ]
    texts = [
        "\n".join(apply_random_edits(rng, rng.choice(base_lines)) for _ in range(8))
        for _ in range(70)
    ]
    texts += EDGE_CASE_TEXTS * 2
    result = collect_sorted(
        dedup_lines(create_docs_df(spark, texts), max_edits, min_fuzzy_chars=6)
    )
    assert [row.text for row in result] == brute_force_dedup(texts, max_edits, 6)
    for row, text in zip(result, texts):
        assert (row.n_lines, row.n_removed) == (
            n_lines(text),
            n_lines(text) - n_lines(row.text),
        )


def test_long_lines_are_compared_in_full(spark):
    line = " ".join(random_words(random.Random(6), 50_000))
    texts = [line, line[:-1], line[:100] + "!?" + line[102:]]
    assert [
        row.n_removed
        for row in collect_sorted(dedup_lines(create_docs_df(spark, texts)))
    ] == [0, 1, 0]


def test_keeps_only_first_of_frequent_near_duplicate_lines(spark):
    texts = [
        f"own {n}\nsubscribe to our newsletter {chr(0x4E00 + n % 700)}"
        for n in range(3000)
    ]
    result = collect_sorted(dedup_lines(create_docs_df(spark, texts)))
    assert [row.text for row in result] == [
        texts[0],
        *[f"own {n}" for n in range(1, 3000)],
    ]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = create_df(
        spark, [(None, "a\nb"), (5, "a\na"), (5, "a\na"), (7, "c\nd"), (7, "c\ne")]
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("n_lines", "line", "doc_key", "row")}
    )
    result = collect_sorted(dedup_lines(docs))
    assert [(r.text, r.line, r.doc_key) for r in result[:3]] == [
        (t, "x", "x") for t in "baa"
    ]
    assert sorted(row.n_removed for row in result[3:]) == [0, 1]
    assert dedup_lines(docs.limit(0)).collect() == []


def test_deduplicated_corpus_has_no_duplicate_lines(spark, corpus_dir):
    result = texts_without_repeated_lines(spark, corpus_dir)
    lines = [line for row in result.collect() for line in row.text.split("\n") if line]
    assert len(lines) == len(set(lines)) > 1000 and not uses_python_worker(result)
