import random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from logsluice.llm.fingerprints import (
    DEFAULT_WIDTH,
    fingerprint_documents,
    subtract_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    get_executed_plan,
    uses_python_worker,
    create_df,
)

SCHEMA = "doc_id bigint, text string, later string"


def digests(text):
    paragraphs = {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {
        ""
    }
    hashes = (xxhash.xxh64_digest(paragraph.encode(), 42) for paragraph in paragraphs)
    return {int.from_bytes(hash_bytes, signed=True) for hash_bytes in hashes}


def lines(numbers):
    return "\n".join(f"paragraph {n}" for n in numbers)


def fingerprint_pairs(spark, pairs):
    docs = create_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], SCHEMA
    )
    return fingerprint_documents(docs, {"later": "later"})


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(14)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [[lines(rng.choices(range(n), k=n)) for _ in "ab"] for n in range(1, 200)]
    pairs += [
        (lines(range(20_000)), lines(range(8_000, 25_000))),
        ("x" * 10**6, "x" * 10**6),
    ]
    result = fingerprint_pairs(spark, pairs)
    assert "Exchange" not in get_executed_plan(result) and not uses_python_worker(
        result
    )
    for row in collect_sorted(result):
        old, new, difference = (
            digests(row.text),
            digests(row.later),
            row.later_difference,
        )
        assert (difference.removed, difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.near_later == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.later_fingerprint) == (old == new)
        assert row.fingerprint.count(",") < 3 * DEFAULT_WIDTH


def test_sketch_width_scales_with_diff_size_not_document_length(spark):
    pairs = [(lines(range(5000)), lines(range(2, 5001)))]
    pairs += [(lines(range(200)), lines(range(200, 400)))]
    stored_diff = subtract_fingerprints(col("fingerprint"), col("later_fingerprint"))
    similar, disjoint = collect_sorted(
        fingerprint_pairs(spark, pairs).withColumn("stored", stored_diff)
    )
    assert (
        similar.later_difference.width
        == DEFAULT_WIDTH
        < disjoint.later_difference.width
    )
    assert set(similar.stored.removed) == digests(lines([0, 1]))
    assert set(similar.stored.added) == digests(lines([5000]))
    assert similar.stored.complete and not disjoint.stored.complete


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = create_df(spark, [(None, "a\nb", "b")] * 2, SCHEMA)
    docs = docs.withColumns(
        {name: lit(0) for name in ("fingerprint", "own", "other0", "row")}
    )
    result = fingerprint_documents(docs, {"later": "later"}).collect()
    assert [(r.near_later, r.own, r.fingerprint[:3]) for r in result] == [
        (0.5, 0, "16:")
    ] * 2
    assert fingerprint_documents(docs.limit(0)).collect() == []
