import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from logsluice.llm.mixing import mix_sources
from logsluice.llm.queries import mixed_corpus
from logsluice.operators.running import ROWS_PER_BLOCK_SETTING
from tests.llm.corpus import uses_python_worker, create_df
from tests.support.checks import session_setting

SCHEMA = "doc_id bigint, text string, source string"
MAX_DOC_LENGTH = 12


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = ["hot"] * 900 + ["warm"] * 200 + [None] * 80 + ["rare"] * 20
    rows = [
        (doc_id, "w " * rng.randint(1, MAX_DOC_LENGTH), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, rows, SCHEMA)


def normalized_entropy(weights):
    return -sum(row.weight * math.log(row.weight) for row in weights) / math.log(
        len(weights)
    )


def test_weights_reach_target_entropy_and_samples_fill_quotas(
    spark, docs, no_broadcasts
):
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, 100):
        mixture = mix_sources(
            docs, 0.9, max_epochs=50, budget_tokens=6000, block_tokens=60
        )
    weights = mixture.weights.collect()
    rows = mixture.docs.collect()
    assert normalized_entropy(weights) == pytest.approx(0.9, abs=1e-6)
    normalizer = sum(row.n_tokens**mixture.exponent for row in weights)
    assert 6000 - len(weights) <= sum(row.quota for row in weights) <= 6000

    n_docs = Counter(row.source for row in docs.collect())
    for source in weights:
        assert source.weight == pytest.approx(
            source.n_tokens**mixture.exponent / normalizer
        )
        source_rows = [row for row in rows if row.source == source.source]
        assert (
            source.quota - MAX_DOC_LENGTH
            < sum(len(row.text.split()) for row in source_rows)
            <= source.quota
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        epoch_counts = Counter(row.epoch for row in source_rows)
        assert all(
            epoch_counts[epoch] == n_docs[source.source]
            for epoch in range(max(epoch_counts))
        )
        assert all(0 <= row.mix_position <= 1 for row in source_rows)
        assert len({(r.epoch, r.block) for r in source_rows}) == len(
            {r.mix_position for r in source_rows}
        )
        assert (
            0.25
            < sum(row.mix_position < 0.5 for row in source_rows) / len(source_rows)
            < 0.75
        )


def test_max_epochs_takes_precedence_and_sampling_is_independent_of_partitioning(docs):
    mixture = mix_sources(docs, 1.0, max_epochs=3)
    weights = mixture.weights.collect()
    assert max(row.quota / row.n_tokens for row in weights) == pytest.approx(
        3, abs=0.01
    )
    sampled_rows = sorted(mixture.docs.select("doc_id", "epoch").collect())
    assert max(row.epoch for row in sampled_rows) == 2

    repartitioned_df = mix_sources(docs.repartition(7), 1.0, max_epochs=3).docs
    assert sorted(repartitioned_df.select("doc_id", "epoch").collect()) == sampled_rows
    reseeded_df = mix_sources(docs, 1.0, max_epochs=3, seed=1).docs
    assert sorted(reseeded_df.select("doc_id", "epoch").collect()) != sampled_rows


def test_rejects_token_budget_unreachable_within_max_epochs(docs):
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(docs, max_epochs=2, budget_tokens=10**9)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [(None, "a b", "s"), (1, "c", "s"), (1, "c", "s"), (2, "w " * 10**6, "s")]
    docs = create_df(spark, [*rows, (3, None, "s"), (4, " ", "silent")], SCHEMA)
    docs = docs.withColumns(
        {name: lit("x") for name in ("epoch", "n_tokens", "quota", "row")}
    )
    result = mix_sources(docs).docs.collect()
    assert Counter(tuple(row)[:3] for row in result) == Counter(rows)
    assert {(row.epoch, row.quota) for row in result} == {(0, "x")}
    empty_mixture = mix_sources(docs.limit(0))
    assert (empty_mixture.docs.collect(), empty_mixture.exponent) == ([], 1)


def test_corpus_mixing_does_not_use_python_workers(spark, corpus_dir):
    result = mixed_corpus(spark, corpus_dir)
    assert (
        not uses_python_worker(result)
        and result.select("source").distinct().count() == 20
    )
