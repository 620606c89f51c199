import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from logsluice.llm import group_search, jaccard_join, set_grouping
from logsluice.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from logsluice.llm.key_filter import bloom_prefilter
from logsluice.llm.queries import similarity_components
from logsluice.llm.staging import stage
from logsluice.llm.token_groups import TokenGroup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted,
    create_docs_df,
    random_words,
    read_parquet_rows,
    create_df,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, shingle_size):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(texts, shingle_size, percent):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(shingle_sets)))
    for b, set_b in enumerate(shingle_sets):
        for a, set_a in enumerate(shingle_sets[:b]):
            overlap = len(set_a & set_b)
            if overlap and 100 * overlap >= percent * (
                len(set_a) + len(set_b) - overlap
            ):
                low, high = sorted([labels[a], labels[b]])
                labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_set), label)
        for i, (shingle_set, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_near_duplicates(rng, n_clusters, max_copies):
    """Generate clusters of successively edited copies, so many pairs fall near any threshold."""
    texts = []
    for _ in range(n_clusters):
        cluster = [random_words(rng, rng.randint(8, 70))]
        for _ in range(rng.randint(0, max_copies)):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_when_clusters_exceed_group_size(
    spark, no_broadcasts
):
    texts = (
        make_near_duplicates(random.Random(8), 25, 40)
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a B", "É", "é"]
    )
    result = jaccard_components(create_docs_df(spark, texts), 2, 80, group_size=3)
    assert list(map(tuple, collect_sorted(result))) == brute_force_clusters(
        texts, 2, 80
    )


def test_components_match_brute_force_with_small_vocabulary(spark):
    rng = random.Random(9)
    texts = [
        " ".join(rng.sample(string.ascii_lowercase, rng.randint(1, 9)))
        for _ in range(400)
    ]
    result = jaccard_components(create_docs_df(spark, texts), 1, 60, group_size=8)
    assert list(map(tuple, collect_sorted(result))) == brute_force_clusters(
        texts, 1, 60
    )


def test_returns_all_similar_pairs_and_exact_duplicates(spark):
    texts = make_near_duplicates(random.Random(16), 12, 30)
    shingle_sets = [frozenset(shingles(text, 2)) for text in texts]
    canonical_ids = sorted({shingle_sets.index(s) for s in shingle_sets})
    pairs_df, duplicates_df = jaccard_pairs(
        create_docs_df(spark, texts), 2, 80, group_size=4
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected_duplicates = [
        (i, shingle_sets.index(s))
        for i, s in enumerate(shingle_sets)
        if i not in canonical_ids
    ]
    assert sorted(map(tuple, duplicates_df.collect())) == expected_duplicates


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 20)
    filtered_df = bloom_prefilter(probe_df, keys_df, "id")
    assert (
        keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 5_000 + 1_500
    )


def test_corpus_components_match_brute_force(spark, corpus_dir):
    rows = sorted(
        read_parquet_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    result = similarity_components(spark, corpus_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert list(map(tuple, collect_sorted(result))) == brute_force_clusters(
        [row["text"] for row in rows], 4, 85
    )


@pytest.mark.parametrize(("shared", "links"), [(17, [(2, 1)]), (16, [])])
def test_threshold_is_inclusive(shared, links):
    left = TokenGroup.of(np.array([1]), [np.arange(20)])
    right = TokenGroup.of(np.array([2, 3]), [np.arange(shared), np.arange(10, 40)])
    assert list(zip(*left.links_to(right, 85))) == links


def test_large_cluster_and_boilerplate_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(10)
    original = " ".join(random_words(rng, 120))
    boilerplate = " ".join(random_words(rng, 70))
    texts = [f"{original} {n}" for n in range(1200)] + [original] * 300
    texts += [f"{boilerplate} {' '.join(random_words(rng, 35))}" for _ in range(600)]
    texts += [
        " ".join(original.split()[:102] + random_words(rng, 19)) for _ in range(1800)
    ]  # Below the threshold
    staged_dfs = {}

    def stage_spy(df, purpose):
        return staged_dfs.setdefault(purpose, stage(df, purpose))

    for module in (jaccard_join, set_grouping, group_search):
        monkeypatch.setattr(module, "stage", stage_spy)
    result = collect_sorted(
        jaccard_components(create_docs_df(spark, texts), group_size=16)
    )
    assert [row.component_id for row in result] == [0] * 1500 + list(range(1500, 3900))
    assert (
        staged_dfs["token-groups"].count() > 100
        and staged_dfs["unit-pairs"].count() < 100
    )
    assert staged_dfs["links"].count() < 2 * len(texts)


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    long_text = " ".join(random_words(random.Random(11), 300_000))
    rows = [(1, long_text), (2, f"{long_text} more"), (3, "a"), (3, "a"), (3, "b")]
    rows += [(4, "b"), (None, "a"), (5, None)]
    docs = create_df(spark, rows).withColumns(
        {name: lit(0) for name in ("component_id", "row")}
    )
    result = collect_sorted(drop_near_duplicates(docs), "doc_id", "text")
    expected = [(None, "a"), (1, long_text), (3, "a"), (3, "b"), (5, None)]
    assert list(map(tuple, result)) == [(*row, 0, 0) for row in expected]


def test_handles_empty_input(spark):
    assert jaccard_components(create_docs_df(spark, [])).collect() == []
