"""Similarity search over a token-group matrix that prunes most groups; see ``jaccard_join``."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    min_by,
    size,
    sort_array,
    struct,
)

from logsluice.llm.batches import append_columns, build_list_array
from logsluice.llm.key_filter import bloom_prefilter, sparse_join
from logsluice.llm.staging import stage
from logsluice.llm.token_groups import TokenGroup
from logsluice.operators.joins import salted_join

_LinkReporter = Callable[[TokenGroup, TokenGroup, int], tuple[np.ndarray, np.ndarray]]


def find_group_links(
    groups: DataFrame, percent: int, report: _LinkReporter
) -> DataFrame:
    """Return the links within each group and between the groups of candidate unit pairs.

    A single link connects two crowds (near-duplicate clusters), so one representative group from
    each is compared first. Their remaining groups are compared only if that finds no link.
    """
    compare = partial(_compare_group_pairs, percent=percent, report=report)
    candidate_groups = stage(_find_candidate_groups(groups, percent), "outward-groups")
    unit_pairs = stage(_find_candidate_unit_pairs(candidate_groups), "unit-pairs")
    multi_doc_groups = groups.filter(
        ~col("unit.connected") & (size("matrix.doc_ids") > 1)
    )
    self_pairs = multi_doc_groups.select("unit", "unit", "matrix", "matrix")
    links = compare(self_pairs.toDF("first", "second", "queries", "target"))

    crowd_pairs = unit_pairs.filter(col("first.connected") & col("second.connected"))
    if not crowd_pairs.isEmpty():
        representatives = (
            candidate_groups.filter("unit.connected")
            .groupBy("unit")
            .agg(
                F.min("group_id").alias("group_id"),
                min_by("matrix", "group_id").alias("matrix"),
            )
        )
        crowd_links = stage(
            compare(_build_group_pairs(crowd_pairs, representatives)), "crowd-bridges"
        )
        unit_pairs = unit_pairs.join(crowd_links, ["first", "second"], "left_anti")
        links = links.union(crowd_links)
    return links.union(
        compare(_build_group_pairs(unit_pairs, candidate_groups))
    ).select("a", "b")


def _find_candidate_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Return groups that may link to others, with ``probing`` and ``indexed`` prefix tokens."""
    group_tokens = groups.select(
        "group_id", "least_size", explode("matrix.tokens").alias("token")
    )
    token_counts = group_tokens.groupBy("token").agg(count("*").alias("n_groups"))
    shared_tokens = stage(token_counts.filter(col("n_groups") > 1), "shared-tokens")
    rarest_first = sort_array(collect_list(struct("n_groups", "token")))["token"]
    per_group = sparse_join(
        group_tokens, shared_tokens, "token", spread_by="group_id"
    ).groupBy("group_id")
    has_min_overlap = 100 * size("shared").cast("bigint") >= percent * col("least_size")
    ranked = per_group.agg(
        rarest_first.alias("shared"), F.min("least_size").alias("least_size")
    )
    ranked = stage(ranked.filter(has_min_overlap).drop("least_size"), "ranked-tokens")

    def compute_prefixes(batch: pa.StructArray) -> list[pa.Array]:
        prefixes = [
            TokenGroup.from_arrow(matrix).leading_tokens(
                tokens.values.to_numpy(), percent
            )
            for matrix, tokens in zip(*batch.flatten())
        ]
        return [build_list_array(tokens) for tokens in zip(*prefixes)]

    candidates = bloom_prefilter(groups, ranked, "group_id").join(ranked, "group_id")
    output_cols = ["probing", "largest", "indexed", "smallest"]
    schema = ", ".join(f"{name} array<bigint>" for name in output_cols)
    with_prefixes = append_columns(
        candidates,
        struct("matrix", "shared"),
        compute_prefixes,
        schema,
        without=["shared"],
    )
    return with_prefixes.filter(size("probing") > 0)


def _find_candidate_unit_pairs(candidate_groups: DataFrame) -> DataFrame:
    """Return the (``first``, ``second``) pairs of different units that may be linked."""
    probes = (
        candidate_groups.select(
            col("unit").alias("a"), inline(arrays_zip("probing", "largest"))
        )
        .groupBy("a", col("probing").alias("token"))
        .agg(F.max("largest").alias("largest"))
    )
    index = (
        candidate_groups.select(
            col("unit").alias("b"), inline(arrays_zip("indexed", "smallest"))
        )
        .groupBy("b", col("indexed").alias("token"))
        .agg(F.min("smallest").alias("smallest"))
    )
    return (
        salted_join(probes, index, ["token"], ["a"], "inner")
        .filter((col("a") != col("b")) & (col("smallest") <= col("largest")))
        .select(least("a", "b").alias("first"), greatest("a", "b").alias("second"))
        .distinct()
    )


def _build_group_pairs(unit_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each group of the first unit (``queries``) with each of the second (``target``)."""
    matrices = groups.select("unit", "group_id", "matrix")
    query_groups = matrices.toDF("first", "group_id", "queries")
    target_groups = matrices.drop("group_id").toDF("second", "target")
    with_queries = salted_join(unit_pairs, query_groups, ["first"], ["second"], "inner")
    return salted_join(with_queries, target_groups, ["second"], ["group_id"], "inner")


def _compare_group_pairs(
    pairs: DataFrame, percent: int, report: _LinkReporter
) -> DataFrame:
    def compare_batch(batch: pa.StructArray) -> list[pa.Array]:
        links = [
            report(
                TokenGroup.from_arrow(queries), TokenGroup.from_arrow(target), percent
            )
            for queries, target in zip(*batch.flatten())
        ]
        return [build_list_array(endpoints) for endpoints in zip(*links)]

    matrix_cols = ["queries", "target"]
    schema = "a array<bigint>, b array<bigint>"
    pairs = pairs.select("first", "second", *matrix_cols)
    compared = append_columns(
        pairs, struct(*matrix_cols), compare_batch, schema, without=matrix_cols
    )
    return compared.select("first", "second", inline(arrays_zip("a", "b")))
