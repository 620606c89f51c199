"""Partition token sets into the groups of a token-group matrix; see ``jaccard_join``.

The partitioning affects only the cost of finding similarity edges, not the result. Groups are
assigned on narrow rows, and the tokens from ``all_sets`` are joined back only at the end.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from logsluice.llm.batches import (
    append_columns,
    flatten_lists,
    sizes_to_offsets,
    split_by_offsets,
)
from logsluice.llm.key_filter import bloom_prefilter
from logsluice.llm.staging import stage
from logsluice.llm.token_groups import GROUP_TYPE, TokenGroup
from logsluice.operators.joins import adaptive_lookup_join

GROUP_TOKENS = 1 << 18
_BUCKET_CANDIDATES = 9


def deduplicate_sets(all_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one narrow row per distinct set with its bucket, and the edges from its duplicates."""
    sets = all_sets.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("private_share").alias("private_share"),
        first(F.slice("tokens", 1, _BUCKET_CANDIDATES)).alias("low_tokens"),
    )
    sets = stage(sets, "distinct-sets")
    all_ids = all_sets.select("digest", col("doc_id").alias("a"))
    canonical_ids = sets.select("digest", col("doc_id").alias("b"))
    edges = adaptive_lookup_join(
        all_ids, canonical_ids, ["digest"], ["a"], "inner"
    ).select("a", "b")
    return stage(_with_buckets(sets), "set-buckets"), edges.filter(col("a") != col("b"))


def crowd_members(
    sets: DataFrame, all_sets: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """Return the sets in multi-group buckets that are similar to their bucket's ``pivot``.

    The pivot is the bucket's most representative set: the one with the lowest ``private_share``.
    """
    representative = F.min(struct("private_share", "doc_id", "digest")).alias("typical")
    buckets = sets.groupBy("bucket").agg(_n_groups(group_size), representative)
    pivots = buckets.filter(col("n_groups") > 1).select("bucket", "typical.*")
    pivots = _with_tokens(pivots, bloom_prefilter(all_sets, pivots, "digest"))
    pivots = pivots.select(
        "bucket", col("doc_id").alias("pivot"), col("tokens").alias("own")
    )
    pivots = stage(pivots, "crowd-pivots")

    candidates = bloom_prefilter(sets, pivots, "bucket")
    candidates = _with_tokens(
        candidates, bloom_prefilter(all_sets, candidates, "digest")
    )
    overlap = size(array_intersect("tokens", "own")).cast("bigint")
    combined_size = col("size").cast("bigint") + size("own")
    return (
        adaptive_lookup_join(candidates, pivots, ["bucket"], ["digest"], "inner")
        .filter((100 + percent) * overlap >= percent * combined_size)
        .select("digest", "doc_id", "pivot")
    )


def build_groups(sets: DataFrame, all_sets: DataFrame, group_size: int) -> DataFrame:
    """Return one row per group with its ``unit``, ``matrix`` and minimum member size."""

    def build_matrices(batch: pa.ListArray) -> list[pa.Array]:
        flattened = batch.flatten()
        offsets = sizes_to_offsets(batch.value_lengths())
        doc_ids = split_by_offsets(flattened.field("doc_id").to_numpy(), offsets)
        token_sets = split_by_offsets(
            split_by_offsets(*flatten_lists(flattened.field("tokens"))), offsets
        )
        groups = map(TokenGroup.of, doc_ids, token_sets)
        return [pa.concat_arrays([group.to_arrow() for group in groups])]

    members = _with_tokens(_assign_groups(sets, group_size), all_sets)
    grouped_members = members.groupBy("group_id", "unit").agg(
        F.min(size("tokens")).cast("bigint").alias("least_size"),
        collect_list(struct("doc_id", "tokens")).alias("members"),
    )
    groups = append_columns(
        grouped_members,
        col("members"),
        build_matrices,
        f"matrix {GROUP_TYPE}",
        ["members"],
    )
    return stage(groups, "token-groups")


def _with_buckets(sets: DataFrame) -> DataFrame:
    """Add ``bucket``: the minimum of a set's lowest hashes that have near-median frequency.

    A plain MinHash could separate near-duplicates because of a shingle unique to one of them, and
    could group dissimilar documents because of a widely quoted passage.
    """
    low_tokens = sets.select("digest", explode("low_tokens").alias("token"))
    token_counts = stage(
        low_tokens.groupBy("token").count().filter(col("count") > 1), "low-token-counts"
    )
    candidate = struct(coalesce("count", lit(1)).alias("n"), "token")
    ranked = col("ranked")
    median = ranked[shiftright(size(ranked), 1)]["n"]
    near_median = F.filter(ranked, lambda x: x["n"].between(median / 2, median * 2))
    buckets = (
        adaptive_lookup_join(low_tokens, token_counts, ["token"], ["digest"])
        .groupBy("digest")
        .agg(sort_array(collect_list(candidate)).alias("ranked"))
        .select("digest", array_min(near_median["token"]).alias("bucket"))
    )
    return sets.drop("low_tokens").join(buckets, "digest")


def _n_groups(group_size: int) -> Column:
    required_groups = greatest(count("*") / group_size, F.sum("size") / GROUP_TOKENS)
    return least(ceil(required_groups), count("*")).alias("n_groups")


def _assign_groups(members: DataFrame, group_size: int) -> DataFrame:
    """Assign each set a ``group_id`` and ``unit``. A bucket's ``connected`` sets share one unit."""
    if group_size < 1:
        raise ValueError("A group needs room for at least one set")
    partition_keys = ["bucket", "connected"]
    group_counts = members.groupBy(*partition_keys).agg(_n_groups(group_size))
    split_partitions = stage(
        group_counts.filter(col("n_groups") > 1), "divided-families"
    )
    slot = pmod("digest.low", coalesce("n_groups", lit(1)))
    unit_slot = when(col("connected"), 0).otherwise(slot)
    return adaptive_lookup_join(
        members, split_partitions, partition_keys, ["digest"]
    ).select(
        struct(*partition_keys, slot.alias("slot")).alias("group_id"),
        struct(*partition_keys, unit_slot.alias("slot")).alias("unit"),
        "doc_id",
        "digest",
    )


def _with_tokens(sets: DataFrame, all_sets: DataFrame) -> DataFrame:
    return sets.join(
        all_sets.select("digest", "tokens").dropDuplicates(["digest"]), "digest"
    )
