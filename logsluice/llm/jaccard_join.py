"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Prune documents with too many private shingles (found in no other document) to reach the
   threshold, and deduplicate identical shingle sets among the rest.
2. Pack sets with the same MinHash into groups of bounded size. Each group stores the union of its
   tokens (shingle hashes).
3. Generate candidate group pairs by prefix filtering: their members' rarest tokens must overlap.
4. For each pair, use a query's overlap with the other group's union as an upper bound. Compare
   against that group's members only if the bound reaches the threshold.

A *crowd* is a cluster of near-duplicates too large for one group. Members that link to its pivot
(the most representative member) are already connected, so their groups form one *unit* and are not
compared with each other. Every other group is its own unit. No step drops a link that would change
the connected components.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from logsluice.llm.batches import append_columns, build_list_array
from logsluice.llm.columns import pack_row
from logsluice.llm.group_search import find_group_links
from logsluice.llm.key_filter import bloom_prefilter
from logsluice.llm.private_keys import count_private_keys
from logsluice.llm.set_grouping import build_groups, crowd_members, deduplicate_sets
from logsluice.llm.shingles import shingle_sets
from logsluice.llm.staging import stage
from logsluice.llm.token_groups import TokenGroup
from logsluice.operators.graphs import connected_components
from logsluice.operators.joins import adaptive_lookup_join


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each document is represented by the set of 64-bit shingle hashes of its full ``text``. Two
    documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    Text that is null or has no words yields no shingles and is never linked. Rows with the same id
    are all returned and share a component. Rows with a null id are never linked and get a null
    component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    profiles, all_sets = _shingle_documents(docs, shingle_words, min_percent)
    distinct_sets, duplicate_links = deduplicate_sets(all_sets)
    crowds = stage(
        crowd_members(distinct_sets, all_sets, min_percent, group_size), "crowd-members"
    )
    members = distinct_sets.join(crowds.select("digest", "pivot"), "digest", "left")
    members = members.withColumn("connected", col("pivot").isNotNull())
    groups = build_groups(members, all_sets, group_size)

    links = find_group_links(groups, min_percent, TokenGroup.links_to)
    links = links.union(duplicate_links).union(crowds.select("doc_id", "pivot"))
    labels = _assign_component_ids(stage(links, "links"))
    labelled = profiles.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


class SimilarPairs(NamedTuple):
    """The result of ``jaccard_pairs``. Each distinct set is represented by its smallest id.

    ``pairs`` holds every link between representatives, with a < b. ``copies`` maps each other
    ``doc_id`` with an identical set to its ``representative``.
    """

    pairs: DataFrame
    copies: DataFrame


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_size: int = 128,
) -> SimilarPairs:
    """Return all similar pairs, using the same matching rules as ``jaccard_components``.

    The pair count is quadratic in the size of a near-duplicate cluster, so prefer
    ``jaccard_components`` unless individual pairs are needed.
    """
    _, all_sets = _shingle_documents(docs, shingle_words, min_percent)
    distinct_sets, duplicate_links = deduplicate_sets(all_sets)
    groups = build_groups(
        distinct_sets.withColumn("connected", lit(False)), all_sets, group_size
    )
    links = find_group_links(groups, min_percent, TokenGroup.pairs_with).filter(
        "a != b"
    )
    pairs = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return SimilarPairs(pairs, duplicate_links.toDF("doc_id", "representative"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated to one.
    """
    components = jaccard_components(docs, shingle_words, min_percent)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    keyed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), pack_row())
    retained_docs = keyed_docs.join(
        stage(duplicate_ids, "near-duplicates"), "doc_id", "left_anti"
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return (
        retained_docs.groupBy("doc_id", "text_hash").agg(canonical_row).select("row.*")
    )


def _shingle_documents(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return profiles for all rows and full shingle sets for the candidate documents."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Expected shingles of at least one word, and a percentage from 1 to 100"
        )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    profiles = stage(
        _build_set_profiles(texts, shingle_words, percent), "shingle-profiles"
    )
    candidates = stage(
        _find_candidate_documents(profiles, percent), "linkable-documents"
    )
    candidate_texts = bloom_prefilter(texts, candidates, "doc_id").join(
        candidates, "doc_id"
    )
    return profiles, stage(
        _build_shingle_sets(candidate_texts, shingle_words), "shingle-sets"
    )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute each set's size and sample its tokens at the low end of the hash range.

    The sample is stored as ``witnesses``. The sampling rate is twice the largest fraction of
    private tokens a linked set can have, which is enough to rule out most documents. Documents
    that the sample cannot rule out remain candidates.
    """
    max_sampled_hash = min(2**64 * 2 * (100 - percent) // 100, 2**64 - 1) - 2**63

    def profile_batch(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, shingle_words)
        sampled_tokens = [tokens[tokens <= max_sampled_hash] for tokens in sets]
        return [pa.array(map(len, sets), pa.int64()), build_list_array(sampled_tokens)]

    schema = "n_shingles bigint, witnesses array<bigint>"
    return append_columns(texts, col("text"), profile_batch, schema, without=["text"])


def _find_candidate_documents(profiles: DataFrame, percent: int) -> DataFrame:
    """Return ids that may have a link, with the fraction of their tokens known to be private."""
    valid_profiles = profiles.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    sizes = valid_profiles.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.sum("n_shingles").alias("n")
    )
    n_private = zeroifnull(col("n_private"))
    return (
        sizes.join(
            count_private_keys(valid_profiles, "doc_id", "witnesses"), "doc_id", "left"
        )
        .filter((100 * n_private <= (100 - percent) * col("n")) | (col("n_rows") > 1))
        .select("doc_id", (n_private / col("n")).alias("private_share"))
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [build_list_array(shingle_sets(batch, shingle_words))]

    sets = append_columns(
        texts, col("text"), shingle_batch, "tokens array<bigint>", without=["text"]
    )
    size = F.size("tokens")
    digest = struct(
        xxhash64("tokens").alias("high"), xxhash64(size, "tokens").alias("low")
    )
    return sets.filter(size > 0).withColumns({"digest": digest, "size": size})


def _assign_component_ids(links: DataFrame) -> DataFrame:
    labels = connected_components(links)
    min_ids = stage(
        labels.groupBy("component").agg(F.min("node").alias("least")), "least-members"
    )
    labelled = adaptive_lookup_join(labels, min_ids, ["component"], ["node"], "inner")
    return labelled.select("node", "least").toDF("doc_id", "component_id")
