"""A column of the token-group matrix: a small group of similar token sets and their union."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logsluice.llm.shingles import union_sets

GROUP_TYPE = "struct<doc_ids: array<bigint>, tokens: array<bigint>, holds: binary>"
_ARROW_TYPE = pa.struct(
    {
        "doc_ids": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
        "holds": pa.binary(),
    }
)
_NO_ID_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as their sorted union, ``tokens``, and a membership matrix, ``holds``.

    ``holds[i, j]`` is true if member i contains token j.
    """

    doc_ids: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, token_sets: list[np.ndarray]) -> "TokenGroup":
        tokens = union_sets(token_sets)
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        for row, token_set in zip(membership, token_sets):
            row[np.searchsorted(tokens, token_set)] = True
        return cls(doc_ids, tokens, membership)

    @classmethod
    def from_arrow(cls, scalar: pa.StructScalar) -> "TokenGroup":
        doc_ids, tokens = (
            scalar[name].values.to_numpy() for name in ("doc_ids", "tokens")
        )
        bits = np.frombuffer(scalar["holds"].as_buffer(), np.uint8).reshape(
            len(doc_ids), -1
        )
        return cls(
            doc_ids, tokens, np.unpackbits(bits, axis=1, count=len(tokens)).view(bool)
        )

    def to_arrow(self) -> pa.StructArray:
        bits = np.packbits(self.holds, axis=1).tobytes()
        return pa.array([(self.doc_ids, self.tokens, bits)], _ARROW_TYPE)

    def leading_tokens(
        self, shared_tokens: np.ndarray, percent: int
    ) -> tuple[np.ndarray, ...]:
        """Compute the probe prefix and the shorter index prefix for prefix filtering.

        ``shared_tokens`` lists the tokens that also occur in other groups, rarest first; all other
        tokens sort before them. Two sets with overlap o share a token among the first
        size - o + 1 of each. A match at Jaccard threshold t = percent / 100 requires
        o >= t / (1 + t) times the sum of their sizes, hence o >= t * size for the larger set and
        o >= 2t / (1 + t) * size for the smaller.

        Returns the probe tokens, the maximum size of a set each could still match, the index
        tokens, and the minimum size of a set indexed under each.
        """
        membership = self.holds.take(
            np.searchsorted(self.tokens, shared_tokens), axis=1
        )
        max_sizes = np.zeros(len(shared_tokens), np.int64)
        min_sizes = np.full(len(shared_tokens), _NO_ID_SENTINEL)
        for size, row in zip(self.holds.sum(axis=1), membership):
            positions = np.flatnonzero(row)
            min_probe_overlap = -(-size * percent // 100)
            min_index_overlap = -(-size * 2 * percent // (100 + percent))
            probe_prefix = positions[: max(len(positions) - min_probe_overlap + 1, 0)]
            index_prefix = positions[: max(len(positions) - min_index_overlap + 1, 0)]
            size_bounds = (len(positions) - np.arange(len(probe_prefix))) * (
                100 + percent
            ) // percent - size
            max_sizes[probe_prefix] = np.maximum(max_sizes[probe_prefix], size_bounds)
            min_sizes[index_prefix] = np.minimum(min_sizes[index_prefix], size)
        probe_prefix = max_sizes > 0
        index_prefix = min_sizes < _NO_ID_SENTINEL
        return (
            shared_tokens[probe_prefix],
            max_sizes[probe_prefix],
            shared_tokens[index_prefix],
            min_sizes[index_prefix],
        )

    def links_to(
        self, target: "TokenGroup", percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a reduced edge list with the same connected components as ``pairs_with``."""
        return _build_star_edges(
            self.doc_ids, target.doc_ids, self._linked(target, percent)
        )

    def pairs_with(
        self, target: "TokenGroup", percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document IDs of all matching pairs between this group and ``target``."""
        source_idx, target_idx = self._linked(target, percent).nonzero()
        return self.doc_ids[source_idx], target.doc_ids[target_idx]

    def _linked(self, target: "TokenGroup", percent: int) -> np.ndarray:
        """Return a boolean matrix of the member pairs that meet the Jaccard threshold.

        Each member of this group is a query. Its overlap with the target's union is an upper bound
        on its overlap with any target member, so exact overlaps are computed only for queries
        whose bound can meet the threshold.
        """
        _, source_idx, target_idx = np.intersect1d(
            self.tokens, target.tokens, True, return_indices=True
        )
        queries = np.packbits(self.holds.take(source_idx, axis=1), axis=1)
        sizes = self.holds.sum(axis=1)
        target_sizes = target.holds.sum(axis=1)
        max_overlaps = _count_set_bits(queries)
        min_union_sizes = sizes + np.maximum(target_sizes.min() - max_overlaps, 0)
        candidates = np.flatnonzero(100 * max_overlaps >= percent * min_union_sizes)

        matches = np.zeros((len(sizes), len(target_sizes)), bool)
        if len(candidates):
            target_bits = np.packbits(target.holds.take(target_idx, axis=1), axis=1)
            for query in candidates:
                overlaps = _count_set_bits(target_bits & queries[query])
                matches[query] = 100 * overlaps >= percent * (
                    sizes[query] + target_sizes - overlaps
                )
        return matches


def _count_set_bits(packed_rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(packed_rows).sum(axis=1, dtype=np.int64)


def _build_star_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Link each ID to its component's minimum ID, giving one edge per document, not per pair."""
    left_roots, right_roots = left, right
    while True:
        left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, _NO_ID_SENTINEL).min(axis=1)
        )
        new_right_roots = np.minimum(
            right_roots, np.where(adjacency.T, left_roots, _NO_ID_SENTINEL).min(axis=1)
        )
        if (new_right_roots == right_roots).all():
            break
        right_roots = new_right_roots
    ids = np.concatenate([left, right])
    roots = np.concatenate([left_roots, right_roots])
    return ids[ids != roots], roots[ids != roots]
