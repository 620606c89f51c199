"""Sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logsluice.llm.batches import sizes_to_offsets

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields a single
    shingle, and a text with no words yields none.
    """
    word_hashes, offsets = _hash_words(texts)
    shingles = _hash_shingles(word_hashes, width)
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            sets.append(_unique_values(shingles[start : end - width + 1]))
        else:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
    return sets


def union_sets(sets: list[np.ndarray]) -> np.ndarray:
    return _unique_values(np.concatenate(sets))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[tokens.offsets],
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
