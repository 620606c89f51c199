"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language's dictionary is plain
sample text, which Zstandard uses as a raw content dictionary.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from logsluice.llm.batches import append_columns

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Compress in chunks; otherwise a long text would mostly match itself instead of the dictionary.
CHUNK_BYTES = 2048

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()


def learn_dictionaries(
    labelled: DataFrame,
    samples: int = 512,
    sample_chars: int = 256,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from ``text`` excerpts, ordered by descending excerpt count.

    The training sample is bounded: each language's texts are hashed into ``samples`` buckets, and
    one text per bucket contributes ``sample_chars`` characters from a hash-derived offset. Rows
    with a null label or no letters are ignored, and excerpts are deduplicated. Raises
    ``ValueError`` if there are more than ``max_languages`` labels.
    """
    text_hash = xxhash64("text")
    max_offset = greatest(length("text") - sample_chars, lit(0))
    excerpt = substring(
        "text", (pmod(text_hash, max_offset + 1) + 1).cast("int"), sample_chars
    )
    languages = (
        labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        .groupBy("lang", pmod(shiftright(text_hash, 32), samples).alias("lot"))
        .agg(
            F.min(struct(text_hash, excerpt.alias("excerpt")))["excerpt"].alias(
                "excerpt"
            )
        )
        .groupBy("lang")
        .agg(sort_array(collect_set("excerpt")).alias("excerpts"))
        .orderBy(size("excerpts").desc(), "lang")
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return {row.lang: _normalise_text(" ".join(row.excerpts)) for row in languages}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Label each document with the language whose dictionary best compresses its full ``text``.

    ``lang_pred`` is the predicted language; ties go to the earlier dictionary. ``score`` is the
    margin: the relative size reduction over the runner-up, from 0 to 1. With a single language,
    the baseline is an empty dictionary. ``rejected`` is true if the margin is below ``min_margin``.

    Text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is all text
    if ``dictionaries`` is empty. Only ``text`` is read, so duplicate rows are preserved and nulls
    in other columns have no effect. Output columns overwrite input columns of the same name.
    Empty input returns an empty DataFrame.
    """
    labels = np.array([*dictionaries, UNDETERMINED])

    def classify_batch(texts: pa.Array) -> list[pa.Array]:
        label_indices = np.full(len(texts), len(dictionaries))
        margins = np.zeros(len(texts))
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            dictionaries
        )
        if is_scorable.any():
            label_indices[is_scorable], margins[is_scorable] = _select_best_dictionary(
                texts.drop_null(), dictionaries
            )
        rejected = ~is_scorable | (margins < min_margin)
        return [pa.array(labels[label_indices]), pa.array(margins), pa.array(rejected)]

    text_with_letters = when(col("text").rlike(LETTER), col("text"))
    schema = "lang_pred string, score double, rejected boolean"
    return append_columns(docs, text_with_letters, classify_batch, schema)


def _select_best_dictionary(
    texts: pa.Array, dictionaries: Mapping[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best dictionary and its margin for each text."""
    contents = [*dictionaries.values(), *[b""] * (len(dictionaries) == 1)]
    normalised_texts = [_normalise_text(text) for text in texts.to_pylist()]
    sizes = np.column_stack(
        [_compressed_sizes(normalised_texts, content) for content in contents]
    )
    candidate_sizes = sizes[:, : len(dictionaries)]
    runner_up_sizes = np.sort(sizes, axis=1)[:, 1]
    return (
        candidate_sizes.argmin(axis=1),
        1 - candidate_sizes.min(axis=1) / runner_up_sizes,
    )


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> list[int]:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=20,
        hash_log=17,
        chain_log=18,
        search_log=4,
        min_match=4,
        target_length=16,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[offset : offset + CHUNK_BYTES]))
            for offset in range(0, len(text), CHUNK_BYTES)
        )
        for text in texts
    ]


def _normalise_text(text: str) -> bytes:
    """Lowercase the text, pad it with spaces and convert ASCII whitespace to spaces.

    ASCII digits and punctuation are removed because they carry little language signal.
    """
    return f" {text.lower()} ".encode().translate(
        _WHITESPACE_TO_SPACE, _PUNCTUATION_AND_DIGITS
    )
