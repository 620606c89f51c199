"""Byte-level BPE encoding and decoding of Arrow batches using the ``tokenizers`` library."""

import base64
import codecs
import os
from array import array
from copy import copy
from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer, models, pre_tokenizers

from logsluice.llm.batches import (
    append_columns,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)

PACKED_ID = np.dtype("<u4")
KNOWN_WORDS_BYTES = 32 << 20

_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 32
_LETTER, _SPACE = 1, 2
_SEPARATOR = b"\xff"  # Never occurs in valid UTF-8


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a vocabulary.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


class ByteBpe:
    """Byte-level BPE with the standard pre-tokenizer regex. Treats special tokens as plain text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tok = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel) and pre_tok.use_regex
        )
        if (
            not is_byte_level
            or pre_tok.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "Expected a byte-level tokenizer that leaves its text unchanged"
            )
        base_tokenizer = Tokenizer(tokenizer.model)
        base_tokenizer.pre_tokenizer = pre_tok
        state = SimpleNamespace(tokenizer=base_tokenizer, known=[])
        self._state = lambda: state

        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) for token, i in vocab.items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        id_to_bytes |= {i: token.content.encode() for i, token in added_tokens.items()}
        self.size = max(id_to_bytes) + 1
        self._token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)]
        )
        separator_ids = [i for i, token in id_to_bytes.items() if _SEPARATOR in token]
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else None

    @classmethod
    def from_json(cls, path: str | Path) -> "ByteBpe":
        return cls(Tokenizer.from_file(str(path)))

    @classmethod
    def from_ranks(cls, path: str | Path) -> "ByteBpe":
        """Load a file in which each line holds a base64 token and its rank (also its ID).

        Any two tokens that concatenate to a third can merge, prioritized by that token's rank.
        """
        byte_to_char = bytes_to_unicode()
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in entries
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    def broadcast(self, spark: SparkSession) -> "ByteBpe":
        """Broadcast the fixed-size model and return a copy with a per-worker word cache."""
        initial_state = SimpleNamespace(tokenizer=self._state().tokenizer, known=[])
        broadcast_bpe = copy(self)
        state = spark.sparkContext.broadcast(initial_state)
        broadcast_bpe._state = lambda: state.value
        return broadcast_bpe

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, treating null texts as empty.

        Texts are split into words at guaranteed pre-tokenizer boundaries. Words are deduplicated
        within the batch, and only those not cached by earlier batches go to ``tokenizers``.
        """
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[first_word_indices],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each ID sequence to bytes, reassembling characters split across tokens."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"Token ids must be from 0 to {self.size - 1}")
        data, token_offsets = flatten_bytes(self._token_bytes.take(ids))
        return to_binary_array(data, token_offsets[offsets])

    def character_spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's start and end offsets within its text, in code points.

        A character split across tokens is included in each of their spans.
        """
        data, token_offsets = flatten_bytes(self._token_bytes.take(ids))
        is_char_start = (data & 0xC0) != 0x80
        char_offsets = np.cumulative_sum(
            is_char_start, dtype=np.int32, include_initial=True
        )
        bounds = char_offsets[token_offsets]
        text_starts = np.repeat(bounds[offsets[:-1]], np.diff(offsets))
        starts = bounds[:-1] - ~is_char_start[token_offsets[:-1]]
        return starts - text_starts, bounds[1:] - text_starts

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token IDs for distinct words, caching new words up to a fixed memory limit."""
        cache, id_chunks = self._state().known, []
        is_new, indices = np.ones(len(words), bool), []
        if cache:
            table = pa.Table.from_batches(cache)
            matches = pc.index_in(table["word"], words)
            id_chunks += table["ids"].filter(matches.is_valid()).chunks
            indices += [matches.drop_null().to_numpy()]
            is_new[indices[0]] = False
        new_words = words.filter(is_new)
        id_chunks += [self._encode_words(new_words)]
        indices += [np.flatnonzero(is_new)]
        if (
            len(new_words)
            and sum(batch.nbytes + 4096 for batch in cache) < KNOWN_WORDS_BYTES
        ):
            cache.append(pa.record_batch({"word": new_words, "ids": id_chunks[-1]}))
        return pa.concat_arrays(id_chunks).take(
            _invert_permutation(np.concatenate(indices))
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core
        is_pretoken = pc.match_substring_regex(words.cast(pa.string()), r"\A ?\p{L}+\z")
        skip_split = pc.and_not(is_pretoken, pc.is_in(words, self._token_bytes))
        skip_split = skip_split.to_numpy(zero_copy_only=False) & (
            self._separator_id is not None
        )
        words_to_merge = words.filter(skip_split)
        words_to_split = words.filter(~skip_split)
        ids = np.concatenate(
            [self._merge(words_to_merge), self._split_and_merge(words_to_split)]
        )

        order = np.argsort(~skip_split, kind="stable")
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy()[order])
        token_offsets = sizes_to_offsets(
            pc.binary_length(self._token_bytes).to_numpy()[ids]
        )
        encoded = to_list_array(ids, np.searchsorted(token_offsets, word_offsets))
        return encoded.take(_invert_permutation(order))

    def _split_and_merge(self, words: pa.BinaryArray) -> np.ndarray:
        ids = array("i")
        encode = self._state().tokenizer.encode_batch_fast
        for batch in batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL):
            ids.extend(
                encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            )
        return np.asarray(ids)

    def _merge(self, words: pa.BinaryArray) -> np.ndarray:
        """Encode words that can skip pre-tokenization, which costs more than the BPE merges.

        Words are joined in batches with a separator byte that never merges, then mapped to the
        tokenizer's byte-level alphabet.
        """
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        joined = pc.binary_join(to_list_array(words, bounds), _SEPARATOR).to_pylist()
        ids = array("i")
        byte_to_char = "".join(bytes_to_unicode())
        encode = Tokenizer(self._state().tokenizer.model).encode_batch_fast
        for batch in batched(joined, _WORDS_PER_CALL):
            mapped_texts = [
                codecs.charmap_decode(raw, "strict", byte_to_char)[0] for raw in batch
            ]
            for encoding in encode(mapped_texts, add_special_tokens=False):
                ids.fromlist(encoding.ids)
        return np.asarray(ids)[np.asarray(ids) != self._separator_id]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-tokenizer regex match or lookahead can cross.

    These boundaries fall between texts, between a letter and a non-letter ASCII character, between
    non-whitespace and a space or newline, and between such a newline and an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    idx = np.flatnonzero(((data < 0x80) ^ is_letter)[2:-1])
    prev_class = _build_suffix_class_table()[data[idx], data[1:][idx]]
    byte = data[2:][idx]
    is_space_or_newline = (byte == ord(" ")) | (byte == ord("\n"))
    split_mask = (prev_class == _LETTER) | (
        is_space_or_newline & (prev_class != _SPACE)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][idx] = split_mask
    line_starts = idx[split_mask & (byte == ord("\n"))] + 3
    is_boundary[line_starts[is_letter[line_starts]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _build_suffix_class_table() -> np.ndarray:
    """Build a table classifying two-byte suffixes as definitely a letter or possibly whitespace."""
    table = np.zeros((256, 256), np.uint8)
    for char in map(chr, range(0x3001)):
        if char.isspace() or (char < "\u0530" and char.isalpha()):
            *leading, last = char.encode()
            char_class = _SPACE if char.isspace() else _LETTER
            table[leading[-1] if leading else slice(None), last] = char_class
    return table


def encode_documents(
    df: DataFrame,
    bpe: ByteBpe,
    packed: bool = False,
    spans: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Replace each document's full ``text`` with ``n_tokens`` and ``token_ids``, without a shuffle.

    Args:
        packed: Return the IDs as packed little-endian uint32 values instead of an array.
        spans: Add ``token_starts`` and ``token_ends``, the token offsets in code points.
        decode: Decode the IDs in the same pass and add the bytes as ``decoded``.

    Null text is treated as empty and produces no IDs. Rows are encoded independently, so
    duplicates are preserved and nulls in other columns have no effect. Output columns replace
    input columns with the same name. Empty input returns an empty DataFrame.
    """
    schema = [
        "n_tokens bigint",
        "token_ids binary" if packed else "token_ids array<int>",
    ]
    if spans:
        schema += ["token_starts array<int>", "token_ends array<int>"]
    if decode:
        schema += ["decoded binary"]
    bpe = bpe.broadcast(df.sparkSession)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = bpe.encode(texts)
        columns = [pa.array(np.diff(offsets), pa.int64())]
        columns += [pack_ids(ids, offsets) if packed else to_list_array(ids, offsets)]
        if spans:
            columns += [
                to_list_array(bounds, offsets)
                for bounds in bpe.character_spans(ids, offsets)
            ]
        if decode:
            columns += [bpe.decode(ids, offsets)]
        return columns

    return append_columns(
        df, col("text"), encode, ", ".join(schema), ["text"], _BATCH_BYTES
    )


def decode_documents(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Replace ``token_ids`` (packed or array) with the ``decoded`` bytes and their ``text``.

    If a sequence starts or ends mid-character, the text contains U+FFFD but the bytes stay exact.
    Null ``token_ids`` are treated as empty; out-of-vocabulary IDs raise an error. Other columns,
    duplicate rows and empty input are handled as in ``encode_documents``.
    """
    packed = isinstance(df.select("token_ids").schema[0].dataType, BinaryType)
    bpe = bpe.broadcast(df.sparkSession)

    def decode(sequences: pa.Array) -> list[pa.Array]:
        decoded = bpe.decode(
            *(unpack_ids(sequences) if packed else flatten_lists(sequences))
        )
        texts = [raw.decode(errors="replace") for raw in decoded.to_pylist()]
        return [decoded, pa.array(texts, pa.string())]

    schema = "decoded binary, text string"
    return append_columns(df, col("token_ids"), decode, schema, without=["token_ids"])


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        np.ascontiguousarray(ids, "<i4"), offsets * np.int64(PACKED_ID.itemsize)
    )


def unpack_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(sequences)
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize
