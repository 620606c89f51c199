import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from logsluice.llm.byte_bpe import ByteBpe
from logsluice.llm.queries import ENGLISH_TOKENIZER, token_file_index
from logsluice.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_VOCABULARY,
    decode_blocks,
    encode_blocks,
)
from logsluice.llm.token_files import (
    CorruptFileError,
    pack_file,
    read_token_files,
    unpack_file,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_words,
    read_parquet_rows,
    create_df,
)


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENGLISH_TOKENIZER))
    hf_tokenizer.encode_special_tokens = True
    return lambda text: [
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.mark.parametrize(
    ("length", "vocabulary"),
    [(1, 1), (2, 2), (17, 3), (700, 50_257), (MAX_BLOCK_IDS, MAX_VOCABULARY)],
)
def test_blocks_round_trip_independently(length, vocabulary):
    rng = np.random.default_rng(length)
    indices = np.arange(length)
    rows = [
        0 * indices,
        0 * indices - 1,
        indices,
        indices % 7,
        np.minimum(indices, length // 2),
    ]
    rows += [np.maximum(indices, length // 2), rng.integers(vocabulary, size=length)]
    blocks = (np.vstack([*rows, rng.zipf(1.3, (20, length))]) % vocabulary).astype(
        np.int32
    )
    encoded = encode_blocks(blocks, vocabulary)
    assert (decode_blocks(encoded[::-1], length, vocabulary) == blocks[::-1]).all()
    assert encode_blocks(blocks[-1:], vocabulary) == encoded[-1:]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(12)
    uniform_ids = rng.integers(50_000, size=4096)
    order0_ids = rng.integers(16, size=4096)
    order1_ids = np.resize(rng.permutation(16), 4096)
    pairs = [[a] if a == b else [a, b] for a in range(8) for b in range(a, 8)]
    order2_ids = np.resize(
        np.concatenate(pairs), 4096
    )  # De Bruijn sequence: each pair of 8 IDs once per cycle
    blocks = np.vstack([uniform_ids, order0_ids, order1_ids, order2_ids]).astype(
        np.int32
    )
    bits_per_id = [8 * len(encoded) / 4096 for encoded in encode_blocks(blocks, 50_000)]
    assert (
        bits_per_id[0] < 15.8
        and bits_per_id[1] < 4.4
        and bits_per_id[2] < 0.3
        and bits_per_id[3] < 0.6
    )


def test_detects_truncation_and_bit_flips():
    ids = np.arange(40, dtype=np.int32)
    content = pack_file(pa.array([7, None]), np.array([30, 10]), ids, 100, block_ids=16)
    doc_ids, sizes, unpacked = unpack_file(content)
    assert (doc_ids.to_pylist(), list(sizes), list(unpacked)) == (
        [7, None],
        [30, 10],
        list(ids),
    )
    for pos in range(len(content)):  # Truncate or flip a bit at every byte offset
        for corrupted in (
            content[:pos],
            content[:pos] + bytes([content[pos] ^ 1]) + content[pos + 1 :],
        ):
            with pytest.raises(CorruptFileError):
                unpack_file(corrupted)


def test_edge_case_documents_round_trip_in_order(
    spark, small_blocks, tmp_path, tokenizer_dir, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        "!!! ! !",
        " ".join(random_words(random.Random(13), 40_000)),
    ]
    rows = [(None, "first"), (-4, "twice"), (-4, "twice")]
    rows += [(2**n, text) for n, text in enumerate(texts)]
    docs = create_df(spark, rows[::-1]).withColumns(
        {name: lit(1) for name in ("part", "tie")}
    )
    bpe = ByteBpe.from_json(tokenizer_dir / ENGLISH_TOKENIZER)
    output_dir = str(tmp_path / "a b%20")
    assert (
        write_token_files(
            docs, bpe, output_dir, 0, block_ids=64, file_text_bytes=30
        ).count()
        > 4
    )
    result = collect_sorted(read_token_files(spark, output_dir), "start")
    assert [(row.doc_id, row.token_ids) for row in result] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result[:-1]]),
    ]

    write_token_files(docs.limit(0), bpe, str(tmp_path / "empty"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []


def test_token_file_index_matches_reference(spark, corpus_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        list(map(tuple, collect_sorted(token_file_index(spark, corpus_dir))))
        == expected
    )
