import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from logsluice.llm import byte_bpe
from logsluice.llm.batches import split_by_offsets
from logsluice.llm.byte_bpe import (
    ByteBpe,
    bytes_to_unicode,
    decode_documents,
    encode_documents,
)
from logsluice.llm.queries import ENGLISH_TOKENIZER, MULTILINGUAL_RANKS, bpe_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    get_executed_plan,
    random_words,
    read_parquet_rows,
    create_df,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return ByteBpe.from_ranks(tokenizer_dir / MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = (tokenizer_dir / MULTILINGUAL_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_edge_case_texts():
    rng = random.Random(4)
    fragments = [*"aaeZ'sl1.!  \n\t\r", "'ll", "é", "à", "😀", "漢"]
    fragments += [*"\x85\xa0\x1c\u2003\u2028\u3000\u180e"]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)
    ]


def test_bytes_to_unicode_matches_byte_level_alphabet():
    assert sorted(bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_token_ids_match_tiktoken(bpe, expected_ids):
    all_chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *make_edge_case_texts(),
        "a".join(all_chars[::11]),
        "a" * 5001,
        " " * 999 + "x",
    ]
    encoded = split_by_offsets(*bpe.encode(pa.array(["skipped", *texts])[1:]))
    assert [ids.tolist() for ids in encoded] == list(map(expected_ids, texts))


@pytest.mark.parametrize("memory", [0, 10_000, 1 << 20])
def test_word_cache_does_not_affect_token_ids(
    tokenizer_dir, expected_ids, monkeypatch, memory
):
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS_BYTES", memory)
    bpe = ByteBpe.from_ranks(tokenizer_dir / MULTILINGUAL_RANKS)
    texts = make_edge_case_texts()
    for batch in (texts[:300], [None], texts[200:900], texts[:900], texts):
        encoded = split_by_offsets(*bpe.encode(pa.array(batch, pa.string())))
        assert [ids.tolist() for ids in encoded] == list(map(expected_ids, batch))


def test_arrow_regex_letters_are_also_huggingface_letters():
    all_chars = pa.array(
        [
            chr(code_point)
            for code_point in range(0x110000)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    letters = "".join(
        all_chars.filter(pc.match_substring_regex(all_chars, r"\p{L}")).to_pylist()
    )
    assert (
        len(pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(letters))
        == 1
    )


def test_token_ids_and_spans_match_huggingface_tokenizer(spark, tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENGLISH_TOKENIZER))
    hf_tokenizer.encode_special_tokens = True
    texts = make_edge_case_texts()
    bpe = ByteBpe.from_json(tokenizer_dir / ENGLISH_TOKENIZER)
    result = collect_sorted(
        encode_documents(create_docs_df(spark, texts), bpe, spans=True)
    )
    for row, text in zip(result, texts, strict=True):
        expected = hf_tokenizer.encode(text or "", add_special_tokens=False)
        assert (row.n_tokens, row.token_ids) == (len(expected.ids), expected.ids)
        assert list(zip(row.token_starts, row.token_ends)) == expected.offsets


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, bpe, packed):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(5), 3000) * 200)]
    result = collect_sorted(
        decode_documents(
            encode_documents(create_docs_df(spark, texts), bpe, packed), bpe
        )
    )
    assert [row.text for row in result] == [text or "" for text in texts]


def test_decode_preserves_bytes_of_split_multibyte_character(spark, bpe, expected_ids):
    ids = expected_ids("𒀱")
    tokens_df = create_df(
        spark, enumerate([ids[:1], ids[1:], None]), "doc_id int, token_ids array<int>"
    )
    head, tail, null_row = collect_sorted(decode_documents(tokens_df, bpe))
    assert head.text == "\ufffd" and null_row.text == ""
    assert head.decoded + tail.decoded == "𒀱".encode()
    with pytest.raises(ValueError, match="Token ids"):
        bpe.decode(np.array([bpe.size]), np.array([0, 1]))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, bpe):
    docs = create_df(spark, [(None, None)] * 2).withColumn("token_ids", lit("x"))
    result = encode_documents(docs, bpe, spans=True, decode=True).collect()
    assert [(row.n_tokens, row.token_ids, row.decoded) for row in result] == [
        (0, [], b"")
    ] * 2
    assert encode_documents(docs.limit(0), bpe).collect() == []


def test_corpus_digests_match_reference_without_shuffle(
    spark, corpus_dir, expected_ids
):
    def build_expected_row(row):
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        return row["doc_id"], len(ids), *digests, len(row["text"])

    result = bpe_digests(spark, corpus_dir)
    documents = read_parquet_rows(corpus_dir, "documents")
    assert "Exchange" not in get_executed_plan(result)
    assert list(map(tuple, collect_sorted(result))) == sorted(
        map(build_expected_row, documents)
    )
