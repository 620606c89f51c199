import random

import pytest

import corpus_pipeline
from logsluice.llm.staging import stage
from logsluice.llm.tables import SCHEMAS
from tests.llm.corpus import create_df

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ra"],
    "bb": ["sch", "eir", "ung", "wep", "ozt"],
}


def write(rng, language, n_words=120):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_produces_expected_output(spark):
    rng = random.Random(15)
    languages = ["aa", "bb"] * 20
    texts = [
        f"{write(rng, lang)}\nall rights reserved by the site" for lang in languages
    ]
    rows = [
        (i, text, languages[i], "hot" if i < 32 else None)
        for i, text in enumerate(texts)
    ]
    rows += [
        (40, None, "aa", "hot"),
        (41, "123", None, "hot"),
        (42, texts[0], "aa", "hot"),
    ]
    rows += [(43, f"kalomi kalomi {texts[2]}", None, "hot"), rows[5]]
    schema = SCHEMAS["documents"] + ", score string"
    docs = create_df(spark, [(*row, 0, "x") for row in rows], schema)

    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"), name)
        outputs[name] = docs.collect()
        assert name == "byte_bpe" or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
    ids_by_stage = {
        name: sorted(row.doc_id for row in output) for name, output in outputs.items()
    }

    assert ids_by_stage["language_id"] == sorted([*range(40), 5, 42, 43])
    assert ids_by_stage["line_dedup"] == sorted([*range(40), 5, 43])
    assert [row.doc_id for row in outputs["line_dedup"] if "reserved" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert ids_by_stage["jaccard_join"] == list(range(40))
    assert 18 <= sum(row.source == "hot" for row in outputs["source_mixing"]) <= 22
    assert ids_by_stage["byte_bpe"] == ids_by_stage["source_mixing"]
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids)
        for row in outputs["byte_bpe"]
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
