"""Compare corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsluice.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words
from tests.support.checks import Dataset, assert_rows_equal

SQL_BY_QUERY = {
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
    queries.texts_without_repeated_lines: queries.TEXTS_WITHOUT_REPEATED_LINES_SQL,
    queries.similarity_components: queries.SIMILARITY_COMPONENTS_SQL,
    queries.archive_index: queries.ARCHIVE_INDEX_SQL,
}


def make_near_duplicate_texts(rng):
    """Generate versions of a synthetic text, each a few random character edits from an earlier one."""
    versions = [
        "\n".join(" ".join(random_words(rng, rng.randint(3, 12))) for _ in range(8))
    ]
    for _ in range(25):
        text = rng.choice(versions)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(text))
            inserted = rng.choice(["", "é", "😀", "A", " ", "\n"])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
        versions.append(text)
    return versions


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = random.Random(16)
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "- the one...\n\x0b• of two… \n",
        "A b",
        "a B",
        "É b",
        "é b",
    ]
    texts += [
        "to and fro " * 9,
        *(text for _ in range(6) for text in make_near_duplicate_texts(rng)),
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    urls = rng.choices(
        [None, "", "https://example.org/é a\r\nb", "x:%41"], k=len(texts)
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        data_dir / "pages.parquet",
    )
    return data_dir


@pytest.mark.parametrize("folder", ["odd_corpus", "corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    dataset = Dataset(request.getfixturevalue(folder))
    expected = dataset.sql(SQL_BY_QUERY[query])
    result = query(spark, dataset.path)
    assert_rows_equal(result, expected)
    assert result.columns == list(expected[0])
