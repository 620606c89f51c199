"""Check that filtering on an operator's output columns does not recompute them."""

from logsluice.llm.fingerprints import fingerprint_documents
from logsluice.llm.line_dedup import dedup_lines
from tests.llm.corpus import create_docs_df, get_executed_plan, create_df


def count_line_splits(df):
    """Count the `split` calls in the executed plan, each of which splits a text into lines."""
    return get_executed_plan(df).count("split(")


def test_filter_does_not_recompute_fingerprints(spark):
    rows = [(1, "a\nb", "a"), (2, "a", "a")]
    docs = create_df(spark, rows, "doc_id bigint, text string, later string")
    fingerprints_df = fingerprint_documents(docs, {"later": "later"})
    changed_df = fingerprints_df.filter(
        "near_later < 1 and fingerprint != later_fingerprint"
    )
    assert count_line_splits(changed_df) == count_line_splits(fingerprints_df) == 2
    assert [row.doc_id for row in changed_df.collect()] == [1]


def test_filter_does_not_recompute_deduplicated_text(spark):
    deduplicated_df = dedup_lines(
        create_docs_df(spark, ["a\nb", "b", None]), max_edits=0
    )
    non_empty_df = deduplicated_df.filter("n_removed < n_lines")
    assert count_line_splits(non_empty_df) == count_line_splits(deduplicated_df) == 1
    assert [row.doc_id for row in non_empty_df.collect()] == [0]
