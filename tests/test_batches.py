"""Tests for batch publishing: batch contents across block boundaries, and shuffle volume."""

from itertools import batched

import pytest

from logsluice import AliasSpec, ConfigError
from logsluice.operators.running import ROWS_PER_BLOCK_SETTING
from logsluice.plans import batches
from logsluice.sources.tables import create_literal_table
from tests.support.checks import (
    evict_cached_blocks,
    session_setting,
    collect_sorted_tuples,
)

SCHEMA = "file_name string, line_pos bigint, line string"
SPECS = [
    AliasSpec("words", r".*\.log", r"\S+"),
    AliasSpec("rare", r"B\.log", r"\S*7\b"),
]
FILE_NAMES = ["a.log", "B.log", "b.log"]
LINES = [(name, n, f"{name}:{n} end") for name in FILE_NAMES for n in range(1, 401)]


@pytest.fixture
def lines(spark):
    return create_literal_table(
        spark, [*LINES[::-1], *LINES[::3], ("unread.txt", 1, "x")], SCHEMA
    )


def expected_batches(max_size):
    words = [word for *_, line in LINES for word in line.split()]
    rare_words = [word for word in words if word.startswith("B") and word.endswith("7")]
    return [
        (alias, batch_no, *zip(*batch))
        for alias, bodies in (("rare", rare_words), ("words", words))
        for batch_no, batch in enumerate(batched(enumerate(bodies, start=1), max_size))
    ]


def collect_shuffle_stats(node):
    """Yield the schema and row count of each shuffle in an executed plan."""
    node_name = node.nodeName()
    if node_name == "Exchange":
        yield node.schema().simpleString(), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    if node_name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node_name.endswith("QueryStage"):
        children = [node.plan()]
    elif node_name == "InMemoryTableScan":
        children = [node.relation().cachedPlan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from collect_shuffle_stats(child)


@pytest.mark.parametrize(("max_size", "block_rows"), [(1, 500), (7, 40), (100, 11)])
def test_batches_are_complete_across_block_boundaries_after_cache_eviction(
    spark, lines, tmp_path, monkeypatch, max_size, block_rows
):
    def evict_and_write(*args, original_write=batches.write_table, **kwargs):
        evict_cached_blocks(spark)
        return original_write(*args, **kwargs)

    monkeypatch.setattr(batches, "write_table", evict_and_write)
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, block_rows):
        published_df = batches.publish_batches(
            lines, SPECS, str(tmp_path / "out"), max_size
        )
    actual = collect_sorted_tuples(
        published_df, "session_alias", "batch_no", "messages.seq_no", "messages.body"
    )
    assert actual == expected_batches(max_size)


def test_only_batches_at_block_boundaries_are_shuffled_twice(spark, lines, monkeypatch):
    def capture_shuffle_stats(df, *_, **__):
        df.collect()
        return set(collect_shuffle_stats(df._jdf.queryExecution().executedPlan()))

    monkeypatch.setattr(batches, "write_table", capture_shuffle_stats)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        shuffle_stats = batches.publish_batches(lines, SPECS, "unused", max_size=3)
    assert [n_rows for schema, n_rows in shuffle_stats if "line:" in schema] == [
        len(LINES) + len(LINES[::3])
    ]
    n_spans = len(SPECS) * (spark.sparkContext.defaultParallelism + 1)
    assert all(
        n_rows <= 2 * n_spans
        for schema, n_rows in shuffle_stats
        if "line:" not in schema
    ), shuffle_stats


def test_empty_input_yields_no_batches_and_zero_batch_size_is_rejected(
    spark, lines, tmp_path
):
    assert batches.publish_batches(
        lines.limit(0), SPECS, str(tmp_path / "out"), 5
    ).isEmpty()
    with pytest.raises(ConfigError, match="at least one"):
        batches.publish_batches(lines, SPECS, str(tmp_path / "unused"), 0)
