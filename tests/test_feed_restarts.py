"""Test that streaming jobs recover without duplicates from a crash after a micro-batch write."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from logsluice import AliasSpec
from logsluice.sinks.tables import PartitionedTable
from logsluice.streaming.control import CATCH_UP
from logsluice.streaming.feeds import read_feed
from logsluice.streaming.line_feed import FeedExtractor, OutcomeMonitor
from logsluice.streaming.message_feed import ActivityTracker, LastMessageTracker
from tests.support.checks import collect_sorted_tuples
from tests.support.odd_tables import START, write_table

SPECS = (AliasSpec("app", ".*", ".+"),)
ROW_FACTORIES = {
    "log_lines": lambda n: ("app.log", n, None, "text", START),
    "stored_messages": lambda n: (
        "main",
        "app",
        n,
        "FIRST",
        START,
        0,
        "text",
        None,
        START,
    ),
}


@pytest.fixture
def crash_and_restart(spark, tmp_path, monkeypatch):
    """Run a job on rows 1 and 3, crash after writing ``last_table``, then restart with rows 1 and 2."""
    original_add = PartitionedTable.add

    def run(job, source_table, last_table):
        def process_batch(*row_ids):
            batch_dir = tmp_path / "feed" / "-".join(map(str, row_ids))
            batch_dir.mkdir(parents=True)
            write_table(
                batch_dir, source_table, map(ROW_FACTORIES[source_table], row_ids)
            )
            job.start(
                read_feed(spark, f"{tmp_path}/feed", source_table), CATCH_UP
            ).awaitTermination()

        def add_and_crash(self, *args, **kwargs):
            original_add(self, *args, **kwargs)
            assert not self.path.endswith(last_table), "made-up crash"

        with monkeypatch.context() as patch:
            patch.setattr(PartitionedTable, "add", add_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                process_batch(1, 3)
        process_batch(1, 2)

    return run


def test_feed_extractor_recovers_from_crash(spark, tmp_path, crash_and_restart):
    job = FeedExtractor(spark, SPECS, f"{tmp_path}/out")
    crash_and_restart(job, "log_lines", "errors")
    assert collect_sorted_tuples(job.messages.read(), "line_pos") == [(1,), (2,), (3,)]


def test_outcome_monitor_recovers_from_crash(spark, tmp_path, crash_and_restart):
    job = OutcomeMonitor(spark, SPECS, f"{tmp_path}/out")
    crash_and_restart(job, "log_lines", "counts")
    assert collect_sorted_tuples(job.counts.read(), "n_lines") == [(3,)]


def test_last_message_tracker_recovers_from_crash(spark, tmp_path, crash_and_restart):
    job = LastMessageTracker(spark, f"{tmp_path}/out")
    crash_and_restart(job, "stored_messages", "last_messages")
    assert collect_sorted_tuples(job.last_messages.read(), "seq_no") == [(3,)]


def test_activity_tracker_recovers_from_crash(spark, tmp_path, crash_and_restart):
    job = ActivityTracker(spark, f"{tmp_path}/out", timedelta(minutes=30))
    crash_and_restart(job, "stored_messages", "sessions")
    assert collect_sorted_tuples(job.sessions(), "n_messages") == [(3,)]
    assert "RocksDB" in (tmp_path / "out/state/checkpoint/offsets/0").read_text()
