"""Queries that run the streaming jobs by replaying the line table or message store as a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logsluice.sources.tables import read_specs
from logsluice.storage import new_work_folder_path
from logsluice.streaming.control import CONTINUOUS_POLL_INTERVAL
from logsluice.streaming.feeds import TableReplay
from logsluice.streaming.line_feed import FeedExtractor, OutcomeMonitor
from logsluice.streaming.message_feed import ActivityTracker, LastMessageTracker


def stream_extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract messages from a stream of lines across a restart, ignoring redelivered lines."""
    job = FeedExtractor(
        spark, read_specs(spark, data_dir), new_work_folder_path(spark, "feed-messages")
    )
    replay = TableReplay(spark, data_dir, "log_lines")
    replay.play(job.start(replay.stream(), CONTINUOUS_POLL_INTERVAL), n_slices=1)
    replay.play(job.start(replay.stream(), CONTINUOUS_POLL_INTERVAL))
    return job.messages.read().drop("poll_no")


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly counts of emitted, dropped and failing lines per alias."""
    job = OutcomeMonitor(
        spark,
        read_specs(spark, data_dir),
        new_work_folder_path(spark, "outcome-counts"),
    )
    replay = TableReplay(spark, data_dir, "log_lines")
    replay.play(job.start(replay.stream(), CONTINUOUS_POLL_INTERVAL))
    return job.counts.read()


def stream_reader_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the state table of each stream's last published message."""
    job = LastMessageTracker(spark, new_work_folder_path(spark, "reader-state"))
    replay = TableReplay(spark, data_dir, "stored_messages")
    replay.play(job.start(replay.stream(), CONTINUOUS_POLL_INTERVAL))
    return job.last_messages.read()


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each stream's activity sessions; gaps between sessions indicate outages."""
    job = ActivityTracker(spark, new_work_folder_path(spark, "activity"), session_gap)
    replay = TableReplay(spark, data_dir, "stored_messages")
    replay.play(job.start(replay.stream(), CONTINUOUS_POLL_INTERVAL))
    return job.sessions()
