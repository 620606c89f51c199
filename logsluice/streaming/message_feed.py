"""Streaming jobs on a feed of stored messages, which may arrive out of order and more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logsluice.operators.store import MESSAGE_KEY, STREAM, get_top_message_per_stream
from logsluice.operators.traffic import (
    compute_activity_spans,
    merge_spans_into_sessions,
)
from logsluice.sinks.tables import UpsertTable
from logsluice.storage import cached
from logsluice.streaming.control import DEFAULT_POLL_INTERVAL, start_stateful_polling


class LastMessageTracker:
    """Maintains ``last_messages``: the message with the highest seq_no in each stream."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/state/checkpoint"
        schema = """
            book string, session_alias string, seq_no bigint, direction string,
            message_ts timestamp, ts_nanos int, body string"""
        self.last_messages = UpsertTable(
            spark, f"{output}/last_messages", schema, STREAM
        )

    def start(
        self, messages_df: DataFrame, interval: timedelta | None = DEFAULT_POLL_INTERVAL
    ) -> StreamingQuery:
        latest_df = get_top_message_per_stream(messages_df, col("seq_no"))
        return start_stateful_polling(
            latest_df, self._store, self._checkpoint, interval, "update"
        )

    def _store(self, updates_df: DataFrame, poll_no: int) -> None:
        self.last_messages.upsert(poll_no, updates_df)


class ActivityTracker:
    """Sessionizes each stream into ``sessions``: runs of messages with no gap over ``max_pause``.

    Spark's session window would need a watermark, which drops late messages, and would process a
    whole stream in one task. Instead, each poll is pre-aggregated into short spans, which are then
    merged with the existing sessions. A poll writes only the sessions that it changed or deleted.
    """

    def __init__(self, spark: SparkSession, output: str, max_pause: timedelta) -> None:
        self._checkpoint = f"{output}/state/checkpoint"
        self._max_pause = max_pause
        schema = """
            book string, session_alias string, first_ts timestamp, last_ts timestamp,
            n_messages bigint, n_first bigint"""
        self._table = UpsertTable(
            spark, f"{output}/sessions", schema, [*STREAM, "first_ts"]
        )

    def sessions(self, before: int | None = None) -> DataFrame:
        """Return the current sessions, excluding tombstones.

        A session that was merged into an earlier one is stored as a tombstone with null ``last_ts``.
        """
        return self._table.read(before).filter(col("last_ts").isNotNull())

    def start(
        self, messages_df: DataFrame, interval: timedelta | None = DEFAULT_POLL_INTERVAL
    ) -> StreamingQuery:
        projected_df = messages_df.select(*MESSAGE_KEY, "message_ts", "direction")
        deduplicated_df = projected_df.dropDuplicates(list(MESSAGE_KEY))
        return start_stateful_polling(
            deduplicated_df, self._store, self._checkpoint, interval
        )

    def _store(self, messages_df: DataFrame, poll_no: int) -> None:
        spans_df = compute_activity_spans(messages_df, self._max_pause)
        key_cols = self._table.key
        existing_df = self.sessions(before=poll_no)
        with cached(
            merge_spans_into_sessions(
                spans_df.unionByName(existing_df), self._max_pause
            )
        ) as merged_df:
            tombstones_df = existing_df.join(merged_df, key_cols, "left_anti").select(
                *key_cols
            )
            updates_df = merged_df.subtract(existing_df).unionByName(
                tombstones_df, allowMissingColumns=True
            )
            self._table.upsert(poll_no, updates_df)
