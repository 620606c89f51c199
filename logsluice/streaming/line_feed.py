"""Streaming jobs on a feed of collected lines, which may arrive late and more than once.

A duplicate can arrive at any time, so there is no watermark: the state retains every line's key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from logsluice.config.aliases import Specs, validate_specs
from logsluice.functions.times import utc_hour
from logsluice.operators import parsing
from logsluice.operators.routing import LINE_KEY, is_routed, route_to_aliases
from logsluice.sinks.tables import BY_ALIAS, UpsertTable, PartitionedTable
from logsluice.storage import cached
from logsluice.streaming.control import DEFAULT_POLL_INTERVAL, start_stateful_polling

_LINE_KEY_FIELDS = "session_alias string, file_name string, line_pos bigint"


def deduplicate_line_stream(lines_df: DataFrame, specs: Specs) -> DataFrame:
    """Filter the stream to lines routed to an alias and deduplicate them by line key."""
    routed_df = lines_df.filter(is_routed(specs)).select(*LINE_KEY, "line", "read_at")
    return routed_df.dropDuplicates(list(LINE_KEY))


class FeedExtractor:
    """Parses the feed, appending messages to ``messages`` and failed lines to ``errors``."""

    def __init__(self, spark: SparkSession, specs: Specs, output: str) -> None:
        self._specs = validate_specs(specs)
        self._checkpoint = f"{output}/state/checkpoint"
        message_schema = (
            f"{_LINE_KEY_FIELDS}, {parsing.MESSAGE_FIELDS}, read_at timestamp"
        )
        self.messages = PartitionedTable(
            spark, f"{output}/messages", message_schema, split_by=BY_ALIAS
        )
        self.errors = PartitionedTable(
            spark, f"{output}/errors", f"{_LINE_KEY_FIELDS}, {parsing.ERROR_FIELDS}"
        )

    def start(
        self, lines_df: DataFrame, interval: timedelta | None = DEFAULT_POLL_INTERVAL
    ) -> StreamingQuery:
        deduplicated_df = deduplicate_line_stream(lines_df, self._specs)
        return start_stateful_polling(
            deduplicated_df, self._store, self._checkpoint, interval
        )

    def _store(self, batch_df: DataFrame, poll_no: int) -> None:
        routed_df = route_to_aliases(batch_df, self._specs).sortWithinPartitions(
            "session_alias"
        )
        with cached(
            parsing.select_output_columns(parsing.parse(routed_df, self._specs))
        ) as parsed_df:
            self.messages.add(
                poll_no, parsing.messages_of(parsed_df, LINE_KEY, "read_at")
            )
            self.errors.add(poll_no, parsing.extract_errors(parsed_df, self._specs))


class OutcomeMonitor:
    """Maintains ``counts`` of the feed's lines and messages per alias, UTC hour and outcome."""

    def __init__(self, spark: SparkSession, specs: Specs, output: str) -> None:
        self._specs = validate_specs(specs)
        self._checkpoint = f"{output}/state/checkpoint"
        schema = """
            session_alias string, hour_start timestamp, outcome string, n_lines bigint,
            n_messages bigint"""
        key_cols = ["session_alias", "hour_start", "outcome"]
        self.counts = UpsertTable(spark, f"{output}/counts", schema, key_cols)

    def start(
        self, lines_df: DataFrame, interval: timedelta | None = DEFAULT_POLL_INTERVAL
    ) -> StreamingQuery:
        counts_df = (
            parsing.parse(
                route_to_aliases(
                    deduplicate_line_stream(lines_df, self._specs), self._specs
                ),
                self._specs,
            )
            .withColumn("hour_start", utc_hour("read_at"))
            .groupBy(*self.counts.key)
            .agg(
                count("*").alias("n_lines"),
                F.sum(parsing.message_count()).alias("n_messages"),
            )
        )
        return start_stateful_polling(
            counts_df, self._store, self._checkpoint, interval, "update"
        )

    def _store(self, updates_df: DataFrame, poll_no: int) -> None:
        self.counts.upsert(poll_no, updates_df)
