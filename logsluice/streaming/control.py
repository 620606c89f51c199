"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsluice import storage
from logsluice.config.aliases import ConfigError
from logsluice.session import default_setting

DEFAULT_POLL_INTERVAL = timedelta(seconds=5)
CONTINUOUS_POLL_INTERVAL = timedelta(0)
# Pass as the interval to process all available data and then stop (the availableNow trigger).
CATCH_UP = None
STATUS_CHECK_SECONDS = 0.05

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_polling(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, which must be idempotent."""
    if interval is CATCH_UP:
        trigger = {"availableNow": True}
    elif interval < timedelta(0):
        raise ConfigError("The poll interval must not be negative")
    else:
        trigger = {
            "processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"
        }
    writer = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    if interval is CATCH_UP and has_uncommitted_batch(
        stream_df.sparkSession, checkpoint_path
    ):
        # For some sources, Spark considers the query caught up after retrying an interrupted batch.
        writer.start().awaitTermination()
    return writer.start()


def has_uncommitted_batch(spark: SparkSession, checkpoint_path: str) -> bool:
    """Return whether the checkpoint has a micro-batch that was planned but not committed."""
    last_planned_id, last_committed_id = (
        max(
            map(int, filter(str.isdigit, storage.list_child_names(spark, log_path))),
            default=-1,
        )
        for log_path in (f"{checkpoint_path}/offsets", f"{checkpoint_path}/commits")
    )
    return last_planned_id > last_committed_id


def start_stateful_polling(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like ``start_polling``, but for a stream that aggregates or deduplicates.

    The first batch after a restart may be one that ``batch_handler`` has already written and will
    skip. It is evaluated anyway, because Spark only saves a batch's state while computing it.
    """
    may_be_retry = storage.exists(stream_df.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        if may_be_retry:
            batch_df.write.format("noop").mode("append").save()
        may_be_retry = False
        batch_handler(batch_df, batch_id)

    # Use RocksDB because state that holds every key ever seen does not fit on the heap.
    with default_setting(
        stream_df.sparkSession, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
    ):
        return start_polling(
            stream_df, process_batch, checkpoint_path, interval, output_mode
        )


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the current micro-batch to finish, then stop the query."""

    def get_last_batch_id() -> int | None:
        return query.lastProgress and query.lastProgress["batchId"]

    def is_processing() -> bool:
        return query.status["isTriggerActive"] and query.status["isDataAvailable"]

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive and is_processing() and get_last_batch_id() == initial_batch_id
    ):
        query.awaitTermination(STATUS_CHECK_SECONDS)
    query.stop()
