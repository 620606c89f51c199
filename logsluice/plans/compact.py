"""Compact the message store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logsluice.functions.times import utc_day
from logsluice.operators.store import MESSAGE_KEY, STREAM, body_bytes
from logsluice.session import get_parallelism
from logsluice.sinks.tables import write_table

PARTITION_COLUMNS = (*STREAM, "message_day")
MESSAGES_PER_TASK = 1_000_000


def compact_store(store_df: DataFrame, path: str) -> DataFrame:
    """Write deduplicated messages partitioned by stream and day, then verify and return the table."""
    deduplicated_df = (
        store_df.drop("message_day")
        .distinct()
        .withColumn("message_day", utc_day("message_ts"))
    )
    # Range partitioning writes a low-volume day to one file and splits a high-volume day by seq_no range.
    sort_cols = [*PARTITION_COLUMNS, "seq_no"]
    n_partitions = max(
        get_parallelism(store_df.sparkSession), store_df.count() // MESSAGES_PER_TASK
    )
    partitioned_df = deduplicated_df.repartitionByRange(n_partitions, *sort_cols)
    compacted_df = write_table(
        partitioned_df.sortWithinPartitions(*sort_cols),
        path,
        PARTITION_COLUMNS,
        arranged=True,
    )
    n_missing = store_df.join(compacted_df, list(MESSAGE_KEY), "left_anti").count()
    if n_missing:
        raise RuntimeError(f"{n_missing} stored rows are missing from {path}")
    return compacted_df


def build_manifest(compacted_df: DataFrame) -> DataFrame:
    """Return the message count, seq_no range and total body bytes per stream and day."""
    return compacted_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_messages"),
        F.min("seq_no").alias("min_seq_no"),
        F.max("seq_no").alias("max_seq_no"),
        F.sum(body_bytes()).alias("body_bytes"),
    )
