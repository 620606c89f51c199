"""Serialize messages as self-contained JSON records for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
)

from logsluice.functions.times import format_iso_nanos

RECORD_SCHEMA = """
    book string, session_alias string, seq_no bigint, record_key string, direction string,
    time_text string, body_base64 string, log_timestamp string"""


def to_records(messages_df: DataFrame) -> DataFrame:
    """Convert stored messages to records with a stream key, nanosecond UTC time and Base64 body."""
    encoded_body = base64(coalesce("body", lit("")).cast("binary"))
    return messages_df.select(
        "book",
        "session_alias",
        "seq_no",
        concat_ws("/", "book", "session_alias").alias("record_key"),
        "direction",
        format_iso_nanos("message_ts", col("ts_nanos")).alias("time_text"),
        replace(encoded_body, lit("\r\n")).alias("body_base64"),
        "log_timestamp",
    )


def to_key_value(messages_df: DataFrame) -> DataFrame:
    """Return the records as the ``key`` and ``value`` columns that Spark's Kafka sink expects."""
    return to_records(messages_df).select(
        col("record_key").alias("key"), to_json(struct("*")).alias("value")
    )


def write_records(messages_df: DataFrame, path: str) -> None:
    """Write one JSON record per line to a new folder."""
    to_records(messages_df).write.json(path, ignoreNullFields=False)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(path, mode="FAILFAST")
