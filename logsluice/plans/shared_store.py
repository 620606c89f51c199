"""Run the reader as a component of a book, writing to a shared message store and event tree."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logsluice.config.aliases import Specs, validate_specs
from logsluice.config.reader import ReaderConfig
from logsluice.functions.times import instant
from logsluice.operators import parsing
from logsluice.operators.publishing import number_messages
from logsluice.operators.routing import build_alias_table, broadcast_alias_table
from logsluice.plans.ingest import build_parse_error_events, parse_folder
from logsluice.sinks import events
from logsluice.sources.tables import SCHEMAS

COMPONENT_EVENT_TYPE = "Component"

# Each run allocates its event ids from an unused range of this size.
_EVENT_ID_RANGE_SIZE = 1 << 56


class SharedStore(NamedTuple):
    """Two Parquet tables with the ``stored_messages`` and ``reader_events`` schemas.

    Both are append-only. Concurrent writers are not supported.
    """

    spark: SparkSession
    messages_path: str
    events_path: str

    def messages(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["stored_messages"]).parquet(
            self.messages_path
        )

    def events(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["reader_events"]).parquet(
            self.events_path
        )

    def latest_component(self, book: str) -> int | None:
        """Return the id of the book's most recently started Component event."""
        components = self.events().filter(
            (col("book") == book) & (col("event_type") == COMPONENT_EVENT_TYPE)
        )
        return components.agg(
            F.max(struct("started_at", "event_id"))["event_id"]
        ).first()[0]


def ingest_into_store(
    store: SharedStore,
    config: ReaderConfig,
    log_dir: str,
    book: str,
    parent_id: int | None,
) -> int:
    """Append a directory's messages and the run's events to the store; return the run's event id.

    Every message is stored, with sequence numbers continuing from its stream's current maximum.
    """
    spark = store.spark
    specs = validate_specs(config.aliases)
    run_id = _find_unused_event_id_range(store.events())
    now = instant(datetime.now(UTC))
    common_columns = {"book": lit(book), "started_at": now}
    run_event = events.build_run_event(spark, specs).withColumns(
        {**common_columns, "event_id": lit(run_id), "parent_id": lit(parent_id)}
    )
    _append(run_event, "reader_events", store.events_path)

    parsed = parse_folder(spark, specs, log_dir)
    last_seq_nos = (
        _read_stream_messages(store, book, specs).groupBy("session_alias").max("seq_no")
    )
    sequenced = number_messages(
        parsing.messages_of(parsed), None, config.fix_timestamps
    ).join(
        broadcast_alias_table(last_seq_nos.toDF("session_alias", "last")),
        "session_alias",
        "left",
    )
    message_columns = {
        "seq_no": zeroifnull("last") + col("seq_no"),
        "message_ts": coalesce("ts", now),
        "log_timestamp": col("raw_ts"),
        "stored_at": now,
    }
    _append(
        sequenced.withColumns(common_columns | message_columns),
        "stored_messages",
        store.messages_path,
    )

    child_event_columns = {
        "event_id": run_id + 1 + monotonically_increasing_id(),
        "parent_id": lit(run_id),
        "event_status": lit(events.FAILED),
    }
    error_events = build_parse_error_events(parsed, specs).withColumns(
        common_columns | child_event_columns
    )
    _append(error_events, "reader_events", store.events_path)
    return run_id


def build_run_report(store: SharedStore, specs: Specs, run_id: int) -> DataFrame:
    """Return per-alias counts of the run's messages and errors, with current stream totals."""
    run_event = store.events().filter(col("event_id") == run_id)
    book, parent_id, start_micros = run_event.select(
        "book", "parent_id", unix_micros("started_at")
    ).first()
    is_added = unix_micros("stored_at") == start_micros
    messages = (
        _read_stream_messages(store, book, specs)
        .select("session_alias", "seq_no", is_added.alias("is_added"))
        .distinct()
    )
    error_events = store.events().filter(col("parent_id") == run_id)
    error_events = error_events.select(
        events.extract_error_alias().alias("session_alias"), "event_type"
    )

    def count_events(event_type: str) -> Column:
        return count_if(col("event_type") == event_type)

    return (
        build_alias_table(store.spark, specs)
        .unionByName(messages, allowMissingColumns=True)
        .unionByName(error_events, allowMissingColumns=True)
        .groupBy("session_alias")
        .agg(
            lit(book).alias("book"),
            lit(run_id).cast("bigint").alias("event_id"),
            lit(parent_id).cast("bigint").alias("parent_id"),
            count_if("is_added").alias("n_added"),
            count("seq_no").alias("n_stored"),
            F.max("seq_no").alias("last_seq_no"),
            count_events(events.ERROR).alias("n_errors"),
            count_events(events.CORRUPTED_SOURCE).alias("n_corrupted"),
        )
    )


def _read_stream_messages(store: SharedStore, book: str, specs: Specs) -> DataFrame:
    return store.messages().filter(
        (col("book") == book) & parsing.alias_has_setting(specs, "name")
    )


def _find_unused_event_id_range(existing_events: DataFrame) -> int:
    """Return the start of an id range above all event and parent ids, or below them on overflow."""
    id_columns = ("event_id", "parent_id")
    min_id, max_id = existing_events.agg(
        F.min(least(*id_columns)), F.max(greatest(*id_columns))
    ).first()
    if max_id is None or max_id + _EVENT_ID_RANGE_SIZE < 2**63:
        return (max_id or 0) + 1
    if min_id - _EVENT_ID_RANGE_SIZE >= -(2**63):
        return min_id - _EVENT_ID_RANGE_SIZE
    raise ValueError("The event table leaves no range of ids free")


def _append(df: DataFrame, table_name: str, path: str) -> None:
    schema = StructType.fromDDL(SCHEMAS[table_name])
    columns = [col(field.name).cast(field.dataType) for field in schema]
    df.select(*columns).write.mode("append").parquet(path)
