"""Event table sink: one event per run, with a child event for each failure in that run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    md5,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from logsluice.config.aliases import Specs
from logsluice.config.reader import ReaderConfig
from logsluice.sinks.tables import write_if_absent

RUN = "ReaderRun"
ERROR = "Error"
CORRUPTED_SOURCE = "CorruptedSource"
PASSED, FAILED = "PASSED", "FAILED"
RUN_NAME_PREFIX = "Log reader for "
_ALIAS_PREFIX = "Session alias: "
_ID_COLUMNS = ("event_id", "parent_id")

# Failures are located by line number in complete files and by byte offset in tailed files.
EVENT_SCHEMA = """
    event_type string, session_alias string, file_name string, line_pos bigint,
    event_name string, event_id string, parent_id string, body array<string>,
    byte_offset bigint, event_status string, started_at timestamp, book string"""


class RunEventWriter:
    """Appends one run's events to the table at ``path``, writing the run event on construction.

    ``parent_id`` links the run to a parent event, such as that of the component that started it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        specs: Specs = (),
        book: str = ReaderConfig.book,
        parent_id: int | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.run_id = uuid.uuid4().hex
        self._book = book
        id_columns = {"event_id": lit(self.run_id), "parent_id": lit(parent_id)}
        self._append(
            build_run_event(spark, specs).withColumns(id_columns), f"run-{self.run_id}"
        )

    def report(
        self, failure_events: DataFrame, idempotency_key: str | None = None
    ) -> None:
        """Append error or corrupted-source events as children of the run.

        Only the first report with a given ``idempotency_key`` is written, across all runs.
        """
        write_id = idempotency_key or f"faults-{uuid.uuid4().hex}"
        event_key = concat(
            lit(write_id), to_json(struct(*failure_events.drop("body").columns))
        )
        child_events = failure_events.withColumns(
            {
                "event_id": md5(event_key),
                "parent_id": lit(self.run_id),
                "event_status": lit(FAILED),
            }
        )
        self._append(child_events, write_id)

    @contextmanager
    def reporting_failure(self) -> Iterator[None]:
        """Record a fatal exception and its cause chain as an error event, then re-raise it."""
        try:
            yield
        except Exception as exc:
            self._report_failure(exc)
            raise

    def _report_failure(self, exc: BaseException | None) -> None:
        causes = []
        while exc is not None:
            causes.append(f"{type(exc).__name__}: {exc}")
            exc = exc.__cause__
        self.report(
            self.spark.range(1, numPartitions=1).select(
                lit(ERROR).alias("event_type"),
                lit("General error").alias("event_name"),
                lit(causes).alias("body"),
            )
        )

    def _append(self, events: DataFrame, write_id: str) -> None:
        events = events.withColumns(
            {"started_at": current_timestamp(), "book": lit(self._book)}
        )
        columns = [
            (col(field.name) if field.name in events.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(EVENT_SCHEMA)
        ]
        write_if_absent(events.select(*columns), self.path, write_id)


def build_run_event(spark: SparkSession, specs: Specs) -> DataFrame:
    """Build the run's start event, without the ID columns."""
    alias_names = sorted(spec.name for spec in specs)
    return spark.range(1, numPartitions=1).select(
        lit(RUN).alias("event_type"),
        lit(RUN_NAME_PREFIX + ",".join(alias_names)).alias("event_name"),
        array().alias("body"),
        lit(PASSED).alias("event_status"),
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events of all runs that wrote to ``path``."""
    return (
        spark.read.schema(EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def to_reader_events(events: DataFrame) -> DataFrame:
    """Convert written events to the ``reader_events`` schema used by the run reports.

    Numeric IDs keep their value, so a run stays linked to its parent in that table. Other IDs
    are hashed.
    """

    def to_numeric_id(event_id: Column) -> Column:
        hashed = when(event_id.isNotNull(), xxhash64(event_id))
        return coalesce(event_id.try_cast("bigint"), hashed)

    return events.select(
        *[to_numeric_id(col(name)).alias(name) for name in _ID_COLUMNS],
        *("book", "event_name", "event_type", "event_status", "body", "started_at"),
    )


def extract_error_alias() -> Column:
    """Extract the alias from a routed failure's body, for tables without an alias column."""
    return substr(col("body")[0], lit(len(_ALIAS_PREFIX) + 1))


def build_error_events(errors: DataFrame) -> DataFrame:
    """Build one event per row of an error table."""
    event_name = concat(lit("Error for session alias "), "session_alias")
    return _to_events(errors, ERROR, event_name)


def build_corrupted_source_events(sources: DataFrame) -> DataFrame:
    """Build one event per row from ``file_name``, ``error_text`` and optional ``session_alias``."""
    event_name = concat(lit("Corrupted source "), "file_name")
    if "session_alias" in sources.columns:
        event_name = concat(event_name, lit(" for "), "session_alias")
    return _to_events(sources, CORRUPTED_SOURCE, event_name)


def _to_events(failures: DataFrame, event_type: str, event_name: Column) -> DataFrame:
    body_parts = [col("error_text")]
    if "session_alias" in failures.columns:
        body_parts.insert(0, concat(lit(_ALIAS_PREFIX), "session_alias"))
    events = failures.withColumns(
        {
            "event_type": lit(event_type),
            "event_name": event_name,
            "body": array(*body_parts),
        }
    )
    return events.drop("line", "error_text", "bad_bytes")
