"""Ingest a folder of completed log files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when

from logsluice.config.aliases import Specs, validate_specs
from logsluice.config.reader import ReaderConfig
from logsluice.operators import parsing
from logsluice.operators.files import find_corrupted_sources, split_file_lines
from logsluice.operators.fix import fix_messages
from logsluice.operators.publishing import number_messages
from logsluice.operators.routing import LINE_KEY, is_routed, route_to_aliases
from logsluice.sinks.events import (
    RunEventWriter,
    build_corrupted_source_events,
    build_error_events,
    read_events,
)
from logsluice.sinks.tables import BY_ALIAS, PartitionedTable, write_table
from logsluice.sources.folder import folder_lines
from logsluice.storage import cached

_LINE_KEY_FIELDS = "session_alias string, file_name string, line_pos bigint"
MESSAGE_SCHEMA = f"{_LINE_KEY_FIELDS}, {parsing.MESSAGE_FIELDS}, seq_no bigint"
ERROR_SCHEMA = f"{_LINE_KEY_FIELDS}, {parsing.ERROR_FIELDS}, bad_bytes binary"


class IngestResult(NamedTuple):
    """Messages and errors from the latest completed run, and events from all runs."""

    messages: DataFrame
    errors: DataFrame
    events: DataFrame


def ingest_folder(
    spark: SparkSession,
    config: ReaderConfig,
    log_dir: str,
    output_dir: str,
    parent_event_id: int | str | None = None,
) -> IngestResult:
    """Ingest log files into tables of numbered messages per alias, rejected lines and events.

    Invalid lines never fail the job. Each run writes its own ``run_no`` partition of the message
    and error tables, so the previous result stays intact until the new one is complete. If
    ``parent_event_id`` is given, the run's event is recorded as a child of that event.
    """
    specs = validate_specs(config.aliases)
    event_writer = RunEventWriter(
        spark, f"{output_dir}/events", specs, config.book, parent_event_id
    )
    messages_table, errors_table = _get_output_tables(spark, output_dir)
    run_no = errors_table.next_number()
    with event_writer.reporting_failure():
        parsed_df = parse_folder(spark, specs, log_dir)
        errors_table.add(
            run_no, parsing.extract_errors(parsed_df, specs, LINE_KEY, "bad_bytes")
        )
        event_writer.report(build_parse_error_events(parsed_df, specs))
        numbered_df = number_messages(
            parsing.messages_of(parsed_df), None, config.fix_timestamps
        )
        messages_table.add(run_no, numbered_df.drop("direction_seq_no"), arranged=True)
    return read_ingest_result(spark, output_dir)


def parse_folder(spark: SparkSession, specs: Specs, log_dir: str) -> DataFrame:
    """Parse routed files once and materialize to shared storage, so later steps read only what they need."""

    def route_and_parse(lines_df: DataFrame) -> DataFrame:
        return parsing.nullify_non_error_text(
            parsing.parse(route_to_aliases(lines_df, specs), specs)
        )

    return folder_lines(
        spark, log_dir, wanted=is_routed(specs), prepare=route_and_parse
    )


def read_ingest_result(spark: SparkSession, output_dir: str) -> IngestResult:
    messages_table, errors_table = _get_output_tables(spark, output_dir)
    last_completed_run = messages_table.parts()[-1:]
    return IngestResult(
        messages_table.read(last_completed_run).drop("run_no"),
        errors_table.read(last_completed_run).drop("run_no"),
        read_events(spark, f"{output_dir}/events"),
    )


def build_parse_error_events(parsed_df: DataFrame, specs: Specs) -> DataFrame:
    """Build one event per line with a timestamp error and one per alias and file with invalid UTF-8."""
    errors_df = parsing.extract_errors(parsed_df, specs).filter(
        col("error_type") != parsing.INVALID_UTF8
    )
    corruption_events_df = build_corrupted_source_events(
        find_corrupted_sources(parsed_df)
    )
    return build_error_events(errors_df).unionByName(
        corruption_events_df, allowMissingColumns=True
    )


def quarantine_corrupted_files(
    files_df: DataFrame, specs: Specs, output_dir: str
) -> DataFrame:
    """Find and return the routed files that are not valid UTF-8.

    Writes them to ``sources``, reports an event for each, and saves the raw bytes of their invalid
    lines to ``bad_lines``.
    """
    event_writer = RunEventWriter(files_df.sparkSession, f"{output_dir}/events", specs)
    invalid_files_df = files_df.filter(~is_valid_utf8(col("file_bytes").cast("string")))
    with cached(
        split_file_lines(route_to_aliases(invalid_files_df, specs)).drop("line")
    ) as lines_df:
        write_table(
            lines_df.filter(col("bad_bytes").isNotNull()), f"{output_dir}/bad_lines"
        )
        sources_df = write_table(
            find_corrupted_sources(lines_df), f"{output_dir}/sources"
        )
    event_writer.report(build_corrupted_source_events(sources_df))
    return sources_df


def scan_to_table(spark: SparkSession, log_dir: str, path: str) -> DataFrame:
    """Write one row per line of every file; ``line`` is null if it is not valid UTF-8."""
    is_valid = col("bad_bytes").isNull().alias("valid_utf8")
    return write_table(
        folder_lines(spark, log_dir).select(*LINE_KEY, "line", is_valid), path
    )


def ingest_service_messages(
    spark: SparkSession, log_dir: str, service: str, path: str
) -> DataFrame:
    """Write the FIX messages logged by ``service`` across all files."""
    service_line = when(col("line").contains(service), col("line"))
    lines_df = folder_lines(
        spark, log_dir, prepare=lambda df: df.withColumn("line", service_line)
    )
    return write_table(fix_messages(lines_df, service), path)


def _get_output_tables(
    spark: SparkSession, output_dir: str
) -> tuple[PartitionedTable, PartitionedTable]:
    return (
        PartitionedTable(
            spark, f"{output_dir}/messages", MESSAGE_SCHEMA, "run_no", BY_ALIAS
        ),
        PartitionedTable(spark, f"{output_dir}/errors", ERROR_SCHEMA, "run_no"),
    )
