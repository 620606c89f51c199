"""Queries that sequence, batch, publish, resume and reprocess messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, octet_length, size

from logsluice.config.reader import ReaderConfig
from logsluice.functions.times import instant
from logsluice.operators import parsing
from logsluice.operators.files import split_file_lines
from logsluice.operators.publishing import number_messages, raw_messages
from logsluice.operators.routing import LINE_KEY, route_to_aliases
from logsluice.plans.batches import publish_batches
from logsluice.plans.ingest import build_parse_error_events
from logsluice.plans.reprocess import VersionedMessageTable
from logsluice.plans.restart import merge_new_messages, resume_from_store
from logsluice.plans.strict import ingest_strict
from logsluice.queries._inputs import load_lines_and_specs, stored_messages
from logsluice.queries.store import AS_OF
from logsluice.sinks.events import RunEventWriter, read_events
from logsluice.sinks.tables import BY_ALIAS, write_table
from logsluice.sources.tables import (
    read_latest_spec_edits,
    read_specs,
    read_repartitioned,
)
from logsluice.storage import cached, materialize, new_work_folder_path

FIRST_RUN_AT = datetime(2024, 10, 26, tzinfo=UTC)


def assign_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers in read order, per alias and per direction within each alias."""
    message_keys = _messages(spark, data_dir).select(
        "session_alias", *LINE_KEY, "item_no", "direction"
    )
    return number_messages(materialize(message_keys, "message-keys"))


def extract_with_repaired_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sequenced messages with timestamps made non-decreasing per alias."""
    with cached(_messages(spark, data_dir)) as messages:
        repaired = number_messages(messages, fix_timestamps=True).drop(
            "direction_seq_no"
        )
        return write_table(
            repaired, new_work_folder_path(spark, "repaired"), BY_ALIAS, arranged=True
        )


def assemble_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return raw messages with a UTF-8 body, properties and a timestamp."""
    raw = raw_messages(_messages(spark, data_dir), body_as="bytes")
    return write_table(raw, new_work_folder_path(spark, "raw-messages"), BY_ALIAS)


def publish_message_batches(
    spark: SparkSession, data_dir: str, max_size: int = ReaderConfig.max_batch_size
) -> DataFrame:
    """Write each alias's messages as ordered batches and return one summary row per batch."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    batches = publish_batches(
        lines, specs, new_work_folder_path(spark, "batches"), max_size
    )
    zero_bytes = lit(0).cast("bigint")
    return batches.select(
        "session_alias",
        "batch_no",
        col("messages")[0]["seq_no"].alias("first_seq_no"),
        size("messages").alias("n_messages"),
        col("messages.direction").alias("directions"),
        col("messages.body").alias("bodies"),
    ).withColumn(
        "body_bytes",
        aggregate("bodies", zero_bytes, lambda acc, body: acc + octet_length(body)),
    )


def publish_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files, then write and return the run, error and corrupted-source events."""
    specs = read_specs(spark, data_dir)
    files = read_repartitioned(spark, data_dir, "log_files")
    event_writer = RunEventWriter(spark, new_work_folder_path(spark, "events"), specs)
    parsed = parsing.nullify_non_error_text(
        parsing.parse(split_file_lines(route_to_aliases(files, specs)), specs)
    )
    event_writer.report(
        build_parse_error_events(materialize(parsed.drop("bodies"), "outcomes"), specs)
    )
    return read_events(spark, event_writer.path).drop(
        "byte_offset", "event_status", "started_at", "book"
    )


def fail_fast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop each alias at its first failed line and report the stop position and withheld data."""
    return ingest_strict(
        *load_lines_and_specs(spark, data_dir), new_work_folder_path(spark, "strict")
    )


def resume_from_message_store(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return messages not yet stored, continuing from each alias's last stored sequence number."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    stored = stored_messages(spark, data_dir)
    return resume_from_store(
        lines, ReaderConfig(specs), stored, new_work_folder_path(spark, "resumed"), now
    )


def stateless_reread_merge(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Load lines read before ``first_run_at``, merge a full reread and return the message table."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    path = new_work_folder_path(spark, "merged")
    merge_new_messages(
        lines.filter(col("read_at") < instant(first_run_at)), specs, path
    )
    return merge_new_messages(lines, specs, path)


def reprocess_changed_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the spec edits, reprocess only the edited aliases and return the message table."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    table = VersionedMessageTable(spark, new_work_folder_path(spark, "revised"))
    table.load(lines, specs)
    table.apply_edits(lines, read_latest_spec_edits(spark, data_dir))
    return table.read()


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.messages_of(
        parsing.parse_lines(*load_lines_and_specs(spark, data_dir))
    )
