"""Strict ingestion: each alias stops publishing at its first failing line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when, zeroifnull

from logsluice.config.aliases import Specs, validate_specs
from logsluice.operators import parsing
from logsluice.operators.files import reading_order
from logsluice.operators.parsing import extract_errors, message_count, messages_of
from logsluice.operators.routing import (
    LINE_KEY,
    build_alias_table,
    broadcast_alias_table,
)
from logsluice.sinks.events import FAILED, PASSED, RunEventWriter, build_error_events
from logsluice.sinks.tables import BY_ALIAS, write_table
from logsluice.storage import cached


class IngestStoppedError(RuntimeError):
    """Raised when a line fails to parse and ``fail_job`` is set."""


def ingest_strict(
    lines: DataFrame, specs: Specs, output_path: str, *, fail_job: bool = False
) -> DataFrame:
    """Publish each alias's messages up to its first timestamp error and report where it stopped.

    Writes ``stops``, ``events``, ``messages`` and the returned ``report`` under ``output_path``.
    With ``fail_job``, any such error raises IngestStoppedError before messages are written.
    """
    specs = validate_specs(specs)
    spark = lines.sparkSession
    event_writer = RunEventWriter(spark, f"{output_path}/events", specs)
    position = struct(*reading_order(), "line_pos")
    with cached(
        parsing.select_output_columns(parsing.parse_lines(lines, specs))
    ) as parsed:
        first_error = min_by(struct(*LINE_KEY, "error_type", "error_text"), position)
        first_errors = (
            extract_errors(parsed, specs)
            .groupBy("session_alias")
            .agg(first_error.alias("stop"))
        )
        first_errors = write_table(
            first_errors.select("session_alias", "stop.*"), f"{output_path}/stops"
        )
        event_writer.report(build_error_events(first_errors))
        if fail_job and (error := first_errors.first()):
            raise IngestStoppedError(
                f"{error.file_name}, line {error.line_pos}: {error.error_text}"
            )

        stop_positions = broadcast_alias_table(
            first_errors.select("session_alias", position.alias("stop_place"))
        )
        joined = parsed.join(stop_positions, "session_alias", "left")
        is_before_error = col("stop_place").isNull() | (position < col("stop_place"))
        write_table(
            messages_of(joined.filter(is_before_error)),
            f"{output_path}/messages",
            BY_ALIAS,
        )
        counts = joined.groupBy("session_alias").agg(
            F.sum(when(is_before_error, message_count())).alias("n_published"),
            F.sum(when(~is_before_error, message_count())).alias("n_withheld"),
        )
        return write_table(
            _build_report(build_alias_table(spark, specs), first_errors, counts),
            f"{output_path}/report",
        )


def _build_report(
    aliases: DataFrame, first_errors: DataFrame, counts: DataFrame
) -> DataFrame:
    return (
        aliases.join(first_errors, "session_alias", "left")
        .join(counts, "session_alias", "left")
        .select(
            "session_alias",
            when(col("error_type").isNull(), PASSED)
            .otherwise(FAILED)
            .alias("run_status"),
            *LINE_KEY,
            "error_type",
            zeroifnull("n_published").alias("n_published"),
            zeroifnull("n_withheld").alias("n_withheld"),
        )
    )
