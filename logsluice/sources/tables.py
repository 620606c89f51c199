"""Schemas and readers for the input tables, stored as ``<table>.parquet`` in one folder."""

import json
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit, max_by, struct, unix_micros
from pyspark.sql.types import ArrayType, StructType

from logsluice.config.aliases import AliasSpec, AliasSpecEdit, Specs, validate_specs
from logsluice.functions.times import EPOCH

HEADERS_TYPE = "array<struct<header_name: string, header_template: string>>"
_SPEC_FIELDS = f"""
    session_alias string, path_filter string, line_regexp string, first_regexp string,
    second_regexp string, group_list array<int>, timestamp_regexp string, timestamp_format string,
    timestamp_zone string, skip_before timestamp, join_groups boolean, join_delimiter string,
    headers_format {HEADERS_TYPE}"""

SCHEMAS = {
    # The active configuration and proposed edits to it.
    "alias_specs": _SPEC_FIELDS,
    "spec_changes": f"edit_no bigint, removed boolean, {_SPEC_FIELDS}",
    # Lines shipped by a collector; a line may be delivered more than once.
    "log_lines": """
        file_name string, line_pos bigint, session_alias string, line string, read_at timestamp""",
    # Whole log files.
    "log_files": "file_name string, modified_at timestamp, file_bytes binary",
    # The change log of a folder whose files are still being written.
    "file_changes": """
        change_id bigint, file_key bigint, changed_at timestamp, change_kind string,
        file_name string, payload binary""",
    # Messages and events published by earlier runs; may contain duplicates.
    "stored_messages": """
        book string, session_alias string, seq_no bigint, direction string, message_ts timestamp,
        ts_nanos int, body string, log_timestamp string, stored_at timestamp""",
    "reader_events": """
        event_id bigint, parent_id bigint, book string, event_name string, event_type string,
        event_status string, body array<string>, started_at timestamp""",
    # Saved JSON configurations, not validated.
    "reader_configs": """
        config_id bigint, reader_name string, saved_at timestamp, config_json string""",
    # Free text.
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few configuration rows in the query plan, so that no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    parsed_rows = from_json(lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def read_specs(spark: SparkSession, data_dir: str) -> Specs:
    """Return the validated specs from ``alias_specs``, sorted by name."""
    rows = _collect_config_rows(read_table(spark, data_dir, "alias_specs"))
    return validate_specs(sorted(map(_row_to_spec, rows), key=lambda spec: spec.name))


def read_latest_spec_edits(spark: SparkSession, data_dir: str) -> list[AliasSpecEdit]:
    """Return the latest edit for each alias in ``spec_changes``."""
    changes_df = read_table(spark, data_dir, "spec_changes")
    latest_df = changes_df.groupBy("session_alias").agg(
        max_by(struct("*"), "edit_no").alias("edit")
    )
    return [
        AliasSpecEdit(
            row.edit_no, row.session_alias, None if row.removed else _row_to_spec(row)
        )
        for row in _collect_config_rows(latest_df.select("edit.*"))
    ]


def _collect_config_rows(df: DataFrame) -> list[Row]:
    return df.withColumn("skip_before", unix_micros("skip_before")).collect()


def _row_to_spec(row: Row) -> AliasSpec:
    skip_before = (
        None
        if row.skip_before is None
        else EPOCH + timedelta(microseconds=row.skip_before)
    )
    return AliasSpec(
        name=row.session_alias,
        path_filter=row.path_filter,
        line_regexp=row.line_regexp,
        first_regexp=row.first_regexp,
        second_regexp=row.second_regexp,
        groups=row.group_list,
        timestamp_regexp=row.timestamp_regexp,
        timestamp_format=row.timestamp_format,
        timestamp_zone=row.timestamp_zone,
        skip_before=skip_before,
        join_groups=row.join_groups,
        join_delimiter=row.join_delimiter,
        headers=row.headers_format,
    )
