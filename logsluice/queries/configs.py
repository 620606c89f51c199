"""Queries that audit saved configurations and dry-run proposed edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsluice.operators import saved_configs
from logsluice.operators.edits import compute_edit_impact
from logsluice.queries._inputs import load_lines_and_specs
from logsluice.sinks.tables import write_table
from logsluice.sources.tables import read_latest_spec_edits, read_repartitioned
from logsluice.storage import cached, new_work_folder_path


def load_reader_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per saved alias, quarantining configs that are not JSON objects."""
    output_path = new_work_folder_path(spark, "configs")
    with cached(_load_config_documents(spark, data_dir)) as documents:
        malformed = documents.filter(col("document").isNull()).drop("document")
        write_table(malformed, f"{output_path}/malformed")
        return write_table(
            saved_configs.extract_alias_settings(documents), f"{output_path}/aliases"
        )


def validate_reader_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that would prevent a saved configuration from running."""
    return saved_configs.find_config_errors(_load_config_documents(spark, data_dir))


def check_group_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group indexes and template keys that match no capture group in the alias's pattern."""
    return saved_configs.find_invalid_group_references(
        _load_config_documents(spark, data_dir)
    )


def config_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each proposed edit would add, drop or change."""
    return compute_edit_impact(
        *load_lines_and_specs(spark, data_dir), read_latest_spec_edits(spark, data_dir)
    )


def _load_config_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_configs.parse_config_documents(
        read_repartitioned(spark, data_dir, "reader_configs")
    )
