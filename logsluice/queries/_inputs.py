"""Helpers for loading the inputs shared by many queries."""

from pyspark.sql import DataFrame, SparkSession

from logsluice.config.aliases import Specs
from logsluice.sources.tables import read_specs, read_table


def load_lines_and_specs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Specs]:
    specs = read_specs(spark, data_dir)
    return read_table(spark, data_dir, "log_lines"), specs


def load_files_and_specs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Specs]:
    specs = read_specs(spark, data_dir)
    return read_table(spark, data_dir, "log_files"), specs


def stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_messages")
