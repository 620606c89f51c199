"""Classification, template mining and inference queries that help write and check alias specs."""

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators.spec_inference import infer_specs
from logsluice.plans import learning
from logsluice.queries._inputs import load_lines_and_specs, stored_messages
from logsluice.sources.tables import read_table
from logsluice.storage import new_work_folder_path


def predict_line_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's alias from its text, including lines with a missing or misspelt tag."""
    output_path = new_work_folder_path(spark, "alias-model")
    return learning.predict_aliases(
        *load_lines_and_specs(spark, data_dir), output_path
    ).rows


def predict_message_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored message's direction from its alias and body."""
    output_path = new_work_folder_path(spark, "direction-model")
    return learning.predict_directions(
        stored_messages(spark, data_dir), output_path
    ).rows


def mine_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's template, with wildcards for variable tokens, and its frequency."""
    lines = read_table(spark, data_dir, "log_lines")
    return learning.mine_templates(lines, new_work_folder_path(spark, "templates"))


def infer_alias_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a spec for each group of related files that no existing alias matches."""
    return infer_specs(*load_lines_and_specs(spark, data_dir))
