"""Extract messages from a table of lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from logsluice.config.aliases import Specs, validate_specs
from logsluice.operators.parsing import (
    extract_errors,
    messages_of,
    parse_lines,
    select_output_columns,
)
from logsluice.sinks.tables import BY_ALIAS, write_table
from logsluice.storage import cached


class ExtractionResult(NamedTuple):
    messages: DataFrame
    errors: DataFrame


def extract_to_tables(
    lines_df: DataFrame, specs: Specs, output_dir: str
) -> ExtractionResult:
    """Parse the lines once and write the ``messages`` and ``errors`` tables under ``output_dir``."""
    specs = validate_specs(specs)
    with cached(select_output_columns(parse_lines(lines_df, specs))) as parsed_df:
        return ExtractionResult(
            write_table(messages_of(parsed_df), f"{output_dir}/messages", BY_ALIAS),
            write_table(extract_errors(parsed_df, specs), f"{output_dir}/errors"),
        )
