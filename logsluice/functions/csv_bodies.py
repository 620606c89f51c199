"""CSV message bodies: a header row and data rows, every field quoted, rows separated by LF."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from logsluice.functions import regex
from logsluice.functions.templates import fill_templates

# Possessive quantifiers keep the regex engine from overflowing the stack on long bodies.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def format_csv_row(cells: Sequence[Column], delimiter: str) -> Column:
    quote = lit('"')
    fields = [concat(quote, replace(cell, quote, lit('""')), quote) for cell in cells]
    return concat_ws(delimiter, *fields)


def csv_bodies(
    text: Column, pattern: str, headers: Sequence[tuple[str, str]], delimiter: str
) -> Column:
    """Return an array of one CSV document with a row per match, or empty if nothing matches."""
    names, templates = zip(*headers)
    header = format_csv_row([lit(name) for name in names], delimiter)
    rows = fill_templates(
        text, pattern, templates, lambda cells: format_csv_row(cells, delimiter)
    )
    # No match yields a header-only document; removing it avoids a second regex search.
    return array_remove(array(concat_ws("\n", header, rows)), header)


def parse_csv_body(body: Column, delimiter: str) -> Column:
    """Parse a body into rows of cells, header first; null if malformed or fewer than two rows."""
    row_pattern = f"{_QUOTED_FIELD_PATTERN}(?:{regex.literal(delimiter)}{_QUOTED_FIELD_PATTERN})*+"

    def parse_row(row_text: Column) -> Column:
        fields = regexp_extract_all(row_text, lit(_QUOTED_FIELD_PATTERN), 1)
        return transform(fields, lambda field: replace(field, lit('""'), lit('"')))

    rows = transform(regexp_extract_all(body, lit(row_pattern), 0), parse_row)
    return when(body.rlike(rf"\A{row_pattern}(?:\n{row_pattern})++\z"), rows)
