"""Header templates: literal text with ``${index}`` and ``${name}`` capture group placeholders."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit

from logsluice.functions import regex

PLACEHOLDER = r"\$\{([^}]*)\}"
INTEGER = "[+-]?[0-9]+"


def resolve_group(key: str, pattern: str) -> int:
    """Resolve a group name or number to its index, raising ValueError if it does not exist."""
    index = (
        int(key)
        if re.fullmatch(INTEGER, key)
        else regex.group_indexes(pattern).get(key)
    )
    if index is None or not 0 <= index <= regex.group_count(pattern):
        raise ValueError(f"the pattern '{pattern}' has no group '{key}'")
    return index


def parse_template(template: str, pattern: str) -> list[str | int]:
    """Parse a template into an ordered list of literal strings and group indexes."""
    tokens = re.split(PLACEHOLDER, template)
    parts = [
        resolve_group(token, pattern) if i % 2 else token
        for i, token in enumerate(tokens)
    ]
    return [part for part in parts if part != ""]


def fill_templates(
    text: Column,
    pattern: str,
    templates: Sequence[str],
    make_row: Callable[[list[Column]], Column] = array,
) -> Column:
    """Render the templates into one row per match. Substituted text is not expanded again."""
    parsed_templates = [parse_template(template, pattern) for template in templates]
    groups = [
        part for parts in parsed_templates for part in parts if isinstance(part, int)
    ]

    def render(parts: list[str | int], captures: dict[int, Column]) -> Column:
        return concat(
            *[captures[part] if isinstance(part, int) else lit(part) for part in parts]
        )

    return regex.transform_matches(
        text,
        pattern,
        groups,
        lambda captures: make_row(
            [render(parts, captures) for parts in parsed_templates]
        ),
    )
