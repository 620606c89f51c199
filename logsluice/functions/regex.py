"""Java regular expressions: pattern introspection and column expressions for matching.

Patterns are always validated by the JVM that runs them, never by Python's regex engine.
"""

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    repeat,
    transform,
    try_reflect,
    when,
)

GROUP_NAME = "[A-Za-z][A-Za-z0-9]*"
SPECIAL_CHARACTER = r"[\\^$.|?*+()\[\]{}]"

_JAVA_PATTERN = "java.util.regex.Pattern"
_ESCAPE_OR_GROUP_START = re.compile(
    rf"\\Q.*?(?:\\E|\Z)|\\.|(\()(?:\?<({GROUP_NAME})>|(?!\?))", re.S
)
_NAME_OR_BACK_REFERENCE = re.compile(r"\(\?<[A-Za-z]|\\[1-9]")
_LITERAL_PREFIX = re.compile(r"(?:[A-Za-z0-9_-](?![?*{]|\\Q))*")


@lru_cache(maxsize=4096)
def group_count(pattern: str) -> int | None:
    """Return the number of capture groups, or None if the pattern is invalid."""
    try:
        compiled = getattr(SparkSession.active()._jvm, _JAVA_PATTERN).compile(pattern)
    except IllegalArgumentException:
        return None
    return compiled.matcher("").groupCount()


def group_indexes(pattern: str) -> dict[str, int]:
    """Map each named group of a valid pattern to its index.

    A parenthesis opens a group only if inserting an empty group before it increases the JVM's
    group count. This excludes parentheses in character classes and comments.
    """
    expected_count = group_count(pattern) + 1
    names = [
        match[2]
        for match in _ESCAPE_OR_GROUP_START.finditer(pattern)
        if match[1]
        and group_count(f"{pattern[:match.start()]}(){pattern[match.start():]}")
        == expected_count
    ]
    return {name: index for index, name in enumerate(names, start=1) if name}


def literal(text: str) -> str:
    """Escape ``text`` so that it matches literally."""
    return re.sub(SPECIAL_CHARACTER, r"\\\g<0>", text)


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern so that it must match the entire string, preserving its groups."""
    if "\\Q" in pattern and group_count(pattern + r"\E") is not None:
        pattern += r"\E"
    if "#" in pattern:
        pattern += "(?x)\n"  # Terminates a trailing comment; otherwise a no-op
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches all of ``text``, testing any literal prefix first."""
    prefix = "" if "|" in pattern else _LITERAL_PREFIX.match(pattern)[0]
    is_match = text.rlike(anchor_pattern(pattern))
    return text.startswith(prefix) & is_match if prefix else is_match


def is_full_match_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether any pattern matches all of ``text``, in a single search where possible."""
    is_match, alternatives = lit(False), []
    for pattern in dict.fromkeys(patterns):
        if _NAME_OR_BACK_REFERENCE.search(pattern):
            is_match |= text.rlike(anchor_pattern(pattern))
        else:
            alternatives.append(anchor_pattern(pattern))
    return (
        text.rlike(rf"\A(?:{'|'.join(alternatives)})") | is_match
        if alternatives
        else is_match
    )


def first_match(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """Extract a group from the first match; no match gives null rather than an empty string."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def transform_matches(
    text: Column,
    pattern: str,
    groups: Iterable[int],
    build_element: Callable[[dict[int, Column]], Column],
) -> Column:
    """Return an array with one element per match, built from the given capture groups.

    A group that does not participate in a match is an empty string.
    """
    indexes = sorted(set(groups)) or [0]
    matches = arrays_zip(
        *[regexp_extract_all(text, lit(pattern), group) for group in indexes]
    )
    return transform(
        matches,
        lambda match: build_element(
            {group: match[str(i)] for i, group in enumerate(indexes)}
        ),
    )


def resolve_group_selection(pattern: str, groups: Iterable[int]) -> tuple[int, ...]:
    """Return the groups to extract, defaulting to the full match followed by every group."""
    return tuple(groups) or tuple(range(group_count(pattern) + 1))


def group_texts(text: Column, pattern: str, groups: Iterable[int] = ()) -> Column:
    """Extract the selected groups into a flat array, ordered by match, then by selection order."""
    selected = resolve_group_selection(pattern, groups)
    if len(selected) == 1:
        return regexp_extract_all(text, lit(pattern), selected[0])
    return flatten(
        transform_matches(
            text,
            pattern,
            selected,
            lambda captures: array(*map(captures.get, selected)),
        )
    )


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a column holds a valid pattern; false for null."""
    return try_reflect(lit(_JAVA_PATTERN), lit("compile"), pattern).isNotNull()


def count_groups(pattern: Column) -> Column:
    """Count the capture groups of each pattern in a column; null for invalid patterns.

    Appends N nested groups that capture N, N - 1, ... 1 characters. The pattern's own groups
    shift their indexes up, so the length of group N is the pattern's group count plus one.
    """
    depth = regexp_count(pattern, lit(r"\(")) + 1
    nested_groups = concat(repeat(lit("(."), depth), repeat(lit(")"), depth))
    probe = concat(_wrap_in_dead_branch(pattern), lit("|"), nested_groups)
    captured = get(regexp_extract_all(repeat(lit("x"), depth), probe, depth), 0)
    return when(is_valid_pattern(pattern), length(captured) - 1)


def has_group_named(pattern: Column, name: Column) -> Column:
    """Check whether a valid pattern has the named group by compiling a backreference to it."""
    probe = concat(_wrap_in_dead_branch(pattern), lit(r"\k<"), name, lit(">"))
    return name.rlike(rf"\A{GROUP_NAME}\z") & is_valid_pattern(probe)


def _wrap_in_dead_branch(pattern: Column) -> Column:
    """Wrap a pattern in a branch that never matches, closing any unterminated quote or comment."""
    return concat(lit("(?!)(?:"), pattern, lit("\\Q\\E\n)"))
