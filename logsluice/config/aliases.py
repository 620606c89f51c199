"""Alias specs: the source files of a message stream and the rules for parsing their lines."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from logsluice.functions import regex
from logsluice.functions.templates import resolve_group, parse_template
from logsluice.functions.time_formats import TimeFormat, zone_id


class ConfigError(ValueError):
    """Raised when a configuration is invalid."""


@dataclass(frozen=True)
class AliasSpec:
    """Parsing rules for one message stream. Regexes and time formats use Java syntax.

    Attributes:
        name: The session alias that the messages are published under.
        path_filter: Regex that must match the full file name for a file to belong to this alias.
        line_regexp: Regex that extracts message bodies from a line.
        first_regexp, second_regexp: Direction regexes. A line is FIRST if it contains a match
            of the first, else SECOND if it contains a match of the second, else it is dropped.
            If neither is set, every line is FIRST.
        groups: Capture groups to publish for each match; empty means all, including group 0.
        timestamp_regexp: Regex whose first match is the line's timestamp string. If unset, the
            other timestamp settings are ignored.
        timestamp_format, timestamp_zone: Format and time zone for parsing that string; the zone
            defaults to UTC.
        skip_before, skip_before_nanos: Lines with an earlier timestamp are skipped.
        join_groups: Publish one CSV document per line instead of separate groups.
        join_delimiter: The CSV field delimiter, a single character.
        headers: The CSV columns, as (name, template) pairs or a mapping; stored sorted by name.
    """

    name: str
    path_filter: str
    line_regexp: str
    first_regexp: str | None = None
    second_regexp: str | None = None
    groups: tuple[int, ...] = ()
    timestamp_regexp: str | None = None
    timestamp_format: str | None = None
    timestamp_zone: str | None = None
    skip_before: datetime | None = None
    skip_before_nanos: int = 0
    join_groups: bool = False
    join_delimiter: str = ","
    headers: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        header_pairs = (
            self.headers.items() if isinstance(self.headers, dict) else self.headers
        )
        parses_time = self.timestamp_regexp is not None and bool(self.timestamp_format)
        cutoff = self.skip_before if parses_time else None
        normalized = {
            "groups": tuple(self.groups),
            "headers": tuple(
                sorted(map(tuple, header_pairs), key=lambda pair: pair[0] or "")
            ),
            "timestamp_format": self.timestamp_format if parses_time else None,
            "timestamp_zone": self.timestamp_zone if parses_time else None,
            "skip_before": cutoff and cutoff.replace(tzinfo=cutoff.tzinfo or UTC),
        }
        for field, value in normalized.items():
            object.__setattr__(self, field, value)


Specs = tuple[AliasSpec, ...]


@dataclass(frozen=True)
class AliasSpecEdit:
    """An upsert or delete of one alias: ``spec`` is the full new spec, or None to delete it."""

    edit_no: int
    alias: str
    spec: AliasSpec | None


def validate_specs(specs: Iterable[AliasSpec]) -> Specs:
    """Validate specs before any data is read, raising ConfigError on the first error."""
    specs = tuple(specs)
    if not specs:
        raise ConfigError("A configuration needs at least one alias")
    name, count = Counter(spec.name for spec in specs).most_common(1)[0]
    if count > 1:
        raise ConfigError(f"Alias '{name}' is defined {count} times")
    for spec in specs:
        try:
            _validate_patterns(spec)
            _validate_body_settings(spec)
            _validate_time_settings(spec)
        except ValueError as exc:
            raise ConfigError(f"Alias '{spec.name}': {exc}") from None
    return specs


def get_latest_edits(edits: Iterable[AliasSpecEdit]) -> dict[str, AliasSpecEdit]:
    """Return the latest edit for each alias."""
    return {edit.alias: edit for edit in sorted(edits, key=lambda edit: edit.edit_no)}


def apply_edits(specs: Specs, edits: Iterable[AliasSpecEdit]) -> Specs:
    """Apply the edits and return the resulting specs, sorted by name."""
    specs_by_name = {spec.name: spec for spec in specs}
    specs_by_name |= {
        alias: edit.spec for alias, edit in get_latest_edits(edits).items()
    }
    return tuple(spec for _, spec in sorted(specs_by_name.items()) if spec is not None)


def _validate_patterns(spec: AliasSpec) -> None:
    required = (spec.path_filter, spec.line_regexp)
    if None in required:
        raise ValueError("a path filter and a line pattern are required")
    for pattern in (
        *required,
        spec.first_regexp,
        spec.second_regexp,
        spec.timestamp_regexp,
    ):
        if pattern is not None and regex.group_count(pattern) is None:
            raise ValueError(f"'{pattern}' is not a valid regular expression")


def _validate_body_settings(spec: AliasSpec) -> None:
    if len(spec.join_delimiter.encode("utf-16-le")) != 2:
        raise ValueError(
            f"the delimiter '{spec.join_delimiter}' is not exactly one character"
        )
    if not spec.join_groups:
        for group in spec.groups:
            resolve_group(str(group), spec.line_regexp)
        return
    if not spec.headers:
        raise ValueError("joining groups needs at least one header")
    if len(dict(spec.headers)) < len(spec.headers) or any(
        None in pair for pair in spec.headers
    ):
        raise ValueError("every header needs a template and a name of its own")
    for _, template in spec.headers:
        parse_template(template, spec.line_regexp)


def _validate_time_settings(spec: AliasSpec) -> None:
    if spec.timestamp_format:
        TimeFormat.of(spec.timestamp_format)
        zone_id(spec.timestamp_zone)
