"""Reader configuration and its JSON deserialization."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from logsluice.config.aliases import AliasSpec, ConfigError, Specs
from logsluice.functions.times import ISO_DURATION, SECONDS_PER_DURATION_UNIT

UNLIMITED = -1


@dataclass(frozen=True)
class ReaderConfig:
    """All reader settings except the output location.

    Attributes:
        aliases: The message streams to extract.
        log_directory: The directory to read or watch.
        book: The namespace that messages are published in.
        poll_interval: How often a running reader polls for new data; zero polls continuously.
        sync_with_store: Resume each alias from its last message in a given message store.
        use_transport: Publish group batches instead of plain message batches.
        stale_timeout: How long a file must be idle before its unterminated last line is
            read; None waits indefinitely for the line terminator.
        leave_last_file_open: Never apply the stale timeout to an alias's last file.
        allow_truncate: Re-read a truncated file from the start instead of no longer reading it.
        verify_whole_files: Check a changed file for rewrites in full, not just its head and tail.
        fix_timestamps: Shift message timestamps forward to keep them monotonic within an alias.
        max_batch_size: Maximum number of messages in a published batch.
        max_publication_delay: Maximum time that data may wait for a poll.
        max_batches_per_second: Maximum number of batches published per second for each alias.
        max_bytes_per_poll: Maximum number of appended bytes processed in one poll.
    """

    aliases: Specs
    log_directory: str | None = None
    book: str = "main"
    poll_interval: timedelta = timedelta(seconds=5)
    sync_with_store: bool = True
    use_transport: bool = False
    stale_timeout: timedelta | None = timedelta(seconds=1)
    leave_last_file_open: bool = False
    allow_truncate: bool = False
    verify_whole_files: bool = False
    fix_timestamps: bool = False
    max_batch_size: int = 100
    max_publication_delay: timedelta = timedelta(seconds=5)
    max_batches_per_second: int = UNLIMITED
    max_bytes_per_poll: int = UNLIMITED

    def __post_init__(self) -> None:
        object.__setattr__(self, "aliases", tuple(self.aliases))
        for name in ("poll_interval", "stale_timeout", "max_publication_delay"):
            if (getattr(self, name) or timedelta(0)) < timedelta(0):
                raise ConfigError(f"{name} must not be negative")
        for name in ("max_batches_per_second", "max_bytes_per_poll"):
            if getattr(self, name) < 1 and getattr(self, name) != UNLIMITED:
                raise ConfigError(
                    f"{name} must be positive, or {UNLIMITED} for no limit"
                )
        if self.max_batch_size < 1:
            raise ConfigError("max_batch_size must be positive")

    @classmethod
    def from_json(cls, text: str) -> "ReaderConfig":
        try:
            return cls.from_dict(json.loads(text))
        except json.JSONDecodeError as exc:
            raise ConfigError(f"The configuration is not JSON: {exc}") from None

    @classmethod
    def from_dict(cls, document: dict[str, Any]) -> "ReaderConfig":
        """Build a config from parsed JSON or YAML. Null settings and unknown keys are ignored."""
        kwargs = _json_to_kwargs(
            document, _READER_KEYS, required=("logDirectory", "aliases")
        )
        common_kwargs = _json_to_kwargs(kwargs.pop("common", {}), _COMMON_KEYS)
        return cls(**kwargs, **common_kwargs)


def parse_duration(text: str) -> timedelta:
    """Parse an ISO 8601 duration with units from days to seconds, such as ``PT0.25S``."""
    match = re.fullmatch(ISO_DURATION, _require_str(text), re.IGNORECASE)
    if not match:
        raise ConfigError(f"'{text}' is not an ISO 8601 duration")
    sign, *amounts = match.groups(default="0")
    seconds = sum(
        float(amount.replace(",", ".")) * unit_seconds
        for amount, unit_seconds in zip(amounts, SECONDS_PER_DURATION_UNIT)
    )
    return timedelta(seconds=-seconds if sign == "-" else seconds)


def _json_to_kwargs(
    document: Any,
    key_mapping: dict[str, tuple[str, Callable]],
    required: tuple[str, ...] = (),
) -> dict[str, Any]:
    """Convert the known keys of a JSON object to keyword arguments."""
    kwargs = {}
    for key, (field, parse) in key_mapping.items():
        value = _require_dict(document).get(key)
        if value is not None:
            try:
                kwargs[field] = parse(value)
            except ValueError as exc:
                raise ConfigError(f"{key}: {exc}") from None
        elif key in required:
            raise ConfigError(f"{key} is required")
    return kwargs


def _make_type_validator(expected_type: type, description: str) -> Callable[[Any], Any]:
    def validate(value: Any) -> Any:
        if type(value) is not expected_type:
            raise ConfigError(f"{value!r} is not {description}")
        return value

    return validate


_require_str = _make_type_validator(str, "text")
_require_bool = _make_type_validator(bool, "true or false")
_require_int = _make_type_validator(int, "a whole number")
_require_list = _make_type_validator(list, "a list")
_require_dict = _make_type_validator(dict, "an object")


def _parse_string_map(value: Any) -> dict[str, str]:
    return {name: _require_str(text) for name, text in _require_dict(value).items()}


def _parse_direction_patterns(value: Any) -> dict[str, str]:
    patterns = _parse_string_map(value)
    if not patterns.keys() <= {"FIRST", "SECOND"}:
        raise ConfigError("the only directions are FIRST and SECOND")
    return {
        f"{direction.lower()}_regexp": pattern
        for direction, pattern in patterns.items()
    }


def _parse_skip_before(value: Any) -> dict[str, Any]:
    nanos_match = re.search(r"[.,]\d{6}(\d{1,3})", _require_str(value))
    return {
        "skip_before": datetime.fromisoformat(value),
        "skip_before_nanos": int(nanos_match[1].ljust(3, "0")) if nanos_match else 0,
    }


def _parse_alias(name: str, document: Any) -> AliasSpec:
    try:
        kwargs = _json_to_kwargs(
            document, _ALIAS_KEYS, required=("regexp", "pathFilter")
        )
    except ConfigError as exc:
        raise ConfigError(f"{name}: {exc}") from None
    if kwargs.get("timestamp_format") and "timestamp_regexp" not in kwargs:
        raise ConfigError(f"{name}: timestampFormat needs timestampRegexp")
    nested_kwargs = {**kwargs.pop("directions", {}), **kwargs.pop("lower_bound", {})}
    return AliasSpec(name, **kwargs, **nested_kwargs)


def _parse_aliases(value: Any) -> Specs:
    return tuple(
        _parse_alias(name, spec)
        for name, spec in _require_dict(value).items()
        if spec is not None
    )


# Mappings from JSON key to (field name, value parser).
_READER_KEYS = {
    "logDirectory": ("log_directory", _require_str),
    "aliases": ("aliases", _parse_aliases),
    "book": ("book", _require_str),
    "pullingInterval": ("poll_interval", parse_duration),
    "syncWithStore": ("sync_with_store", _require_bool),
    "useTransport": ("use_transport", _require_bool),
    "common": ("common", _require_dict),
}
_COMMON_KEYS = {
    "staleTimeout": ("stale_timeout", parse_duration),
    "leaveLastFileOpen": ("leave_last_file_open", _require_bool),
    "allowFileTruncate": ("allow_truncate", _require_bool),
    "verifyWholeFiles": ("verify_whole_files", _require_bool),
    "fixTimestamp": ("fix_timestamps", _require_bool),
    "maxBatchSize": ("max_batch_size", _require_int),
    "maxPublicationDelay": ("max_publication_delay", parse_duration),
    "maxBatchesPerSecond": ("max_batches_per_second", _require_int),
    "maxBytesPerPoll": ("max_bytes_per_poll", _require_int),
}
_ALIAS_KEYS = {
    "pathFilter": ("path_filter", _require_str),
    "regexp": ("line_regexp", _require_str),
    "directionRegexps": ("directions", _parse_direction_patterns),
    "groups": ("groups", lambda value: tuple(map(_require_int, _require_list(value)))),
    "timestampRegexp": ("timestamp_regexp", _require_str),
    "timestampFormat": ("timestamp_format", _require_str),
    "timestampZone": ("timestamp_zone", _require_str),
    "skipBefore": ("lower_bound", _parse_skip_before),
    "joinGroups": ("join_groups", _require_bool),
    "groupsJoinDelimiter": ("join_delimiter", _require_str),
    "headersFormat": ("headers", _parse_string_map),
}
