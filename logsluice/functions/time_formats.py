"""Strict parsing of log timestamps written in Java date-time formats.

Spark's parser is too lenient for logs: it accepts short fractions, month names in any case and
dates without a time, and it supports neither weekday names nor nanoseconds. Each format is
therefore compiled to a strict regex first, and Spark parses only the captured fields.
"""

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import DateTimeException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    dayname,
    lit,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from logsluice.functions import regex
from logsluice.functions.times import to_utc_timestamp_ntz

# English month and weekday names.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Regexes for the local date and time fields.
_FIELD_PATTERNS = {
    "y": r"\d{1,4}",
    "yy": r"\d{2}",
    "yyy": r"\d{3,4}",
    "yyyy": r"\d{4}",
    "MMM": "|".join(month[:3] for month in _MONTHS),
    "MMMM": "|".join(_MONTHS),
    "a": "AM|PM",
    **{letter: r"\d{1,2}" for letter in "MdHhKkms"},
    **{letter * 2: r"\d{2}" for letter in "MdHhKkms"},
    **{"D" * width: rf"\d{{{width},3}}" for width in range(1, 4)},
    **{"n" * width: rf"\d{{{width},9}}" for width in range(1, 9)},
    **{"S" * width: rf"\d{{{width}}}" for width in range(1, 10)},
}

# Weekday names are not parsed, only validated against the date.
_WEEKDAY_PATTERNS = {
    **dict.fromkeys(["E", "EE", "EEE"], "|".join(day[:3] for day in _WEEKDAYS)),
    "EEEE": "|".join(_WEEKDAYS),
}


def _build_offset_pattern(minutes: str, hours: str = r"0\d|1[0-7]") -> str:
    """Build a regex for UTC offsets of up to 18 hours.

    ``minutes`` is a template for the part after the hours, with {0} in place of two digits.
    """
    return f"[+-](?:(?:{hours}){minutes.format('[0-5][0-9]')}|18{minutes.format('00')})"


_OFFSET_WITH_SECONDS_PATTERN = _build_offset_pattern(":{0}(?::{0})?")

# Regexes for UTC offsets. Offsets and zones in the text are validated but not applied.
_OFFSET_PATTERNS = {
    "x": _build_offset_pattern("(?:{0})?"),
    **dict.fromkeys(["xx", "Z", "ZZ", "ZZZ"], _build_offset_pattern("{0}")),
    "xxx": _build_offset_pattern(":{0}"),
    "xxxx": _build_offset_pattern("{0}(?:{0})?"),
    "xxxxx": _OFFSET_WITH_SECONDS_PATTERN,
    "ZZZZZ": f"Z|{_OFFSET_WITH_SECONDS_PATTERN}",
    "O": f"GMT(?:{_build_offset_pattern('(?::{0}){{0,2}}', hours='0?[0-9]|1[0-7]')})?",
    **dict.fromkeys(["OOOO", "ZZZZ"], f"GMT(?:{_OFFSET_WITH_SECONDS_PATTERN})?"),
}
_OFFSET_PATTERNS |= {
    "X" * width: f"Z|{_OFFSET_PATTERNS['x' * width]}" for width in range(1, 6)
}

# Columns of the JVM's zone name table that each zone field accepts in addition to zone ids.
_ZONE_NAME_COLUMNS = {
    "VV": (),
    **dict.fromkeys(["z", "zz", "zzz"], (2, 4, 6)),
    "zzzz": (1, 3, 5),
}

_FRACTION = "[SSSSSSSSS]"
_FORMAT_LETTER_ALIASES = str.maketrans({"u": "y", "L": "M"})
_TOKEN = re.compile(r"'(?:[^']|'')*'|([A-Za-z])\1*|.", re.S)


@dataclass(frozen=True)
class TimeFormat:
    """A time format compiled to a regex replacement that normalizes timestamps for Spark to parse.

    Attributes:
        pattern: Regex that captures the fields of a string in exactly this format. Any other
            string matches without capturing anything.
        replacement: Replacement that lists the fields in normalized order, fractional seconds
            first.
        layout: Spark datetime pattern for the normalized fields followed by a zone; None if the
            format lacks a full date or a time of day and so cannot identify an instant.
        weekday: Replacement for ``pattern`` that extracts the weekday name, if the format has one.
        counts_nanos: Whether the fraction is a nanosecond count; see ``nanos_to_fraction``.
    """

    pattern: str
    replacement: str
    layout: str | None
    weekday: str | None
    counts_nanos: bool

    @staticmethod
    @lru_cache(maxsize=1024)
    def of(time_format: str) -> "TimeFormat":
        """Compile a format, raising ValueError if it is invalid or uses an unsupported letter."""
        format_regex, fields = _build_pattern_and_fields(time_format)
        # The regex enforces field widths. Omitting them here lets most formats share one layout.
        replacements = {_FRACTION: "", "s": "0", "m": "0"}
        weekday = None
        for group, field in enumerate(fields, start=1):
            if field in _WEEKDAY_PATTERNS:
                weekday = f"${group}"
            elif field[0] in "Sn":
                replacements[_FRACTION] += (
                    f"${group}" if field[0] == "S" else f"n000000000${group}"
                )
            else:
                name = field if field in ("yy", "MMM", "MMMM") else field[0]
                replacements[name] = replacements.get(name, "") + f"${group}"
        names = sorted(replacements, key=lambda name: (name[0] != "[", name))
        letters = {field[0] for field in fields}
        has_date = letters >= set("yMd") or letters >= set("yD")
        has_time = any(
            letters >= set(hour_letters) for hour_letters in ("H", "k", "ha", "Ka")
        )
        return TimeFormat(
            pattern=rf"\A(?:{format_regex}\z|(?s:.*))",
            replacement=" ".join(map(replacements.get, names)),
            layout=" ".join([*names, "VV"]) if has_date and has_time else None,
            weekday=weekday,
            counts_nanos="n" in letters,
        )

    def instant(self, text: Column, zone: str | None = None) -> Column:
        """Parse ``text`` as a timestamp in ``zone``, truncated to microseconds; null if invalid.

        A local time in a DST overlap or gap uses the offset in effect before the transition.
        """
        if self.layout is None:
            return lit(None).cast("timestamp")
        normalized = regexp_replace(text, self.pattern, self.replacement_in(zone))
        normalized = nanos_to_fraction(normalized) if self.counts_nanos else normalized
        timestamp = try_to_timestamp(normalized, lit(self.layout))
        if self.weekday is None:
            return timestamp
        weekday = regexp_replace(text, self.pattern, self.weekday)
        return validate_weekday(timestamp, weekday, lit(zone_id(zone)))

    def replacement_in(self, zone: str | None) -> str:
        return f"{self.replacement} {zone_id(zone)}"


def nanos_to_fraction(normalized: Column) -> Column:
    """Convert a normalized string's ``n``-prefixed, zero-padded nanos to a nine-digit fraction."""
    return regexp_replace(normalized, r"\An\d*(\d{9})", "$1")


def validate_weekday(timestamp: Column, weekday: Column, zone: Column) -> Column:
    """Return the timestamp, or null if a weekday is given and does not match it in ``zone``."""
    local_date = convert_timezone(
        lit("UTC"), zone, to_utc_timestamp_ntz(timestamp)
    ).cast("date")
    is_weekday_missing = coalesce(weekday, lit("")) == ""
    return when(is_weekday_missing | weekday.startswith(dayname(local_date)), timestamp)


def extract_sub_micro_nanos(normalized: Column) -> Column:
    """Extract the sub-microsecond nanoseconds (0-999) that a Spark timestamp cannot store."""
    return substring(rpad(substring_index(normalized, " ", 1), 9, "0"), 7, 3).cast(
        "int"
    )


@lru_cache(maxsize=1024)
def zone_id(zone: str | None) -> str:
    """Return the normalized zone id of an offset or region; None means UTC."""
    try:
        return (
            SparkSession.active()
            ._jvm.java.time.ZoneId.of(zone or "UTC")
            .normalized()
            .getId()
        )
    except DateTimeException:
        raise ValueError(f"the time zone '{zone}' is unknown") from None


def _build_pattern_and_fields(time_format: str) -> tuple[str, list[str]]:
    regex_parts, fields = [], []
    for token in _TOKEN.finditer(time_format):
        field = token[0].translate(_FORMAT_LETTER_ALIASES).replace("n" * 9, "S" * 9)
        if field_pattern := _FIELD_PATTERNS.get(field) or _WEEKDAY_PATTERNS.get(field):
            fields.append(field)
            regex_parts.append(f"({field_pattern})")
        elif field in _OFFSET_PATTERNS:
            regex_parts.append(f"(?:{_OFFSET_PATTERNS[field]})")
        elif field in _ZONE_NAME_COLUMNS:
            regex_parts.append(f"(?:{_build_zone_pattern(_ZONE_NAME_COLUMNS[field])})")
        elif token[1] or token[0] == "'":
            raise ValueError(
                f"the time format '{time_format}' has an unsupported part: {token[0]}"
            )
        else:
            regex_parts.append(_build_punctuation_pattern(token[0]))
    if regex.group_count("".join(regex_parts)) is None:
        raise ValueError(f"the time format '{time_format}' has unbalanced brackets")
    return "".join(regex_parts), fields


@lru_cache(maxsize=4)
def _build_zone_pattern(name_columns: tuple[int, ...]) -> str:
    """Build a regex that matches an offset, or a zone id or English zone name known to the JVM."""
    java = SparkSession.active()._jvm.java
    names = set(
        java.lang.String.join("\n", java.time.ZoneId.getAvailableZoneIds()).split("\n")
    )
    zone_table = java.text.DateFormatSymbols(java.util.Locale.US).getZoneStrings()
    # Fetch the whole table as one string to avoid thousands of Py4J calls.
    table_text = java.util.Arrays.deepToString(
        java.util.Collections.singleton(zone_table).toArray()
    )
    for row in re.findall(r"\[([^][]*)\]", table_text):
        names.update(
            name for i, name in enumerate(row.split(", ")) if i in name_columns
        )
    offset_pattern = f"Z|(?:UTC?|GMT)?{_OFFSET_WITH_SECONDS_PATTERN}|UT"
    return "|".join([offset_pattern, *map(regex.literal, sorted(names))])


def _build_punctuation_pattern(token: str) -> str:
    if token.startswith("'"):
        return regex.literal(token[1:-1].replace("''", "'") or "'")
    return {"[": "(?:", "]": ")?"}.get(token) or regex.literal(token)
