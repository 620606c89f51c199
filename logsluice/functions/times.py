"""Timestamp and duration arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 day-time duration. Capture groups: sign, days, hours, minutes, seconds.
ISO_DURATION = (
    r"([-+]?)P(?=.)(?:([-+]?[0-9]+)D)?"
    r"(?:T(?=.)(?:([-+]?[0-9]+)H)?(?:([-+]?[0-9]+)M)?(?:([-+]?[0-9]+(?:[.,][0-9]{0,9})?)S)?)?"
)
SECONDS_PER_DURATION_UNIT = (86_400, 3_600, 60, 1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal with microsecond precision."""
    return timestamp_micros(lit(micros(dt - EPOCH)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers (rounding toward negative infinity) without casting to double."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to the timestamp."""
    return floor_div(unix_micros(ts), micros(period))


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return timestamp_seconds(period_index(ts, timedelta(hours=1)) * 3_600)


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    epoch_ntz = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(ts), epoch_ntz)


def format_iso_nanos(ts: Column | str, nanos: Column) -> Column:
    """Format a timestamp plus extra nanoseconds as ISO 8601 UTC with nine fractional digits."""
    second = to_utc_timestamp_ntz(timestamp_seconds(unix_seconds(ts))).cast("string")
    fraction = (pmod(unix_micros(ts), 1_000_000) * 1_000 + nanos).cast("string")
    return concat(
        translate(second, " ", "T"), lit("."), lpad(fraction, 9, "0"), lit("Z")
    )


def duration_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration into exact, signed seconds, or null if it is invalid."""
    pattern = rf"(?i)\A{ISO_DURATION}\z"

    def parse_group(group: int) -> Column:
        digits = translate(regexp_extract(text, pattern, group), ",", ".")
        return when(digits == "", "0").otherwise(digits).try_cast("decimal(28,9)")

    total = sum(
        parse_group(i) * unit
        for i, unit in enumerate(SECONDS_PER_DURATION_UNIT, start=2)
    )
    return when(
        text.rlike(pattern), when(text.startswith("-"), -total).otherwise(total)
    )
