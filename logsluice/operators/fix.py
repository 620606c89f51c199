"""Extract FIX messages from log lines, parse their fields and validate their framing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    instr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    substr,
    substring,
    substring_index,
    when,
)

from logsluice.functions import regex
from logsluice.operators.extraction import extract_groups
from logsluice.operators.parsing import FIRST
from logsluice.operators.routing import LINE_KEY
from logsluice.operators.store import MESSAGE_KEY, deduplicate_messages

FIELD_DELIMITER = "\x01"
MESSAGE_START = "8=FIX"

# The conventional pattern for a FIX message in a log line. The trailing lazy quantifier matches
# only the first character of the checksum.
MESSAGE_PATTERN = "8=FIX.+10=.+?"

_CHECKSUM_FIELD_BYTES = len("10=000" + FIELD_DELIMITER)


def fix_messages(lines: DataFrame, service: str | None = None) -> DataFrame:
    """Extract FIX messages from lines of any format, optionally only those preceded by ``service``."""
    pattern, group = MESSAGE_PATTERN, 0
    if service is not None:
        pattern = f"({regex.literal(service)}.+)({MESSAGE_PATTERN})"
        group = 2
    return extract_groups(lines, pattern, [group]).select(
        *LINE_KEY, "match_no", lit(FIRST).alias("direction"), "body"
    )


def parse_fix_fields(stored_messages: DataFrame) -> DataFrame:
    """Explode FIX messages into one row per ``tag=value``, marking a truncated last field incomplete."""
    messages = deduplicate_messages(
        stored_messages.filter(col("body").startswith(MESSAGE_START)), "body"
    )
    # Each match includes its delimiter, which distinguishes a complete field from a truncated one.
    fields = regexp_extract_all(
        "body", lit(r"(?<![^\x01])[0-9]{1,9}=[^\x01]*+\x01?"), 0
    )
    field = col("field")
    value = substr(substring_index(field, FIELD_DELIMITER, 1), instr(field, "=") + 1)
    return messages.select(
        *MESSAGE_KEY, posexplode(fields).alias("index", "field")
    ).select(
        *MESSAGE_KEY,
        (col("index") + 1).alias("field_no"),
        substring_index(field, "=", 1).cast("int").alias("fix_tag"),
        value.alias("field_value"),
        field.endswith(FIELD_DELIMITER).alias("complete"),
    )


def validate_fix_frames(stored_messages: DataFrame) -> DataFrame:
    """Validate each stored FIX message against its declared body length and checksum."""
    body, header = col("body"), col("opening")
    n_checksummed_bytes = octet_length(body) - _CHECKSUM_FIELD_BYTES
    trailer = right(body, lit(_CHECKSUM_FIELD_BYTES + 1))
    actual_checksum = arrow_udf(_compute_checksums, "int")(
        substring(body.cast("binary"), 1, n_checksummed_bytes)
    )
    frame_stats = (
        stored_messages.filter(body.startswith(MESSAGE_START))
        .withColumn(
            "opening", regex.first_match(body, r"\A[^\x01]*\x019=[0-9]{1,9}(?=\x01)")
        )
        .select(
            *MESSAGE_KEY,
            substring_index(header, "=", -1).cast("int").alias("length"),
            regex.first_match(trailer, r"\x0110=([0-9]{3})\x01", 1)
            .cast("int")
            .alias("checksum"),
            (n_checksummed_bytes - octet_length(header) - 1).alias("actual_length"),
            actual_checksum.alias("actual_checksum"),
        )
    )
    is_complete = col("length").isNotNull() & col("checksum").isNotNull()
    status = (
        when(~is_complete, "INCOMPLETE")
        .when(col("length") != col("actual_length"), "BAD_LENGTH")
        .when(col("checksum") != col("actual_checksum"), "BAD_CHECKSUM")
        .otherwise("OK")
    )
    return deduplicate_messages(
        frame_stats,
        status.alias("verdict"),
        *[
            when(is_complete, col(name)).alias(name)
            for name in ("actual_length", "actual_checksum")
        ],
    )


def _compute_checksums(contents: pa.Array) -> pa.Array:
    """Sum each value's bytes modulo 256, using a single prefix sum over the whole batch."""
    contents = contents.cast(pa.large_binary())
    _, offsets_buffer, data = contents.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[contents.offset :][
        : len(contents) + 1
    ]
    prefix_sums = np.zeros(len(data or b"") + 1, np.uint8)
    np.cumsum(np.frombuffer(data or b"", np.uint8), dtype=np.uint8, out=prefix_sums[1:])
    return pa.array(np.diff(prefix_sums[offsets]), pa.int32())
