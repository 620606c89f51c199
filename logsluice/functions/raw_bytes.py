"""Split raw bytes into lines while preserving bytes that are not valid UTF-8.

Bytes are handled as *byte text*: a Latin-1 string with one character per byte, so that string
functions can be used and lengths are byte counts.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    lit,
    replace,
    split,
    substring,
    substring_index,
    when,
)

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def to_byte_text(content: Column | str) -> Column:
    return decode(content, _SINGLE_BYTE_ENCODING)


def to_bytes(byte_text: Column | str) -> Column:
    return encode(byte_text, _SINGLE_BYTE_ENCODING)


def byte_order_mark_length(content: Column) -> Column:
    """Return 3 if the content starts with a UTF-8 byte order mark (BOM), otherwise 0."""
    bom_len = len(codecs.BOM_UTF8)
    return when(
        substring(content, 1, bom_len) == lit(codecs.BOM_UTF8), bom_len
    ).otherwise(0)


def split_on_line_endings(text: Column) -> Column:
    """Split on LF, CR and CRLF. The last element is the unterminated line, possibly empty."""
    line_feed = lit("\n")
    normalized = replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)
    return split(normalized, "\n")


def trailing_partial_line(text: Column) -> Column:
    """Return the text after the last LF or CR, or the entire text if it contains neither."""
    return substring_index(substring_index(text, "\n", -1), "\r", -1)


def decode_utf8_line(raw_line: Column) -> list[Column]:
    """Return the columns ``line`` (null if invalid UTF-8) and ``bad_bytes`` (null if valid)."""
    text = raw_line.cast("string")
    is_valid = is_valid_utf8(text)
    return [
        when(is_valid, text).alias("line"),
        when(~is_valid, raw_line).alias("bad_bytes"),
    ]
