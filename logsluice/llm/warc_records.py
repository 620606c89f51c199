"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """An archive is cut short, malformed or does not match its digests."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    return base32(hashlib.sha1(content).digest())


def format_fields(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _RECORD_TERMINATOR


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_fields("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_TERMINATOR
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Only one record is held in memory at a time.
    """
    while version := stream.readline(64):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {version!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        if not fields.get("content-length", "").isdigit():
            raise CorruptArchiveError("A record has no length")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise CorruptArchiveError(
                f"Record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body, or the whole block if it is not an HTTP message."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_RECORD_TERMINATOR)[2] if is_http else block


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
