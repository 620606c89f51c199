"""Binary files that tasks write to shared storage and read from it."""

import hashlib
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Arrow's names for the file systems that Hadoop calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def publish_file(folder: str, prefix: str, suffix: str, content: bytes) -> str:
    """Store a file under a name that is made from its content, and return its path.

    The file appears whole or not at all, and a repeated task publishes the same file again.
    """
    name = f"{prefix}-{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    storage, location = _resolve_filesystem(folder)
    storage.create_dir(location)
    unfinished = f"{location}/.{uuid.uuid4().hex}.unfinished"
    with storage.open_output_stream(unfinished, compression=None) as stream:
        stream.write(content)
    storage.move(unfinished, f"{location}/{name}")
    return f"{folder.rstrip('/')}/{name}"


def open_file(path: str) -> pa.NativeFile:
    """A stream of a file's bytes, decompressed if its name ends in ``.gz``."""
    storage, location = _resolve_filesystem(path)
    return storage.open_input_stream(location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path as ``storage.qualified`` spells it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
