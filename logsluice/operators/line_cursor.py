"""The sequential stage of tailing: apply one block of a file's changes within a task.

The cursor emits chunks of complete lines and never processes individual lines. Consecutive appends
are applied as a single step; ``line_cutting`` then splits the chunks from many steps in bulk.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

import numpy as np

CREATE = "CREATE"
APPEND = "APPEND"
TRUNCATE = "TRUNCATE"
RENAME = "RENAME"
DELETE = "DELETE"
# Bytes were listed but disappeared before they could be read. The payload is their count, big-endian.
LOST = "LOST"
# Control events, which do not modify the file. IDLE: the file has been inactive for too long. TICK:
# the clock has reached the event's time. CLOSE: another cursor takes over the unterminated line.
IDLE, TICK, CLOSE = "IDLE", "TICK", "CLOSE"
CONTROL_KINDS = (IDLE, TICK, CLOSE)


@dataclass(frozen=True)
class LineAssemblyOptions:
    """Options for assembling bytes into lines.

    Attributes:
        allow_truncate: If false, the first truncation that removes bytes permanently stops reading.
        max_pause: Flush an unterminated line if the gap until the file's next change exceeds this.
        drop_byte_order_mark: Strip a byte order mark from the start of a file.
    """

    allow_truncate: bool = True
    max_pause: timedelta | None = None
    drop_byte_order_mark: bool = False


class ChangeStep(NamedTuple):
    """A single change, or consecutive appends with no mid-line timeout between them.

    ``change_ends`` holds the end offset of each change in ``payload``. An unterminated line is not
    flushed while the file is ``held`` open.
    """

    kind: str
    name: str
    payload: bytes
    held: bool
    first_us: int
    last_us: int
    change_ids: np.ndarray
    change_ends: np.ndarray


class ReadResult(NamedTuple):
    """A chunk of lines including their terminators, or a read error described by ``error_text``.

    ``change_ends`` holds the end offset in ``content`` of each change in ``change_ids``.
    """

    file_name: str | None
    file_epoch: int
    byte_offset: int
    stale: bool
    error_text: str | None
    content: bytes
    change_ids: np.ndarray
    change_ends: np.ndarray


@dataclass
class Cursor:
    """The read position and state of a file.

    ``rest`` buffers the unterminated line. ``after_cr`` means that an LF arriving next only
    completes a CRLF. ``torn`` means the start of the current line was lost, so it is skipped up to
    its terminator.
    """

    first_name: str | None = None
    later_names: list[str] = field(default_factory=list)
    first_change_id: int | None = None
    change_id: int | None = None
    changed_at_us: int | None = None
    idle: bool = False
    deleted: bool = False
    file_epoch: int = 0
    size_bytes: int = 0
    is_empty: bool = True
    rest: bytes = b""
    after_cr: bool = False
    torn: bool = False
    stop_change_id: int | None = None
    n_lines: int = 0
    n_after_rename: int = 0
    bytes_read: int = 0
    bytes_refused: int = 0

    @classmethod
    def after_terminator(cls, append_step: ChangeStep) -> "Cursor":
        """Create a cursor with offsets relative to the end of an append containing a terminator."""
        return cls(
            change_id=int(append_step.change_ids[-1]),
            changed_at_us=append_step.last_us,
            is_empty=False,
            rest=append_step.payload[_complete_lines_length(append_step.payload) :],
            after_cr=append_step.payload.endswith(b"\r"),
        )

    def take(
        self, step: ChangeStep, rules: LineAssemblyOptions
    ) -> Iterator[ReadResult]:
        kind = step.kind
        first_id = int(step.change_ids[0])
        if self.changed_at_us is None:
            self.first_name, self.first_change_id = step.name, first_id
            self.change_id, self.changed_at_us = first_id, step.first_us
        pause = timedelta(microseconds=step.first_us - self.changed_at_us)
        timed_out = kind == IDLE or (
            rules.max_pause is not None and pause > rules.max_pause
        )
        if self.rest and timed_out and not step.held:
            yield self._release(self.change_id if kind in CONTROL_KINDS else first_id)

        self.idle = kind == IDLE
        if kind not in CONTROL_KINDS:
            self.change_id, self.changed_at_us = int(step.change_ids[-1]), step.last_us
        if kind == CLOSE:
            self.rest = b""
        elif kind == RENAME:
            self.later_names.append(step.name)
        elif kind == DELETE:
            self.deleted = True
        elif self.stop_change_id is not None:
            self.bytes_refused += len(step.payload) if kind == APPEND else 0
        elif kind == APPEND and step.payload:
            yield from self._append(step)
        elif kind == TRUNCATE:
            yield from self._truncate(rules.allow_truncate)
        elif kind == LOST:
            yield self._damage("Appended bytes could not be read")
            self.size_bytes += int.from_bytes(step.payload)
            self.rest, self.after_cr, self.torn, self.is_empty = b"", False, True, False

    def followed_by(self, next_cursor: "Cursor") -> "Cursor":
        """Merge with the next block's block-relative cursor and return the state after that block."""
        metadata = {
            "first_name": self.first_name,
            "first_change_id": self.first_change_id,
            "later_names": self.later_names + next_cursor.later_names,
            "deleted": self.deleted or next_cursor.deleted,
            "change_id": next_cursor.change_id,
            "changed_at_us": next_cursor.changed_at_us,
            "idle": next_cursor.idle,
        }
        if self.stop_change_id is not None:
            rejected_bytes = (
                self.bytes_refused + next_cursor.bytes_read + next_cursor.bytes_refused
            )
            return replace(self, **metadata, bytes_refused=rejected_bytes)
        n_lines_after_rename = (
            next_cursor.n_lines if self.later_names else next_cursor.n_after_rename
        )
        return replace(
            next_cursor,
            **metadata,
            file_epoch=self.file_epoch + next_cursor.file_epoch,
            size_bytes=next_cursor.size_bytes
            + (0 if next_cursor.file_epoch else self.size_bytes),
            n_lines=self.n_lines + next_cursor.n_lines,
            n_after_rename=self.n_after_rename + n_lines_after_rename,
            bytes_read=self.bytes_read + next_cursor.bytes_read,
        )

    def _append(self, step: ChangeStep) -> Iterator[ReadResult]:
        payload = step.payload
        end = _complete_lines_length(step.payload)
        if self.torn:
            start = len(payload.splitlines(keepends=True)[0])
        else:
            start = int(self.after_cr and payload.startswith(b"\n"))
        if start < end:
            chunk = self.rest + payload[start:end]
            payload_offset = len(self.rest) - start
            self._count(chunk.count(b"\n") + chunk.count(b"\r") - chunk.count(b"\r\n"))
            location = (
                self.first_name,
                self.file_epoch,
                self.size_bytes - payload_offset,
            )
            yield ReadResult(
                *location,
                False,
                None,
                chunk,
                step.change_ids,
                step.change_ends + payload_offset,
            )
            self.rest = b""
        self.rest += payload[max(start, end) :]
        self.after_cr, self.torn = payload.endswith(b"\r"), self.torn and not end
        self.size_bytes += len(payload)
        self.bytes_read, self.is_empty = self.bytes_read + len(payload), False

    def _truncate(self, allow_truncate: bool) -> Iterator[ReadResult]:
        self.rest, self.after_cr, self.torn = b"", False, False
        if allow_truncate or self.is_empty:
            self.file_epoch, self.size_bytes, self.is_empty = (
                self.file_epoch + 1,
                0,
                True,
            )
        else:
            self.stop_change_id = self.change_id
            yield self._damage("The file was truncated, which is not allowed")

    def _count(self, n_lines: int) -> None:
        self.n_lines += n_lines
        self.n_after_rename += n_lines if self.later_names else 0

    def _release(self, change_id: int) -> ReadResult:
        line, self.rest = self.rest, b""
        self._count(1)
        return self._single(line, change_id, stale=True, error_text=None)

    def _damage(self, error_text: str) -> ReadResult:
        return self._single(b"", self.change_id, stale=False, error_text=error_text)

    def _single(
        self, line: bytes, change_id: int, stale: bool, error_text: str | None
    ) -> ReadResult:
        location = self.first_name, self.file_epoch, self.size_bytes - len(line)
        change_arrays = np.array([change_id]), np.array([len(line) + 1])
        return ReadResult(*location, stale, error_text, line + b"\n", *change_arrays)


def _complete_lines_length(payload: bytes) -> int:
    return max(payload.rfind(b"\n"), payload.rfind(b"\r")) + 1
