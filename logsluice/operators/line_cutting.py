"""The vectorized stages of tailing: merge changes into steps and split chunks into lines."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsluice.operators.line_cursor import APPEND, ReadResult, ChangeStep

_LF, _CR = b"\n\r"


def merge_changes_into_steps(
    changes: pa.RecordBatch, force_split: np.ndarray, max_pause: timedelta | None
) -> tuple[np.ndarray, Iterator[ChangeStep]]:
    """Merge a sorted batch of changes into steps, returning their start row indices and the steps.

    Rows flagged in ``force_split`` are never merged with the previous row.
    """
    payloads = changes["payload"].fill_null(b"")
    sizes = pc.binary_length(payloads).to_numpy()
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(changes)], payloads), b"")[
        0
    ].as_py()
    change_ids = changes["change_id"].to_numpy()
    timestamps = changes["changed_at_us"].to_numpy()

    is_append = _to_numpy_mask(pc.equal(changes["change_kind"], APPEND))
    can_merge = is_append[1:] & is_append[:-1] & ~force_split[1:]
    if max_pause is not None:
        is_terminated = _to_numpy_mask(pc.ends_with(payloads, "\n")) | _to_numpy_mask(
            pc.ends_with(payloads, "\r")
        )
        can_merge &= is_terminated[:-1] | (
            np.diff(timestamps) <= max_pause // timedelta.resolution
        )
    start_indices = np.flatnonzero(np.append(True, ~can_merge))

    def build_step(
        start: int, end: int, kind: str, name: str, held: bool
    ) -> ChangeStep:
        time_range = int(timestamps[start]), int(timestamps[end - 1])
        payload = data[offsets[start] : offsets[end]]
        end_offsets = offsets[start + 1 : end + 1]
        return ChangeStep(
            kind,
            name,
            payload,
            held,
            *time_range,
            change_ids[start:end],
            end_offsets - offsets[start]
        )

    first_rows = (
        changes.select(["change_kind", "file_name", "held"])
        .take(start_indices)
        .to_pydict()
    )
    return start_indices, map(
        build_step,
        start_indices,
        [*start_indices[1:], len(changes)],
        *first_rows.values()
    )


def split_into_lines(
    results: Sequence[ReadResult],
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Split read results into one row per line or error.

    Returns each row's index into ``results``, and the output columns.
    """
    file_names, epochs, byte_offsets, stale, errors, chunks, change_ids, change_ends = (
        zip(*results)
    )
    data = np.frombuffer(b"".join(chunks), np.uint8)
    chunk_sizes = np.fromiter(map(len, chunks), np.int64)
    chunk_starts = np.cumsum(chunk_sizes) - chunk_sizes

    is_terminator = (data == _LF) | (data == _CR)
    completes_crlf = np.append(False, (data[:-1] == _CR) & (data[1:] == _LF))
    completes_crlf[chunk_starts] = False
    line_ends = np.flatnonzero(is_terminator & ~completes_crlf)
    line_starts = np.append(0, line_ends[:-1] + 1 + completes_crlf[line_ends[:-1] + 1])
    result_indices = np.searchsorted(chunk_starts, line_ends, "right") - 1

    chunk_by_change = np.repeat(np.arange(len(chunks)), list(map(len, change_ids)))
    clipped_change_ends = np.clip(
        np.concatenate(change_ends), 0, chunk_sizes[chunk_by_change]
    )
    change_indices = np.searchsorted(
        clipped_change_ends + chunk_starts[chunk_by_change], line_ends, "right"
    )

    error_text = pa.array(errors, pa.string()).take(result_indices)
    value_offsets = np.cumulative_sum(
        line_ends - line_starts, dtype=np.int32, include_initial=True
    )
    buffers = [
        error_text.is_null().buffers()[1],
        *map(pa.py_buffer, (value_offsets, data[~is_terminator])),
    ]
    return result_indices, {
        "file_name": pa.array(file_names, pa.string()).take(result_indices),
        "file_epoch": pa.array(epochs, pa.int32()).take(result_indices),
        "byte_offset": pa.array(
            (np.array(byte_offsets) - chunk_starts)[result_indices] + line_starts
        ),
        "change_id": pa.array(np.concatenate(change_ids)[change_indices]),
        "stale": pa.array(stale).take(result_indices),
        "content": pa.Array.from_buffers(pa.binary(), len(line_ends), buffers),
        "error_text": error_text,
    }


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
