"""Work on Arrow batches of bounded size inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20


def append_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    without: Sequence[str] = (),
    max_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes from batches of ``source`` values.

    Input columns of the same names are replaced, and those in ``without`` are left out.
    """
    added = StructType.fromDDL(schema)
    dropped = {name.lower() for name in [*added.names, *without]}
    kept = [field for field in rows.schema if field.name.lower() not in dropped]
    result = StructType([*kept, *added])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, len(kept), max_size):
            *others, values = batch.columns
            yield pa.record_batch([*others, *compute(values)], names=result.names)

    quoted = ["`" + field.name.replace("`", "``") + "`" for field in kept]
    by_position = [f"c{at}" for at in range(len(kept) + 1)]
    return rows.select(*quoted, source).toDF(*by_position).mapInArrow(extend, result)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: int | str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches evenly, so that a column holds about ``max_size`` bytes or items at most.

    A row is never cut.
    """
    for batch in filter(len, batches):
        starts = sizes_to_offsets(_row_sizes(batch.column(column)) + 1)
        n_pieces = -(-starts[-1] // max_size)
        piece = starts[:-1] * n_pieces // starts[-1]
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(batch)]
        yield from (batch[start:end] for start, end in zip(cuts, cuts[1:]))
    # Workers outlive their tasks, and would otherwise keep the most that any task has needed.
    pa.default_memory_pool().release_unused()


def _row_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_row_sizes, values.flatten()))
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.cumulative_sum(np.asarray(sizes), dtype=np.int64, include_initial=True)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list array, and each list's offset in them. A null list is empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary array, and each value's offset in them. A null is empty."""
    values = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_list_array(runs: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(runs), sizes_to_offsets([len(run) for run in runs])
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_by_offsets(values: np.ndarray | list, offsets: np.ndarray) -> list:
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
