"""Assemble one poll's file changes into complete lines and updated read positions.

An append may end in the middle of a line, a character or a CRLF, so each file must be read in
order. To keep a high-volume file from ending up in a single task, a large poll is split into
blocks. Splits always fall on appends that contain a line terminator, because later lines do not
depend on anything before such an append. Blocks are read in parallel with block-relative offsets,
which are then converted to file offsets.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    struct,
    substr,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsluice.functions import raw_bytes
from logsluice.operators.arrow_rows import map_rows
from logsluice.operators.line_cursor import (
    APPEND,
    Cursor,
    ReadResult,
    LineAssemblyOptions,
)
from logsluice.operators.line_cutting import split_into_lines, merge_changes_into_steps
from logsluice.operators.running import Boundaries
from logsluice.storage import cached, materialize

# Each file has one cursor shared by its aliases, plus one per ``only_alias`` set on its changes.
CURSOR_KEY = ("file_key", "only_alias")

LINE_SCHEMA = """
    file_key bigint, file_name string, file_epoch int, byte_offset bigint, change_id bigint,
    n_bytes bigint, stale boolean, line string, bad_bytes binary, only_alias string"""

_CURSOR_FIELDS = """
    first_name string, later_names array<string>, first_change_id bigint, change_id bigint,
    changed_at_us bigint, idle boolean, deleted boolean, file_epoch int, size_bytes bigint,
    is_empty boolean, rest binary, after_cr boolean, torn boolean, stop_change_id bigint,
    n_lines bigint, n_after_rename bigint, bytes_read bigint, bytes_refused bigint"""
POSITION_SCHEMA = f"file_key bigint, only_alias string, {_CURSOR_FIELDS}"

_BLOCK_KEY = (*CURSOR_KEY, "block")
_BLOCK_CURSOR_SCHEMA = (
    f"file_key bigint, only_alias string, block int, cursor struct<{_CURSOR_FIELDS}>"
)
_BLOCK_OUTPUT_SCHEMA = f"""
    {_BLOCK_CURSOR_SCHEMA}, file_name string, file_epoch int, byte_offset bigint, change_id bigint,
    stale boolean, content binary, error_text string"""

# Number of appended bytes that count as one extra row when sizing blocks.
BYTES_PER_ROW = 256
# The task count scales with the size of the poll, so that small polls stay fast.
TASKS_PER_BLOCK = 3
# Approximate number of bytes a task buffers before splitting them into lines and emitting a batch.
BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class Reading:
    """The result of ``assemble_lines``. Use ``computed_once`` when consuming more than one view.

    Attributes:
        cut_files: Keys of the files split by a block boundary; at most one per boundary.
        stored_starts: The start cursors of those files' blocks, if already materialized.
    """

    rows: DataFrame
    cut_files: list[int]
    drop_byte_order_mark: bool
    stored_starts: DataFrame | None = None

    @contextmanager
    def computed_once(self) -> Iterator["Reading"]:
        """Yield a copy whose views share the cached rows and materialized block start cursors."""
        with cached(self.rows):
            start_cursors = (
                materialize(self._block_starts(), "block-starts")
                if self.cut_files
                else None
            )
            yield replace(self, stored_starts=start_cursors)

    def lines(self) -> DataFrame:
        """Return the terminated lines and flushed (``stale``) partial lines, in ``LINE_SCHEMA``.

        ``file_name`` is the file's original name and ``change_id`` is the change that ended the line.
        """
        content = col("content")
        offset = col("byte_offset")
        lines = self._findings().where(content.isNotNull())
        if self.drop_byte_order_mark:
            bom_length = when(
                offset == 0, raw_bytes.byte_order_mark_length(content)
            ).otherwise(0)
            lines = lines.withColumns(
                {
                    "content": substr(content, bom_length + 1),
                    "byte_offset": offset + bom_length,
                }
            )
        return lines.select(
            *("file_key", "file_name", "file_epoch", "byte_offset", "change_id"),
            length(content).cast("bigint").alias("n_bytes"),
            "stale",
            *raw_bytes.decode_utf8_line(content),
            "only_alias",
        )

    def damage(self) -> DataFrame:
        """Return the read errors, with the offsets at which reading stopped or bytes were lost."""
        errors = self._findings().where(col("error_text").isNotNull())
        return errors.select(
            *CURSOR_KEY, "file_name", "byte_offset", "error_text"
        ).distinct()

    def positions(self) -> DataFrame:
        """Return the updated read position of each changed file, in ``POSITION_SCHEMA``."""
        end_cursors = self._block_ends()
        if self.cut_files:
            unsplit_cursors = end_cursors.where(~col("file_key").isin(self.cut_files))
            end_cursors = unsplit_cursors.union(
                self._block_starts().where(col("block").isNull())
            )
        return end_cursors.select(*CURSOR_KEY, "cursor.*")

    def _block_ends(self) -> DataFrame:
        return self.rows.where(col("cursor").isNotNull()).select(*_BLOCK_KEY, "cursor")

    def _block_starts(self) -> DataFrame:
        """Return the start cursor of every block of a split file except the first.

        An additional row with a null ``block`` holds the file's final cursor.
        """
        if self.stored_starts is not None:
            return self.stored_starts
        end_cursors = self._block_ends().where(col("file_key").isin(self.cut_files))
        sorted_cursors = end_cursors.repartition("file_key").sortWithinPartitions(
            *_BLOCK_KEY
        )
        return map_rows(sorted_cursors, _propagate_block_cursors, _BLOCK_CURSOR_SCHEMA)

    def _findings(self) -> DataFrame:
        if not self.cut_files:
            return self.rows
        # Safe to broadcast: each block boundary splits one file, so there is at most one row per boundary.
        start_cursors = self._block_starts().where(col("block").isNotNull())
        epoch = col("file_epoch")
        join_key = struct(*_BLOCK_KEY).alias("key")
        base_offset = zeroifnull(when(epoch == 0, col("cursor.size_bytes")))
        return (
            self.rows.select(*self.rows.drop("cursor").columns, join_key)
            .join(broadcast(start_cursors.select(join_key, "cursor")), "key", "left")
            .where(col("cursor.stop_change_id").isNull())
            .withColumns(
                {
                    "file_name": coalesce("cursor.first_name", "file_name"),
                    "file_epoch": epoch + zeroifnull("cursor.file_epoch"),
                    "byte_offset": col("byte_offset") + base_offset,
                }
            )
        )


def assemble_lines(
    changes: DataFrame, positions: DataFrame, rules: LineAssemblyOptions
) -> Reading:
    """Assemble lines from changes in ``change_id`` order, resuming each file from its saved position.

    If the optional ``held`` column is true for a change, it does not flush an unterminated line.
    """
    payload = col("payload")
    change_id = col("change_id")
    has_terminator = payload.cast("string").contains("\n") | payload.cast(
        "string"
    ).contains("\r")
    boundaries = Boundaries.sample(
        changes.where((col("change_kind") == APPEND) & has_terminator),
        [*CURSOR_KEY, change_id],
        weight=1 + length(payload) / BYTES_PER_ROW,
    )
    saved_cursors = positions.join(changes, "file_key", "left_semi").select(
        *CURSOR_KEY,
        change_id,
        struct(*positions.drop(*CURSOR_KEY).columns).alias("cursor"),
    )
    steps = changes.unionByName(saved_cursors, allowMissingColumns=True)
    if boundaries is None:
        steps = steps.withColumns({"opens_block": lit(0), "block": lit(0)})
    else:
        # An append on a boundary is duplicated so that it ends one block and starts the next.
        prev_change_id = change_id - col("cursor").isNull().cast("int")
        steps = boundaries.with_block(steps, [*CURSOR_KEY, prev_change_id], "own_block")
        steps = boundaries.with_block(steps, [*CURSOR_KEY, change_id], "next_block")
        exploded_blocks = posexplode(array_distinct(array("own_block", "next_block")))
        steps = steps.select("*", exploded_blocks.alias("opens_block", "block"))
    n_blocks = 1 + len(boundaries.keys) if boundaries else 1
    is_held = col("held") if "held" in changes.columns else lit(False)
    sorted_steps = (
        steps.select(
            *(*_BLOCK_KEY, "cursor", "opens_block", "change_id", "change_kind"),
            unix_micros("changed_at").alias("changed_at_us"),
            *("file_name", "payload", is_held.alias("held")),
        )
        .fillna({"changed_at_us": 0, "change_kind": ""})
        .repartition(TASKS_PER_BLOCK * n_blocks, *_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, col("cursor").isNull(), change_id)
    )
    schema = StructType.fromDDL(_BLOCK_OUTPUT_SCHEMA)
    assembled = sorted_steps.mapInArrow(
        partial(_assemble_blocks, rules, to_arrow_schema(schema)), schema
    )
    split_file_keys = boundaries.leading_values() if boundaries else []
    return Reading(assembled, split_file_keys, rules.drop_byte_order_mark)


def _assemble_blocks(
    rules: LineAssemblyOptions, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results, end_cursors, buffered_bytes = [], [], 0
    for key, item in _iter_block_results(batches, rules):
        if isinstance(item, ReadResult):
            results.append((*key, item))
            buffered_bytes += BYTES_PER_ROW + len(item.content)
        else:
            end_cursors.append((*key, vars(item)))
            buffered_bytes += BYTES_PER_ROW + len(item.rest)
        if buffered_bytes >= BYTES_PER_BATCH:
            yield from _to_record_batches(results, end_cursors, schema)
            results, end_cursors, buffered_bytes = [], [], 0
    yield from _to_record_batches(results, end_cursors, schema)


def _iter_block_results(
    batches: Iterable[pa.RecordBatch], rules: LineAssemblyOptions
) -> Iterator[tuple]:
    """For each block, yield its ``(key, ReadResult)`` pairs and then ``(key, final cursor)``."""
    steps = (
        step
        for batch in filter(len, batches)
        for step in _iter_keyed_steps(batch, rules)
    )
    for key, block_steps in groupby(steps, itemgetter(0, 1, 2)):
        *_, saved_cursor, opens_block, first_step = next(block_steps)
        if saved_cursor:
            cursor = Cursor(**saved_cursor)
        elif opens_block:
            cursor = Cursor.after_terminator(first_step)
        else:
            cursor = Cursor()
            yield from ((key, result) for result in cursor.take(first_step, rules))
        yield from (
            (key, result)
            for *_, step in block_steps
            for result in cursor.take(step, rules)
        )
        yield key, cursor


def _iter_keyed_steps(
    batch: pa.RecordBatch, rules: LineAssemblyOptions
) -> Iterator[tuple]:
    alias_codes = batch["only_alias"].dictionary_encode(null_encoding="encode").indices
    force_split = batch["opens_block"].to_numpy()[:-1] > 0
    for key_values in (
        column.to_numpy() for column in (batch["file_key"], alias_codes, batch["block"])
    ):
        force_split |= key_values[1:] != key_values[:-1]
    start_indices, steps = merge_changes_into_steps(
        batch, np.append(True, force_split), rules.max_pause
    )
    first_rows = batch.select([*_BLOCK_KEY, "cursor", "opens_block"]).take(
        start_indices
    )
    return zip(*first_rows.to_pydict().values(), steps)


def _to_record_batches(
    results: list, ends: list, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_arrays(values: Iterable[tuple]) -> dict[str, pa.Array]:
        return {
            field.name: pa.array(column, field.type)
            for field, column in zip(schema, values)
        }

    def to_null_padded_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n_rows = len(columns["file_key"])
        null_columns = {
            f.name: pa.nulls(n_rows, f.type) for f in schema if f.name not in columns
        }
        return pa.record_batch(columns | null_columns, schema)

    if results:
        *keys, read_results = zip(*results)
        result_indices, lines = split_into_lines(read_results)
        yield to_null_padded_batch(
            {name: key.take(result_indices) for name, key in to_arrays(keys).items()}
            | lines
        )
    if ends:
        yield to_null_padded_batch(to_arrays(zip(*ends)))


def _propagate_block_cursors(ends: Iterable[tuple]) -> Iterator[tuple]:
    for key, blocks in groupby(ends, itemgetter(0, 1)):
        cursor = Cursor(**next(blocks)[-1])
        for *_, block, end_cursor in blocks:
            yield *key, block, vars(cursor)
            cursor = cursor.followed_by(Cursor(**end_cursor))
        yield *key, None, vars(cursor)
