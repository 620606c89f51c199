"""Test that reading a file in blocks is equivalent to reading it byte by byte."""

from datetime import UTC, datetime, timedelta
from operator import itemgetter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logsluice.operators.line_cursor import Cursor, LineAssemblyOptions
from logsluice.operators.line_cutting import split_into_lines, merge_changes_into_steps
from tests.support import model

BYTES = st.sampled_from([b"a", b"\r", b"\n", b"\xc3", b"\xa9"])
PAYLOADS = st.lists(BYTES, max_size=5).map(b"".join)
CHANGE_KINDS = st.sampled_from(["APPEND"] * 5 + ["TRUNCATE", "RENAME", "DELETE"])
STEPS = st.lists(
    st.tuples(st.integers(0, 3), CHANGE_KINDS, st.none() | PAYLOADS),
    min_size=1,
    max_size=12,
)
LINE_RULES = st.builds(
    LineAssemblyOptions,
    st.booleans(),
    st.sampled_from([None, timedelta(microseconds=1)]),
)
SCHEMA = pa.schema(
    {"change_id": pa.int64(), "changed_at_us": pa.int64(), "change_kind": pa.string()}
    | {"file_name": pa.string(), "payload": pa.binary(), "held": pa.bool_()}
)


def steps_to_changes(steps):
    columns = ("changed_at_us", "change_kind", "payload")
    return [
        dict(
            zip(columns, step),
            change_id=i,
            file_name=f"name-{i}",
            file_key=1,
            held=False,
        )
        for i, step in enumerate(steps)
    ]


def changes_to_steps(changes, options):
    batch = pa.RecordBatch.from_pylist(changes, SCHEMA)
    return list(
        merge_changes_into_steps(batch, np.zeros(len(batch), bool), options.max_pause)[
            1
        ]
    )


def read(cursor, changes, options):
    results = [
        result
        for step in changes_to_steps(changes, options)
        for result in cursor.take(step, options)
    ]
    return pa.table(split_into_lines(results)[1]).to_pylist() if results else []


@settings(max_examples=500, database=None, deadline=None)
@given(STEPS, LINE_RULES)
def test_cursor_matches_reference_model(steps, options):
    changes = steps_to_changes([*steps, (99, "DELETE", None)])
    cursor = Cursor()
    for row in changes:
        row["changed_at"] = datetime(
            2024, 1, 1, microsecond=row["changed_at_us"], tzinfo=UTC
        )
    expected, _ = model.tail(changes, options.max_pause, options.allow_truncate)

    actual = [
        line for line in read(cursor, changes, options) if line["error_text"] is None
    ]
    get_fields = itemgetter(
        "file_name", "file_epoch", "byte_offset", "change_id", "stale", "line"
    )
    decoded = [line | {"line": model.decoded(line["content"])} for line in actual]
    assert list(map(get_fields, decoded)) == list(map(get_fields, expected))
    assert cursor.n_lines == len(expected)


@settings(max_examples=500, database=None, deadline=None)
@given(STEPS, PAYLOADS, st.sampled_from([b"\r", b"\n", b"\nrest"]), STEPS, LINE_RULES)
def test_merged_block_cursors_equal_single_pass_cursor(
    steps_before, prefix, suffix, steps_after, options
):
    changes = steps_to_changes(
        [*steps_before, (1, "APPEND", prefix + suffix), *steps_after]
    )
    [boundary] = changes_to_steps([changes[len(steps_before)]], options)
    full_cursor = Cursor()
    first_cursor = Cursor()
    second_cursor = Cursor.after_terminator(boundary)
    read(full_cursor, changes, options)
    read(first_cursor, changes[: -len(steps_after)], options)
    read(second_cursor, changes[-len(steps_after) :], options)
    assert first_cursor.followed_by(second_cursor) == full_cursor


def test_consecutive_appends_merge_into_single_step_and_line_run():
    options = LineAssemblyOptions(max_pause=timedelta(microseconds=1))
    [step] = changes_to_steps(
        steps_to_changes((9 * n, "APPEND", b"one\ntwo\r\n") for n in range(5000)),
        options,
    )
    [line_run] = Cursor().take(step, options)
    assert len(split_into_lines([line_run])[0]) == 10_000


def test_data_loss_preserves_offsets_and_drops_partial_lines():
    steps = [
        (0, "APPEND", b"one\ntw"),
        (0, "LOST", (4).to_bytes(8)),
        (0, "APPEND", b"re"),
    ]
    steps += [(0, "IDLE", None), (0, "APPEND", b"e\r"), (0, "RENAME", None)]
    actual = read(
        Cursor(),
        steps_to_changes([*steps, (0, "APPEND", b"\nfour\n")]),
        LineAssemblyOptions(),
    )
    assert [(line["content"], line["byte_offset"]) for line in actual] == [
        (b"one", 0),
        (None, 6),
        (b"four", len(b"one\ntwo\nthree\r\n")),
    ]
