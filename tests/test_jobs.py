"""Test the side effects of batch jobs on their output tables."""

from dataclasses import replace

import pytest

from logsluice import ConfigError, ReaderConfig
from logsluice.config.aliases import AliasSpecEdit
from logsluice.operators.parsing import MESSAGE_FIELDS
from logsluice.plans import restart
from logsluice.plans.compact import compact_store, build_manifest
from logsluice.plans.extract import extract_to_tables
from logsluice.plans.reprocess import VersionedMessageTable
from logsluice.plans.restart import (
    append_missing_messages,
    merge_new_messages,
    resume_from_store,
)
from logsluice.plans.strict import IngestStoppedError, ingest_strict
from logsluice.sinks.events import read_events
from logsluice.sources.tables import (
    create_literal_table,
    read_latest_spec_edits,
    read_specs,
    read_table,
)
from tests.support import model
from tests.support.checks import assert_rows_equal, collect_rows, collect_sorted_tuples

MESSAGE_SCHEMA = (
    f"session_alias string, file_name string, line_pos bigint, {MESSAGE_FIELDS}"
)


@pytest.fixture
def lines(spark, made_up):
    return read_table(spark, made_up.path, "log_lines")


@pytest.fixture
def specs(spark, made_up):
    return read_specs(spark, made_up.path)


def get_parquet_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_extraction_partitions_messages_by_alias_and_keeps_errors(
    made_up, lines, specs, tmp_path
):
    _, errors_df = extract_to_tables(lines, specs, str(tmp_path))
    assert (tmp_path / "messages" / "session_alias=gw").is_dir()
    expected_errors = model.filter_timestamp_errors(model.parse_dataset_lines(made_up))
    assert_rows_equal(errors_df.drop("error_type", "error_text"), expected_errors)


def test_strict_ingest_output_matches_report(spark, lines, specs, tmp_path):
    report_df = ingest_strict(lines, specs, str(tmp_path))
    n_written = spark.read.parquet(f"{tmp_path}/messages").count()
    assert n_written == sum(row["n_published"] for row in collect_rows(report_df))
    events_df = read_events(spark, f"{tmp_path}/events").filter("event_type = 'Error'")
    failed_rows = collect_rows(report_df.filter("run_status = 'FAILED'"))
    assert_rows_equal(
        events_df.select("session_alias", "file_name", "line_pos"), failed_rows
    )


def test_strict_ingest_with_fail_job_raises_before_writing_messages(
    lines, specs, tmp_path
):
    with pytest.raises(IngestStoppedError, match="timestamp"):
        ingest_strict(lines, specs, str(tmp_path), fail_job=True)
    assert not (tmp_path / "messages").exists()


def test_sequence_numbers_start_at_one_without_store_sync(
    spark, made_up, lines, specs, tmp_path
):
    config = ReaderConfig(specs, sync_with_store=False)
    stored_df = read_table(spark, made_up.path, "stored_messages")
    result_df = resume_from_store(lines, config, stored_df, str(tmp_path / "messages"))
    assert_rows_equal(
        result_df,
        model.add_row_numbers(model.messages(model.parse_dataset_lines(made_up))),
    )


def test_merge_new_messages_is_idempotent(lines, specs, tmp_path):
    initial_rows = collect_rows(merge_new_messages(lines, specs, str(tmp_path)))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    assert_rows_equal(merge_new_messages(lines, specs, str(tmp_path)), initial_rows)
    assert get_parquet_mtimes(tmp_path) == initial_mtimes


def test_apply_edits_rewrites_only_changed_aliases_and_is_idempotent(
    spark, made_up, lines, specs, tmp_path
):
    table = VersionedMessageTable(spark, str(tmp_path))
    edits = read_latest_spec_edits(spark, made_up.path)
    table.load(lines, specs)
    mtimes_after_load = get_parquet_mtimes(tmp_path)
    with pytest.raises(ConfigError):
        table.apply_edits(
            lines, [*edits, AliasSpecEdit(99, "", replace(specs[0], line_regexp="("))]
        )
    assert get_parquet_mtimes(tmp_path) == mtimes_after_load

    table.apply_edits(lines, edits)
    mtimes_after_edit = get_parquet_mtimes(tmp_path)
    assert mtimes_after_edit.items() >= mtimes_after_load.items()
    rewritten_df = (
        spark.read.parquet(f"{tmp_path}/data/revision=2")
        .select("session_alias")
        .distinct()
    )
    assert collect_sorted_tuples(rewritten_df, "*") == [("GW",), ("gw",), ("new",)]

    table.apply_edits(lines, edits)
    assert get_parquet_mtimes(tmp_path) == mtimes_after_edit


def test_compaction_preserves_distinct_messages_and_is_idempotent(
    spark, made_up, tmp_path
):
    compacted_df = compact_store(
        read_table(spark, made_up.path, "stored_messages"), f"{tmp_path}/once"
    )
    expected = model.deduplicate(
        made_up["stored_messages"], "book", "session_alias", "seq_no"
    )
    assert_rows_equal(compacted_df.drop("message_day"), expected)
    assert_rows_equal(
        build_manifest(compact_store(compacted_df, f"{tmp_path}/twice")),
        collect_rows(build_manifest(compacted_df)),
    )


@pytest.mark.parametrize("n_stored", [3, 4])
def test_append_missing_messages_matches_on_timestamp_and_content(
    spark, tmp_path, n_stored
):
    bodies = ["a", "b", "a", "a", "c", "a"]
    rows = [
        ("app", "app.log", n, 1, "FIRST", body, None, None, 0)
        for n, body in enumerate(bodies)
    ]
    schema = (
        f"session_alias string, file_name string, line_pos bigint, {MESSAGE_FIELDS}"
    )
    for input_rows in (rows[:n_stored], rows, rows):
        store_df = append_missing_messages(
            create_literal_table(spark, input_rows, schema), str(tmp_path)
        )
    expected = [(n, body, 1 + (n > n_stored)) for n, body in enumerate(bodies, start=1)]
    assert collect_sorted_tuples(store_df, "seq_no", "body", "run_no") == expected
    with pytest.raises(LookupError, match="not in the logs"):
        append_missing_messages(
            create_literal_table(spark, rows[:2], schema), str(tmp_path)
        )


def create_messages_without_timestamps(spark, rows):
    """Create a messages DataFrame from (alias, file name, line position, body) tuples."""
    messages = [
        (*location, 1, "FIRST", body, None, None, 0) for *location, body in rows
    ]
    return create_literal_table(spark, messages, MESSAGE_SCHEMA)


def test_append_missing_messages_does_not_renumber_entire_store(
    spark, tmp_path, monkeypatch
):
    def spy_number_messages(messages_df, original_fn=restart.number_messages):
        input_counts.append(messages_df.count())
        return original_fn(messages_df)

    rows = [("app", "app.log", n, f"body {n}") for n in range(1, 51)]
    input_counts = []
    append_missing_messages(
        create_messages_without_timestamps(spark, rows[:47]), str(tmp_path)
    )
    monkeypatch.setattr(restart, "number_messages", spy_number_messages)
    store_df = append_missing_messages(
        create_messages_without_timestamps(spark, rows), str(tmp_path)
    )
    assert collect_sorted_tuples(store_df, "seq_no", "body") == [
        row[2:] for row in rows
    ]
    assert input_counts == [4], "only the last stored message and the three after it"


def test_append_missing_messages_handles_nulls_duplicates_and_empty_run(
    spark, tmp_path, small_blocks
):
    stored = {
        "": [(None, None, "x"), (None, 1, None)],
        "cased": [("a.log", 9, "x"), ("B.log", 5, "y")],
        "done": [("a.log", 1, "x")],
        "new": [],
        "twice": [("a.log", 1, "w"), ("a.log", 2, "x")],
    }
    missing = {
        "": [("a.log", None, None), ("a.log", 1, "")],
        "cased": [("b.log", 1, "y"), ("C.log", 0, "x")],
        "done": [],
        "new": [("a.log", 1, "x")],
        "twice": [("a.log", 2, "x"), ("a.log", 3, "w")],
    }
    combined = {alias: stored[alias] + missing[alias] for alias in stored}
    for rows_by_alias in ({}, stored, combined):
        rows = [
            (alias, *row)
            for alias in rows_by_alias
            for row in reversed(rows_by_alias[alias])
        ]
        store_df = append_missing_messages(
            create_messages_without_timestamps(spark, rows), str(tmp_path)
        )
    assert collect_sorted_tuples(
        store_df, "session_alias", "seq_no", "body", "run_no"
    ) == [
        (alias, n, body, 2 + (n > len(stored[alias])))
        for alias in combined
        for n, (*_, body) in enumerate(combined[alias], start=1)
    ]
    with pytest.raises(LookupError, match="not in the logs"):
        append_missing_messages(
            create_messages_without_timestamps(spark, []), str(tmp_path)
        )
