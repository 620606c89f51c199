"""Test the file-level log queries against the pure-Python reference model."""

import random

from logsluice import storage
from logsluice.operators import copies
from logsluice.queries import files, publishing
from tests.support import model
from tests.support.checks import assert_rows_equal, collect_rows, collect_sorted_tuples


def parse_log_files(dataset):
    return model.route_and_parse(
        model.split_files_into_lines(dataset["log_files"]), dataset["alias_specs"]
    )


def find_corrupted_sources(dataset):
    return [
        bad_lines[0] | {"n_lines": len(lines), "n_bad_lines": len(bad_lines)}
        for lines in model.group_by(
            parse_log_files(dataset), "session_alias", "file_name"
        ).values()
        if (bad_lines := [row for row in lines if row["line"] is None])
    ]


def test_detect_corrupted_sources(spark, dataset):
    expected = [
        row
        | {"first_bad_pos": row["line_pos"], "first_bad_hex": row["raw"].hex().upper()}
        for row in find_corrupted_sources(dataset)
    ]
    assert_rows_equal(files.detect_corrupted_sources(spark, dataset.path), expected)


def test_finds_prefix_duplicates_at_chunk_boundaries_without_python_udfs(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, purpose):
        df.explain()
        return storage.materialize(df, purpose)

    log_bytes = random.Random(3).randbytes(3_000_000)
    boundaries = [1, 16, 32, 512, 1024, 2048, 9 * 1024, 10 * 1024, 70_000]
    sizes = [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)]
    contents = [
        log_bytes,
        log_bytes,
        log_bytes[:-1],
        *(log_bytes[:size] for size in sizes),
    ]
    # Flip one bit so that each of these files matches the log both before and after that byte.
    contents += [
        log_bytes[:pos] + bytes([log_bytes[pos] ^ 1]) + log_bytes[pos + 1 : 80_000]
        for pos in sizes
    ]
    contents += [content[:75_000] for content in contents[-5:]]
    file_rows = [(f"{i:03}.log", content) for i, content in enumerate(contents)]
    canonical_by_name = {
        name: min(
            (-len(other), candidate)
            for candidate, other in file_rows
            if other.startswith(content)
        )[1]
        for name, content in file_rows
        if content
    }

    monkeypatch.setattr(copies, "materialize", explain_and_materialize)
    files_df = spark.createDataFrame(file_rows, "file_name string, file_bytes binary")
    actual = collect_sorted_tuples(
        copies.find_prefix_duplicates(files_df), "file_name", "kept_file"
    )
    assert actual == [
        (name, canonical)
        for name, canonical in canonical_by_name.items()
        if name != canonical
    ]
    query_plans = capsys.readouterr().out
    assert (
        "sha2" in query_plans
        and "MapInArrow" not in query_plans
        and "EvalPython" not in query_plans
    )


def test_publish_run_events(spark, dataset):
    aliases = ",".join(sorted(spec["session_alias"] for spec in dataset["alias_specs"]))
    null_location = dict.fromkeys(["session_alias", "file_name", "line_pos"])
    timestamp_errors = model.filter_timestamp_errors(parse_log_files(dataset))
    event_groups = [
        ("ReaderRun", f"Log reader for {aliases}", [null_location]),
        ("Error", "Error for session alias {session_alias}", timestamp_errors),
        (
            "CorruptedSource",
            "Corrupted source {file_name} for {session_alias}",
            find_corrupted_sources(dataset),
        ),
    ]
    expected = [
        row | {"event_type": event_type, "event_name": name_template.format(**row)}
        for event_type, name_template, rows in event_groups
        for row in rows
    ]
    events_df = publishing.publish_run_events(spark, dataset.path)
    assert_rows_equal(events_df.drop("event_id", "parent_id", "body"), expected)

    run_event, *error_events = sorted(
        collect_rows(events_df), key=lambda event: event["event_type"] != "ReaderRun"
    )
    assert (run_event["parent_id"], run_event["body"]) == (None, [])
    assert all(
        event["parent_id"] == run_event["event_id"] and event["body"][0]
        for event in error_events
    )
    assert len({event["event_id"] for event in [run_event, *error_events]}) == len(
        expected
    )


def test_profile_log_files(spark, dataset):
    def compute_profile(content):
        text = content.removeprefix(model.BYTE_ORDER_MARK)
        lines = text.splitlines()
        n_crlf = text.count(b"\r\n")
        return {
            "n_bytes": len(content),
            "has_bom": text != content,
            "valid_utf8": model.decoded(content) is not None,
            "n_crlf": n_crlf,
            "n_lf": text.count(b"\n") - n_crlf,
            "n_cr": text.count(b"\r") - n_crlf,
            "unterminated": text[-1:] not in (b"", b"\r", b"\n"),
            "n_lines": len(lines),
            "n_blank": sum(not line.strip(b" \t") for line in lines),
            "max_line_bytes": max(map(len, lines), default=0),
        }

    expected = [
        file | compute_profile(file["file_bytes"]) for file in dataset["log_files"]
    ]
    assert_rows_equal(files.profile_log_files(spark, dataset.path), expected)
