"""Compare each streaming query's final output with one pass of the pure-Python reference model."""

import math
from datetime import timedelta
from itertools import accumulate

from logsluice.queries import feeds, tailing
from logsluice.queries.store import AS_OF
from tests.support import model
from tests.support.checks import assert_rows_equal, collect_rows

STALE_TIMEOUT = timedelta(seconds=1)


def parse_journal(dataset, max_pause=None):
    lines, _ = model.tail(dataset["file_changes"], max_pause)
    return model.route_and_parse(lines, dataset["alias_specs"])


def test_tail_appended_lines(spark, dataset):
    lines, _ = model.tail(dataset["file_changes"])
    assert_rows_equal(tailing.tail_appended_lines(spark, dataset.path), lines)


def test_tail_release_stale_lines(spark, dataset):
    lines, _ = model.tail(dataset["file_changes"], STALE_TIMEOUT)
    assert_rows_equal(tailing.tail_release_stale_lines(spark, dataset.path), lines)


def test_tail_follow_renamed_files(spark, dataset):
    _, files = model.tail(dataset["file_changes"])
    assert_rows_equal(tailing.tail_follow_renamed_files(spark, dataset.path), files)


def test_tail_reject_truncated_files(spark, dataset):
    _, files = model.tail(dataset["file_changes"], allow_truncate=False)
    expected = [
        {
            **file,
            "file_status": "OK" if file["stop_change_id"] is None else "STOPPED",
            "bytes_read": file["size_bytes"],
        }
        for file in files
    ]
    assert_rows_equal(
        tailing.tail_reject_truncated_files(spark, dataset.path), expected
    )


def test_tail_rate_limited(spark, dataset):
    lines, _ = model.tail(dataset["file_changes"])
    result_df = tailing.tail_rate_limited(spark, dataset.path)
    assert_rows_equal(result_df.drop("poll_no"), lines)

    rows = collect_rows(result_df.orderBy("file_key", "file_epoch", "byte_offset"))
    for file_rows in model.group_by(rows, "file_key").values():
        assert [row["poll_no"] for row in file_rows] == sorted(
            row["poll_no"] for row in file_rows
        )
    byte_limit = math.ceil(
        sum(len(change["payload"] or b"") for change in dataset["file_changes"]) / 8
    )
    polls = model.group_by(rows, "poll_no").values()
    assert len(polls) >= 8
    for poll in polls:
        rows_after_first = [
            row
            for file_rows in model.group_by(poll, "file_key").values()
            for row in file_rows[1:]
        ]
        assert sum(row["n_bytes"] for row in rows_after_first) <= byte_limit


def test_tail_log_directory(spark, dataset):
    expected = model.messages(parse_journal(dataset))
    assert_rows_equal(tailing.tail_log_directory(spark, dataset.path), expected)


def test_tail_restart_from_checkpoint(spark, dataset):
    expected = []
    for lines in model.group_by(
        parse_journal(dataset), "session_alias", "file_key"
    ).values():
        sizes = [len(message["body"].encode()) for message in model.messages(lines)]
        rejected = [
            row for row in lines if row["line"] is None
        ] + model.filter_timestamp_errors(lines)
        if sizes or rejected:
            counts = {
                "n_messages": len(sizes),
                "body_bytes": sum(sizes),
                "n_rejected": len(rejected),
            }
            expected.append(lines[0] | counts)
    assert_rows_equal(
        tailing.tail_restart_from_checkpoint(spark, dataset.path), expected
    )


def test_stream_sequence_numbers(spark, dataset):
    expected = model.add_row_numbers(
        model.messages(parse_journal(dataset)), order=model.arrival_place
    )
    assert_rows_equal(tailing.stream_sequence_numbers(spark, dataset.path), expected)


def test_tail_resume_from_store(spark, dataset):
    new_messages, last_seq_nos = model.resumed(
        model.messages(parse_journal(dataset)), dataset, AS_OF
    )
    expected = [
        dict(
            row,
            book="main",
            session_group=row["session_alias"],
            body_utf8=row["body"].encode(),
        )
        for row in model.add_row_numbers(
            new_messages, order=model.arrival_place, after=last_seq_nos
        )
    ]
    assert_rows_equal(tailing.tail_resume_from_store(spark, dataset.path), expected)


def test_tail_continuous_service(spark, dataset):
    lines = parse_journal(dataset, STALE_TIMEOUT)
    expected = model.group_by(model.messages(lines), "session_alias")

    result_df = tailing.tail_continuous_service(spark, dataset.path).orderBy(
        "poll_no", "batch_no"
    )
    published = model.group_by(collect_rows(result_df), "session_alias")
    assert published.keys() == expected.keys()
    for alias, batches in published.items():
        sizes = [batch["n_messages"] for batch in batches]
        assert sum(sizes) == len(expected[alias]) and max(sizes) <= 100
        assert [b["first_seq_no"] for b in batches] == list(
            accumulate(sizes[:-1], initial=1)
        )


def test_tail_leave_last_file_open(spark, dataset):
    changes = sorted(dataset["file_changes"], key=lambda change: change["change_id"])
    files = model.deduplicate(changes, "file_key")
    expected = []
    for spec in dataset["alias_specs"]:
        alias_files = [
            file
            for file in files
            if model.get_matching_specs(file["file_name"], [spec])
        ]
        alias_files.sort(
            key=lambda file: (file["file_name"].lower(), file["file_name"])
        )
        later_files_by_key = {
            file["file_key"]: alias_files[i + 1 :] for i, file in enumerate(alias_files)
        }

        def is_held(file_key, next_change):
            next_change_id = next_change["change_id"] if next_change else math.inf
            return not any(
                file["change_id"] < next_change_id
                for file in later_files_by_key[file_key]
            )

        alias_changes = [
            change for change in changes if change["file_key"] in later_files_by_key
        ]
        lines, _ = model.tail(alias_changes, STALE_TIMEOUT, is_held=is_held)
        for row in model.route_and_parse(lines, [spec]):
            expected.append(
                row | {"bodies": [m["body"] for m in model.messages([row])]}
            )
    assert_rows_equal(tailing.tail_leave_last_file_open(spark, dataset.path), expected)


def test_tail_reconfigure_aliases(spark, dataset):
    changes = sorted(dataset["file_changes"], key=lambda change: change["change_id"])
    first_half = changes[: len(changes) // 2]
    old_specs = dataset["alias_specs"]
    merged_specs = {
        spec["session_alias"]: spec for spec in old_specs
    } | model.get_latest_edits(dataset)
    new_specs = [spec for spec in merged_specs.values() if not spec.get("removed")]

    lines_before, files = model.tail(first_half)
    lines_after = [
        row
        for row in model.tail(changes)[0]
        if row["change_id"] > first_half[-1]["change_id"]
    ]
    active_epochs = {
        (file["file_key"], file["file_epoch"]) for file in files if not file["deleted"]
    }
    backfill_rows = [
        row
        for row in model.route_and_parse(lines_before, new_specs)
        for matching_old_specs in [
            model.get_matching_specs(row["file_name"], old_specs)
        ]
        if (row["file_key"], row["file_epoch"]) in active_epochs
        and all(
            spec["session_alias"] != row["session_alias"] for spec in matching_old_specs
        )
    ]
    runs = {
        1: model.route_and_parse(lines_before, old_specs),
        2: model.route_and_parse(lines_after, new_specs),
    }
    runs[2] += backfill_rows
    expected = [
        row | {"run_no": n}
        for n, parsed in runs.items()
        for row in model.messages(parsed)
    ]
    assert_rows_equal(tailing.tail_reconfigure_aliases(spark, dataset.path), expected)


def test_stream_extract_messages(spark, dataset):
    expected = model.messages(model.parse_dataset_lines(dataset))
    assert_rows_equal(feeds.stream_extract_messages(spark, dataset.path), expected)


def test_stream_outcome_counts(spark, dataset):
    hourly_rows = [
        row | {"hour_start": row["read_at"].replace(minute=0, second=0, microsecond=0)}
        for row in model.parse_dataset_lines(dataset)
    ]
    expected = [
        lines[0] | {"n_lines": len(lines), "n_messages": len(model.messages(lines))}
        for lines in model.group_by(
            hourly_rows, "session_alias", "hour_start", "outcome"
        ).values()
    ]
    assert_rows_equal(feeds.stream_outcome_counts(spark, dataset.path), expected)


def test_stream_reader_state(spark, dataset):
    streams = model.group_by(
        dataset["stored_messages"], "book", "session_alias"
    ).values()
    latest_messages = [
        max(messages, key=lambda message: message["seq_no"]) for messages in streams
    ]
    expected = [
        message | {"body": message["body"] or ""} for message in latest_messages
    ]
    assert_rows_equal(feeds.stream_reader_state(spark, dataset.path), expected)


def test_stream_activity_sessions(spark, dataset):
    messages = model.deduplicate(
        dataset["stored_messages"], "book", "session_alias", "seq_no"
    )
    sorted_messages = sorted(messages, key=lambda message: message["message_ts"])
    sessions = []
    for first, *rest in model.group_by(
        sorted_messages, "book", "session_alias"
    ).values():
        sessions.append([first])
        for message in rest:
            if message["message_ts"] - sessions[-1][-1]["message_ts"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(message)
    expected = [
        {
            **session[0],
            "first_ts": session[0]["message_ts"],
            "last_ts": session[-1]["message_ts"],
            "n_messages": len(session),
            "n_first": sum(message["direction"] == "FIRST" for message in session),
        }
        for session in sessions
    ]
    assert_rows_equal(feeds.stream_activity_sessions(spark, dataset.path), expected)
