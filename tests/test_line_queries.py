"""Compare the line-parsing queries with the pure-Python reference model."""

import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from operator import itemgetter

from logsluice.queries import configs, extraction, monitoring, publishing
from logsluice.queries.store import AS_OF
from tests.support import model
from tests.support.checks import assert_rows_equal, collect_rows


def get_all_messages(dataset):
    return model.messages(model.parse_dataset_lines(dataset))


def test_extract_messages(spark, dataset):
    assert_rows_equal(
        extraction.extract_messages(spark, dataset.path), get_all_messages(dataset)
    )


def test_parse_tagged_lines(spark, dataset):
    specs = {spec["session_alias"]: spec for spec in dataset["alias_specs"]}
    empty_fields = {
        "direction": None,
        "bodies": [],
        "raw_ts": None,
        "ts": None,
        "ts_nanos": 0,
    }

    def parse_row(row):
        if row["session_alias"] not in specs:
            return empty_fields | {"outcome": "UNKNOWN_ALIAS"}
        parsed = model.parse_line(row["line"], specs[row["session_alias"]])
        return (
            parsed
            if parsed["outcome"] in ("EMITTED", "NO_MATCH")
            else parsed | empty_fields
        )

    expected = [row | parse_row(row) for row in model.get_distinct_lines(dataset)]
    assert_rows_equal(extraction.parse_tagged_lines(spark, dataset.path), expected)


def test_extract_csv_messages(spark, dataset):
    expected = [
        row
        | {"n_matches": len(model.render_template_table(row["line"], row["spec"])[1])}
        for row in get_all_messages(dataset)
        if row["spec"]["join_groups"]
    ]
    assert_rows_equal(extraction.extract_csv_messages(spark, dataset.path), expected)


def test_quarantine_error_lines(spark, dataset):
    error_templates = {
        "NO_TIMESTAMP": "The pattern '{spec[timestamp_regexp]}' cannot extract the timestamp "
        "from the string: {line}",
        "BAD_TIMESTAMP": "The timestamp '{raw_ts}' cannot be parsed "
        "using the '{spec[timestamp_format]}' format",
    }
    expected = [
        row
        | {
            "error_type": row["outcome"],
            "error_text": error_templates[row["outcome"]].format(**row),
        }
        for row in model.parse_dataset_lines(dataset)
        if row["outcome"] in error_templates
    ]
    assert_rows_equal(extraction.quarantine_error_lines(spark, dataset.path), expected)


def test_skip_before_backfill(spark, dataset):
    expected = model.messages(model.parse_dataset_lines(dataset), "SKIPPED_BEFORE")
    assert_rows_equal(extraction.skip_before_backfill(spark, dataset.path), expected)


def parse_line_timestamps(dataset):
    return [
        row | model.extract_timestamp(row["line"], row["spec"])
        for row in model.parse_dataset_lines(dataset)
        if row["line"] is not None and row["spec"]["timestamp_regexp"] is not None
    ]


def test_parse_log_timestamps(spark, dataset):
    def get_ts_status(row):
        if row["raw_ts"] is None:
            return "NOT_FOUND"
        if not row["spec"]["timestamp_format"]:
            return "RAW_ONLY"
        return "PARSED" if row["ts"] else "UNPARSABLE"

    expected = [
        row | {"ts_status": get_ts_status(row)}
        for row in parse_line_timestamps(dataset)
    ]
    assert_rows_equal(extraction.parse_log_timestamps(spark, dataset.path), expected)


def test_join_multiline_records(spark, dataset):
    records = []
    for lines in model.group_by(
        parse_line_timestamps(dataset), "session_alias", "file_name"
    ).values():
        for index, row in enumerate(sorted(lines, key=model.reading_place)):
            if index == 0 or row["raw_ts"] is not None:
                records.append([])
            records[-1].append(row)
    expected = [
        {
            **lines[0],
            "first_pos": lines[0]["line_pos"],
            "last_pos": lines[-1]["line_pos"],
            "n_lines": len(lines),
            "record_text": "\n".join(row["line"] for row in lines),
        }
        for lines in records
    ]
    assert_rows_equal(extraction.join_multiline_records(spark, dataset.path), expected)


def test_render_header_templates(spark, dataset):
    expected = [
        row
        | {
            "match_no": match_no,
            "header_no": header_no,
            "header_name": name,
            "cell": cell,
        }
        for row in model.parse_dataset_lines(dataset)
        if row["line"] is not None and row["spec"]["join_groups"]
        for header_names, table in [
            model.render_template_table(row["line"], row["spec"])
        ]
        for match_no, cells in enumerate(table, start=1)
        for header_no, (name, cell) in enumerate(zip(header_names, cells), start=1)
    ]
    assert_rows_equal(extraction.render_header_templates(spark, dataset.path), expected)


def test_assign_sequence_numbers(spark, dataset):
    numbered = model.add_row_numbers(get_all_messages(dataset))
    expected = model.add_row_numbers(
        numbered, "direction_seq_no", by=("session_alias", "direction")
    )
    assert_rows_equal(publishing.assign_sequence_numbers(spark, dataset.path), expected)


def test_extract_with_repaired_times(spark, dataset):
    expected = model.add_row_numbers(get_all_messages(dataset))
    running_max = {}
    for row in expected:
        if row["ts"]:
            alias = row["session_alias"]
            row_ts = (row["ts"], row["ts_nanos"])
            row["ts"], row["ts_nanos"] = running_max[alias] = max(
                row_ts, running_max.get(alias, row_ts)
            )
    assert_rows_equal(
        publishing.extract_with_repaired_times(spark, dataset.path), expected
    )


def test_assemble_raw_messages(spark, dataset):
    started_at = datetime.now(UTC)
    result_df = publishing.assemble_raw_messages(spark, dataset.path)
    [fallback_row] = collect_rows(
        result_df.filter("not time_from_log").select("message_ts").distinct()
    )
    assert started_at <= fallback_row["message_ts"] <= datetime.now(UTC)
    expected = [
        {
            **row,
            "body_utf8": row["body"].encode(),
            "props": [] if row["raw_ts"] is None else [("logTimestamp", row["raw_ts"])],
            "time_from_log": row["ts"] is not None,
            "message_ts": row["ts"] or fallback_row["message_ts"],
        }
        for row in get_all_messages(dataset)
    ]
    assert_rows_equal(result_df, expected)


def test_publish_message_batches(spark, dataset):
    numbered = model.add_row_numbers(get_all_messages(dataset))
    batched = [row | {"batch_no": (row["seq_no"] - 1) // 100} for row in numbered]
    expected = [
        {
            **batch[0],
            "first_seq_no": batch[0]["seq_no"],
            "n_messages": len(batch),
            "directions": [row["direction"] for row in batch],
            "bodies": [row["body"] for row in batch],
            "body_bytes": sum(len(row["body"].encode()) for row in batch),
        }
        for batch in model.group_by(batched, "session_alias", "batch_no").values()
    ]
    assert_rows_equal(publishing.publish_message_batches(spark, dataset.path), expected)


def test_fail_fast_ingest(spark, dataset):
    lines_by_alias = model.group_by(model.parse_dataset_lines(dataset), "session_alias")
    expected = []
    for spec in dataset["alias_specs"]:
        lines = sorted(lines_by_alias[spec["session_alias"],], key=model.reading_place)
        error_indexes = [
            i for i, row in enumerate(lines) if row["outcome"] in model.TIMESTAMP_ERRORS
        ]
        cutoff, first_error = (
            (error_indexes[0], lines[error_indexes[0]])
            if error_indexes
            else (len(lines), {})
        )
        expected.append(
            {
                "session_alias": spec["session_alias"],
                "run_status": "FAILED" if first_error else "PASSED",
                "file_name": first_error.get("file_name"),
                "line_pos": first_error.get("line_pos"),
                "error_type": first_error.get("outcome"),
                "n_published": len(model.messages(lines[:cutoff])),
                "n_withheld": len(model.messages(lines[cutoff:])),
            }
        )
    assert_rows_equal(publishing.fail_fast_ingest(spark, dataset.path), expected)


def test_resume_from_message_store(spark, dataset):
    new_messages, last_seq_nos = model.filter_after_restart_points(
        get_all_messages(dataset), dataset, AS_OF
    )
    expected = model.add_row_numbers(new_messages, after=last_seq_nos)
    assert_rows_equal(
        publishing.resume_from_message_store(spark, dataset.path), expected
    )


def test_stateless_reread_merge(spark, dataset):
    expected = [
        row | {"first_run": 1 if row["read_at"] < publishing.FIRST_RUN_AT else 2}
        for row in get_all_messages(dataset)
    ]
    assert_rows_equal(publishing.stateless_reread_merge(spark, dataset.path), expected)


def get_messages_with_edited_specs(dataset):
    specs = [
        edit for edit in model.get_latest_edits(dataset).values() if not edit["removed"]
    ]
    return model.messages(
        model.route_and_parse(model.get_distinct_lines(dataset), specs)
    )


def test_reprocess_changed_aliases(spark, dataset):
    edits = model.get_latest_edits(dataset)
    unchanged = [
        row for row in get_all_messages(dataset) if row["session_alias"] not in edits
    ]
    messages = unchanged + get_messages_with_edited_specs(dataset)
    expected = [row | {"edit_no": row["spec"].get("edit_no")} for row in messages]
    assert_rows_equal(
        publishing.reprocess_changed_aliases(spark, dataset.path), expected
    )


def test_config_change_impact(spark, dataset):
    before_and_after = get_all_messages(dataset), get_messages_with_edited_specs(
        dataset
    )
    compared_columns = ("direction", "body", "raw_ts", "ts", "ts_nanos")
    expected = []
    for alias, edit in model.get_latest_edits(dataset).items():
        old, new = (
            {
                model.reading_place(row): tuple(row[name] for name in compared_columns)
                for row in messages
                if row["session_alias"] == alias
            }
            for messages in before_and_after
        )
        n_same = len(old.items() & new.items())
        n_matched = len(old.keys() & new.keys())
        counts = {"n_added": len(new) - n_matched, "n_dropped": len(old) - n_matched}
        expected.append(
            edit | counts | {"n_altered": n_matched - n_same, "n_same": n_same}
        )
    assert_rows_equal(configs.config_change_impact(spark, dataset.path), expected)


def test_line_outcome_counts(spark, dataset):
    parsed = model.parse_dataset_lines(dataset)
    totals = Counter(row["session_alias"] for row in parsed)
    expected = [
        {
            **lines[0],
            "n_lines": len(lines),
            "n_files": len({row["file_name"] for row in lines}),
            "n_messages": len(model.messages(lines)),
            "line_share": len(lines) / totals[alias],
        }
        for (alias, _), lines in model.group_by(
            parsed, "session_alias", "outcome"
        ).items()
    ]
    assert_rows_equal(monitoring.line_outcome_counts(spark, dataset.path), expected)


def test_detect_zone_mistakes(spark, dataset):
    timestamped = [
        row for row in get_all_messages(dataset) if row["item_no"] == 1 and row["ts"]
    ]
    step, expected = timedelta(minutes=15), []
    for lines in model.group_by(timestamped, "session_alias").values():
        skew_counts = Counter(
            (row["ts"] - row["read_at"] + step / 2) // step * 15 for row in lines
        )
        skew = min(skew_counts, key=lambda minutes: (-skew_counts[minutes], minutes))
        stats = {
            "n_lines": len(lines),
            "skew_minutes": skew,
            "n_agreeing": skew_counts[skew],
        }
        expected.append(
            lines[0]
            | stats
            | {"suspect": skew != 0 and skew_counts[skew] > len(lines) / 2}
        )
    assert_rows_equal(monitoring.detect_zone_mistakes(spark, dataset.path), expected)


def test_frequent_dropped_shapes(spark, dataset):
    dropped = [
        (row["session_alias"], re.sub("[0-9]+", "#", row["line"]))
        for row in model.parse_dataset_lines(dataset)
        if row["line"] is not None and row["outcome"] in ("NO_DIRECTION", "NO_MATCH")
    ]
    totals = Counter(alias for alias, _ in dropped)
    expected = [
        {
            "session_alias": alias,
            "shape": shape,
            "approx_lines": n,
            "n_dropped": totals[alias],
        }
        for (alias, shape), n in Counter(dropped).items()
        if n >= 0.015 * totals[alias]
    ]
    assert_rows_equal(monitoring.frequent_dropped_shapes(spark, dataset.path), expected)


def test_sample_lines_per_outcome(spark, dataset):
    sample_df = monitoring.sample_lines_per_outcome(spark, dataset.path)
    stratum_columns = ("session_alias", "outcome")
    line_key = itemgetter("file_name", "line_pos", "line")
    samples = model.group_by(collect_rows(sample_df), *stratum_columns)
    relative_ranks = []
    populations = model.group_by(model.parse_dataset_lines(dataset), *stratum_columns)
    assert samples.keys() == populations.keys()
    for key, population in populations.items():
        ranked = sorted(map(line_key, population))
        ranks = {ranked.index(line_key(row)) for row in samples[key]}
        assert len(ranks) == len(samples[key]) == min(20, len(population))
        assert {row["n_population"] for row in samples[key]} == {len(population)}
        relative_ranks += [(rank + 0.5) / len(population) for rank in ranks]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
    assert_rows_equal(
        monitoring.sample_lines_per_outcome(spark, dataset.path),
        collect_rows(sample_df),
    )
