"""Compare message store queries that have no reference SQL with brute-force implementations."""

import csv
import io
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from logsluice.queries import store
from tests.support import model
from tests.support.checks import assert_rows_equal, collect_rows


def group_messages_by_stream(dataset):
    messages = model.deduplicate(
        dataset["stored_messages"], "book", "session_alias", "seq_no"
    )
    return model.group_by(
        sorted(messages, key=lambda m: m["seq_no"]), "book", "session_alias"
    )


def build_greedy_batches(dataset, max_size, max_delay):
    for messages in group_messages_by_stream(dataset).values():
        batches = [[messages[0]]]
        for message in messages[1:]:
            delay = message["message_ts"] - batches[-1][0]["message_ts"]
            if len(batches[-1]) == max_size or delay > max_delay:
                batches.append([])
            batches[-1].append(message)
        for batch_no, batch in enumerate(batches):
            seq_bounds = {
                "first_seq_no": batch[0]["seq_no"],
                "last_seq_no": batch[-1]["seq_no"],
            }
            stats = {"n_messages": len(batch), "opened_at": batch[0]["message_ts"]}
            yield batch[0] | {"batch_no": batch_no} | seq_bounds | stats


def test_batch_by_size_and_delay(spark, dataset):
    expected = build_greedy_batches(dataset, 100, timedelta(seconds=5))
    assert_rows_equal(store.batch_by_size_and_delay(spark, dataset.path), expected)


def test_decode_csv_messages(spark, dataset):
    def parse_csv_body(body, delimiter):
        """Return the CSV rows if they round-trip exactly and have equal lengths, else []."""
        rows = list(
            csv.reader(io.StringIO(body or "", newline=""), delimiter=delimiter)
        )
        buffer = io.StringIO()
        options = {
            "delimiter": delimiter,
            "quoting": csv.QUOTE_ALL,
            "lineterminator": "\n",
        }
        csv.writer(buffer, **options).writerows(rows)
        return (
            rows
            if buffer.getvalue()[:-1] == body and len(set(map(len, rows))) == 1
            else []
        )

    csv_specs = {
        s["session_alias"]: s for s in dataset["alias_specs"] if s["join_groups"]
    }
    expected = [
        message
        | {
            "match_no": match_no,
            "header_no": header_no,
            "header_name": name,
            "cell": cell,
        }
        for (_, alias), messages in group_messages_by_stream(dataset).items()
        if alias in csv_specs
        for message in messages
        for rows in [
            parse_csv_body(message["body"], csv_specs[alias]["join_delimiter"])
        ]
        for match_no, cells in enumerate(rows[1:], start=1)
        for header_no, (name, cell) in enumerate(zip(rows[0], cells), start=1)
    ]
    assert_rows_equal(store.decode_csv_messages(spark, dataset.path), expected)


def test_approx_distinct_bodies(spark, dataset):
    rollup_rows = [
        message | {"message_day": day}
        for message in dataset["stored_messages"]
        if message["body"] is not None
        for day in (message["message_ts"].date(), None)
    ]
    groups = model.group_by(rollup_rows, "session_alias", "message_day")
    estimates = collect_rows(store.approx_distinct_bodies(spark, dataset.path))
    assert len(estimates) == len(groups)
    for row in estimates:
        exact_count = len(
            {m["body"] for m in groups[row["session_alias"], row["message_day"]]}
        )
        assert row["approx_bodies"] >= 1
        assert row["approx_bodies"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_publication_lag(spark, dataset):
    messages_by_stream = group_messages_by_stream(dataset)
    estimates = collect_rows(store.approx_publication_lag(spark, dataset.path))
    assert len(estimates) == len(messages_by_stream)
    for row in estimates:
        messages = messages_by_stream[row["book"], row["session_alias"]]
        lags = sorted(
            (m["stored_at"] - m["message_ts"]) // timedelta.resolution for m in messages
        )
        assert (row["n_messages"], row["max_lag_us"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_us"]
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - percentile / 100 * len(lags)) for rank in ranks)
                <= len(lags) / 100 + 1
            )
