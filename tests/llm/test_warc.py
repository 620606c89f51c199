"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from logsluice.llm.queries import archive_index
from logsluice.llm.tables import SCHEMAS
from logsluice.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from logsluice.llm.warc_records import CorruptArchiveError, format_record, parse_records
from tests.llm.corpus import collect_sorted, read_parquet_rows, create_df

FAKE_RECORD_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_duplicates_become_revisits_and_resolve_to_original_payloads(
    spark, no_broadcasts, tmp_path
):
    cases = [
        ((1, "http://a.test/", FAKE_RECORD_PAYLOAD), None),
        ((2, "http://b.test/é \r\nX: y", FAKE_RECORD_PAYLOAD), 1),
        ((None, None, FAKE_RECORD_PAYLOAD), 1),
        ((3, None, None), None),
        ((4, "http://c.test/", ""), 3),
        ((5, "http://d.test/", "twice"), None),
        ((5, "http://d.test/", "twice"), 5),
        ((5, "http://d.test/", "long " * 10**6), None),
        *[
            ((n, "http://hot.test/", "hot"), None if n == 10 else 10)
            for n in range(10, 300)
        ],
    ]
    pages = create_df(spark, [page for page, _ in cases], SCHEMAS["pages"])
    pages = pages.withColumns({name: lit(1) for name in ("digest", "payload", "page")})
    date = datetime(2024, 1, 2, tzinfo=UTC)
    files = write_archives(pages, str(tmp_path), date=date, file_bytes=20_000)
    result = resolve_revisits(read_archives(files)).collect()
    actual = Counter(
        (r.page_id, r.payload.decode(), r.refers_to, r.record_type) for r in result
    )
    assert actual == Counter(
        (page_id, html or "", original_id, "revisit" if original_id else "response")
        for (page_id, _, html), original_id in cases
    )
    assert all(row.payload_digest == digest(row.payload.decode()) for row in result)

    records_by_id = {row.record_id: row for row in result}
    assert len(records_by_id) == len(cases)
    assert {row.warc_date for row in result} == {"2024-01-02T00:00:00Z"}
    assert all(
        records_by_id[r.refers_to_record].page_id == r.refers_to
        for r in result
        if r.refers_to
    )
    assert "http://b.test/%C3%A9%20%0D%0AX:%20y" in {row.url for row in result}
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(b"twice") == archive_bytes.count(b"\r\n\r\nhot\r\n") == 1


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    pages = create_df(spark, rows, SCHEMAS["pages"])
    files = write_archives(pages, str(tmp_path / "some"), min_revisit_bytes=3)
    records = collect_sorted(read_archives(files), "page_id")
    assert [row.record_type for row in records] == ["response"] * 4 + ["revisit"]
    empty_files_df = write_archives(pages.limit(0), str(tmp_path / "none"))
    assert resolve_revisits(read_archives(empty_files_df)).collect() == []


def test_reads_external_archives_and_verifies_digests(spark, tmp_path):
    def make_record(record_type, html, block):
        headers = {
            "warc-type": record_type,
            "WARC-Payload-Digest": f"sha1:{digest(html)}",
        }
        return format_record({**headers, "Note": "folded\r\n over two lines"}, block)

    records = [make_record("request", "", b""), make_record("response", "a", b"a")]
    records += [make_record("revisit", "b", b"")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    result = resolve_revisits(read_archives(list_archives(spark, str(tmp_path))))
    assert [row.payload for row in collect_sorted(result, "record_type")] == [
        b"a",
        None,
    ]

    (tmp_path / "damaged.warc").write_bytes(
        make_record("response", "a", b"deliberately altered")
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(list_archives(spark, str(tmp_path))).collect()


def test_rejects_truncated_archive():
    record = format_record({"WARC-Type": "response"}, b"payload")
    for end in range(1, len(record)):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(record[:end])))


def test_archive_index_matches_reference(spark, corpus_dir):
    expected, first_id_by_html = [], {}
    for page in sorted(
        read_parquet_rows(corpus_dir, "pages"), key=lambda page: page["page_id"]
    ):
        html = page["html"]
        original_id = first_id_by_html.get(page["html"])
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page["page_id"],
                len(html.encode()),
                digest(html),
                record_type,
                original_id,
            )
        )
        first_id_by_html.setdefault(html, page["page_id"])
    result = collect_sorted(archive_index(spark, corpus_dir), "page_id")
    assert [tuple(row)[:5] for row in result] == expected
