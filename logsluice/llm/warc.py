"""Read and write WARC archives, deduplicating payloads with revisit records."""

import gzip
import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)

from logsluice.llm import warc_records
from logsluice.llm.batches import BATCH_BYTES, arrow_schema, split_batches_by_size
from logsluice.llm.shared_files import open_file, publish_file
from logsluice.llm.staging import stage
from logsluice.operators.joins import adaptive_lookup_join
from logsluice.session import get_parallelism
from logsluice.storage import qualify_path

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
NO_URL = "about:invalid"

MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
RECORDS_SCHEMA = """record_id string, record_type string, page_id bigint, url string, warc_date string,
    refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"""

_FILES_PER_TASK = 4


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = 64 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ID becomes
    the response and the rest become revisits. Only headers are shuffled by digest. Each record is
    a gzip member with a new record ID and the given date (default: now). Returns the manifest, with
    one row per file. It is committed last, so task failures and retries are safe.

    ``html`` may be string or binary; null is an empty payload. A null URL becomes
    ``about:invalid``, and characters not allowed in a URI are percent-encoded. Null IDs sort last,
    and ties are broken by URL. Duplicate rows each get a record. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest_schema = arrow_schema(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches_by_size(batches, "payload", BATCH_BYTES)
        rows = (row for batch in sub_batches for row in batch.to_pylist())
        gzip_members = (
            gzip.compress(
                _build_record(row, output_dir, warc_date), compression_level, mtime=0
            )
            for row in rows
        )
        for records in _batch_by_size(gzip_members, len, file_bytes):
            warcinfo = gzip.compress(
                _build_warcinfo_record(records[0], warc_date), mtime=0
            )
            content = b"".join([warcinfo, *records])
            path = publish_file(output_dir, "pages", ".warc.gz", content)
            yield pa.record_batch(
                [[path], [len(records)], [len(content)]], manifest_schema
            )

    planned_records = _plan_records(pages, min_revisit_bytes)
    planned_records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``path`` of each archive in a directory, for use when there is no manifest."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    return files.load(input_dir).select("path")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or gzipped archives listed in ``path``.

    Revisits have no payload; see ``resolve_revisits``. A truncated record or a response with a
    SHA-1 digest mismatch fails the job with ``CorruptArchiveError``.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (row for path in paths for row in _read_rows(path, payloads))
        for batch_rows in _batch_by_size(
            rows, lambda row: 512 + len(row["payload"] or b""), BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    n_tasks = max(get_parallelism(files.sparkSession), files.count() // _FILES_PER_TASK)
    records = (
        files.select("path")
        .repartition(n_tasks)
        .mapInArrow(read_partition, RECORDS_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response with the same digest.

    Adds ``refers_to``, the page ID of that response. If several responses match, the one with the
    lowest page ID is used. Unmatched revisits keep a null payload.
    """
    records = stage(records, "archive-records")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type") == REVISIT
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop(*payload_cols)

    original = struct(col("page_id").alias("refers_to"), *payload_cols)
    sort_key = struct(col("page_id").isNull(), "page_id")
    revisit_digests = revisits.select("payload_digest").distinct()
    revisited = responses.join(revisit_digests, "payload_digest", "semi")
    originals = revisited.groupBy("payload_digest").agg(
        min_by(original, sort_key).alias("original")
    )
    originals = stage(
        originals.select("payload_digest", "original.*"), "revisited-responses"
    )
    resolved = adaptive_lookup_join(
        revisits, originals, ["payload_digest"], ["record_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record: a response with its payload or a revisit with its ``original``.

    Exact duplicate rows are distinguished by ``copy_no``.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").isNull().alias("unnamed"),
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit(NO_URL)).alias("url"),
    )
    captures = pages.select(page.alias("page"), payload.alias("payload"))
    captures = captures.withColumn("digest", unhex(sha1("payload")))

    is_dedup_eligible = (octet_length("payload") >= min_revisit_bytes).alias(
        "shareable"
    )
    headers = captures.groupBy("page", "digest", is_dedup_eligible).agg(
        count("*").alias("n_copies")
    )
    headers = stage(headers, "page-headers")
    by_digest = headers.filter("shareable").groupBy("digest")
    originals = by_digest.agg(
        F.min("page").alias("original"), F.sum("n_copies").alias("n")
    )
    originals = stage(originals.filter(col("n") > 1).drop("n"), "original-pages")

    is_original = (col("page") == col("original")) & (col("copy_no") == 0)
    records = _explode_copies(
        adaptive_lookup_join(headers, originals, ["digest"], ["page"])
    ).select(
        "page",
        "digest",
        "copy_no",
        when(~is_original, col("original")).alias("original"),
    )
    records = stage(records, "record-headers")
    is_revisit = col("original").isNotNull()
    # A plain string key lets the deduplication and the join share a single payload shuffle.
    join_key = to_json(struct("page", "digest")).alias("key")
    payloads = captures.select(join_key, "payload").dropDuplicates(["key"])
    responses = payloads.join(
        records.filter(~is_revisit).select("*", join_key), "key"
    ).drop("key")
    return responses.unionByName(records.filter(is_revisit), allowMissingColumns=True)


def _explode_copies(headers: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Explode each row into ``n_copies`` rows, in chunks to avoid huge arrays and task skew."""
    chunk_start = col("first")
    last_copy_no = col("n_copies") - 1
    return (
        headers.withColumn(
            "first", explode(sequence(lit(0), last_copy_no, lit(chunk_size)))
        )
        .repartition("page", "digest", "first")
        .withColumn(
            "copy_no",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, last_copy_no))
            ),
        )
    )


def _build_record(row: dict, output_dir: str, warc_date: str) -> bytes:
    def make_record_id(page: dict, copy_no: int) -> str:
        return _make_record_urn(
            repr(
                (
                    output_dir,
                    warc_date,
                    page["page_id"],
                    page["url"],
                    row["digest"],
                    copy_no,
                )
            )
        )

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(page, row["copy_no"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc_records.base32(row['digest'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original, 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = {"Content-Type": "text/html; charset=utf-8"}
    http_headers["Content-Length"] = None if original else len(payload)
    block = warc_records.format_fields("HTTP/1.1 200 OK", http_headers) + (
        payload or b""
    )
    return warc_records.format_record(fields, block)


def _build_warcinfo_record(first_record: bytes, warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_urn(warc_records.sha1_base32(first_record)),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.format_record(
        fields, b"software: logsluice\r\nformat: WARC 1.1\r\n"
    )


def _make_record_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation)


def _read_rows(path: str, payloads: bool) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), 1 << 20) as stream:
        for fields, block in warc_records.parse_records(stream):
            if fields.get("warc-type") in (RESPONSE, REVISIT):
                yield _record_to_row(fields, block, payloads)


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = declared_digest if algorithm == "SHA1" else None
    payload = None
    if fields["warc-type"] == RESPONSE:
        payload = warc_records.extract_payload(fields, block)
        declared_digest = digest
        digest = warc_records.sha1_base32(payload)
        if declared_digest not in (None, digest):
            record_id = fields.get("warc-record-id")
            raise warc_records.CorruptArchiveError(
                f"{record_id} does not match its digest"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload if payloads else None,
    }


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
