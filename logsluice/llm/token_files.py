"""Read and write compressed, checksummed token files, sorted by ascending document ID.

Documents never span files. Their token IDs are concatenated and split into blocks, which are
range-coded independently; the last block is zero-padded. All numbers are little-endian.

    header     magic, vocabulary size, tokens per block, document count, block count
    documents  per document: ID, non-null flag, token count
    blocks     per block: encoded size, CRC-32 of the encoded bytes, CRC-32 of the token IDs
    CRC-32     checksum of all the above
    data       the encoded blocks, concatenated
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from logsluice.llm import range_coder
from logsluice.llm.batches import (
    arrow_schema,
    to_list_array,
    sizes_to_offsets,
    split_batches_by_size,
)
from logsluice.llm.byte_bpe import ByteBpe, pack_ids
from logsluice.llm.shared_files import open_file, publish_file
from logsluice.operators.running import Ordering, sum_of
from logsluice.session import get_parallelism
from logsluice.storage import qualify_path

MAGIC = b"TOKRC\x00\x01\n"
MANIFEST_SCHEMA = (
    "part int, piece int, path string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)

_HEADER_FORMAT = "<8sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_DTYPE = np.dtype([("size", "<u4"), ("code_crc", "<u4"), ("ids_crc", "<u4")])

_FILES_PER_TASK = 16


class CorruptFileError(ValueError):
    """Raised when a token file fails format or checksum validation."""


def write_token_files(
    docs: DataFrame,
    bpe: ByteBpe,
    output_dir: str,
    end_id: int,
    block_ids: int = 4096,
    file_text_bytes: int = 20 << 20,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and write the token IDs to a new directory.

    Returns the manifest, with one row per file. The manifest is committed last and only the files
    it lists are part of the output, so task failures and retries are safe.

    A null text produces only ``end_id``. Rows with duplicate ``doc_id`` values are all written,
    ordered by text hash, and null IDs sort first. Other columns are ignored. Empty input produces
    an empty manifest.
    """
    if not 0 <= end_id < bpe.size <= range_coder.MAX_VOCABULARY:
        raise ValueError(
            f"The end id must lie in a vocabulary of {range_coder.MAX_VOCABULARY} ids"
        )
    if not 0 < block_ids <= range_coder.MAX_BLOCK_IDS:
        raise ValueError(f"A block holds from 1 to {range_coder.MAX_BLOCK_IDS} ids")
    output_dir, manifest_schema = qualify_path(
        docs.sparkSession, output_dir
    ), arrow_schema(MANIFEST_SCHEMA)
    bpe = bpe.broadcast(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, batch in enumerate(
            split_batches_by_size(batches, "text", file_text_bytes)
        ):
            partition_id = batch["part"][0].as_py()
            ids, offsets = bpe.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            content = pack_file(
                batch["doc_id"], np.diff(offsets) + 1, ids, bpe.size, block_ids
            )
            path = publish_file(
                output_dir, f"{partition_id:07}-{file_index:05}", ".tokens", content
            )
            manifest_row = (
                partition_id,
                file_index,
                path,
                len(batch),
                len(ids),
                len(content),
            )
            yield pa.record_batch([[value] for value in manifest_row], manifest_schema)

    sort_cols = [col("doc_id"), col("tie")]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
    )
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return read_manifest(docs.sparkSession, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    If ``packed`` is set, ``token_ids`` is binary (little-endian uint32) instead of an array.
    A corrupt file fails the job with ``CorruptFileError``.
    """
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    result_schema = arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_file(file["path"]) as stream:
                doc_ids, token_counts, ids = unpack_file(stream.read())
            offsets = sizes_to_offsets(token_counts)
            token_ids = (
                pack_ids(ids, offsets) if packed else to_list_array(ids, offsets)
            )
            columns = [
                doc_ids,
                file["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            file_batch = pa.record_batch(columns, result_schema)
            yield from split_batches_by_size([file_batch], "token_ids", 2 << 20)

    manifest = read_manifest(spark, input_dir)
    ordering = Ordering.sampled(manifest, by=[], order=["part", "piece"])
    files = ordering.with_preceding(manifest, start=sum_of(col("n_tokens")))
    n_tasks = max(get_parallelism(spark), manifest.count() // _FILES_PER_TASK)
    return (
        files.select("path", "start")
        .repartition(n_tasks)
        .mapInArrow(read_partition, schema)
    )


def pack_file(
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    ids: np.ndarray,
    vocabulary_size: int,
    block_ids: int,
) -> bytes:
    """Serialize documents to a token file; ``token_counts`` gives each document's length."""
    block_ids = min(block_ids, len(ids))
    blocks = np.pad(ids, (0, -len(ids) % block_ids)).reshape(-1, block_ids)
    encoded_blocks = range_coder.encode_blocks(blocks, vocabulary_size)
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, token_counts], _DOCUMENT_DTYPE
    )
    entries = [
        (len(data), zlib.crc32(data), _token_ids_crc(block))
        for data, block in zip(encoded_blocks, blocks)
    ]
    header = struct.pack(
        _HEADER_FORMAT, MAGIC, vocabulary_size, block_ids, len(documents), len(blocks)
    )
    index = header + documents.tobytes() + np.array(entries, _BLOCK_DTYPE).tobytes()
    return b"".join([index, _index_checksum(index), *encoded_blocks])


def unpack_file(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize ``pack_file`` output into document IDs, token counts and all token IDs."""
    if not content.startswith(MAGIC) or len(content) < _HEADER_BYTES:
        raise CorruptFileError("This is not a token file")
    _, vocabulary_size, block_ids, n_docs, n_blocks = struct.unpack_from(
        _HEADER_FORMAT, content
    )
    entries_offset = _HEADER_BYTES + n_docs * _DOCUMENT_DTYPE.itemsize
    index_end = entries_offset + n_blocks * _BLOCK_DTYPE.itemsize
    if not content.startswith(_index_checksum(content[:index_end]), index_end):
        raise CorruptFileError("The index is damaged")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_docs, _HEADER_BYTES)
    entries = np.frombuffer(content, _BLOCK_DTYPE, n_blocks, entries_offset)

    block_offsets = index_end + _CHECKSUM_BYTES + sizes_to_offsets(entries["size"])
    encoded_blocks = [
        content[start:end] for start, end in zip(block_offsets, block_offsets[1:])
    ]
    _verify_checksums(
        [zlib.crc32(data) for data in encoded_blocks], entries["code_crc"]
    )
    blocks = range_coder.decode_blocks(encoded_blocks, block_ids, vocabulary_size)
    _verify_checksums([_token_ids_crc(block) for block in blocks], entries["ids_crc"])

    doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    return doc_ids, documents["n_tokens"], blocks.ravel()[: documents["n_tokens"].sum()]


def _index_checksum(index: bytes) -> bytes:
    return zlib.crc32(index).to_bytes(_CHECKSUM_BYTES, "little")


def _token_ids_crc(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def _verify_checksums(checksums: list[int], expected: np.ndarray) -> None:
    if len(corrupt_blocks := np.flatnonzero(np.array(checksums) != expected)):
        raise CorruptFileError(
            f"Block {corrupt_blocks[0]} is damaged, of {len(corrupt_blocks)} in all"
        )
