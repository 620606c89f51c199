"""Detect files that are exact or truncated copies of other files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from logsluice.operators.joins import adaptive_lookup_join
from logsluice.storage import materialize

# Chunks start small because unrelated files diverge early, then double up to MAX_CHUNK_BYTES.
SHORT_PREFIX_LENGTHS = [0, 16, 32, 64, 128, 256, 512]
MAX_CHUNK_BYTES = 1024


def find_prefix_duplicates(files: DataFrame) -> DataFrame:
    """Find non-empty files that are a prefix of another file, with the longest as ``kept_file``.

    Ties are broken by the smallest file name. To avoid pairwise comparison, candidate files are
    chunked at the same offsets and each chunk is keyed by a digest of the preceding bytes. File A
    is a prefix of file B if B has a chunk that has the same key as A's last chunk and starts with
    it. The cost scales with the total number of bytes, regardless of how many copies a file has.
    """
    contents = files.select("file_name", "file_bytes")
    candidates = adaptive_lookup_join(
        contents, _find_candidate_files(contents), ["file_name"], ["file_name"], "inner"
    )
    chunks = materialize(_split_into_chunks(candidates), "file-chunks")
    last_chunks = chunks.filter("is_last").drop("is_last")
    last_chunk_lengths = last_chunks.groupBy("before").agg(
        collect_set(length("chunk")).alias("lengths")
    )

    sort_key = struct((-col("n_bytes")).alias("minus_bytes"), "file_name")
    canonical_files = (
        adaptive_lookup_join(
            chunks,
            materialize(last_chunk_lengths, "ending-lengths"),
            ["before"],
            ["file_name"],
            "inner",
        )
        .groupBy("before", "chunk", "lengths")
        .agg(F.min(sort_key).alias("kept"))
        .withColumn("length", explode("lengths"))
        .groupBy("before", substring("chunk", 1, col("length")).alias("chunk"))
        .agg(F.min("kept").alias("kept"))
    )
    kept_bytes = -col("kept.minus_bytes")
    return (
        adaptive_lookup_join(
            last_chunks,
            materialize(canonical_files, "keepers"),
            ["before", "chunk"],
            ["file_name"],
        )
        .filter(col("kept.file_name") != col("file_name"))
        .select(
            "file_name",
            col("kept.file_name").alias("kept_file"),
            "n_bytes",
            kept_bytes.alias("kept_bytes"),
            when(kept_bytes == col("n_bytes"), "EQUAL")
            .otherwise("SHORTER")
            .alias("copy_kind"),
        )
    )


def _find_candidate_files(files: DataFrame) -> DataFrame:
    """Use prefix hashes to find files that may be a prefix of another file or have one as a prefix.

    Prefixes are hashed at power-of-two lengths. If file A is a prefix of file B, then A's longest
    hashed prefix is also one of B's.
    """
    n_prefixes = length(F.bin(length("file_bytes")))
    hashes = transform(
        sequence(n_prefixes - 1, lit(0)),
        lambda power: xxhash64(substring("file_bytes", 1, F.pow(2, power).cast("int"))),
    )
    prefixes = files.select(
        "file_name", posexplode(hashes).alias("n_halvings", "start")
    )
    prefixes = materialize(prefixes, "file-starts")
    is_shared = (count("*") > 1) & (F.min("n_halvings") == 0)
    shared_prefixes = (
        prefixes.groupBy("start").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    shared_prefixes = materialize(shared_prefixes, "shared-starts")
    candidates = adaptive_lookup_join(
        prefixes, shared_prefixes, ["start"], ["file_name"], "inner"
    )
    return materialize(candidates.select("file_name").distinct(), "related-files")


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Return one row per file ``chunk``, with the digest of the preceding bytes in ``before``."""

    def split_content(content: Column) -> Column:
        size = length(content)
        max_chunk_bytes = lit(MAX_CHUNK_BYTES)
        full_chunk_offsets = sequence(
            max_chunk_bytes, greatest(size, max_chunk_bytes), max_chunk_bytes
        )
        return transform(
            F.filter(
                concat(lit(SHORT_PREFIX_LENGTHS), full_chunk_offsets),
                lambda offset: offset < size,
            ),
            lambda offset: substring(
                content,
                offset + 1,
                least(greatest(offset, lit(SHORT_PREFIX_LENGTHS[1])), max_chunk_bytes),
            ),
        )

    # Bind the bytes to a lambda variable so they are copied out of the row once, not per chunk.
    chunks = transform(array("file_bytes"), split_content)[0].alias("chunk")
    prefix_digests = array_prepend(_cumulative_digests(col("chunk")), lit(b""))
    keyed_chunks = arrays_zip("before", "chunk")
    return (
        files.select(
            "file_name", length("file_bytes").cast("bigint").alias("n_bytes"), chunks
        )
        .withColumns(
            {
                "before": F.slice(prefix_digests, 1, F.size("chunk")),
                "n_chunks": F.size("chunk"),
            }
        )
        .select(
            "file_name",
            "n_bytes",
            "n_chunks",
            posexplode(keyed_chunks).alias("at", "item"),
        )
        .withColumn("is_last", col("at") + 1 == col("n_chunks"))
        .select("file_name", "n_bytes", "item.*", "is_last")
    )


def _cumulative_digests(chunks: Column) -> Column:
    """Compute a cumulative SHA-256 digest for each chunk, independent of any later chunks.

    Each pass of the prefix scan doubles the span a digest covers, so n chunks cost O(n log n).
    """

    def sha256(content: Column) -> Column:
        return unhex(sha2(content, 256))

    def scan_step(digests: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            digests,
            lambda digest, i: coalesce(
                sha256(concat(get(digests, i - stride), digest)), digest
            ),
        )

    # Tag leaf digests with a zero byte so a chunk cannot be mistaken for a pair of digests.
    leaf_digests = transform(chunks, lambda chunk: concat(lit(b"\0"), sha256(chunk)))
    powers = sequence(lit(0), length(F.bin(F.size(chunks))) - 1)
    return aggregate(powers, leaf_digests, scan_step)
