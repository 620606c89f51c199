"""From raw documents to token ids: language, repeated lines, near duplicates, mixing, encoding.

Every stage is a function of (spark, docs, data_dir). All but the last return the columns of
``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2

from logsluice.llm.byte_bpe import ByteBpe, encode_documents, resolve_tokenizer_path
from logsluice.llm.jaccard_join import drop_near_duplicates
from logsluice.llm.language_id import identify_languages, learn_dictionaries
from logsluice.llm.line_dedup import dedup_lines
from logsluice.llm.mixing import mix_sources
from logsluice.llm.queries import MULTILINGUAL_RANKS
from logsluice.llm.staging import run_steps
from logsluice.llm.tables import read_corpus_table
from logsluice.session import build_session
from logsluice.storage import new_work_folder_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train on the labelled documents, drop rejected ones, and set ``lang`` to the prediction.

    Null and empty texts are rejected. If no document is labelled, all texts are rejected.
    """
    predictions_df = identify_languages(docs, learn_dictionaries(docs))
    accepted_df = predictions_df.filter(~col("rejected")).withColumn(
        "lang", col("lang_pred")
    )
    return accepted_df.select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents that have no remaining lines."""
    deduped_df = dedup_lines(docs).filter(col("n_removed") < col("n_lines"))
    n_chars = length("text").cast("bigint")
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, min_percent=80
    )


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return mix_sources(docs).docs.select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag lossless round trips. Null counts as empty."""
    bpe = ByteBpe.from_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    text_sha256 = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    encoded_df = encode_documents(
        docs.select(*DOCUMENT_COLUMNS, text_sha256), bpe, decode=True
    )
    is_lossless = sha2("decoded", 256) == col("text_sha256")
    return encoded_df.withColumn("lossless", is_lossless).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results are written under ``output_dir``, which defaults to a new work directory. Pass the
    directory of an interrupted run to resume it; completed stages are skipped.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return run_steps(
        docs, STAGES, data_dir, output_dir or new_work_folder_path(spark, "corpus")
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages; name it again to resume"
    )
    options = parser.parse_args()
    encoded_df = run(build_session("corpus pipeline"), options.data_dir, options.output)
    n_documents, n_tokens = encoded_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"{n_documents} documents, {n_tokens or 0} tokens")


if __name__ == "__main__":
    main()
