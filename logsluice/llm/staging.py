"""Staging of intermediate results for multi-step jobs."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logsluice import storage
from logsluice.sinks.tables import write_if_absent

Step = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This limits recomputation after an executor loss to one step. The step's shuffle files are no
    longer needed and are cleaned up immediately, so a job only needs disk for its largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return storage.materialize(df, label)


def run_steps(
    docs: DataFrame, steps: Sequence[Step], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the steps in order, writing each to ``output_dir/<name>`` as input for the next.

    Writes are atomic and completed steps are skipped, so an interrupted job resumes where it
    stopped. An output directory created with different input files or step names is rejected.
    Use a new directory after changing a step's logic.
    """
    spark = docs.sparkSession
    _claim_output(
        spark, output_dir, [*sorted(docs.inputFiles()), *(name for name, _ in steps)]
    )
    for name, step_fn in steps:
        if not storage.exists(spark, f"{output_dir}/{name}"):
            result = step_fn(spark, docs, data_dir)
            with _shuffle_cleanup_enabled(spark):
                write_if_absent(result, output_dir, name)
        docs = spark.read.parquet(storage.escape_glob(f"{output_dir}/{name}"))
    return docs


def _claim_output(
    spark: SparkSession, output_dir: str, job_signature: Sequence[str]
) -> None:
    job_hash = hashlib.sha256("\0".join(job_signature).encode()).hexdigest()
    if set(storage.list_child_names(spark, f"{output_dir}/_job")) - {job_hash}:
        raise ValueError(
            f"{output_dir} holds the results of other input files or other steps"
        )
    storage.make_folder(spark, f"{output_dir}/_job/{job_hash}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
