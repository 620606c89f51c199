"""Helpers for shared storage, which all executors can access and which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_ROOT_SETTING = "spark.checkpoint.dir"


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(SHARED_ROOT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_ROOT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="logsluice-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage and reading them back."""
    path = new_work_folder_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the path on the file system Spark would use for it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points and return its percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    ]


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    """Return the numbers N of the ``<partition_col>=N`` subfolders in ascending order."""
    names = list_child_names(spark, folder)
    prefix = f"{partition_col}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def matching(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{glob}")
    return _statuses_to_paths(spark, fs.globStatus(pattern))


def escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def commit_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a fully written folder to its final path, so that it becomes visible atomically."""
    fs, destination = _get_filesystem_and_path(spark, target_path)
    fs.mkdirs(destination.getParent())
    _, source = _get_filesystem_and_path(spark, staging_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Cannot publish {staging_path} as {target_path}")


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch the whole listing as one string to avoid several Py4J calls per entry.
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return listing.split("\0") if listing else []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
