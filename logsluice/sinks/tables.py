"""Append-only Parquet tables.

Writers never overwrite or delete data. A job that is rerun, or a poll that is retried after a
crash, either finds its partition already written or adds a new one.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StringType, StructType

from logsluice import storage

BY_ALIAS = ("session_alias",)


def write_table(
    rows: DataFrame, path: str, split_by: Sequence[str] = (), *, arranged: bool = False
) -> DataFrame:
    """Write a new table and read it back. Fails if the path exists.

    When partitioning with ``split_by``, rows are rebalanced first, so that small partitions get one
    file and large ones many. Pass ``arranged`` if the rows are already partitioned for writing.
    """
    _write_parquet(rows, path, split_by, arranged)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return _restore_empty_partition_values(stored_df, split_by).select(*rows.columns)


def write_if_absent(
    rows: DataFrame,
    folder: str,
    name: str,
    split_by: Sequence[str] = (),
    *,
    arranged: bool = False,
) -> None:
    """Atomically write ``folder/name`` unless it already exists."""
    spark = rows.sparkSession
    target_path = f"{folder}/{name}"
    if not storage.exists(spark, target_path):
        staging_path = f"{folder}/_staged/{uuid.uuid4().hex}"
        _write_parquet(rows, staging_path, split_by, arranged)
        storage.commit_folder(spark, staging_path, target_path)


class PartitionedTable:
    """A table of numbered partitions at ``path/<partition_col>=N``, each written exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str = "poll_no",
        split_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.label = partition_col
        self._schema = StructType.fromDDL(f"{schema}, {partition_col} bigint")
        self._split_by = split_by
        storage.make_folder(spark, path)

    def parts(self) -> list[int]:
        return storage.list_partition_numbers(self.spark, self.path, self.label)

    def has(self, partition: int) -> bool:
        return storage.exists(self.spark, f"{self.path}/{self.label}={partition}")

    def next_number(self) -> int:
        return max(self.parts(), default=0) + 1

    def add(self, partition: int, rows: DataFrame, *, arranged: bool = False) -> None:
        """Write ``rows`` as the given partition. Does nothing if it already exists."""
        write_if_absent(
            rows,
            self.path,
            f"{self.label}={partition}",
            self._split_by,
            arranged=arranged,
        )

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with the partition number as the last column."""
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        partition_paths = [
            f"{self.path}/{self.label}={partition}" for partition in partitions or ()
        ]
        stored_df = reader.parquet(
            *([self.path] if partitions is None else partition_paths)
        )
        return _restore_empty_partition_values(stored_df, self._split_by).select(
            *self._schema.names
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest partition, for tables in which each partition is a full snapshot."""
        if before is not None and self.has(before - 1):
            return self.read([before - 1]).drop(self.label)
        partitions = [
            partition
            for partition in self.parts()
            if before is None or partition < before
        ]
        return self.read(partitions[-1:]).drop(self.label)


class CompactedTable(PartitionedTable):
    """A partitioned table whose small partitions can be compacted while appends continue.

    Partitions in the range (N, M] are compacted into ``<path>-compacted/after=N/through=M``. Full
    table reads then skip the original partitions, so they may be archived or expired.
    """

    def compacted_through(self) -> int:
        """Return the number of the last compacted partition, or 0 if there is none."""
        range_starts = storage.list_partition_numbers(
            self.spark, self._compacted, "after"
        )
        if not range_starts:
            return 0
        last_range_path = f"{self._compacted}/after={range_starts[-1]}"
        return storage.list_partition_numbers(self.spark, last_range_path, "through")[0]

    def compact(self) -> int:
        """Compact the partitions added since the last compaction and return ``compacted_through``.

        The latest partition is excluded, since a poll that is retried after a crash checks for it.
        If two jobs compact concurrently, only one can commit its result.
        """
        last_compacted = self.compacted_through()
        partitions = [
            partition for partition in self.parts()[:-1] if partition > last_compacted
        ]
        pending_df = super().read(partitions)
        if not pending_df.isEmpty():
            compacted_df = pending_df.withColumn("through", lit(partitions[-1]))
            compacted_df = compacted_df.hint("rebalance", *self._split_by)
            split_by = ["through", *self._split_by]
            write_if_absent(
                compacted_df,
                self._compacted,
                f"after={last_compacted}",
                split_by,
                arranged=True,
            )
        return self.compacted_through()

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, compacted or not, or only the given partitions, which must still exist."""
        if partitions is not None or not (last_compacted := self.compacted_through()):
            return super().read(partitions)
        compacted_df = self.spark.read.schema(self._schema).parquet(self._compacted)
        compacted_df = _restore_empty_partition_values(
            compacted_df.filter(col("through") <= last_compacted), self._split_by
        )
        recent_df = super().read(
            [partition for partition in self.parts() if partition > last_compacted]
        )
        return compacted_df.select(*recent_df.columns).union(recent_df)

    @property
    def _compacted(self) -> str:
        return f"{self.path.rstrip('/')}-compacted"


class UpsertTable:
    """A merge-on-read table with one current row per key, upserted by consecutive polls.

    Every ``POLLS_PER_SNAPSHOT``-th poll writes a full snapshot instead of only its changes. A read
    therefore merges at most that many partitions however long the job has run, and older
    partitions are no longer needed.
    """

    POLLS_PER_SNAPSHOT = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.key = list(key)
        self.polls = PartitionedTable(spark, path, schema)

    def upsert(self, poll_no: int, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Retrying a poll is idempotent."""
        if poll_no and poll_no % self.POLLS_PER_SNAPSHOT == 0:
            existing_df = self.polls.read(self._live_parts(before=poll_no))
            rows = self._newest(
                existing_df.unionByName(rows.withColumn("poll_no", lit(poll_no)))
            )
        self.polls.add(poll_no, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before the given poll."""
        partitions = self._live_parts(
            self.polls.next_number() if before is None else before
        )
        versions_df = self.polls.read(partitions)
        return (
            self._newest(versions_df)
            if len(partitions) > 1
            else versions_df.drop("poll_no")
        )

    def _live_parts(self, before: int) -> list[int]:
        snapshot_poll_no = (
            max(before - 1, 0) // self.POLLS_PER_SNAPSHOT * self.POLLS_PER_SNAPSHOT
        )
        return [
            partition
            for partition in range(snapshot_poll_no, before)
            if partition or self.polls.has(0)
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop("poll_no").columns
        value_struct = struct(*[name for name in columns if name not in self.key])
        latest_df = versions_df.groupBy(*self.key).agg(
            max_by(value_struct, "poll_no").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*columns)


def _write_parquet(
    rows: DataFrame, path: str, split_by: Sequence[str], arranged: bool
) -> None:
    if split_by and not arranged:
        rows = rows.hint("rebalance", *split_by)
    rows.write.partitionBy(*split_by).parquet(path)


def _restore_empty_partition_values(
    df: DataFrame, split_by: Sequence[str]
) -> DataFrame:
    """Restore empty strings in partition columns, which Spark reads back from paths as null."""
    string_cols = [
        name for name in split_by if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: coalesce(name, lit("")) for name in string_cols})
