"""Streaming reads of feeds: landing folders to which a collector writes Parquet files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from logsluice import storage
from logsluice.sources.tables import SCHEMAS, read_table
from logsluice.streaming.control import STATUS_CHECK_SECONDS, stop_gracefully


def read_feed(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the files that arrive anywhere under ``folder``, using the given table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files that are a week older than the newest.
    return reader.option("maxFileAge", "36500d").parquet(folder)


class TableReplay:
    """Replays a stored table into a feed in slices, to run a streaming job on historical data.

    Rows are not modified. Slices follow ``order``, which defaults to storage order. They are about
    equal in size, unless ``cuts`` gives the inclusive upper bound of ``order`` for each slice but
    the last.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        order: Column | None = None,
        n_slices: int = 3,
        cuts: Sequence[int] | None = None,
    ) -> None:
        self.spark = spark
        self._table = table_name
        self._n_delivered = 0
        work_folder = storage.new_work_folder_path(spark, f"replay-{table_name}")
        self._waiting = f"{work_folder}/waiting"
        self._feed = f"{work_folder}/feed"
        storage.make_folder(spark, self._feed)

        order = monotonically_increasing_id() if order is None else order
        source_df = read_table(spark, data_dir, table_name).withColumn("place", order)
        if cuts is None:
            cuts = source_df.approxQuantile(
                "place", [n / n_slices for n in range(n_slices)], 0.01
            )[1:]
        slice_no = sum(
            ((col("place") > boundary).cast("int") for boundary in cuts), lit(0)
        )
        sliced_df = source_df.withColumn("slice_no", slice_no).drop("place")
        sliced_df.write.partitionBy("slice_no").parquet(self._waiting)

    def stream(self) -> DataFrame:
        return read_feed(self.spark, self._feed, self._table)

    def play(self, query: StreamingQuery, n_slices: int | None = None) -> None:
        """Deliver the next ``n_slices`` slices (all by default), one per poll, then stop the query."""
        try:
            for slice_no in self._waiting_slices()[:n_slices]:
                self._deliver(slice_no)
                while (
                    query.isActive and _count_source_batches(query) < self._n_delivered
                ):
                    query.awaitTermination(STATUS_CHECK_SECONDS)
        finally:
            stop_gracefully(query)
        if query.exception():
            raise query.exception()

    def _waiting_slices(self) -> list[int]:
        return storage.list_partition_numbers(self.spark, self._waiting, "slice_no")

    def _deliver(self, slice_no: int) -> None:
        source_path = f"{self._waiting}/slice_no={slice_no}"
        target_path = f"{self._feed}/slice-{slice_no}"
        storage.commit_folder(self.spark, source_path, target_path)
        self._n_delivered += 1


def _count_source_batches(query: StreamingQuery) -> int:
    """Count the polls that found new files, using the file source's zero-based offset."""
    progress = query.lastProgress
    offset_match = (
        re.search(r"\d+", str(progress.sources[0].endOffset)) if progress else None
    )
    return int(offset_match[0]) + 1 if offset_match else 0
