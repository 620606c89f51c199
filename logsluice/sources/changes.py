"""Streams of file changes whose payloads can be loaded lazily, one poll at a time."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, lit, when, zeroifnull

from logsluice.operators.line_cursor import APPEND
from logsluice.sources.tables import SCHEMAS
from logsluice.storage import cached, escape_glob

# A change applies to all aliases of its file unless only_alias is set.
CHANGE_SCHEMA = f"{SCHEMAS['file_changes']}, only_alias string"


@dataclass(frozen=True)
class ChangeSource:
    """A source of file changes for a tailer.

    Attributes:
        stream: One notification per change, with its ``change_id`` and appended ``length``.
        load: Loads ``CHANGE_SCHEMA`` rows for the notifications; None if they already hold the data.
        review: Hook that may correct the notifications of the micro-batch with the given id.
    """

    stream: DataFrame
    load: Callable[[DataFrame], DataFrame] | None = None
    review: Callable[[DataFrame, int], DataFrame] = lambda batch_df, batch_id: batch_df

    @classmethod
    def of(cls, changes_df: DataFrame) -> "ChangeSource":
        """Wrap any ``file_changes`` stream. Micro-batches are read in full, including payloads."""
        return cls(
            _with_null_only_alias(changes_df).withColumn("length", _appended_length())
        )

    @classmethod
    def on_demand(cls, feed_df: DataFrame) -> "ChangeSource":
        """Wrap an unfiltered Parquet file stream. Each poll loads its payloads from the files."""

        def load_changes(notifications_df: DataFrame) -> DataFrame:
            summary_df = notifications_df.agg(
                F.min("change_id"), F.max("change_id"), collect_set("file_path")
            )
            min_id, max_id, uris = summary_df.first()
            paths = [escape_glob(unquote(uri)) for uri in uris]
            changes_df = notifications_df.sparkSession.read.schema(
                feed_df.schema
            ).parquet(*paths)
            return _with_null_only_alias(
                changes_df.filter(col("change_id").between(min_id, max_id))
            )

        length_col = _appended_length().alias("length")
        return cls(
            feed_df.select("change_id", length_col, "_metadata.file_path"), load_changes
        )

    def loaded(self, notifications_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Provide the changes for ``notifications_df``, loaded once for the ``with`` block."""
        return (
            cached(self.load(notifications_df))
            if self.load
            else nullcontext(notifications_df.drop("length"))
        )


def _appended_length() -> Column:
    return zeroifnull(when(col("change_kind") == APPEND, length("payload")))


def _with_null_only_alias(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn("only_alias", lit(None).cast("string"))
