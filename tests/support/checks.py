"""Comparing DataFrames with expected rows."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache, wraps
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from logsluice.session import build_session
from logsluice.storage import SHARED_ROOT_SETTING
from tests.support.schemas import RESULT_SCHEMAS


def start_session(shared_folder):
    """A session whose own time zone has clock changes, so that any use of that zone shows."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Jobs this small end before the optimising compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(SHARED_ROOT_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(shared_folder))
    return spark


@contextmanager
def session_setting(spark, key, value):
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def evict_cached_blocks(spark):
    """Drop all cached partitions behind Spark's back, as the loss of the executors would."""
    context = spark.sparkContext._jsc
    for rdd_id in context.getPersistentRDDs():
        context.sc().env().blockManager().master().removeRdd(rdd_id, True)


class Dataset:
    """A folder of input tables, read without Spark."""

    def __init__(self, folder):
        self.path = str(folder)

    def __getitem__(self, table):
        return _read_parquet_rows(f"{self.path}/{table}.parquet")

    def sql(self, query):
        with duckdb.connect() as database:
            database.execute("set timezone = 'UTC'")
            for file in Path(self.path).glob("*.parquet"):
                database.read_parquet(str(file)).create_view(file.stem)
            return database.sql(query).to_arrow_table().to_pylist()


@cache
def _read_parquet_rows(path):
    return pq.read_table(path).to_pylist()


def collect_rows(frame):
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame, *columns):
    """The values of some columns, sorted."""
    return sorted(
        tuple(map(_frozen, row.values()))
        for row in collect_rows(frame.select(*columns))
    )


def with_schema_check(query):
    """The query, failing unless its result has exactly the declared names and types."""

    @wraps(query)
    def checked(*arguments, **options):
        result = query(*arguments, **options)
        declared = StructType.fromDDL(RESULT_SCHEMAS[query.__name__])
        assert result.schema.simpleString() == declared.simpleString(), result.dtypes
        return result

    return checked


def assert_rows_equal(frame, expected):
    """Assert the same rows in any order. Expected rows may have more fields than the frame."""
    names = frame.columns

    def counted(rows):
        return Counter(tuple(_frozen(row[name]) for name in names) for row in rows)

    found = counted(collect_rows(frame))
    wanted = counted(expected)
    assert wanted, "the input gives this test nothing to compare"
    extra = list(found - wanted)
    missing = list(wanted - found)
    assert (
        not extra and not missing
    ), f"{names}\n{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _frozen(value):
    if isinstance(value, dict):
        return tuple(map(_frozen, value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_frozen, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return round(value, 9) if isinstance(value, float) else value
