"""Running aggregates must match a plain window function, however groups are split into blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, when, zeroifnull

from logsluice.operators.joins import salted_join
from logsluice.operators.running import (
    BLOCK,
    ROWS_PER_BLOCK_SETTING,
    Ordering,
    max_of,
    min_of,
    sum_of,
)
from tests.support.checks import assert_rows_equal, collect_rows, session_setting


def create_skewed_df(spark, n_rows):
    """Create a DataFrame where half the rows share a key and half of those have a null `coarse`."""
    row_id = col("id")
    return spark.range(n_rows).select(
        when(row_id % 2 == 0, "hot")
        .otherwise((row_id % 9).cast("string"))
        .alias("key"),
        when(row_id % 4 != 0, pmod(F.hash(row_id), 50)).alias("coarse"),
        (row_id * 3 - 100).alias("position"),
        when(row_id % 5 != 0, F.hash(row_id, lit(1)) % 100).alias("value"),
    )


@pytest.mark.parametrize("block_size", [1, 17, 10_000])
@pytest.mark.parametrize("sampled", [False, True])
def test_running_aggregates_match_plain_window(spark, block_size, sampled):
    df = create_skewed_df(spark, 300)
    value = col("value")
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, block_size):
        if sampled:
            ordering = Ordering.sampled(df, ["key"], ["coarse", "position"])
        else:
            ordering = Ordering.by_position(["key"], "position")
        aggregates = {"sum": sum_of(value), "low": min_of(value), "high": max_of(value)}
        result_df = ordering.with_preceding(df, **aggregates)

    window = Window.partitionBy("key").orderBy(*ordering.order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "sum": zeroifnull(F.sum(value).over(preceding_window)),
        "low": F.min(value).over(preceding_window),
        "high": F.max(value).over(preceding_window),
    }
    assert_rows_equal(result_df, collect_rows(df.withColumns(expected_columns)))


def get_max_block_size(ordering, df):
    return ordering.with_block(df).groupBy(BLOCK).count().agg(F.max("count")).first()[0]


def test_sampled_blocks_split_hot_key_evenly(spark):
    df = create_skewed_df(spark, 40_000)
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, 1_000):
        ordering = Ordering.sampled(df, ["key"], ["coarse", "position"])
    assert get_max_block_size(ordering, df) < 2_500


def test_sampled_blocks_split_rows_with_identical_timestamps(spark):
    df = spark.range(40_000).withColumn("moment", timestamp_micros(lit(1_234_567)))
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, 1_000):
        ordering = Ordering.sampled(df, [], ["moment", "id"])
    assert get_max_block_size(ordering, df) < 2_500


def test_empty_input_returns_empty_result(spark):
    df = create_skewed_df(spark, 0)
    assert Ordering.sampled(df, ["key"], ["position"]).with_rank(df, "rank").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    df = create_skewed_df(spark, 300)
    lookup_df = spark.range(40).select(
        col("id").alias("coarse"), (-col("id")).alias("looked_up")
    )
    result_df = salted_join(
        df, lookup_df, on=["coarse"], spread_by=["position"], how=how
    )
    assert_rows_equal(result_df, collect_rows(df.join(lookup_df, "coarse", how)))
