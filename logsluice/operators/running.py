"""Running aggregates over ordered groups of any size.

A plain window function sorts each group in a single task, which causes skew when one stream holds
a large share of the rows. This module splits every group into *blocks* of consecutive rows. Each
block is aggregated to one row, a window over those rows computes the aggregate of all preceding
blocks, and a window within each block completes the running aggregate.

Block assignment depends only on a row's values, so task retries are deterministic.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    first,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    rand,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

ROWS_PER_BLOCK_SETTING = "spark.logsluice.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 50_000

# Boundaries are embedded in the query plan, so their count is capped; past the cap, blocks grow.
MAX_SAMPLED_BLOCKS = 32_768
SAMPLED_ROWS_PER_BLOCK = 16

BLOCK = "_block"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

Key = Sequence[str | Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be re-aggregated or merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a sum aggregate for integers or booleans that yields 0 for empty input."""
    return MergeableAggregate(
        value.cast("bigint"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def row_count() -> MergeableAggregate:
    return sum_of(lit(1))


def max_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def min_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def get_rows_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_BLOCK_SETTING, str(DEFAULT_ROWS_PER_BLOCK)))


@dataclass(frozen=True)
class Boundaries:
    """Range boundaries: the keys at which new blocks start, in JSON form and ascending order."""

    keys: list[dict]
    key_type: DataType

    @classmethod
    def sample(
        cls, df: DataFrame, key: Key, weight: Column | None = None, min_blocks: int = 1
    ) -> "Boundaries | None":
        """Sample boundary keys that split ``df`` into blocks of roughly equal total ``weight``.

        Returns None if one block is enough. Query results do not depend on which keys are sampled.
        """
        weight = lit(1) if weight is None else weight
        total_weight = df.agg(F.sum(weight)).first()[0] or 0
        n_required = math.ceil(total_weight / get_rows_per_block(df.sparkSession))
        n_blocks = min(max(n_required, min_blocks), MAX_SAMPLED_BLOCKS)
        if n_blocks <= 1 or not total_weight:
            return None
        sample_df = df.filter(
            rand(0) < weight * (n_blocks * SAMPLED_ROWS_PER_BLOCK / total_weight)
        )
        sorted_keys_df = sample_df.agg(
            sort_array(collect_list(_as_struct(key))).alias("keys")
        )
        stride = ceil(size("keys") / n_blocks)
        boundary_keys = F.filter("keys", lambda _, i: (i + 1) % stride == 0)
        keys_json = sorted_keys_df.select(
            to_json(boundary_keys, _LOSSLESS_JSON_OPTIONS)
        ).first()[0]
        return cls(
            json.loads(keys_json), sorted_keys_df.schema["keys"].dataType.elementType
        )

    def leading_values(self) -> list:
        """Return the sorted, distinct, non-null values of the boundaries' first key column."""
        return sorted({key["k0"] for key in self.keys if key.get("k0") is not None})

    def with_block(self, df: DataFrame, key: Key, name: str = BLOCK) -> DataFrame:
        """Add the block index (the number of boundaries <= ``key``) using a bitwise binary search."""
        blocked_df = df.withColumns({"_key": _as_struct(key), name: lit(0)})
        for bit in reversed(range(len(self.keys).bit_length())):
            pivots_json = json.dumps(self.keys[(1 << bit) - 1 :: 2 << bit])
            pivots = from_json(
                lit(pivots_json), ArrayType(self.key_type), _LOSSLESS_JSON_OPTIONS
            )
            bit_value = when(get(pivots, name) <= col("_key"), 1).otherwise(0)
            blocked_df = blocked_df.withColumn(name, 2 * col(name) + bit_value)
        return blocked_df.drop("_key")


@dataclass(frozen=True)
class Ordering:
    """A grouping and ascending sort order, with a strategy for splitting groups into blocks.

    Attributes:
        by: The grouping columns, which must not be null.
        order: The sort columns within a group, nulls first.
        with_block: Adds ``BLOCK``, an index that is non-decreasing in sort order; None if the
            rows are known to fit into one block.
    """

    by: Sequence[str]
    order: Key
    with_block: Callable[[DataFrame], DataFrame] | None

    @classmethod
    def by_position(cls, by: Sequence[str], position_col: str) -> "Ordering":
        """Order by a counter that is unique within a group, using fixed-size ranges as blocks."""

        def with_block(df: DataFrame) -> DataFrame:
            block_size = get_rows_per_block(df.sparkSession)
            return df.withColumn(BLOCK, floor(col(position_col) / block_size))

        return cls(by, [position_col], with_block)

    @classmethod
    def sampled(cls, df: DataFrame, by: Sequence[str], order: Key) -> "Ordering":
        """Order by arbitrary columns, counting and sampling ``df`` to get evenly sized blocks."""
        key = [*by, *order]
        boundaries = Boundaries.sample(df, key)
        return cls(by, order, boundaries and partial(boundaries.with_block, key=key))

    def with_preceding(
        self, df: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add a column per aggregate, computed over the strictly preceding rows of the group."""
        if self.with_block is None:
            block_key = self.by
            prefix_df = df.withColumns(dict.fromkeys(aggregates, lit(None)))
        else:
            block_key = [BLOCK, *self.by]
            blocked_df = self.with_block(df)
            prefix_df = blocked_df.join(
                self._totals_before_blocks(blocked_df, aggregates), block_key, "left"
            )
        window = _preceding_rows_window(block_key, self.order)
        merged_cols = {
            name: agg.merge(col(name), agg.aggregate(agg.value).over(window))
            for name, agg in aggregates.items()
        }
        return prefix_df.withColumns(merged_cols).select(*df.columns, *aggregates)

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's 1-based row number within its group."""
        return self.with_preceding(df, **{name: row_count()}).withColumn(
            name, col(name) + 1
        )

    def _totals_before_blocks(
        self, blocked_df: DataFrame, aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        """Return one row per block, except each group's first, aggregating all preceding blocks."""
        block_totals_df = blocked_df.groupBy(*self.by, BLOCK).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        window = _preceding_rows_window(self.by, [BLOCK])
        prefix_cols = {
            name: aggregates[name].aggregate(col(name)).over(window)
            for name in aggregates
        }
        # Reading the group key from preceding blocks makes it null in each group's first block. It also
        # stops the join's null checks being pushed below the window, so both sides can reuse shuffles.
        group_cols = {name: first(name).over(window) for name in self.by}
        return block_totals_df.withColumns(prefix_cols | group_cols).dropna(
            subset=list(group_cols)
        )


def _as_struct(key: Key) -> Column:
    columns = [col(column) if isinstance(column, str) else column for column in key]
    return struct(*[column.alias(f"k{i}") for i, column in enumerate(columns)])


def _preceding_rows_window(by: Sequence[str], order: Key) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
