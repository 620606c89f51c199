"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from logsluice.session import get_parallelism

_FIELD_OVERHEAD_BYTES = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on a salted join key. Both sides may be very large.

    Rows with the same key are distributed across all shuffle partitions by a hash of ``spread_by``.
    A lookup row is replicated only for the salts that occur with its key, so rare keys need one copy.
    """
    n_salts = get_parallelism(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), n_salts))
    replicated_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def adaptive_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and fall back to ``salted_join`` otherwise.

    Measuring ``lookup`` triggers an action, so it should already be materialized.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    row_bytes = sum(
        _estimate_size_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        content_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
    else:
        return lit(_FIELD_OVERHEAD_BYTES)
    return coalesce(content_bytes, lit(0)) + _FIELD_OVERHEAD_BYTES
