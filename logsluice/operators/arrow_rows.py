"""Apply a row-based Python generator to each partition using Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    rows_per_batch: int = 8_192,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, holding one batch in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in batched(transform(input_rows), rows_per_batch):
            yield pa.record_batch(list(zip(*output_rows)), arrow_schema)

    return df.mapInArrow(map_partition, schema)
