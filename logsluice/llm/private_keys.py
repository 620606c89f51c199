"""Count the keys that are unique to each row, to prune rows from a similarity search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode


def count_private_keys(df: DataFrame, id_col: str, keys_col: str) -> DataFrame:
    """For each ``id_col``, count the ``keys_col`` values that occur only once in the dataset.

    The count is returned as ``n_private``; ids without such keys are omitted. Both aggregations
    combine map-side, so a hot key shuffles only one row per task.
    """
    return (
        df.select(id_col, explode(keys_col).alias("key"))
        .groupBy("key")
        .agg(count("*").alias("n_owners"), F.min(id_col).alias(id_col))
        .filter(col("n_owners") == 1)
        .groupBy(id_col)
        .agg(count("*").alias("n_private"))
    )
