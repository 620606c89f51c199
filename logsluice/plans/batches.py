"""Publish the messages parsed from a table of lines as ordered batches.

Line text is shuffled once, into blocks range-partitioned by reading order. Deduplication, parsing,
numbering and batching then run locally within each block. Only the per-block counts and the few
batches that cross a block boundary are shuffled again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
)

from logsluice.config.aliases import ConfigError, Specs, validate_specs
from logsluice.operators import parsing
from logsluice.operators.batching import batches_by_size
from logsluice.operators.files import reading_order
from logsluice.operators.routing import (
    LINE_KEY,
    is_routed,
    pack_line_chunks,
    route_to_aliases,
)
from logsluice.operators.running import BLOCK, Boundaries
from logsluice.session import get_parallelism
from logsluice.sinks.tables import BY_ALIAS, write_table
from logsluice.storage import cached, materialize

_BLOCK_ALIAS_KEY = (BLOCK, *BY_ALIAS)
_MESSAGE_COLUMNS = ("direction", "body", "raw_ts", "ts", "ts_nanos")


def publish_batches(
    lines_df: DataFrame, specs: Specs, path: str, max_size: int
) -> DataFrame:
    """Write each alias's messages in reading order as batches of ``max_size`` and return the table.

    Only an alias's last batch may be smaller. Parsing is the most expensive step, so its result is
    cached and reused for both counting and batching.
    """
    specs = validate_specs(specs)
    if max_size < 1:
        raise ConfigError("A batch must hold at least one message")
    blocked_df, n_partitions = _assign_line_blocks(
        lines_df.filter(is_routed(specs)).select(*LINE_KEY, "line")
    )
    with cached(
        _number_messages_in_blocks(
            blocked_df.repartitionById(n_partitions, BLOCK), specs
        )
    ) as messages_df:
        offsets_df = materialize(
            _compute_block_offsets(messages_df), "message-spans"
        ).repartitionById(n_partitions, BLOCK)
        joined_df = messages_df.join(offsets_df.hint("shuffle_hash"), BLOCK)
        return write_table(
            _pack_batches(joined_df, max_size), path, BY_ALIAS, arranged=True
        )


def _assign_line_blocks(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign lines to blocks by sampling only their keys; return them with the partition count."""
    spark = lines_df.sparkSession
    sort_key = [*reading_order(), "line_pos"]
    boundaries = Boundaries.sample(
        lines_df, sort_key, min_blocks=spark.sparkContext.defaultParallelism
    )
    if boundaries is None:
        return lines_df.withColumn(BLOCK, lit(0)), 1
    return boundaries.with_block(lines_df, sort_key), min(
        len(boundaries.keys) + 1, get_parallelism(spark)
    )


def _number_messages_in_blocks(blocked_df: DataFrame, specs: Specs) -> DataFrame:
    """Parse lines into messages and add ``place``, the 1-based row number per block and alias."""
    chunks_df = route_to_aliases(
        pack_line_chunks(blocked_df, "line", within=[BLOCK]), specs
    )
    parsed_df = parsing.parse(
        chunks_df.select(*_BLOCK_ALIAS_KEY, "file_name", inline("run")), specs
    )
    window = Window.partitionBy(*_BLOCK_ALIAS_KEY).orderBy(
        *reading_order(), "line_pos", "item_no"
    )
    row_number = F.row_number().over(window).alias("place")
    return parsing.messages_of(parsed_df, (BLOCK, *LINE_KEY)).select(
        *_BLOCK_ALIAS_KEY, row_number, *_MESSAGE_COLUMNS
    )


def _compute_block_offsets(messages_df: DataFrame) -> DataFrame:
    """Return one row per block, mapping each alias to its message counts ``before`` and ``through`` it."""
    end_offset = F.sum("count").over(Window.partitionBy(*BY_ALIAS).orderBy(BLOCK))
    offsets = struct(
        (end_offset - col("count")).alias("before"), end_offset.alias("through")
    )
    entry = struct("session_alias", offsets.alias("span")).alias("entry")
    entries_df = messages_df.groupBy(*_BLOCK_ALIAS_KEY).count().select(BLOCK, entry)
    return entries_df.groupBy(BLOCK).agg(
        map_from_entries(collect_list("entry")).alias("spans")
    )


def _pack_batches(messages_df: DataFrame, max_size: int) -> DataFrame:
    offsets = col("spans")[col("session_alias")]
    rank = offsets["before"] + col("place")
    batch_offset = rank - 1 - (rank - 1) % max_size
    is_within_block = (batch_offset >= offsets["before"]) & (
        batch_offset + max_size <= offsets["through"]
    )
    columns = [*BY_ALIAS, rank.alias("rank"), rank.alias("seq_no"), *_MESSAGE_COLUMNS]
    within_block_df = batches_by_size(
        messages_df.filter(is_within_block).select(BLOCK, *columns),
        _BLOCK_ALIAS_KEY,
        max_size,
    )
    cross_block_df = batches_by_size(
        messages_df.filter(~is_within_block).select(*columns), BY_ALIAS, max_size
    )
    return within_block_df.drop(BLOCK).unionByName(cross_block_df)
