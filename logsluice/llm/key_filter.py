"""Bloom filter helpers that drop rows with no matching join key before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from logsluice.operators.joins import adaptive_lookup_join

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 20

_BITS_PER_KEY = 4
_SATURATION = 8
# Per-row broadcast overhead is several times the size of a word, so pack many words per row.
_WORDS_PER_ROW = 32


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a Bloom filter built from the keys of the materialized ``lookup_df``.

    All matching rows are kept, along with some false positives. The filter is capped at
    ``MAX_WORDS`` words; exceeding its capacity only increases the false positive rate.
    """
    n_words = lookup_df.count() // KEYS_PER_WORD + 1
    if n_words > _SATURATION * MAX_WORDS:
        return df
    word_index = pmod(xxhash64(key), min(n_words, MAX_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64(1, {key}), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    row_index = shiftright(word_index, _WORDS_PER_ROW.bit_length() - 1)
    word_offset = word_index % _WORDS_PER_ROW

    words_by_offset = map_from_entries(collect_list(struct("at", "bits"))).alias(
        "filled"
    )
    offsets = sequence(lit(0), lit(_WORDS_PER_ROW - 1))
    words = transform(offsets, lambda offset: zeroifnull(col("filled")[offset]))
    bloom_filter = (
        lookup_df.groupBy(row_index.alias("filter_row"), word_offset.alias("at"))
        .agg(bit_or(bitmask).alias("bits"))
        .groupBy("filter_row")
        .agg(words_by_offset)
        .select("filter_row", words.alias("filter_words"))
    )
    return (
        df.withColumn("filter_row", row_index)
        .join(broadcast(bloom_filter), "filter_row")
        .filter(col("filter_words")[word_offset].bitwiseAND(bitmask) == bitmask)
        .select(*df.columns)
    )


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run an inner join optimized for a low match rate and potentially skewed join keys."""
    return adaptive_lookup_join(
        bloom_prefilter(df, lookup_df, key), lookup_df, [key], [spread_by], "inner"
    )
