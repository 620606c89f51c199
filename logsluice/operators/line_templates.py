"""Mine recurring templates from log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logsluice.operators.joins import adaptive_lookup_join
from logsluice.operators.routing import LINE_KEY, deduplicate_lines
from logsluice.storage import materialize

WILDCARD = "<*>"
SEPARATORS = " \t\x01"


def assign_line_templates(lines: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Compute ``n_tokens`` and ``line_template`` for each line with at least one token.

    Lines share a *layout* if they have the same token count and contain digits at the same token
    positions. A token is kept in the template if at least ``min_share`` of the layout's lines have
    it at that position; otherwise it is replaced with a wildcard.

    The data is skewed toward a few layouts, so every join on layout is broadcast or salted.
    """
    tokens = col("tokens")
    layout = xxhash64(transform(tokens, lambda token: token.rlike("[0-9]")))
    non_blank_lines = deduplicate_lines(
        lines.filter(btrim("line", lit(SEPARATORS)) != ""), "line"
    )
    with_layout = _tokenize(non_blank_lines).select(
        *LINE_KEY, "line", layout.alias("layout")
    )
    tokenized = _tokenize(materialize(with_layout, "line-layouts"))
    layout_constants = materialize(
        _frequent_tokens_by_layout(tokenized, min_share), "layout-constants"
    )

    def mask_infrequent_token(token: Column, frequent_tokens: Column) -> Column:
        return when(array_contains(frequent_tokens, token), token).otherwise(WILDCARD)

    return adaptive_lookup_join(
        tokenized, layout_constants, ["layout"], LINE_KEY, "inner"
    ).select(
        *LINE_KEY,
        "line",
        size(tokens).alias("n_tokens"),
        concat_ws(" ", zip_with(tokens, "constants", mask_infrequent_token)).alias(
            "line_template"
        ),
    )


def summarize_templates(templated_lines: DataFrame) -> DataFrame:
    """Return the line count and an example line for each template."""
    return templated_lines.groupBy("line_template").agg(
        count("*").alias("template_lines"), F.min("line").alias("example_line")
    )


def _tokenize(lines: DataFrame) -> DataFrame:
    normalized_line = col("line")
    for separator in SEPARATORS[1:]:
        normalized_line = replace(normalized_line, lit(separator), lit(" "))
    return lines.withColumn("tokens", array_remove(split(normalized_line, " "), ""))


def _frequent_tokens_by_layout(tokenized: DataFrame, min_share: float) -> DataFrame:
    """Return each layout's frequent tokens by position, at most 1 / ``min_share`` per position."""
    line_counts = materialize(
        tokenized.groupBy("layout").agg(count("*").alias("n_lines")), "layouts"
    )
    frequent_token = when(col("count") >= min_share * col("n_lines"), col("token"))
    sorted_by_position = sort_array(collect_list(struct("place", "frequent")))
    token_counts = (
        tokenized.select("layout", posexplode_outer("tokens").alias("place", "token"))
        .groupBy("layout", "place", "token")
        .count()
    )
    return (
        adaptive_lookup_join(
            token_counts, line_counts, ["layout"], ["place", "token"], "inner"
        )
        .groupBy("layout", "place")
        .agg(collect_list(frequent_token).alias("frequent"))
        .groupBy("layout")
        .agg(sorted_by_position["frequent"].alias("constants"))
    )
