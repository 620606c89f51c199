"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``body``.

    An expression inlined in a higher-order function is re-evaluated for every element, which
    makes the cost quadratic in text length.
    """
    return transform(array(expr), lambda x: body(x))[0]


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive top-level column once per row, even if a filter references it.

    Predicate pushdown inlines a projected expression once for each reference in the filter.
    Wrapping it in a generator blocks the pushdown.
    """
    return explode(array(expr))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``results``, replacing columns with the same name."""
    columns = {
        name.lower(): df["row"][name].alias(name) for name in df.select("row.*").columns
    }
    columns |= {name.lower(): expr.alias(name) for name, expr in results.items()}
    return df.select(*columns.values())
