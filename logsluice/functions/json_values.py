"""Strictly typed access to JSON documents stored as VARIANT values."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_json_object(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse the text into a VARIANT column, which is null unless it is exactly one JSON object.

    For duplicate keys, the last value is kept. Spark's parser rejects duplicate keys, so Python's
    parser is used as a fallback, but only for the strings that Spark rejects.
    """
    text = col(text_column)
    document = col(output_column)
    deduped_json = arrow_udf(_deduplicate_json_keys, "string")(
        when(document.isNull(), text)
    )
    return (
        _with_strict_json(df, text, output_column)
        .withColumn("_rewritten", deduped_json)
        .withColumn(output_column, coalesce(document, try_parse_json("_rewritten")))
        .withColumn(output_column, when(text.rlike(r"\A[ \t\r\n]*\{"), document))
        .drop("_rewritten")
    )


def text_of(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_string_field(document: Column, key: str) -> Column:
    return text_of(_get_field(document, key))


def get_boolean_field(document: Column, key: str, default: bool) -> Column:
    value = _get_field(document, key)
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean")).otherwise(
        default
    )


def get_integer_array_field(document: Column, key: str) -> Column:
    """Return an integer array as decimal strings, or null if any element is not an integer."""

    def to_integer_string(item: Column) -> Column:
        is_large_int = to_json(item).rlike(r"\A-?\d{19,}\z")
        return when((schema_of_variant(item) == "BIGINT") | is_large_int, to_json(item))

    items = transform(_get_field(document, key, "array<variant>"), to_integer_string)
    return when(forall(items, isnotnull), items)


def get_map_field(document: Column, key: str) -> Column:
    """Return a JSON object field as a map of VARIANT values, or null for any other type."""
    return _get_field(document, key, "map<string, variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>").isNotNull()


def is_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def _get_field(document: Column, key: str, data_type: str = "variant") -> Column:
    return try_variant_get(document, f"$.{key}", data_type)


def _with_strict_json(df: DataFrame, text: Column, output_column: str) -> DataFrame:
    """Parse JSON, rejecting trailing content after the first value, which Spark would ignore.

    The text is wrapped in an array, followed by its own hash as a sentinel that it cannot contain.
    The sentinel is parsed as the second element only if the text is exactly one JSON value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(output_column, "$[1]", "string") == sentinel
    value = when(is_single_value, try_variant_get(output_column, "$[0]", "variant"))
    return df.withColumn(output_column, wrapped).withColumn(output_column, value)


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def reserialize(text: str | None) -> str | None:
        try:
            return text and json.dumps(json.loads(text), allow_nan=False)
        except (ValueError, RecursionError):
            return None

    return pa.array([reserialize(text) for text in texts.to_pylist()], pa.string())
