"""Audit a table of saved reader configurations with ``config_id`` and ``config_json`` columns.

Unlike ``ReaderConfig``, which rejects an invalid configuration, these operators report on
configurations in bulk. A setting that is null or has the wrong JSON type is treated as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from logsluice.config.aliases import AliasSpec
from logsluice.config.reader import ReaderConfig
from logsluice.functions import json_values, regex, templates, times
from logsluice.functions.json_values import (
    get_boolean_field,
    get_integer_array_field,
    get_map_field,
    get_string_field,
    text_of,
)
from logsluice.operators.parsing import FIRST, SECOND


def parse_config_documents(configs_df: DataFrame) -> DataFrame:
    """Add ``document``: the parsed configuration, or null if it is not a JSON object."""
    return json_values.with_json_object(configs_df, "config_json", "document")


def extract_alias_settings(documents_df: DataFrame) -> DataFrame:
    """Return one typed row per configuration and alias, with defaults applied but no validation."""
    document, spec = col("document"), col("spec")
    interval = get_string_field(document, "pullingInterval")
    pulling_ms = when(
        col("interval").isNull(), times.micros(ReaderConfig.poll_interval) // 1_000
    ).otherwise((times.duration_seconds(col("interval")) * 1_000).try_cast("bigint"))
    reader_settings_df = documents_df.withColumn("interval", interval).select(
        "config_id",
        "document",
        get_string_field(document, "logDirectory").alias("log_directory"),
        pulling_ms.alias("pulling_ms"),
        get_boolean_field(
            document, "syncWithStore", ReaderConfig.sync_with_store
        ).alias("sync_with_store"),
        get_boolean_field(document, "useTransport", ReaderConfig.use_transport).alias(
            "use_transport"
        ),
    )
    direction_regexps = get_map_field(spec, "directionRegexps")
    first_regexp = when(
        _is_non_empty(direction_regexps), text_of(direction_regexps[FIRST])
    ).otherwise(".*")
    groups = get_integer_array_field(spec, "groups").try_cast("array<int>")
    header_names = map_keys(get_map_field(spec, "headersFormat"))
    return _explode_specs(reader_settings_df).select(
        "config_id",
        "session_alias",
        *("log_directory", "pulling_ms", "sync_with_store", "use_transport"),
        get_string_field(spec, "pathFilter").alias("path_filter"),
        get_string_field(spec, "regexp").alias("line_regexp"),
        first_regexp.alias("first_regexp"),
        text_of(direction_regexps[SECOND]).alias("second_regexp"),
        when(forall(groups, isnotnull), groups).otherwise(array()).alias("group_list"),
        get_string_field(spec, "timestampRegexp").alias("timestamp_regexp"),
        nullif(get_string_field(spec, "timestampFormat"), lit("")).alias(
            "timestamp_format"
        ),
        get_string_field(spec, "timestampZone").alias("timestamp_zone"),
        get_string_field(spec, "skipBefore").alias("skip_before"),
        _join_groups_enabled(spec).alias("join_groups"),
        _join_delimiter(spec).alias("join_delimiter"),
        coalesce(sort_array(header_names), array()).alias("header_names"),
    )


def find_config_errors(documents_df: DataFrame) -> DataFrame:
    """Return every error that stops a configuration from running; top-level ones have a null alias."""
    document = col("document")

    def build_error_struct(alias: Column, conditions: dict[str, Column]) -> Column:
        error_codes = array(
            *[when(condition, code) for code, condition in conditions.items()]
        )
        return struct(
            alias.alias("session_alias"), array_compact(error_codes).alias("faults")
        )

    interval = col("interval")
    is_parsed = document.isNotNull()
    is_valid_interval = coalesce(
        times.duration_seconds(interval) >= 0, interval.isNull()
    )
    top_level_conditions = {
        "MALFORMED": ~is_parsed,
        "NO_DIRECTORY": is_parsed & get_string_field(document, "logDirectory").isNull(),
        "NO_ALIASES": is_parsed & (size("specs") == 0),
        "BAD_INTERVAL": ~is_valid_interval,
    }
    error_structs = array_append(
        transform(
            "specs",
            lambda entry: build_error_struct(
                entry["key"], _spec_error_conditions(entry["value"])
            ),
        ),
        build_error_struct(lit(None).cast("string"), top_level_conditions),
    )
    return (
        documents_df.withColumns(
            {
                "specs": _specs(),
                "interval": get_string_field(document, "pullingInterval"),
            }
        )
        .select("config_id", inline(error_structs))
        .select("config_id", "session_alias", explode("faults").alias("fault"))
    )


def find_invalid_group_references(documents_df: DataFrame) -> DataFrame:
    """Return ``groups`` entries and template keys that match no capture group of a valid pattern."""
    spec = col("spec")
    pattern = col("pattern")
    group_ref = col("group_ref")
    placeholders = transform(
        array_compact(
            transform(map_values(get_map_field(spec, "headersFormat")), text_of)
        ),
        lambda template: regexp_extract_all(template, lit(templates.PLACEHOLDER), 1),
    )
    group_refs = when(_join_groups_enabled(spec), flatten(placeholders)).otherwise(
        get_integer_array_field(spec, "groups")
    )
    group_index = when(
        group_ref.rlike(rf"\A{templates.INTEGER}\z"), group_ref.try_cast("int")
    )
    error_code = (
        when(col("group_count").isNull(), None)
        .when(group_index < 0, "NEGATIVE")
        .when(group_index > col("group_count"), "TOO_LARGE")
        .when(
            group_index.isNull() & ~regex.has_group_named(pattern, group_ref),
            "UNKNOWN_NAME",
        )
    )
    return (
        _explode_specs(documents_df)
        .withColumn("pattern", get_string_field(spec, "regexp"))
        .withColumn("group_ref", explode(array_distinct(group_refs)))
        .withColumn("group_count", regex.count_groups(pattern))
        .select(
            "config_id",
            "session_alias",
            "group_ref",
            "group_count",
            error_code.alias("fault"),
        )
        .filter(col("fault").isNotNull())
    )


def _spec_error_conditions(spec: Column) -> dict[str, Column]:
    line_regexp, path_filter, timestamp_regexp = (
        get_string_field(spec, key)
        for key in ("regexp", "pathFilter", "timestampRegexp")
    )
    direction_regexps = get_map_field(spec, "directionRegexps")
    patterns = concat(
        array(line_regexp, path_filter, timestamp_regexp),
        coalesce(transform(map_values(direction_regexps), text_of), array()),
    )
    return {
        "MISSING_PATTERN": line_regexp.isNull() | path_filter.isNull(),
        "BAD_PATTERN": exists(
            array_compact(patterns), lambda p: ~regex.is_valid_pattern(p)
        ),
        "BAD_DIRECTION": exists(
            map_entries(direction_regexps),
            lambda entry: ~entry["key"].isin(FIRST, SECOND)
            | json_values.is_null(entry["value"]),
        ),
        "BAD_DELIMITER": ~_join_delimiter(spec).rlike(r"\A[\x{0}-\x{FFFF}]\z"),
        "NO_HEADERS": _join_groups_enabled(spec)
        & ~_is_non_empty(get_map_field(spec, "headersFormat")),
        "FORMAT_WITHOUT_REGEXP": (get_string_field(spec, "timestampFormat") != "")
        & timestamp_regexp.isNull(),
    }


def _specs() -> Column:
    """Return the ``key``/``value`` entries of the aliases whose spec is a JSON object."""
    entries = map_entries(get_map_field(col("document"), "aliases"))
    specs = F.filter(entries, lambda entry: json_values.is_object(entry["value"]))
    return coalesce(specs, array())


def _explode_specs(documents_df: DataFrame) -> DataFrame:
    return documents_df.select("*", inline(_specs()).alias("session_alias", "spec"))


def _is_non_empty(collection: Column) -> Column:
    return collection.isNotNull() & (size(collection) > 0)


def _join_groups_enabled(spec: Column) -> Column:
    return get_boolean_field(spec, "joinGroups", AliasSpec.join_groups)


def _join_delimiter(spec: Column) -> Column:
    return coalesce(
        get_string_field(spec, "groupsJoinDelimiter"), lit(AliasSpec.join_delimiter)
    )
