"""Deduplicate delivered lines, route them to their aliases and look up alias settings.

Specs are embedded in the query plan as literals, so none of this needs a join.
"""

import json
from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    floor,
    from_json,
    inline,
    lit,
    size,
    struct,
    when,
)

from logsluice.config.aliases import AliasSpec, Specs
from logsluice.functions import regex
from logsluice.sources.tables import create_literal_table

LINE_KEY = ("file_name", "line_pos")
MAX_LINES_PER_CHUNK = 128


def lookup_alias_setting(
    specs: Specs, get_setting: Callable[[AliasSpec], Any], data_type: str = "string"
) -> Column:
    """Return ``get_setting(spec)`` for the row's ``session_alias``; null for an unknown alias."""
    values = {
        spec.name: value for spec in specs if (value := get_setting(spec)) is not None
    }
    lookup = from_json(lit(json.dumps(values)), f"map<string, {data_type}>")
    return lookup[col("session_alias")]


def case_by_alias(
    specs: Specs,
    get_setting: Callable[[AliasSpec], Hashable],
    build_expr: Callable[[Any], Column],
    data_type: str = "string",
) -> Column:
    """Build a CASE expression that evaluates ``build_expr(get_setting(spec))`` for the row's alias.

    Aliases with the same setting share one branch. The result is null where the setting is
    None or the alias is unknown.
    """
    alias = col("session_alias")
    case_expr = when(lit(False), lit(None).cast(data_type))
    for value, names in _group_aliases_by_setting(specs, get_setting).items():
        if value is not None:
            case_expr = case_expr.when(alias.isin(names), build_expr(value))
    return case_expr


def match_file_aliases(specs: Specs, name: str | Column = "file_name") -> Column:
    """Return the names of the aliases whose path filter fully matches the file name."""
    match_filters = (
        _aliases_per_filter if isinstance(name, str) else _match_path_filters
    )
    return flatten(
        F.filter(match_filters(specs, name), lambda names: names.isNotNull())
    )


@lru_cache(maxsize=32)
def is_routed(specs: Specs) -> Column:
    """Check whether ``file_name`` matches the path filter of any alias."""
    return regex.is_full_match_any(
        col("file_name"), [spec.path_filter for spec in specs]
    )


def route_to_aliases(
    df: DataFrame, specs: Specs, override_col: str | None = None
) -> DataFrame:
    """Explode each row into one row per alias matching its ``file_name``, adding ``session_alias``.

    A row with a non-null alias in ``override_col`` is routed to that alias only.
    """
    aliases = _aliases_per_filter(specs, "file_name")
    if override_col is not None:
        aliases = when(col(override_col).isNull(), aliases).otherwise(
            array(array(override_col))
        )
    matched = df.withColumn("session_alias", explode(aliases))
    return matched.withColumn("session_alias", explode("session_alias"))


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct lines, with their key and the given columns."""
    return pack_line_chunks(lines, *columns).select("file_name", inline("run"))


def route_distinct_lines(lines: DataFrame, specs: Specs, *columns: str) -> DataFrame:
    """Return each distinct line once per alias. Unrouted lines are dropped before the shuffle."""
    chunks = route_to_aliases(
        pack_line_chunks(lines.filter(is_routed(specs)), *columns), specs
    )
    return chunks.select("session_alias", "file_name", inline("run"))


def build_alias_table(spark: SparkSession, specs: Specs) -> DataFrame:
    """Build a table with one row per alias, for reports that must also list idle aliases."""
    return create_literal_table(
        spark, [(spec.name,) for spec in specs], "session_alias string"
    )


def broadcast_alias_table(table: DataFrame) -> DataFrame:
    """Broadcast a table with a fixed number of rows per alias.

    This is safe because its size scales with the specs, which are already embedded in the plan.
    """
    return broadcast(table)


def get_active_aliases(lines: DataFrame, specs: Specs) -> DataFrame:
    """Return the aliases that at least one line is routed to."""
    return (
        route_to_aliases(lines.select("file_name").distinct(), specs)
        .select("session_alias")
        .distinct()
    )


def build_routing_report(lines: DataFrame, specs: Specs) -> DataFrame:
    """List file-alias pairs (ROUTED), unmatched files (UNROUTED) and unused aliases (IDLE)."""
    files = (
        pack_line_chunks(lines)
        .groupBy("file_name")
        .agg(F.sum(size("run")).alias("n_lines"))
        .withColumn("aliases", match_file_aliases(specs))
    )
    routes = files.select(
        "file_name",
        explode_outer("aliases").alias("session_alias"),
        when(size("aliases") > 0, "ROUTED").otherwise("UNROUTED").alias("route_status"),
        "n_lines",
        size("aliases").alias("n_aliases"),
    )
    active_aliases = broadcast_alias_table(get_active_aliases(lines, specs))
    idle_aliases = (
        build_alias_table(lines.sparkSession, specs)
        .join(active_aliases, "session_alias", "left_anti")
        .withColumns(
            {"route_status": lit("IDLE"), "n_lines": lit(0), "n_aliases": lit(0)}
        )
    )
    return routes.unionByName(idle_aliases, allowMissingColumns=True)


def pack_line_chunks(
    lines: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Pack adjacent lines of a file into chunks of at most ``MAX_LINES_PER_CHUNK``.

    Chunks are sets, so they deduplicate lines before and after the shuffle. They also spread a
    large file evenly across partitions, and the file name is shuffled and routed once per chunk
    instead of once per line. Input already partitioned by the ``within`` columns is not shuffled.
    """
    chunk_no = floor(col("line_pos") / MAX_LINES_PER_CHUNK).alias("run_no")
    chunk = collect_set(struct("line_pos", *columns)).alias("run")
    return lines.groupBy(*within, "file_name", chunk_no).agg(chunk)


@lru_cache(maxsize=32)
def _aliases_per_filter(specs: Specs, column: str) -> Column:
    return _match_path_filters(specs, col(column))


def _match_path_filters(specs: Specs, name: Column) -> Column:
    """Return an array with each distinct path filter's aliases if it matches ``name``, else null."""
    matches = [
        when(regex.is_full_match(name, path_filter), lit(names))
        for path_filter, names in _group_aliases_by_setting(
            specs, lambda spec: spec.path_filter
        ).items()
    ]
    return array(*matches).cast("array<array<string>>")


def _group_aliases_by_setting(
    specs: Specs, get_setting: Callable[[AliasSpec], Hashable]
) -> dict[Any, list[str]]:
    aliases_by_setting: dict[Any, list[str]] = {}
    for spec in specs:
        aliases_by_setting.setdefault(get_setting(spec), []).append(spec.name)
    return aliases_by_setting
