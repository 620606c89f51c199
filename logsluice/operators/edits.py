"""Dry-run impact analysis for configuration edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    explode,
    inline,
    least,
    size,
    struct,
    when,
    zip_with,
)

from logsluice.config.aliases import (
    AliasSpecEdit,
    Specs,
    validate_specs,
    get_latest_edits,
)
from logsluice.operators import parsing
from logsluice.operators.routing import match_file_aliases, is_routed, pack_line_chunks
from logsluice.sources.tables import create_literal_table


def compute_edit_impact(
    lines: DataFrame, specs: Specs, edits: list[AliasSpecEdit]
) -> DataFrame:
    """Count the messages that each alias's latest edit would add, drop, alter or leave unchanged.

    Each line is parsed with both the old and the new spec in the same row, so its messages can be
    paired by item number without a join.
    """
    latest_edits = get_latest_edits(edits)
    old_specs = tuple(spec for spec in specs if spec.name in latest_edits)
    new_specs = tuple(edit.spec for edit in latest_edits.values() if edit.spec)
    if new_specs:
        validate_specs(new_specs)

    alias = col("session_alias")
    comparison = (
        pack_line_chunks(lines.filter(is_routed(old_specs + new_specs)), "line")
        .withColumns(
            {"old": match_file_aliases(old_specs), "new": match_file_aliases(new_specs)}
        )
        .withColumn("session_alias", explode(array_union("old", "new")))
        .withColumns({side: array_contains(side, alias) for side in ("old", "new")})
        .select(alias, "old", "new", inline("run"))
    )
    comparison = _with_messages(
        _with_messages(comparison, "old", old_specs), "new", new_specs
    )

    n_old = size("old.bodies")
    n_new = size("new.bodies")
    n_pairs = least(n_old, n_new)
    equal_bodies = zip_with("old.bodies", "new.bodies", lambda old, new: old == new)
    n_same = when(
        col("old.shared") == col("new.shared"),
        size(F.filter(equal_bodies, lambda x: x)),
    ).otherwise(0)
    metrics = {
        "n_added": n_new - n_pairs,
        "n_dropped": n_old - n_pairs,
        "n_altered": n_pairs - n_same,
        "n_same": n_same,
    }
    counts = comparison.groupBy(alias).agg(
        *[F.sum(n).alias(name) for name, n in metrics.items()]
    )
    edited_aliases = create_literal_table(
        lines.sparkSession,
        [(name, edit.edit_no) for name, edit in latest_edits.items()],
        "session_alias string, edit_no bigint",
    )
    return edited_aliases.join(counts, "session_alias", "left").fillna(0, list(metrics))


def _with_messages(lines: DataFrame, side: str, specs: Specs) -> DataFrame:
    """Replace the boolean routing flag in column ``side`` with the line's parsed messages."""
    is_emitted = col(side) & (col("outcome") == parsing.EMITTED)
    messages = struct(
        when(is_emitted, col("bodies")).otherwise(array()).alias("bodies"),
        struct("direction", "raw_ts", "ts", "ts_nanos").alias("shared"),
    )
    return parsing.parse(lines, specs).withColumn(side, messages).select(*lines.columns)
