"""Subtractable document fingerprints: invertible Bloom lookup table (IBLT) sketches of paragraphs.

Each paragraph digest is inserted into one cell in each of three rows. A cell stores a count, the
XOR of its digests and the XOR of their checksums. Subtracting one version's sketch from another's
cancels their shared paragraphs. The difference is decoded by peeling: a pure cell (one holding a
single digest) reveals that digest, and removing it can make other cells pure. If peeling stalls,
it is retried with wider sketches.

Everything uses per-row array functions, so there is no shuffle. Sketches are sparse (only
non-empty cells are stored), so the cost per text does not depend on the width.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from logsluice.llm.columns import (
    evaluate_once,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
)

SKETCH_ROWS = 3
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
MAX_WIDTH = 1 << 40
PARAGRAPH_BREAK = "\n"

_PEEL_ROUNDS_PER_ATTEMPT = 24
_WHITESPACE = " \t\n\x0b\x0c\r"


def fingerprint_documents(
    docs: DataFrame,
    versions: Mapping[str, str] | None = None,
    width: int = DEFAULT_WIDTH,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add a ``fingerprint`` of each full ``text`` and compare it with other versions.

    A text is treated as a set of paragraphs: the trimmed, non-empty substrings between matches of
    ``paragraph_break``. A fingerprint has at most ``3 * width`` cells, regardless of text length.

    ``versions`` maps a name to another text column. Each entry adds ``<name>_fingerprint``,
    ``near_<name>`` (the Jaccard similarity of the two sets) and ``<name>_difference``, a struct of
    the ``removed`` and ``added`` digests and the ``width`` at which they were decoded.

    Null text is treated as empty, and two empty texts have similarity 1. Rows are processed
    independently, so duplicates are preserved and nulls in other columns have no effect. Output
    columns overwrite input columns of the same name. Empty input returns an empty DataFrame.
    """
    if not 0 < width < MAX_WIDTH:
        raise ValueError(f"The width must be positive and below {MAX_WIDTH}")

    def build_summary(column: str) -> Column:
        summary = let(
            paragraph_digests(text_or_empty(column), paragraph_break),
            lambda digests: struct(
                digests.alias("digests"),
                sketch(digests, _bigint_literal(width)).alias("cells"),
            ),
        )
        return evaluate_once(summary)

    versions = dict(versions or {})
    version_cols = [
        build_summary(column).alias(f"other{i}")
        for i, column in enumerate(versions.values())
    ]
    df = docs.select(pack_row(), build_summary("text").alias("own"), *version_cols)
    base = col("own")
    output_cols = {"fingerprint": _serialize_fingerprint(base["cells"], width)}
    for i, name in enumerate(versions):
        other = col(f"other{i}")
        difference = col(f"difference{i}")
        df = df.withColumn(
            f"difference{i}", evaluate_once(_reconcile(base, other, width))
        )
        output_cols[f"{name}_fingerprint"] = _serialize_fingerprint(
            other["cells"], width
        )
        output_cols[f"near_{name}"] = _jaccard_similarity(
            size(base["digests"]), difference
        )
        output_cols[f"{name}_difference"] = difference
    return unpack_row(df, output_cols)


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Decode the difference between two serialized fingerprints without the original texts.

    Returns a struct of the ``removed`` and ``added`` digests and a ``complete`` flag, which is
    false if too many paragraphs differ to decode at this width. Returns null if the widths differ.
    """
    widths = [
        substring_index(fingerprint, ":", 1).cast("bigint")
        for fingerprint in (old, new)
    ]
    decoded = let(
        widths[0],
        lambda width: let(
            _peel(
                _subtract_sketches(_parse_fingerprint(old), _parse_fingerprint(new)),
                width,
            ),
            lambda state: struct(
                sort_array(state["removed"]).alias("removed"),
                sort_array(state["added"]).alias("added"),
                (size(state["cells"]) == 0).alias("complete"),
            ),
        ),
    )
    return when(widths[0] == widths[1], decoded)


def paragraph_digests(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    trimmed = transform(
        split(text, paragraph_break), lambda p: btrim(p, lit(_WHITESPACE))
    )
    return array_distinct(transform(array_remove(trimmed, ""), lambda p: xxhash64(p)))


def sketch(digests: Column, width: Column) -> Column:
    """Return the non-empty sketch cells for ``digests``, sorted by slot."""
    return _sum_by_slot(_build_sketch_entries(digests, 1, width))


def _bigint_literal(number: int) -> Column:
    return lit(number).cast("bigint")


def _build_cell(
    slot: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {"slot": slot, "n": count, "digest": digest, "checksum": checksum}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _hash_to_slot(digest: Column, row: Column, width: Column) -> Column:
    return pmod(xxhash64(digest, row, width), width) * SKETCH_ROWS + row


def _build_sketch_entries(digests: Column, sign: int, width: Column) -> Column:
    def build_entries(digest: Column) -> Column:
        slots = [
            _hash_to_slot(digest, _bigint_literal(row), width)
            for row in range(SKETCH_ROWS)
        ]
        return array(
            *[_build_cell(slot, lit(sign), digest, xxhash64(digest)) for slot in slots]
        )

    return flatten(transform(digests, build_entries))


def _sum_by_slot(entries: Column) -> Column:
    """Aggregate entries by slot and drop cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor_sums = [
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        ]
        return _build_cell(entry["slot"], acc["n"] + entry["n"], *xor_sums)

    def aggregate_runs(sorted_entries: Column, ends: Column) -> Column:
        def sum_run(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                merge_entry,
            )

        return F.filter(
            transform(ends, sum_run), lambda c: (c["checksum"] != 0) | (c["n"] != 0)
        )

    def find_run_ends(slots: Column) -> Column:
        ends = transform(
            slots, lambda slot, i: when(slot == get(slots, i + 1), 0).otherwise(i + 1)
        )
        return array_remove(ends, 0)

    return let(
        sort_array(entries),
        lambda sorted_entries: let(
            let(sorted_entries["slot"], find_run_ends),
            lambda ends: aggregate_runs(sorted_entries, ends),
        ),
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = transform(
        new, lambda c: _build_cell(c["slot"], -c["n"], c["digest"], c["checksum"])
    )
    return _sum_by_slot(concat(old, negated))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a sketch difference into ``removed`` and ``added`` digests and residual ``cells``."""

    def build_state(
        cells: Column, removed: Column, added: Column, stalled: Column
    ) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added, "stuck": stalled}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["n"] == sign) & (c["checksum"] == xxhash64(c["digest"]))
        )
        return array_distinct(pure_cells["digest"])

    def remove_decoded(state: Column, decoded: Column) -> Column:
        removed, added = decoded[0], decoded[1]
        entries = concat(
            state["cells"],
            _build_sketch_entries(removed, -1, width),
            _build_sketch_entries(added, 1, width),
        )
        return when(
            size(removed) + size(added) > 0,
            build_state(
                _sum_by_slot(entries),
                concat(state["removed"], removed),
                concat(state["added"], added),
                lit(False),
            ),
        ).otherwise(
            build_state(state["cells"], state["removed"], state["added"], lit(True))
        )

    def peel_once(state: Column, _: Column) -> Column:
        decoded = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(state["stuck"], state).otherwise(
            let(decoded, lambda d: remove_decoded(state, d))
        )

    empty_array = array().cast("array<bigint>")
    initial_state = build_state(difference, empty_array, empty_array, lit(False))
    return aggregate(
        sequence(lit(1), lit(_PEEL_ROUNDS_PER_ATTEMPT)), initial_state, peel_once
    )


def _reconcile(old: Column, new: Column, initial_width: int) -> Column:
    """Decode the set difference, retrying with wider sketches until one decodes completely."""
    widths = [initial_width]
    while widths[-1] < MAX_WIDTH:
        widths.append(widths[-1] * WIDTH_GROWTH_FACTOR)

    def try_decode(decoded: Column, width: Column) -> Column:
        def get_sketch(version: Column) -> Column:
            wider_sketch = sketch(version["digests"], width)
            return when(width == initial_width, version["cells"]).otherwise(
                wider_sketch
            )

        def get_result_if_complete(state: Column) -> Column:
            digest_cols = [
                sort_array(state[name]).alias(name) for name in ("removed", "added")
            ]
            return when(
                size(state["cells"]) == 0, struct(*digest_cols, width.alias("width"))
            )

        sketches = transform(array(old, new), get_sketch)
        difference = let(sketches, lambda pair: _subtract_sketches(pair[0], pair[1]))
        return coalesce(decoded, let(_peel(difference, width), get_result_if_complete))

    null_result = lit(None).cast(
        "struct<removed:array<bigint>, added:array<bigint>, width:bigint>"
    )
    return aggregate(array(*map(_bigint_literal, widths)), null_result, try_decode)


def _jaccard_similarity(n_paragraphs: Column, difference: Column) -> Column:
    intersection_size = n_paragraphs - size(difference["removed"])
    union_size = n_paragraphs + size(difference["added"])
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def _serialize_fingerprint(cells: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        hex_fields = [F.hex(cell[name]) for name in ("slot", "n", "digest", "checksum")]
        return concat_ws(".", *hex_fields)

    return concat(lit(f"{width}:"), array_join(transform(cells, serialize_cell), ","))


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(serialized: Column) -> Column:
        fields = transform(
            split(serialized, r"\."), lambda x: conv(x, 16, -10).cast("bigint")
        )
        return let(fields, lambda f: _build_cell(f[0], f[1].cast("int"), f[2], f[3]))

    cells = split(substring_index(fingerprint, ":", -1), ",")
    return transform(array_remove(cells, ""), parse_cell)
