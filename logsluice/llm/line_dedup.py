"""Exact and fuzzy line-level deduplication across a corpus.

Fuzzy matching uses the symmetric delete approach: two lines within edit distance k can be made
equal by deleting up to k characters from each. Deletion variants are hashed and joined, candidate
pairs are verified by edit distance, and the later line is dropped. Only built-in DataFrame
functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logsluice.llm.columns import evaluate_once, has_word, let, pack_row, unpack_row
from logsluice.llm.private_keys import count_private_keys
from logsluice.llm.staging import stage
from logsluice.session import get_parallelism

_DOCUMENT_KEY_COLUMNS = ["doc_order", "doc_key"]
_LINE_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "line_no"]
_MAX_BIGINT = 2**63 - 1


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 24
) -> DataFrame:
    """Remove lines from each ``text`` that are within ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. An edit is a
    single-character insertion, deletion or substitution. Lines shorter than ``min_fuzzy_chars``
    require an exact match, since one edit changes a large fraction of them. Lines with no words
    are always kept.

    Returns every input row with the deduplicated ``text``, plus ``n_lines`` and ``n_removed``,
    which count only lines containing a word. Null text stays null. Null ids sort last, and ties on
    id are broken by a hash of the text. Rows with the same id and text are treated as one document
    and get the same result. Output columns overwrite input columns of the same name. Empty input
    returns an empty DataFrame.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("Expected 0 <= max_edits < min_fuzzy_chars")
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_BIGINT)).alias("doc_order"),
        xxhash64("doc_id", "text").alias("doc_key"),
        pack_row(),
    )
    first_occurrences = stage(
        _find_first_occurrences(keyed_docs, max_edits, min_fuzzy_chars), "first-lines"
    )
    retained_positions = first_occurrences.select(*_LINE_POSITION_COLUMNS)
    if max_edits:
        candidates = stage(
            _with_text(_find_candidate_lines(first_occurrences), keyed_docs),
            "suspect-lines",
        )
        near_duplicates = stage(
            _find_near_duplicates(candidates, max_edits), "near-repeats"
        )
        retained_positions = retained_positions.exceptAll(near_duplicates)
    return _rebuild_documents(keyed_docs, retained_positions)


def _find_first_occurrences(
    keyed_docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Deduplicate exact matches, returning each distinct line's first position and anchors."""
    line, n_chars = col("line"), col("n_chars")
    return (
        keyed_docs.select(
            *_DOCUMENT_KEY_COLUMNS,
            posexplode(split("row.text", "\n")).alias("line_no", "line")
        )
        .filter(has_word(line))
        .withColumn("n_chars", length(line))
        .select(
            xxhash64(line).alias("digest"),
            xxhash64(n_chars, line).alias("second_digest"),
            struct(*_LINE_POSITION_COLUMNS).alias("place"),
            when(
                n_chars >= min_fuzzy_chars, _anchor_hashes(line, n_chars, max_edits)
            ).alias("anchors"),
        )
        .groupBy("digest", "second_digest")
        .agg(F.min("place").alias("place"), first("anchors").alias("anchors"))
        .select("digest", "place.*", "anchors")
    )


def _anchor_hashes(line: Column, n_chars: Column, max_edits: int) -> Column:
    """Return blocking keys (anchors) such that any two lines within ``max_edits`` share one.

    Split the shorter line into ``max_edits + 1`` segments. By the pigeonhole principle, at least
    one is unedited and also occurs in the other line, with a shift bounded by the number of edits
    on either side of it.
    """
    n_segments, anchors = max_edits + 1, []
    for length_diff in range(max_edits + 1):
        shorter_length = n_chars - length_diff
        bounds = [
            (shorter_length * i / n_segments).cast("int") for i in range(n_segments + 1)
        ]
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            remaining_edits = max_edits - i
            for shift in range(
                max(-i, length_diff - remaining_edits),
                min(i, length_diff + remaining_edits) + 1,
            ):
                segment = substring(line, start + shift + 1, end - start)
                anchors.append(xxhash64(shorter_length, lit(i), segment))
    return array(*anchors)


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Return lines that share an anchor with another line; only these can be near-duplicates."""
    eligible_lines = first_occurrences.filter(col("anchors").isNotNull())
    private_counts = count_private_keys(eligible_lines, "digest", "anchors")
    anchor_counts = eligible_lines.select(
        "digest", *_LINE_POSITION_COLUMNS, size("anchors").alias("n_anchors")
    )
    return anchor_counts.join(private_counts, "digest", "left").filter(
        ~col("n_anchors").eqNullSafe(col("n_private"))
    )


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_list("line_no").alias("line_nos")
    )


def _with_text(positions: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    line_nos_by_doc = stage(_collect_line_numbers(positions), "wanted-lines")
    selected_lines = let(
        split("row.text", "\n"),
        lambda lines: transform(
            "line_nos", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        ),
    )
    return (
        keyed_docs.join(line_nos_by_doc, _DOCUMENT_KEY_COLUMNS)
        .select(*_DOCUMENT_KEY_COLUMNS, inline(selected_lines))
        .select(struct(*_LINE_POSITION_COLUMNS).alias("place"), "line")
        .distinct()
    )


def deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per deletion variant of each line.

    ``place`` identifies the line, ``variant`` is the variant's hash and ``gaps`` encodes the
    deleted positions.

    A string's hash is the XOR of its (position, character) hashes. Deleting a character shifts the
    later ones left, so all single deletions can be derived from two cumulative XORs in time linear
    in the line length. A line feed is appended as a sentinel; deleting it represents no deletion.
    """
    variants = lines.repartition(get_parallelism(lines.sparkSession), "place").select(
        "place",
        concat("line", lit("\n")).alias("line"),
        lit(0).cast("bigint").alias("gaps"),
    )
    char_index = col("at")
    for _ in range(max_edits - 1):
        n_deleted = (char_index < length("line")).cast("int")
        variants = variants.withColumn("at", explode(sequence(lit(1), length("line"))))
        variants = variants.select(
            "place",
            overlay("line", lit(""), char_index, n_deleted).alias("line"),
            xxhash64("gaps", char_index * n_deleted).alias("gaps"),
        )

    def hash_char(position: Column) -> Column:
        return when(
            col("character") != "\n", xxhash64(position, "character")
        ).otherwise(0)

    char_hashes = variants.select(
        "place", "gaps", posexplode(split("line", "")).alias("at", "character")
    ).select(
        "place",
        "gaps",
        char_index,
        hash_char(char_index).alias("in_place"),
        hash_char(char_index - 1).alias("moved"),
    )
    line_window = Window.partitionBy("place", "gaps").orderBy(char_index)
    prefix_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_correction = bit_xor(col("in_place").bitwiseXOR(col("moved"))).over(
        prefix_window
    )
    variant_hash = (
        bit_xor("moved")
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(col("in_place"))
    )
    gaps = col("gaps").bitwiseXOR(
        when(col("in_place") != 0, char_index + 1).otherwise(0)
    )
    return char_hashes.select(
        "place", variant_hash.alias("variant"), gaps.alias("gaps")
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line.

    Lines with the same variant and gaps are equivalent as matches, so each line is joined only to
    the earliest of them. Because the lines are distinct, the size of a variant's group depends on
    the line length and the alphabet, not on the corpus size.
    """
    variant_count = count("*").over(Window.partitionBy("variant"))
    variants = deletion_variants(candidates, max_edits).withColumn(
        "n_holders", variant_count
    )
    shared_variants = stage(
        variants.filter(col("n_holders") > 1).drop("n_holders"), "shared-variants"
    )
    earliest_positions = shared_variants.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        shared_variants.join(earliest_positions, "variant")
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
        .distinct()
    )
    return (
        candidate_pairs.join(candidates, "place")
        .join(candidates.toDF("earlier", "earlier_line"), "earlier")
        .filter(_is_within_edit_distance(col("line"), col("earlier_line"), max_edits))
        .select("place.*")
    )


def _is_within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether the edit distance between ``a`` and ``b`` is at most ``max_edits``.

    ``levenshtein`` takes quadratic time even with a threshold. This check is linear in the string
    length: it skips to the first mismatch and tries a substitution, deletion and insertion there.
    """
    if max_edits == 0:
        return a == b

    def try_edits(mismatch_pos: Column) -> Column:
        substitution, deletion, insertion = (
            _is_within_edit_distance(
                substr(a, mismatch_pos + skip_a),
                substr(b, mismatch_pos + skip_b),
                max_edits - 1,
            )
            for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
        )
        return (mismatch_pos == 0) | substitution | deletion | insertion

    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    return let(array_position(char_matches, False).cast("int"), try_edits)


def _rebuild_documents(
    keyed_docs: DataFrame, retained_positions: DataFrame
) -> DataFrame:
    line_nos = coalesce("line_nos", array().cast("array<int>"))

    def build_result(lines: Column, blank_line_nos: Column) -> Column:
        retained_lines = transform(
            sort_array(concat(line_nos, blank_line_nos)), lambda i: lines[i]
        )
        n_lines = size(lines) - size(blank_line_nos)
        return struct(
            array_join(retained_lines, "\n").alias("text"), n_lines.alias("n_lines")
        )

    def rebuild_with_blanks(lines: Column) -> Column:
        blank_line_nos = F.filter(
            sequence(lit(0), size(lines) - 1), lambda i: ~has_word(lines[i])
        )
        return let(blank_line_nos, lambda indices: build_result(lines, indices))

    text = col("row.text")
    rebuilt_docs = keyed_docs.join(
        stage(_collect_line_numbers(retained_positions), "kept-lines"),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    ).withColumn(
        "outcome",
        evaluate_once(
            when(text.isNotNull(), let(split(text, "\n"), rebuild_with_blanks))
        ),
    )
    n_lines = zeroifnull(col("outcome.n_lines")).cast("bigint")
    count_cols = {"n_lines": n_lines, "n_removed": n_lines - size(line_nos)}
    return unpack_row(rebuilt_docs, {"text": col("outcome.text"), **count_cols})
