"""Recovery strategies for resuming after read offsets are lost, without publishing duplicates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from logsluice.config.aliases import Specs, validate_specs
from logsluice.config.reader import ReaderConfig
from logsluice.operators.files import reading_order
from logsluice.operators.parsing import MESSAGE_FIELDS, messages_of, parse_lines
from logsluice.operators.publishing import (
    filter_after_restart_points,
    number_messages,
    get_restart_points,
)
from logsluice.operators.routing import LINE_KEY, broadcast_alias_table
from logsluice.operators.running import Ordering
from logsluice.sinks.tables import BY_ALIAS, PartitionedTable, write_table
from logsluice.storage import cached, materialize

STORE_SCHEMA = """
    session_alias string, seq_no bigint, direction string, body string, raw_ts string,
    ts timestamp, ts_nanos int"""

_CONTENT_KEY = [*BY_ALIAS, "content"]


def resume_from_store(
    lines: DataFrame,
    config: ReaderConfig,
    stored_messages: DataFrame,
    path: str,
    now: datetime | None = None,
) -> DataFrame:
    """Write the messages newer than each alias's last stored message, continuing its sequence.

    If ``config.sync_with_store`` is disabled, the store is not read and every alias starts at 1.
    """
    specs = validate_specs(config.aliases)
    history = stored_messages.filter(lit(config.sync_with_store))
    restart_points = get_restart_points(history, specs, config.book, now)
    extracted = messages_of(parse_lines(lines, specs))
    with cached(filter_after_restart_points(extracted, restart_points)) as new_messages:
        seq_no = (col("last_seq_no") + col("seq_no")).alias("seq_no")
        sequenced = number_messages(new_messages).select(*extracted.columns, seq_no)
        return write_table(sequenced, path, BY_ALIAS, arranged=True)


def merge_new_messages(lines: DataFrame, specs: Specs, path: str) -> DataFrame:
    """Extract all messages, insert those not yet in the table, and return the full table.

    The merge key is alias, line key and item number. ``first_run`` is the run that inserted a row.
    """
    schema = (
        f"session_alias string, file_name string, line_pos bigint, {MESSAGE_FIELDS}"
    )
    table = PartitionedTable(lines.sparkSession, path, schema, "first_run", BY_ALIAS)
    messages = messages_of(parse_lines(lines, validate_specs(specs)))
    new_messages = messages.join(
        table.read(), ["session_alias", *LINE_KEY, "item_no"], "left_anti"
    )
    table.add(table.next_number(), new_messages)
    return table.read().withColumn("first_run", col("first_run").cast("int"))


def append_missing_messages(messages: DataFrame, path: str) -> DataFrame:
    """Append missing messages to a store that has no file positions, and return the full store.

    Each alias's last stored message is matched by timestamp and body: if the store holds m such
    messages, it is the m-th match in reading order. All messages after it are appended, regardless
    of timestamp. ``run_no`` is the run that stored a message.
    """
    store = PartitionedTable(
        messages.sparkSession, path, STORE_SCHEMA, "run_no", BY_ALIAS
    )
    if store.parts():
        missing = _filter_after_last_stored(messages, store.read())
    else:
        with cached(messages):
            missing = _assign_sequence_numbers(messages)
    store.add(store.next_number(), missing, arranged=True)
    return store.read().withColumn("run_no", col("run_no").cast("int"))


def _filter_after_last_stored(
    messages: DataFrame, stored_messages: DataFrame
) -> DataFrame:
    """Return the messages after each alias's last stored message, continuing its sequence."""
    last_stored = materialize(_get_last_stored_messages(stored_messages), "last-stored")
    with cached(messages):
        sequenced = _assign_sequence_numbers(
            _drop_before_first_match(messages, last_stored)
        )
    resume_positions = materialize(
        _locate_last_stored(last_stored, sequenced), "resume-places"
    )
    if unmatched := last_stored.join(
        broadcast_alias_table(resume_positions), "session_alias", "left_anti"
    ).take(1):
        alias = unmatched[0].session_alias
        raise LookupError(f"The last stored message of '{alias}' is not in the logs")

    seq_offset = col("seq_no") - zeroifnull("place")
    return (
        sequenced.join(broadcast_alias_table(resume_positions), "session_alias", "left")
        .filter(seq_offset > 0)
        .withColumn("seq_no", zeroifnull("last_seq_no") + seq_offset)
        .select(*sequenced.columns)
    )


def _assign_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Assign sequence numbers starting at 1 and select the ``STORE_SCHEMA`` columns."""
    columns = StructType.fromDDL(STORE_SCHEMA).names
    return materialize(number_messages(messages).select(*columns), "numbered-messages")


def _get_last_stored_messages(stored_messages: DataFrame) -> DataFrame:
    """Return each alias's ``last_seq_no``, its ``content`` and its ``rank`` among duplicates."""
    stored_messages = stored_messages.select(*BY_ALIAS, "seq_no", _content_key())
    last_content = stored_messages.groupBy(*BY_ALIAS).agg(
        max_by("content", "seq_no").alias("content")
    )
    return (
        stored_messages.join(broadcast_alias_table(last_content), _CONTENT_KEY)
        .groupBy(*_CONTENT_KEY)
        .agg(F.max("seq_no").alias("last_seq_no"), count("*").alias("rank"))
    )


def _drop_before_first_match(messages: DataFrame, last_stored: DataFrame) -> DataFrame:
    """Drop each alias's messages before the first content match with its last stored message.

    They are neither missing nor needed to find the resume position, so they need no numbering.
    """
    position = struct(*reading_order(), "line_pos", "item_no")
    matches = _match_last_stored_content(
        messages, last_stored, position.alias("position")
    )
    start_positions = matches.groupBy(*BY_ALIAS).agg(F.min("position").alias("_start"))
    start_positions = materialize(start_positions, "resume-starts")
    return (
        messages.join(broadcast_alias_table(start_positions), "session_alias", "left")
        .filter(col("_start").isNull() | (position >= col("_start")))
        .drop("_start")
    )


def _locate_last_stored(last_stored: DataFrame, sequenced: DataFrame) -> DataFrame:
    """Return each alias's ``last_seq_no`` and that message's position (``place``) in ``sequenced``.

    Aliases whose last stored message is not found are omitted.
    """
    candidates = materialize(
        _match_last_stored_content(sequenced, last_stored, "seq_no"),
        "resume-candidates",
    )
    ranked = Ordering.by_position(BY_ALIAS, "seq_no").with_rank(candidates, "rank")
    matched = ranked.join(broadcast_alias_table(last_stored), [*BY_ALIAS, "rank"])
    return matched.select(*BY_ALIAS, "last_seq_no", col("seq_no").alias("place"))


def _match_last_stored_content(
    messages: DataFrame, last_stored: DataFrame, column: str | Column
) -> DataFrame:
    """Return the alias and ``column`` of messages matching their alias's last stored content."""
    keyed = messages.select(*BY_ALIAS, column, _content_key())
    return keyed.join(
        broadcast_alias_table(last_stored), _CONTENT_KEY, "left_semi"
    ).drop("content")


def _content_key() -> Column:
    """Build the join key for matching messages by content. The struct makes equality null-safe."""
    return struct("ts", "ts_nanos", "body").alias("content")
