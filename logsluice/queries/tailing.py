"""Tailing jobs that replay the full file change journal as a stream."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from logsluice.config.aliases import validate_specs, apply_edits
from logsluice.config.reader import ReaderConfig
from logsluice.operators.line_assembly import LINE_SCHEMA
from logsluice.operators.line_cursor import APPEND, LineAssemblyOptions
from logsluice.operators.running import Ordering
from logsluice.operators.store import body_bytes
from logsluice.operators.write_pauses import summarize_mid_line_pauses
from logsluice.queries._inputs import stored_messages
from logsluice.queries.store import AS_OF
from logsluice.sinks.tables import PartitionedTable
from logsluice.sources.changes import ChangeSource
from logsluice.sources.tables import read_latest_spec_edits, read_specs, read_table
from logsluice.storage import new_work_folder_path
from logsluice.streaming.control import CONTINUOUS_POLL_INTERVAL
from logsluice.streaming.feeds import TableReplay
from logsluice.streaming.reader import Depth, LogReader
from logsluice.streaming.tailer import LineSink, Tailer

_LINE_KEY = ("file_key", "file_epoch", "byte_offset")


def tail_log_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract messages from all terminated lines, handling appends, truncations and renames."""
    reader = _read_journal(spark, data_dir, Depth.MESSAGES)
    return reader.messages.read().drop("file_name", "change_id", "poll_no")


def tail_restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and rejected lines per alias and file across a checkpoint restart."""
    reader = _read_journal(spark, data_dir, Depth.MESSAGES, restart_after=1)
    group_keys = ["session_alias", "file_key"]
    messages = reader.messages.read().select(*group_keys, body_bytes().alias("n_bytes"))
    rejected = reader.errors.read().select(*group_keys, "error_type")
    return (
        messages.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("n_bytes").alias("n_messages"),
            zeroifnull(F.sum("n_bytes")).alias("body_bytes"),
            count("error_type").alias("n_rejected"),
        )
    )


def stream_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-alias sequence numbers while tailing, preserving them across a restart."""
    reader = _read_journal(spark, data_dir, Depth.SEQUENCE_NUMBERS, restart_after=1)
    return reader.messages.read().select(
        "session_alias", *_LINE_KEY, "item_no", "change_id", "seq_no"
    )


def tail_continuous_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full service to the end of the journal, shut it down and summarize its batches.

    It polls at least every five seconds and publishes at most 100 batches per second per alias.
    """
    specs = read_specs(spark, data_dir)
    config = ReaderConfig(specs, allow_truncate=True, max_batches_per_second=100)
    reader = LogReader(spark, config, new_work_folder_path(spark, "service"))
    journal = _create_journal_replay(spark, data_dir, n_slices=2)
    journal.play(reader.follow(journal.stream()))
    reader.finish_journal()
    return reader.outbox.batches.read().select(
        *("book", "session_alias", "poll_no", "wave", "batch_no"),
        array_min("messages.seq_no").alias("first_seq_no"),
        size("messages").alias("n_messages"),
    )


def tail_resume_from_store(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Resume a reader with no saved state from the message store and return what it publishes.

    The messages are read back from the published group batches.
    """
    config = _build_catch_up_config(spark, data_dir, use_transport=True)
    reader = LogReader(spark, config, new_work_folder_path(spark, "resumed-reader"))
    reader.continue_from(stored_messages(spark, data_dir), now)
    journal = _create_journal_replay(spark, data_dir, n_slices=2)
    journal.play(reader.follow(journal.stream()))
    batches = reader.outbox.batches.read()
    messages = batches.select(
        "book", "session_group", inline(flatten("message_groups"))
    )
    return messages.select("book", "session_group", "seq_no", "direction", "body_utf8")


def tail_leave_last_file_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alias's lines and messages without flushing its last file's unterminated line."""
    config = _build_catch_up_config(spark, data_dir, leave_last_file_open=True)
    config = replace(config, stale_timeout=ReaderConfig.stale_timeout)
    output_dir = new_work_folder_path(spark, "reader")
    lines = PartitionedTable(
        spark, f"{output_dir}/lines", f"{LINE_SCHEMA}, session_alias string"
    )
    reader = LogReader(spark, config, output_dir, Depth.MESSAGES, on_lines=lines.add)
    journal = _create_journal_replay(spark, data_dir, n_slices=2)
    journal.play(reader.follow(journal.stream()))
    reader.finish_journal()

    join_keys = ["session_alias", *_LINE_KEY]
    sorted_items = sort_array(collect_list(struct("item_no", "body")))
    bodies = (
        reader.messages.read()
        .groupBy(*join_keys)
        .agg(sorted_items["body"].alias("bodies"))
    )
    joined = lines.read().join(bodies, join_keys, "left")
    return joined.select(
        *join_keys, "line", "stale", coalesce("bodies", array()).alias("bodies")
    )


def tail_reconfigure_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the reader halfway with the spec edits applied and return both runs' messages."""
    config = _build_catch_up_config(spark, data_dir)
    changes = read_table(spark, data_dir, "file_changes")
    edited_specs = validate_specs(
        apply_edits(config.aliases, read_latest_spec_edits(spark, data_dir))
    )
    split_points = _get_midpoint_change_ids(changes)
    journal = TableReplay(
        spark, data_dir, "file_changes", col("change_id"), cuts=split_points
    )
    output_dir = new_work_folder_path(spark, "reader")

    first_reader = LogReader(spark, config, output_dir, Depth.MESSAGES)
    journal.play(first_reader.follow(journal.stream()), n_slices=len(split_points))
    run_no = when(col("poll_no") < first_reader.messages.next_number(), 1).otherwise(2)

    second_reader = LogReader(
        spark, replace(config, aliases=edited_specs), output_dir, Depth.MESSAGES
    )
    second_reader.take_over_from(config.aliases, changes)
    journal.play(second_reader.follow(journal.stream()))
    messages = second_reader.messages.read().withColumn("run_no", run_no)
    return messages.drop("file_name", "change_id", "poll_no")


def tail_appended_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every terminated line with the change ID of the append that completed it."""
    _, sink = _create_line_tailer(_create_journal_replay(spark, data_dir))
    return sink.lines.read().select(*_LINE_KEY, "line", "change_id")


def tail_release_stale_lines(
    spark: SparkSession,
    data_dir: str,
    stale_timeout: timedelta = ReaderConfig.stale_timeout,
) -> DataFrame:
    """Return all lines, including unterminated lines flushed after their file went idle."""
    tailer, sink = _create_line_tailer(
        _create_journal_replay(spark, data_dir),
        rules=LineAssemblyOptions(max_pause=stale_timeout),
    )
    tailer.release_rests()
    return sink.lines.read().select(*_LINE_KEY, "line", "stale")


def tail_reject_truncated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop tailing files on truncation and report the bytes read and rejected per file."""
    tailer, _ = _create_line_tailer(
        _create_journal_replay(spark, data_dir),
        rules=LineAssemblyOptions(allow_truncate=False),
    )
    return tailer.positions.read().select(
        "file_key",
        when(col("stop_change_id").isNull(), "OK")
        .otherwise("STOPPED")
        .alias("file_status"),
        *("stop_change_id", "bytes_read", "n_lines", "bytes_refused"),
    )


def tail_follow_renamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name history, line count and size across rotations, from tailer state."""
    tailer, _ = _create_line_tailer(_create_journal_replay(spark, data_dir))
    return tailer.positions.read().select(
        "file_key",
        array_prepend("later_names", col("first_name")).alias("name_history"),
        *("deleted", "n_lines", "n_after_rename", "size_bytes"),
    )


def tail_rate_limited(
    spark: SparkSession, data_dir: str, backlog_fraction: float = 1 / 8
) -> DataFrame:
    """Return each line's poll number, capping polls at ``backlog_fraction`` of the full backlog."""
    appends = read_table(spark, data_dir, "file_changes").filter(
        col("change_kind") == APPEND
    )
    backlog_bytes = appends.agg(F.sum(length("payload"))).first()[0] or 1
    byte_limit = math.ceil(backlog_bytes * backlog_fraction)
    journal = _create_journal_replay(spark, data_dir, n_slices=1)
    _, sink = _create_line_tailer(
        journal, ChangeSource.on_demand, max_bytes_per_poll=byte_limit
    )
    return sink.lines.read().select(*_LINE_KEY, "n_bytes", "poll_no")


def tune_stale_timeout(
    spark: SparkSession,
    data_dir: str,
    stale_timeout: timedelta = ReaderConfig.stale_timeout,
) -> DataFrame:
    """Report the count and duration of mid-line write pauses per alias, to tune the stale timeout."""
    specs = read_specs(spark, data_dir)
    return summarize_mid_line_pauses(
        read_table(spark, data_dir, "file_changes"), specs, stale_timeout
    )


MID_LINE_PAUSES_SQL = """
with named as (
    select *, first(file_name) over (partition by file_key order by change_id) as first_name,
           case change_kind when 'APPEND' then hex(payload) when 'TRUNCATE' then '0A' end as digits
    from file_changes
), pauses as (
    select first_name, epoch_us(changed_at) - epoch_us(lag(changed_at) over file) as pause_us
    from named where digits <> ''
    window file as (partition by file_key order by change_id)
    qualify left(digits, 2) not in ('0A', '0D')
        and right(lag(digits) over file, 2) not in ('0A', '0D')
)
select session_alias, count(*) as n_pauses, count(*) filter (pause_us > 1000000) as n_too_long,
       max(pause_us) as max_pause_us
from pauses join alias_specs on regexp_full_match(first_name, path_filter) group by all
"""


def _build_catch_up_config(
    spark: SparkSession, data_dir: str, **settings
) -> ReaderConfig:
    """Build a config that polls continuously, allows truncation and emits only terminated lines."""
    specs = read_specs(spark, data_dir)
    return ReaderConfig(
        specs,
        poll_interval=CONTINUOUS_POLL_INTERVAL,
        stale_timeout=None,
        allow_truncate=True,
        **settings,
    )


def _get_midpoint_change_ids(changes: DataFrame) -> list[int]:
    """Return the last change ID in the first half as a list, which is empty if that half is."""
    change_ids = changes.select("change_id")
    ranked = Ordering.sampled(change_ids, [], ["change_id"]).with_rank(
        change_ids, "rank"
    )
    return [
        row.change_id
        for row in ranked.filter(col("rank") == change_ids.count() // 2).collect()
    ]


def _create_journal_replay(
    spark: SparkSession, data_dir: str, n_slices: int = 3
) -> TableReplay:
    return TableReplay(spark, data_dir, "file_changes", col("change_id"), n_slices)


def _create_line_tailer(
    journal: TableReplay,
    source_factory: Callable[[DataFrame], ChangeSource] = ChangeSource.of,
    **options,
) -> tuple[Tailer, LineSink]:
    spark = journal.spark
    output_dir = new_work_folder_path(journal.spark, "tailed-lines")
    sink = LineSink(spark, output_dir)
    tailer = Tailer(spark, f"{output_dir}/state", sink, **options)
    journal.play(
        tailer.start(source_factory(journal.stream()), CONTINUOUS_POLL_INTERVAL)
    )
    return tailer, sink


def _read_journal(
    spark: SparkSession, data_dir: str, depth: Depth, restart_after: int | None = None
) -> LogReader:
    """Replay the full journal, optionally restarting the reader after ``restart_after`` polls."""
    config = _build_catch_up_config(spark, data_dir)
    journal = _create_journal_replay(spark, data_dir)
    output_dir = new_work_folder_path(spark, "reader")
    if restart_after:
        initial_reader = LogReader(spark, config, output_dir, depth)
        journal.play(initial_reader.follow(journal.stream()), restart_after)
    reader = LogReader(spark, config, output_dir, depth)
    journal.play(reader.follow(journal.stream()))
    return reader
