"""Run history queries over the reader event table."""

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import run_history
from logsluice.queries._inputs import stored_messages
from logsluice.sources.tables import read_table


def run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and corrupted sources per run and report the most frequent root cause."""
    return run_history.summarize_run_failures(
        read_table(spark, data_dir, "reader_events")
    )


RUN_FAILURES_SQL = """
with events as (
    select distinct * from reader_events
), failures as (
    select parent_id, event_type, started_at,
           [text for text in body if text is not null][-1] as cause
    from events where event_type in ('Error', 'CorruptedSource')
), top as (
    select parent_id, cause, count(*) as n from failures where cause is not null
    group by parent_id, cause
    qualify row_number() over (partition by parent_id order by n desc, cause) = 1
)
select run.event_id, run.book, count(*) filter (failures.event_type = 'Error') as n_errors,
       count(*) filter (failures.event_type = 'CorruptedSource') as n_corrupted,
       min(failures.started_at) as first_failure_at, top.cause as top_cause,
       coalesce(top.n, 0) as n_top_cause
from events run
left join failures on failures.parent_id = run.event_id
left join top on top.parent_id = run.event_id
where run.event_type = 'ReaderRun' group by all
"""


def restart_points_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored message that each past run should have resumed from, per alias."""
    events = read_table(spark, data_dir, "reader_events")
    return run_history.get_run_restart_points(events, stored_messages(spark, data_dir))


RUN_RESTART_POINTS_SQL = """
with runs as (
    select distinct event_id, unnest(string_split(event_name[16:], ',')) as session_alias, book,
           started_at
    from reader_events where event_type = 'ReaderRun' and starts_with(event_name, 'Log reader for ')
)
select runs.*, seq_no, message_ts, ts_nanos
from runs left join stored_messages stored
    on stored.book = runs.book and stored.session_alias = runs.session_alias
    and stored_at <= started_at and message_ts <= started_at
where runs.session_alias <> ''
qualify row_number() over (partition by event_id, runs.session_alias
                           order by message_ts desc, ts_nanos desc, seq_no desc) = 1
"""


def event_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's root, depth and subtree failure count."""
    return run_history.build_event_trees(read_table(spark, data_dir, "reader_events"))


EVENT_TREES_SQL = """
with recursive events as (
    select distinct event_id, parent_id, event_status,
           coalesce(parent_id not in (select event_id from reader_events), false) as orphaned
    from reader_events
), paths as (
    select event_id, event_status, [event_id] as path
    from events where parent_id is null or orphaned
    union all
    select events.event_id, events.event_status, list_append(path, events.event_id)
    from paths join events on events.parent_id = paths.event_id
), subtrees as (
    select event_id, count(*) as n_subtree, count(*) filter (event_status = 'FAILED') as n_failed
    from (select unnest(path) as event_id, event_status from paths) group by all
)
select event_id, orphaned, path[1] as root_id, (len(path) - 1)::int as tree_depth,
       n_subtree, n_failed
from events left join paths using (event_id) left join subtrees using (event_id)
"""
