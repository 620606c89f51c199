"""Maintenance, data quality and metrics queries for the message store."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logsluice.config.reader import ReaderConfig
from logsluice.operators import batching, store, traffic
from logsluice.plans.compact import compact_store, build_manifest
from logsluice.queries._inputs import stored_messages
from logsluice.sinks.records import read_records, write_records
from logsluice.sinks.tables import write_table
from logsluice.sources.tables import read_specs
from logsluice.storage import materialize, new_work_folder_path

# Default as-of timestamp for restart point lookups.
AS_OF = datetime(2024, 11, 1, tzinfo=UTC)


def last_message_per_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each stream's restart point: its latest message timestamped at or before ``now``."""
    return store.last_messages(stored_messages(spark, data_dir), now)


LAST_MESSAGES_SQL = f"""
select book, session_alias, seq_no, direction, message_ts, ts_nanos, coalesce(body, '') as body
from stored_messages where message_ts <= timestamptz '{AS_OF.isoformat()}'
qualify row_number() over (partition by book, session_alias
                           order by message_ts desc, ts_nanos desc, seq_no desc) = 1
"""


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance out-of-order timestamps so that they are non-decreasing within each stream."""
    return store.enforce_monotonic_timestamps(stored_messages(spark, data_dir))


REPAIRED_TIMESTAMPS_SQL = """
with timed as (
    select distinct book, session_alias, seq_no, {'ts': message_ts, 'nanos': ts_nanos} as own
    from stored_messages
), running as (
    select *, max(own) over (partition by book, session_alias order by seq_no) as fixed from timed
)
select book, session_alias, seq_no, fixed.ts as fixed_ts, fixed.nanos as fixed_nanos,
       fixed > own as repaired
from running
"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stream's sequence number gaps, caused by batches that never reached the store."""
    return store.find_sequence_gaps(stored_messages(spark, data_dir))


SEQUENCE_GAPS_SQL = """
select book, session_alias, lag(seq_no) over stream + 1 as first_missing,
       seq_no - 1 as last_missing, seq_no - first_missing as n_missing,
       lag(message_ts) over stream as ts_before, message_ts as ts_after
from stored_messages
window stream as (partition by book, session_alias order by seq_no)
qualify n_missing > 0
"""


def republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages republished with a new sequence number after a restart."""
    return store.find_republished_messages(stored_messages(spark, data_dir))


REPUBLISHED_SQL = """
select book, session_alias, seq_no, first(seq_no) over copies as original_seq_no,
       row_number() over copies - 1 as copy_no,
       epoch_us(stored_at) - epoch_us(first(stored_at) over copies) as delay_us
from (select distinct * from stored_messages)
window copies as (partition by book, session_alias, direction, message_ts, ts_nanos, body
                  order by seq_no)
qualify copy_no > 0
"""


def merge_streams_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each book's streams into a single numbered timeline for replay."""
    return store.build_book_timelines(stored_messages(spark, data_dir))


BOOK_TIMELINES_SQL = """
select book, session_alias, seq_no, row_number() over in_time as timeline_no,
       direction, message_ts, ts_nanos,
       epoch_us(message_ts) - epoch_us(lag(message_ts) over in_time) as wait_us
from (select distinct * from stored_messages)
window in_time as (partition by book order by message_ts, ts_nanos, session_alias, seq_no)
"""


def publish_group_batches(
    spark: SparkSession, data_dir: str, max_size: int = ReaderConfig.max_batch_size
) -> DataFrame:
    """Write the stored messages as group batches, partitioned by book and session group."""
    batches = batching.group_batches(stored_messages(spark, data_dir), max_size)
    return write_table(
        batches, new_work_folder_path(spark, "group-batches"), ["book", "session_group"]
    )


GROUP_BATCHES_SQL = """
with numbered as (
    select *, (row_number() over (partition by book, session_alias order by seq_no) - 1) // 100
              as batch_no
    from (select distinct * from stored_messages)
)
select book, session_alias as session_group, batch_no, count(*)::int as n_groups,
       list([{'seq_no': seq_no, 'direction': direction, 'body': coalesce(body, '')}]
            order by seq_no) as message_groups
from numbered group by all
"""


def batch_by_size_and_delay(
    spark: SparkSession,
    data_dir: str,
    max_size: int = ReaderConfig.max_batch_size,
    max_delay: timedelta = ReaderConfig.max_publication_delay,
) -> DataFrame:
    """Split each stream into batches bounded by ``max_size`` and ``max_delay``."""
    return batching.batches_by_size_and_delay(
        stored_messages(spark, data_dir), max_size, max_delay
    )


def decode_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode published CSV messages into cells, writing malformed bodies to a quarantine table."""
    specs = read_specs(spark, data_dir)
    table_col = col("table")
    decoded = store.parse_csv_bodies(stored_messages(spark, data_dir), specs)
    decoded = materialize(
        decoded.withColumn("body", when(table_col.isNull(), col("body"))), "csv"
    )
    write_table(
        decoded.filter(table_col.isNull()).drop(table_col),
        new_work_folder_path(spark, "malformed-csv"),
    )
    return store.explode_csv_cells(decoded)


def compact_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the store, and return the new table's manifest."""
    compacted = compact_store(
        stored_messages(spark, data_dir), new_work_folder_path(spark, "compacted")
    )
    return build_manifest(compacted)


STORE_MANIFEST_SQL = """
select book, session_alias, make_timestamp(epoch_us(message_ts))::date as message_day,
       count(*) as n_messages, min(seq_no) as min_seq_no, max(seq_no) as max_seq_no,
       coalesce(sum(strlen(body)), 0)::bigint as body_bytes
from (select distinct * from stored_messages) group by all
"""


def export_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages as JSON Lines and read the records back as a consumer would."""
    path = new_work_folder_path(spark, "records")
    write_records(stored_messages(spark, data_dir).drop("stored_at").distinct(), path)
    return read_records(spark, path)


MESSAGE_RECORDS_SQL = """
select distinct book, session_alias, seq_no, book || '/' || session_alias as record_key, direction,
       strftime(make_timestamp(epoch_us(message_ts)), '%Y-%m-%dT%H:%M:%S.%f')
           || printf('%03dZ', ts_nanos) as time_text,
       base64(encode(coalesce(body, ''))) as body_base64, log_timestamp
from stored_messages
"""


def message_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message volume and peak rate by day, stream and book."""
    return traffic.compute_traffic_rollup(stored_messages(spark, data_dir))


TRAFFIC_ROLLUP_SQL = """
with messages as (
    select distinct *, date_trunc('second', make_timestamp(epoch_us(message_ts))) as tick,
           tick::date as message_day
    from stored_messages
), ticks as (
    select book, session_alias, message_day, count(*) as n,
           count(*) filter (direction = 'FIRST') as n_first,
           count(*) filter (direction = 'SECOND') as n_second, sum(strlen(body)) as n_bytes
    from messages group by book, tick, rollup (session_alias, message_day)
)
select if(session_alias is null, 'BOOK', if(message_day is null, 'STREAM', 'DAY')) as grain,
       book, session_alias, message_day, sum(n)::bigint as n_messages,
       sum(n_first)::bigint as n_first, sum(n_second)::bigint as n_second,
       coalesce(sum(n_bytes), 0)::bigint as body_bytes, max(n) as peak_per_second
from ticks group by all
"""


def approx_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct message bodies per alias, daily and overall."""
    return traffic.estimate_distinct_bodies(stored_messages(spark, data_dir))


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between logging a line and storing its message."""
    return traffic.compute_publication_lag(stored_messages(spark, data_dir))
