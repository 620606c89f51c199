"""Queries that inspect and order whole log files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logsluice.config.reader import ReaderConfig
from logsluice.operators import files
from logsluice.operators.copies import find_prefix_duplicates
from logsluice.plans.ingest import quarantine_corrupted_files
from logsluice.queries._inputs import load_files_and_specs
from logsluice.sources.tables import read_table
from logsluice.storage import new_work_folder_path

# File name sort keys: the rotation counter, the start time, and the suffix from the first dot.
NAME_KEYS = [
    files.FileNameSortKey("NUMBER", r"\d+(?=\.[^.]*$)"),
    files.FileNameSortKey("TIME", r"\d{8}-\d{4}", time_format="yyyyMMdd-HHmm"),
    files.FileNameSortKey("STRING", r"\..*"),
]


def order_stream_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each alias's files in reading order, flagging out-of-order modification times."""
    return files.files_in_reading_order(*load_files_and_specs(spark, data_dir))


READING_ORDER_SQL = """
select session_alias, file_name, row_number() over earlier as file_no,
       octet_length(file_bytes) as n_bytes,
       coalesce(sum(octet_length(file_bytes)) over earlier, 0)::bigint as bytes_before,
       coalesce(max(modified_at) over earlier > modified_at, false) as out_of_time
from log_files join alias_specs on regexp_full_match(file_name, path_filter)
window earlier as (partition by session_alias order by lower(file_name), file_name
                   rows between unbounded preceding and 1 preceding)
"""


def order_files_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each alias's files by numeric, time and string sort keys extracted from their names."""
    return files.files_by_name_key(*load_files_and_specs(spark, data_dir), NAME_KEYS)


NAME_KEY_ORDER_SQL = r"""
with cut as (
    select session_alias, file_name,
           regexp_extract(file_name, '(\d+)\.[^.]*$', 1) as digits,
           regexp_extract(file_name, '\d{8}-\d{4}') as stamp
    from log_files join alias_specs on regexp_full_match(file_name, path_filter)
), keyed as (
    select session_alias, file_name, unnest(['NUMBER', 'TIME', 'STRING']) as compare_as,
           unnest([if(length(digits) between 1 and 38, digits, null),
                   if(try_strptime(stamp, '%Y%m%d-%H%M') is null, null, stamp),
                   nullif(regexp_extract(file_name, '\..*'), '')]) as sort_key
    from cut
)
select session_alias, compare_as, file_name, sort_key,
       row_number() over (
           partition by session_alias, compare_as
           order by if(compare_as = 'NUMBER', lpad(sort_key, 38, '0'), sort_key) nulls first,
                    file_name) as file_no,
       count(*) over (partition by session_alias, compare_as) + 1 - file_no as reversed_no
from keyed
"""


def hold_open_last_files(
    spark: SparkSession,
    data_dir: str,
    stale_timeout: timedelta = ReaderConfig.stale_timeout,
) -> DataFrame:
    """Classify each alias's files as finished or open and compute their readable byte counts."""
    return files.file_states(*load_files_and_specs(spark, data_dir), stale_timeout)


FILE_STATES_SQL = """
select session_alias, file_name,
       case when row_number() over (partition by session_alias
                                    order by lower(file_name) desc, file_name desc) = 1
                then 'OPEN_LAST'
            when epoch_us(newest) - epoch_us(modified_at) > 1000000 then 'FINISHED'
            else 'OPEN_FRESH' end as file_state,
       length(regexp_replace(hex(file_bytes), '^(..)*0[AD]', '')) // 2 as rest_bytes,
       octet_length(file_bytes) - if(file_state = 'FINISHED', 0, rest_bytes) as readable_bytes
from (select *, max(modified_at) over () as newest from log_files)
join alias_specs on regexp_full_match(file_name, path_filter)
"""


def detect_corrupted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with invalid UTF-8 and their first invalid line, one row per matching alias."""
    output_path = new_work_folder_path(spark, "corrupted")
    return quarantine_corrupted_files(
        *load_files_and_specs(spark, data_dir), output_path
    ).select(
        *("session_alias", "file_name", "n_lines", "n_bad_lines"),
        col("line_pos").alias("first_bad_pos"),
        F.hex("bad_bytes").alias("first_bad_hex"),
    )


def profile_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's encoding, line endings and line lengths to help configure a reader."""
    return files.profile_files(read_table(spark, data_dir, "log_files"))


def find_resynced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that were re-fetched under another name and would be published twice."""
    return find_prefix_duplicates(read_table(spark, data_dir, "log_files"))


COVERED_FILES_SQL = """
with content as (
    select file_name, hex(file_bytes) as digits, octet_length(file_bytes) as n_bytes
    from log_files where octet_length(file_bytes) > 0
), best as (
    select own.file_name, other.file_name as kept_file, own.n_bytes, other.n_bytes as kept_bytes
    from content own join content other on starts_with(other.digits, own.digits)
    qualify row_number() over (partition by own.file_name
                               order by other.n_bytes desc, other.file_name) = 1
)
select *, if(n_bytes = kept_bytes, 'EQUAL', 'SHORTER') as copy_kind
from best where kept_file <> file_name
"""
