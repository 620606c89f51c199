"""Monitoring queries that check log line completeness and validate alias routing and parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsluice.operators import monitoring, neighbours
from logsluice.operators.routing import build_routing_report
from logsluice.queries._inputs import load_lines_and_specs
from logsluice.sources.tables import read_table


def route_files_to_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file-to-alias mapping, including unrouted files and idle aliases."""
    return build_routing_report(*load_lines_and_specs(spark, data_dir))


ROUTING_REPORT_SQL = """
with files as (select file_name, count(distinct line_pos) as n_lines from log_lines group by all)
select file_name, session_alias,
       if(file_name is null, 'IDLE', if(session_alias is null, 'UNROUTED', 'ROUTED'))
           as route_status,
       coalesce(n_lines, 0) as n_lines,
       count(file_name || session_alias) over (partition by file_name)::int as n_aliases
from files full join alias_specs on regexp_full_match(file_name, path_filter)
"""


def unknown_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collector tags that have no configured alias."""
    return monitoring.find_unknown_aliases(*load_lines_and_specs(spark, data_dir))


UNKNOWN_ALIASES_SQL = """
select session_alias, count(*) as n_lines, count(distinct file_name) as n_files,
       min(read_at) as first_read_at, max(read_at) as last_read_at,
       'Unknown alias ''' || session_alias || '''. No configuration found' as error_text
from (select distinct * from log_lines)
where session_alias not in (select session_alias from alias_specs) group by session_alias
"""


def missing_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of log file lines that are missing from the line table."""
    return neighbours.find_missing_ranges(read_table(spark, data_dir, "log_lines"))


MISSING_RANGES_SQL = """
select file_name,
       lag(line_pos, 1, 0) over (partition by file_name order by line_pos) + 1 as first_missing,
       line_pos - 1 as last_missing, line_pos - first_missing as n_missing
from log_lines where line_pos >= 1 qualify n_missing > 0
"""


def error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERROR line with two lines of context before and after it."""
    lines = read_table(spark, data_dir, "log_lines")
    return neighbours.get_context_lines(lines, col("line").contains(" ERROR "), reach=2)


ERROR_CONTEXT_SQL = """
select near.file_name, near.line_pos, near.line, hit.line_pos as hit_pos,
       (near.line_pos - hit.line_pos)::int as distance
from log_lines near join log_lines hit
    on hit.file_name = near.file_name and abs(near.line_pos - hit.line_pos) <= 2
where contains(hit.line, ' ERROR ')
qualify row_number() over (partition by near.file_name, near.line_pos
                           order by abs(distance), hit_pos) = 1
"""


def line_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emitted, dropped, skipped and failed lines per alias."""
    return monitoring.outcome_counts(*load_lines_and_specs(spark, data_dir))


def detect_zone_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases whose log timestamps are consistently offset from the read time."""
    return monitoring.detect_timezone_skew(*load_lines_and_specs(spark, data_dir))


def frequent_dropped_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alias's most common dropped line templates, to show what its regexes miss."""
    return monitoring.summarize_dropped_patterns(
        *load_lines_and_specs(spark, data_dir), min_share=0.015
    )


def sample_lines_per_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 lines per alias and outcome for manual review."""
    return monitoring.sample_per_outcome(
        *load_lines_and_specs(spark, data_dir), size=20
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per alias and hour, flagging outliers against the median for that hour of day."""
    return monitoring.score_hourly_anomalies(
        *load_lines_and_specs(spark, data_dir), threshold=5
    )


HOURLY_ANOMALIES_SQL = """
with lines as (
    select distinct file_name, line_pos, floor(epoch(read_at) / 3600)::bigint as hour_no
    from log_lines
), routes as (
    select file_name, session_alias from (select distinct file_name from lines)
    join alias_specs on regexp_full_match(file_name, path_filter)
), counts as (
    select session_alias, hour_no, count(*) as n from lines join routes using (file_name)
    group by all
), grid as (
    select session_alias, hour_no
    from (select distinct session_alias from routes),
         (select midnight + unnest(range(24)) as hour_no
          from (select distinct floor(hour_no / 24)::bigint * 24 as midnight from lines))
), usual as (
    select session_alias, hour_no, coalesce(n, 0) as n_lines,
           median(n_lines) over (partition by session_alias, hour_no % 24) as usual_lines
    from grid left join counts using (session_alias, hour_no)
)
select session_alias, to_timestamp(hour_no * 3600) as hour_start, n_lines, usual_lines,
       median(abs(n_lines - usual_lines)) over (partition by session_alias, hour_no % 24) as spread,
       (n_lines - usual_lines) / greatest(spread, 1) as score, abs(score) > 5 as anomalous
from usual
"""
