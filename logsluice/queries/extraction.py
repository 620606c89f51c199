"""Queries that run message extraction, or its individual steps, on the collected log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsluice.operators import extraction, fix, neighbours, parsing
from logsluice.operators.routing import deduplicate_lines
from logsluice.plans.extract import extract_to_tables
from logsluice.queries._inputs import load_lines_and_specs
from logsluice.sinks.tables import BY_ALIAS, write_table
from logsluice.sources.tables import read_table
from logsluice.storage import new_work_folder_path

WORD_AND_NUMBER_PATTERN = r"(\S+)\s(?<number>\d+)"
KEY_AND_VALUE_PATTERN = r"(\w+)=(\S+)?"


def extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages of all aliases; failing lines go to an error table."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    return extract_to_tables(
        lines, specs, new_work_folder_path(spark, "extraction")
    ).messages


def parse_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's outcome, bodies and timestamp, parsed with its collector-tagged alias."""
    return extraction.parse_tagged(*load_lines_and_specs(spark, data_dir))


def extract_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one CSV document per line emitted by an alias with group joining enabled."""
    messages = extraction.csv_messages(*load_lines_and_specs(spark, data_dir))
    return write_table(messages, new_work_folder_path(spark, "csv-messages"), BY_ALIAS)


def quarantine_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines with a missing or unparsable timestamp, with the error reason."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    errors = parsing.extract_errors(parsing.parse_lines(lines, specs), specs)
    return write_table(errors, new_work_folder_path(spark, "errors"))


def skip_before_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages filtered out by each alias's ``skip_before`` cutoff."""
    lines, specs = load_lines_and_specs(spark, data_dir)
    parsed = parsing.parse_lines(
        lines, tuple(spec for spec in specs if spec.skip_before)
    )
    skipped = parsing.messages_of(parsed, outcome=parsing.SKIPPED_BEFORE)
    return write_table(skipped, new_work_folder_path(spark, "backfill"), BY_ALIAS)


def classify_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed line's direction, flagging lines that match both patterns as ambiguous."""
    return extraction.line_directions(*load_lines_and_specs(spark, data_dir))


LINE_DIRECTIONS_SQL = """
with routes as (
    select * from (select distinct file_name from log_lines)
    join alias_specs on regexp_full_match(file_name, path_filter)
), claims as (
    select session_alias, file_name, line_pos,
           coalesce(regexp_matches(line, first_regexp), second_regexp is null) as as_first,
           coalesce(regexp_matches(line, second_regexp), false) as as_second
    from (select distinct file_name, line_pos, line from log_lines where line is not null)
    join routes using (file_name)
)
select session_alias, file_name, line_pos, if(as_first, 'FIRST', 'SECOND') as direction,
       as_first and as_second as ambiguous
from claims where as_first or as_second
"""


def parse_log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed line's raw and parsed timestamp, or the step at which parsing stopped."""
    return extraction.line_timestamps(*load_lines_and_specs(spark, data_dir))


def render_header_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell, instead of CSV text, for aliases with group joining enabled."""
    return extraction.header_cells(*load_lines_and_specs(spark, data_dir))


def join_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log entries with their continuation lines, such as stack traces."""
    return neighbours.merge_multiline_records(*load_lines_and_specs(spark, data_dir))


def extract_fix_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the FIX messages found in all lines, regardless of source file."""
    lines = read_table(spark, data_dir, "log_lines")
    candidates = deduplicate_lines(
        lines.filter(col("line").contains(fix.MESSAGE_START)), "line"
    )
    return write_table(
        fix.fix_messages(candidates), new_work_folder_path(spark, "fix-messages")
    )


FIX_MESSAGES_SQL = r"""
with found as (
    select file_name, line_pos, regexp_extract_all(
        line, replace('8=FIX.+10=.', '.', '[^\n\r\x{85}\x{2028}\x{2029}]')) as bodies
    from (select distinct file_name, line_pos, line from log_lines)
)
select file_name, line_pos, generate_subscripts(bodies, 1)::int as match_no,
       'FIRST' as direction, unnest(bodies) as body
from found
"""


def extract_selected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each word-number pair in the documents as two rows: the number, then the word."""
    documents = read_table(spark, data_dir, "documents")
    lines = extraction.split_lines(documents, col("text"), keep=["doc_id"])
    candidates = lines.filter(col("line").rlike(r"\s\d"))
    return extraction.extract_groups(candidates, WORD_AND_NUMBER_PATTERN, groups=[2, 1])


NUMBERS_AND_WORDS_SQL = r"""
with lines as (
    select doc_id, generate_subscripts(parts, 1) as line_pos, unnest(parts) as line
    from (select doc_id, string_split_regex(text, '\r\n|\r|\n') as parts from documents)
), matches as (
    select doc_id, line_pos, generate_subscripts(found, 1)::int as match_no, unnest(found) as whole
    from (select *, regexp_extract_all(line, '[^\s\v]+[\s\v]\d+') as found from lines)
)
select doc_id, line_pos, 2 * match_no + unnest([-1, 0]) as item_no, match_no,
       unnest([2, 1]) as group_no, unnest(list_reverse(string_split_regex(whole, '[\s\v]'))) as body
from matches
"""


def extract_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ``key=value`` pair as three rows: the full match, the key and the value."""
    lines = read_table(spark, data_dir, "log_lines")
    candidates = deduplicate_lines(lines.filter(col("line").contains("=")), "line")
    return extraction.extract_groups(candidates, KEY_AND_VALUE_PATTERN)


KEYS_AND_VALUES_SQL = r"""
with matches as (
    select file_name, line_pos, generate_subscripts(found, 1)::int as match_no,
           unnest(found) as whole
    from (select distinct file_name, line_pos, regexp_extract_all(line, '\w+=[^\s\v]*') as found
          from log_lines)
)
select file_name, line_pos, 3 * match_no + unnest([-2, -1, 0]) as item_no, match_no,
       unnest([0, 1, 2]) as group_no,
       unnest([whole, split_part(whole, '=', 1), regexp_replace(whole, '^\w+=', '')]) as body
from matches
"""


def extract_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web access log lines into typed columns, then write and return the table."""
    requests = extraction.parse_access_logs(read_table(spark, data_dir, "log_lines"))
    return write_table(requests, new_work_folder_path(spark, "access-log"))


ACCESS_LOG_SQL = r"""
with parsed as (
    select distinct file_name, line_pos, regexp_extract(
        line, '^([^\s\v]+) ([^\s\v]+) \[([^\]]*)\] "([A-Z]+) ([^"]*)" (\d{3}) ([^\s\v]+)$',
        ['client', 'who', 'time', 'verb', 'target', 'code', 'size']) as part
    from log_lines
), timed as (
    select *, try_strptime(part.time, '%d/%b/%Y:%H:%M:%S') as moment
    from parsed where part.client <> ''
)
select file_name, line_pos, part.client as client, nullif(part.who, '-') as user_name,
       if(strftime(moment, '%d/%b/%Y:%H:%M:%S') = part.time, moment, null) as local_time,
       part.verb as verb, part.target as request_target, part.code::int as status_code,
       if(regexp_full_match(part.size, '\d+'), try_cast(part.size as bigint), null) as size_bytes
from timed
"""
