"""Validation and order tracking queries for extracted FIX and gateway messages."""

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import fix, orders
from logsluice.queries._inputs import stored_messages


def extract_fix_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored FIX messages into one row per tag-value pair."""
    return fix.parse_fix_fields(stored_messages(spark, data_dir))


FIX_FIELDS_SQL = r"""
with pieces as (
    select book, session_alias, seq_no, len(parts) as n_pieces,
           generate_subscripts(parts, 1) as piece_no, unnest(parts) as piece
    from (select distinct book, session_alias, seq_no, string_split(body, chr(1)) as parts
          from stored_messages where starts_with(body, '8=FIX'))
)
select book, session_alias, seq_no,
       row_number() over (partition by book, session_alias, seq_no order by piece_no)::int
           as field_no,
       split_part(piece, '=', 1)::int as fix_tag, regexp_replace(piece, '^\d+=', '') as field_value,
       piece_no < n_pieces as complete
from pieces where regexp_matches(piece, '^\d{1,9}=')
"""


def check_fix_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate FIX framing, body length and checksum to detect regexes that truncate messages."""
    return fix.validate_fix_frames(stored_messages(spark, data_dir))


FIX_FRAMES_SQL = r"""
with fields as (
    select distinct book, session_alias, seq_no, body, string_split(body, chr(1)) as parts
    from stored_messages where starts_with(body, '8=FIX')
), measured as (
    select *, parts[-1] = '' and regexp_full_match(parts[2], '9=\d{1,9}')
              and regexp_full_match(parts[-2], '10=\d{3}') as framed,
           if(framed, strlen(body) - strlen(parts[1] || parts[2]) - 9, null)::int as actual_length,
           if(framed, list_sum([('0x' || pair)::int for pair in
                                regexp_extract_all(hex(encode(body)), '..')[:-8]]) % 256,
              null)::int as actual_checksum
    from fields
)
select book, session_alias, seq_no,
       case when framed is not true then 'INCOMPLETE'
            when try_cast(parts[2][3:] as int) <> actual_length then 'BAD_LENGTH'
            when try_cast(parts[-2][4:] as int) <> actual_checksum then 'BAD_CHECKSUM'
            else 'OK' end as verdict,
       actual_length, actual_checksum
from measured
"""


def request_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency in nanoseconds from each order's first message to its first response."""
    return orders.compute_response_latencies(stored_messages(spark, data_dir))


RESPONSE_LATENCIES_SQL = f"""
with mentions as (
    select distinct book, session_alias, seq_no, direction,
           regexp_extract(body, '{orders.ORDER_REF_PATTERN}', 1) as order_ref,
           epoch_us(message_ts)::hugeint * 1000 + ts_nanos as nanos
    from stored_messages where order_ref <> ''
), marked as (
    select *, direction <> first(direction) over (partition by book, session_alias, order_ref
                                                  order by seq_no) as answers
    from mentions
)
select book, session_alias, order_ref, min(seq_no) as request_seq_no,
       arg_min(direction, seq_no) as request_direction,
       min(seq_no) filter (answers) as response_seq_no,
       try_cast(first(nanos order by seq_no) filter (answers) - first(nanos order by seq_no)
                as bigint) as latency_ns,
       count(*) as n_messages
from marked group by all
"""


def reconcile_session_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message was logged by both session endpoints or by only one."""
    stored = stored_messages(spark, data_dir)
    return orders.reconcile_session_endpoints(
        stored, near_prefix="fix_", far_prefix="far_"
    )


SESSION_END_MATCHES_SQL = """
with ends as (
    select *, session_alias[5:] as session_name, session_alias[:4] = 'fix_' as near
    from stored_messages where session_alias[:4] in ('fix_', 'far_')
    qualify count(distinct near) over (partition by book, session_name) = 2
)
select book, session_name, body, min(seq_no) filter (near) as near_seq_no,
       min(seq_no) filter (not near) as far_seq_no,
       if(bool_and(near), 'NEAR_ONLY', if(bool_or(near), 'BOTH', 'FAR_ONLY')) as match_status,
       arg_min(epoch_us(message_ts), seq_no) filter (not near)
           - arg_min(epoch_us(message_ts), seq_no) filter (near) as transit_us
from ends where body <> '' group by all
"""


def order_amend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order reference to its amendment chain."""
    return orders.build_amendment_chains(stored_messages(spark, data_dir))


AMENDMENT_CHAINS_SQL = f"""
with recursive mentions as (
    select distinct book, session_alias, seq_no,
           nullif(regexp_extract(body, '{orders.ORDER_REF_PATTERN}', 1), '') as own,
           nullif(regexp_extract(body, '{orders.REPLACED_REF_PATTERN}', 1), '') as replaced
    from stored_messages
), links as (
    select book, own as here, replaced as there from mentions
    union select book, replaced, own from mentions
), reached as (
    select book, here as order_ref, here from links where here is not null
    union select book, order_ref, there from reached join links using (book, here)
          where there is not null
), counts as (
    select book, own as here, count(*) as n from mentions group by all
)
select book, order_ref, min(here) as chain_ref, count(*) as chain_size,
       coalesce(sum(n), 0)::bigint as chain_messages
from reached left join counts using (book, here) group by all
"""
