"""Compare each query that can be expressed in SQL with its reference SQL in DuckDB."""

import pytest

from logsluice.queries import (
    extraction,
    files,
    monitoring,
    runs,
    store,
    tailing,
    trading,
)
from tests.support.checks import assert_rows_equal, with_schema_check

SQL_BY_QUERY = {
    extraction.classify_direction: extraction.LINE_DIRECTIONS_SQL,
    extraction.extract_fix_messages: extraction.FIX_MESSAGES_SQL,
    extraction.extract_selected_groups: extraction.NUMBERS_AND_WORDS_SQL,
    extraction.extract_all_groups: extraction.KEYS_AND_VALUES_SQL,
    extraction.extract_typed_columns: extraction.ACCESS_LOG_SQL,
    files.order_stream_files: files.READING_ORDER_SQL,
    files.order_files_by_name_key: files.NAME_KEY_ORDER_SQL,
    files.hold_open_last_files: files.FILE_STATES_SQL,
    files.find_resynced_files: files.COVERED_FILES_SQL,
    monitoring.route_files_to_aliases: monitoring.ROUTING_REPORT_SQL,
    monitoring.unknown_alias_report: monitoring.UNKNOWN_ALIASES_SQL,
    monitoring.missing_line_ranges: monitoring.MISSING_RANGES_SQL,
    monitoring.error_context_lines: monitoring.ERROR_CONTEXT_SQL,
    monitoring.volume_anomalies: monitoring.HOURLY_ANOMALIES_SQL,
    runs.run_error_summary: runs.RUN_FAILURES_SQL,
    runs.restart_points_of_runs: runs.RUN_RESTART_POINTS_SQL,
    runs.event_tree_rollup: runs.EVENT_TREES_SQL,
    store.last_message_per_stream: store.LAST_MESSAGES_SQL,
    store.repair_timestamps: store.REPAIRED_TIMESTAMPS_SQL,
    store.sequence_gaps: store.SEQUENCE_GAPS_SQL,
    store.republished_messages: store.REPUBLISHED_SQL,
    store.merge_streams_timeline: store.BOOK_TIMELINES_SQL,
    store.publish_group_batches: store.GROUP_BATCHES_SQL,
    store.compact_message_store: store.STORE_MANIFEST_SQL,
    store.export_message_records: store.MESSAGE_RECORDS_SQL,
    store.message_traffic_rollup: store.TRAFFIC_ROLLUP_SQL,
    tailing.tune_stale_timeout: tailing.MID_LINE_PAUSES_SQL,
    trading.extract_fix_fields: trading.FIX_FIELDS_SQL,
    trading.check_fix_frames: trading.FIX_FRAMES_SQL,
    trading.request_response_latency: trading.RESPONSE_LATENCIES_SQL,
    trading.reconcile_session_ends: trading.SESSION_END_MATCHES_SQL,
    trading.order_amend_chains: trading.AMENDMENT_CHAINS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    result_df = with_schema_check(query)(spark, dataset.path)
    expected = dataset.sql(SQL_BY_QUERY[query])
    assert_rows_equal(result_df, expected)
    assert result_df.columns == list(expected[0])
