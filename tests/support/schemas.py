"""Expected output schema of each built-in query, as a DDL string."""

RESULT_SCHEMAS = {
    "approx_distinct_bodies": "session_alias string, message_day date, approx_bodies bigint",
    "approx_publication_lag": """
        book string, session_alias string, n_messages bigint, p50_us bigint, p95_us bigint,
        p99_us bigint, max_lag_us bigint""",
    "assemble_raw_messages": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body_utf8 binary, props map<string,string>, time_from_log boolean, message_ts timestamp,
        ts_nanos int""",
    "assign_sequence_numbers": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        seq_no bigint, direction_seq_no bigint""",
    "batch_by_size_and_delay": """
        book string, session_alias string, batch_no bigint, first_seq_no bigint,
        last_seq_no bigint, n_messages int, opened_at timestamp""",
    "check_fix_frames": """
        book string, session_alias string, seq_no bigint, verdict string, actual_length int,
        actual_checksum int""",
    "check_group_references": """
        config_id bigint, session_alias string, group_ref string, group_count int, fault string""",
    "classify_direction": """
        session_alias string, file_name string, line_pos bigint, direction string,
        ambiguous boolean""",
    "compact_message_store": """
        book string, session_alias string, message_day date, n_messages bigint,
        min_seq_no bigint, max_seq_no bigint, body_bytes bigint""",
    "config_change_impact": """
        session_alias string, edit_no bigint, n_added bigint, n_dropped bigint,
        n_altered bigint, n_same bigint""",
    "decode_csv_messages": """
        book string, session_alias string, seq_no bigint, match_no int, header_no int,
        header_name string, cell string""",
    "detect_corrupted_sources": """
        session_alias string, file_name string, n_lines bigint, n_bad_lines bigint,
        first_bad_pos bigint, first_bad_hex string""",
    "detect_zone_mistakes": """
        session_alias string, n_lines bigint, skew_minutes bigint, n_agreeing bigint,
        suspect boolean""",
    "error_context_lines": """
        file_name string, line_pos bigint, line string, hit_pos bigint, distance int""",
    "event_tree_rollup": """
        event_id bigint, orphaned boolean, root_id bigint, tree_depth int, n_subtree bigint,
        n_failed bigint""",
    "export_message_records": """
        book string, session_alias string, seq_no bigint, record_key string, direction string,
        time_text string, body_base64 string, log_timestamp string""",
    "extract_all_groups": """
        file_name string, line_pos bigint, item_no int, match_no int, group_no int, body string""",
    "extract_csv_messages": """
        session_alias string, file_name string, line_pos bigint, n_matches int,
        direction string, body string, raw_ts string, ts timestamp, ts_nanos int""",
    "extract_fix_fields": """
        book string, session_alias string, seq_no bigint, field_no int, fix_tag int,
        field_value string, complete boolean""",
    "extract_fix_messages": """
        file_name string, line_pos bigint, match_no int, direction string, body string""",
    "extract_messages": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int""",
    "extract_selected_groups": """
        doc_id bigint, line_pos bigint, item_no int, match_no int, group_no int, body string""",
    "extract_typed_columns": """
        file_name string, line_pos bigint, client string, user_name string,
        local_time timestamp_ntz, verb string, request_target string, status_code int,
        size_bytes bigint""",
    "extract_with_repaired_times": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int, seq_no bigint""",
    "fail_fast_ingest": """
        session_alias string, run_status string, file_name string, line_pos bigint,
        error_type string, n_published bigint, n_withheld bigint""",
    "find_resynced_files": """
        file_name string, kept_file string, n_bytes bigint, kept_bytes bigint, copy_kind string""",
    "frequent_dropped_shapes": """
        session_alias string, shape string, approx_lines bigint, n_dropped bigint""",
    "hold_open_last_files": """
        session_alias string, file_name string, file_state string, rest_bytes bigint,
        readable_bytes bigint""",
    "infer_alias_spec": """
        session_alias string, path_filter string, line_regexp string, first_regexp string,
        second_regexp string, group_list array<int>, timestamp_regexp string,
        timestamp_format string, timestamp_zone string, skip_before timestamp,
        join_groups boolean, join_delimiter string,
        headers_format array<struct<header_name:string,header_template:string>>, n_files bigint,
        n_lines bigint, zone_share double""",
    "join_multiline_records": """
        session_alias string, file_name string, first_pos bigint, last_pos bigint,
        n_lines bigint, raw_ts string, record_text string""",
    "last_message_per_stream": """
        book string, session_alias string, seq_no bigint, direction string,
        message_ts timestamp, ts_nanos int, body string""",
    "line_outcome_counts": """
        session_alias string, outcome string, n_lines bigint, n_files bigint, n_messages bigint,
        line_share double""",
    "load_reader_configs": """
        config_id bigint, session_alias string, log_directory string, pulling_ms bigint,
        sync_with_store boolean, use_transport boolean, path_filter string, line_regexp string,
        first_regexp string, second_regexp string, group_list array<int>,
        timestamp_regexp string, timestamp_format string, timestamp_zone string,
        skip_before string, join_groups boolean, join_delimiter string,
        header_names array<string>""",
    "merge_streams_timeline": """
        book string, session_alias string, seq_no bigint, timeline_no bigint, direction string,
        message_ts timestamp, ts_nanos int, wait_us bigint""",
    "message_traffic_rollup": """
        grain string, book string, session_alias string, message_day date, n_messages bigint,
        n_first bigint, n_second bigint, body_bytes bigint, peak_per_second bigint""",
    "mine_line_templates": """
        file_name string, line_pos bigint, n_tokens int, line_template string,
        template_lines bigint""",
    "missing_line_ranges": """
        file_name string, first_missing bigint, last_missing bigint, n_missing bigint""",
    "order_amend_chains": """
        book string, order_ref string, chain_ref string, chain_size bigint,
        chain_messages bigint""",
    "order_files_by_name_key": """
        session_alias string, compare_as string, file_name string, sort_key string,
        file_no bigint, reversed_no bigint""",
    "order_stream_files": """
        session_alias string, file_name string, file_no bigint, n_bytes bigint,
        bytes_before bigint, out_of_time boolean""",
    "parse_log_timestamps": """
        session_alias string, file_name string, line_pos bigint, ts_status string,
        raw_ts string, ts timestamp, ts_nanos int""",
    "parse_tagged_lines": """
        file_name string, line_pos bigint, session_alias string, outcome string,
        direction string, bodies array<string>, raw_ts string, ts timestamp, ts_nanos int""",
    "predict_line_alias": """
        file_name string, line_pos bigint, known_alias string, data_split string,
        predicted_alias string, confidence double""",
    "predict_message_direction": """
        book string, session_alias string, seq_no bigint, direction string, data_split string,
        p_second double, predicted_direction string""",
    "profile_log_files": """
        file_name string, n_bytes bigint, has_bom boolean, valid_utf8 boolean, n_crlf bigint,
        n_lf bigint, n_cr bigint, unterminated boolean, n_lines bigint, n_blank bigint,
        max_line_bytes bigint""",
    "publish_group_batches": """
        book string, session_group string, batch_no bigint, n_groups int,
        message_groups array<array<struct<seq_no:bigint,direction:string,body:string>>>""",
    "publish_message_batches": """
        session_alias string, batch_no bigint, first_seq_no bigint, n_messages int,
        directions array<string>, bodies array<string>, body_bytes bigint""",
    "publish_run_events": """
        event_type string, session_alias string, file_name string, line_pos bigint,
        event_name string, event_id string, parent_id string, body array<string>""",
    "quarantine_error_lines": """
        session_alias string, file_name string, line_pos bigint, line string, error_type string,
        raw_ts string, error_text string""",
    "reconcile_session_ends": """
        book string, session_name string, body string, near_seq_no bigint, far_seq_no bigint,
        match_status string, transit_us bigint""",
    "render_header_templates": """
        session_alias string, file_name string, line_pos bigint, match_no int, header_no int,
        header_name string, cell string""",
    "repair_timestamps": """
        book string, session_alias string, seq_no bigint, fixed_ts timestamp, fixed_nanos int,
        repaired boolean""",
    "reprocess_changed_aliases": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int, edit_no bigint""",
    "republished_messages": """
        book string, session_alias string, seq_no bigint, original_seq_no bigint,
        copy_no bigint, delay_us bigint""",
    "request_response_latency": """
        book string, session_alias string, order_ref string, request_seq_no bigint,
        request_direction string, response_seq_no bigint, latency_ns bigint, n_messages bigint""",
    "restart_points_of_runs": """
        event_id bigint, session_alias string, book string, started_at timestamp, seq_no bigint,
        message_ts timestamp, ts_nanos int""",
    "resume_from_message_store": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int, seq_no bigint""",
    "route_files_to_aliases": """
        file_name string, session_alias string, route_status string, n_lines bigint,
        n_aliases int""",
    "run_error_summary": """
        event_id bigint, book string, n_errors bigint, n_corrupted bigint,
        first_failure_at timestamp, top_cause string, n_top_cause bigint""",
    "sample_lines_per_outcome": """
        session_alias string, file_name string, line_pos bigint, outcome string, line string,
        n_population bigint""",
    "sequence_gaps": """
        book string, session_alias string, first_missing bigint, last_missing bigint,
        n_missing bigint, ts_before timestamp, ts_after timestamp""",
    "skip_before_backfill": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int""",
    "stateless_reread_merge": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int, first_run int""",
    "stream_activity_sessions": """
        book string, session_alias string, first_ts timestamp, last_ts timestamp,
        n_messages bigint, n_first bigint""",
    "stream_extract_messages": """
        session_alias string, file_name string, line_pos bigint, item_no int, direction string,
        body string, raw_ts string, ts timestamp, ts_nanos int, read_at timestamp""",
    "stream_outcome_counts": """
        session_alias string, hour_start timestamp, outcome string, n_lines bigint,
        n_messages bigint""",
    "stream_reader_state": """
        book string, session_alias string, seq_no bigint, direction string,
        message_ts timestamp, ts_nanos int, body string""",
    "stream_sequence_numbers": """
        session_alias string, file_key bigint, file_epoch int, byte_offset bigint, item_no int,
        change_id bigint, seq_no bigint""",
    "tail_appended_lines": """
        file_key bigint, file_epoch int, byte_offset bigint, line string, change_id bigint""",
    "tail_continuous_service": """
        book string, session_alias string, poll_no bigint, wave bigint, batch_no bigint,
        first_seq_no bigint, n_messages int""",
    "tail_follow_renamed_files": """
        file_key bigint, name_history array<string>, deleted boolean, n_lines bigint,
        n_after_rename bigint, size_bytes bigint""",
    "tail_leave_last_file_open": """
        session_alias string, file_key bigint, file_epoch int, byte_offset bigint, line string,
        stale boolean, bodies array<string>""",
    "tail_log_directory": """
        session_alias string, file_key bigint, file_epoch int, byte_offset bigint, item_no int,
        direction string, body string, raw_ts string, ts timestamp, ts_nanos int""",
    "tail_rate_limited": """
        file_key bigint, file_epoch int, byte_offset bigint, n_bytes bigint, poll_no bigint""",
    "tail_reconfigure_aliases": """
        session_alias string, file_key bigint, file_epoch int, byte_offset bigint, item_no int,
        direction string, body string, raw_ts string, ts timestamp, ts_nanos int, run_no int""",
    "tail_reject_truncated_files": """
        file_key bigint, file_status string, stop_change_id bigint, bytes_read bigint,
        n_lines bigint, bytes_refused bigint""",
    "tail_release_stale_lines": """
        file_key bigint, file_epoch int, byte_offset bigint, line string, stale boolean""",
    "tail_restart_from_checkpoint": """
        session_alias string, file_key bigint, n_messages bigint, body_bytes bigint,
        n_rejected bigint""",
    "tail_resume_from_store": """
        book string, session_group string, seq_no bigint, direction string, body_utf8 binary""",
    "tune_stale_timeout": """
        session_alias string, n_pauses bigint, n_too_long bigint, max_pause_us bigint""",
    "unknown_alias_report": """
        session_alias string, n_lines bigint, n_files bigint, first_read_at timestamp,
        last_read_at timestamp, error_text string""",
    "validate_reader_configs": "config_id bigint, session_alias string, fault string",
    "volume_anomalies": """
        session_alias string, hour_start timestamp, n_lines bigint, usual_lines double,
        spread double, score double, anomalous boolean""",
}
