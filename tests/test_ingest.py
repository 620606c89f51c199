"""Test batch ingestion from on-disk directories of complete log files."""

import pytest
from pyspark.sql.functions import lit

from logsluice import AliasSpec, ConfigError, ReaderConfig
from logsluice.plans import ingest
from logsluice.queries.runs import run_error_summary
from logsluice.sinks.events import to_reader_events, read_events
from logsluice.sources.folder import folder_lines, scan_text
from logsluice.sources.tables import read_specs, read_table
from tests.support import model
from tests.support.checks import (
    assert_rows_equal,
    evict_cached_blocks,
    collect_rows,
    session_setting,
    collect_sorted_tuples,
)


@pytest.fixture
def log_dir(made_up, tmp_path):
    folder = tmp_path / "logs [a b]"
    for name in ("archive", "day=1"):
        (folder / name).mkdir(parents=True)
        (folder / name / "gw.old.log").write_text("files in subfolders are not read\n")
    for file in made_up["log_files"]:
        (folder / file["file_name"]).write_bytes(file["file_bytes"])
    return str(folder)


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_line_numbers_are_independent_of_split_size_and_file_names(
    spark, made_up, log_dir, tmp_path, split_bytes
):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        lines_df = ingest.scan_to_table(spark, log_dir, str(tmp_path / "lines"))
    expected = model.split_files_into_lines(made_up["log_files"])
    assert_rows_equal(
        lines_df, [row | {"valid_utf8": row["line"] is not None} for row in expected]
    )


def test_line_numbers_are_stable_after_cache_eviction(spark, made_up, log_dir):
    lines_df = folder_lines(spark, log_dir)
    evict_cached_blocks(spark)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 97):
        assert_rows_equal(
            lines_df.drop("bad_bytes"),
            model.split_files_into_lines(made_up["log_files"]),
        )


def test_reads_special_file_names_on_non_local_filesystem(spark, tmp_path):
    file_names = [".a.log", "_b.log", "c.gz", "d.log"]
    for name in file_names:
        (tmp_path / name).write_text(name)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./logs", tmp_path.as_uri())
    lines_df = folder_lines(spark, "viewfs://elsewhere/logs")
    assert collect_sorted_tuples(lines_df, "file_name", "line") == list(
        zip(file_names, file_names)
    )


def test_scan_partition_count_scales_with_input_size(spark, tmp_path):
    (tmp_path / "a.log").write_text("line\n" * 20_000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        assert scan_text(spark, str(tmp_path), lit(True)).rdd.getNumPartitions() == 1000


def test_ingest_rerun_keeps_messages_and_errors_and_appends_events(
    spark, made_up, log_dir, tmp_path, small_blocks
):
    parsed = model.route_and_parse(
        model.split_files_into_lines(made_up["log_files"]), made_up["alias_specs"]
    )
    encoding_errors = [
        row | {"outcome": "INVALID_UTF8"} for row in parsed if row["line"] is None
    ]
    timestamp_errors = [
        row | {"raw": None}
        for row in parsed
        if row["outcome"] in model.TIMESTAMP_ERRORS
    ]
    n_corrupted = len(model.group_by(encoding_errors, "session_alias", "file_name"))

    config = ReaderConfig(read_specs(spark, made_up.path))
    output_dir = str(tmp_path / "out")
    for n_runs in (1, 2):
        messages_df, errors_df, events_df = ingest.ingest_folder(
            spark, config, log_dir, output_dir
        )
        assert_rows_equal(messages_df, model.add_row_numbers(model.messages(parsed)))
        errors_df = errors_df.withColumnsRenamed(
            {"error_type": "outcome", "bad_bytes": "raw"}
        )
        assert_rows_equal(
            errors_df.drop("error_text"), encoding_errors + timestamp_errors
        )
        assert dict(
            collect_sorted_tuples(events_df.groupBy("event_type").count(), "*")
        ) == {
            "ReaderRun": n_runs,
            "CorruptedSource": n_runs * n_corrupted,
            "Error": n_runs * len(timestamp_errors),
        }
    to_reader_events(events_df).write.parquet(f"{tmp_path}/reader_events.parquet")
    assert run_error_summary(spark, str(tmp_path)).count() == 2


def test_empty_folder_produces_empty_tables(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    config = ReaderConfig([AliasSpec("all", ".*", ".+")])
    result = ingest.ingest_folder(
        spark, config, str(tmp_path / "logs"), str(tmp_path / "out")
    )
    assert result.messages.isEmpty() and result.errors.isEmpty()
    [run_event] = collect_rows(result.events)
    assert (run_event["event_name"], run_event["event_status"]) == (
        "Log reader for all",
        "PASSED",
    )


def test_invalid_specs_fail_before_writing_output(spark, log_dir, tmp_path):
    config = ReaderConfig([AliasSpec("broken", ".*", "(")])
    with pytest.raises(ConfigError):
        ingest.ingest_folder(spark, config, log_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_failed_run_writes_general_error_event(spark, tmp_path):
    config = ReaderConfig([AliasSpec("all", ".*", ".+")])
    with pytest.raises(Exception, match="nowhere"):
        ingest.ingest_folder(spark, config, str(tmp_path / "nowhere"), str(tmp_path))
    [error_event] = collect_rows(
        read_events(spark, f"{tmp_path}/events").filter("event_status = 'FAILED'")
    )
    assert (
        error_event["event_name"] == "General error"
        and "nowhere" in error_event["body"][0]
    )


def test_quarantine_preserves_raw_bytes_of_bad_lines(spark, made_up, tmp_path):
    files_df = read_table(spark, made_up.path, "log_files")
    specs = read_specs(spark, made_up.path)
    corrupted_df = ingest.quarantine_corrupted_files(files_df, specs, str(tmp_path))
    parsed = model.route_and_parse(
        model.split_files_into_lines(made_up["log_files"]), made_up["alias_specs"]
    )
    expected = [
        row | {"bad_bytes": row["raw"]} for row in parsed if row["line"] is None
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bad_lines"), expected)
    events_df = read_events(spark, f"{tmp_path}/events").filter(
        "event_type = 'CorruptedSource'"
    )
    assert_rows_equal(
        events_df.select("session_alias", "file_name", "line_pos"),
        collect_rows(corrupted_df),
    )
