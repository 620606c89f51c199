import json
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from logsluice import storage
from logsluice.sinks.records import to_key_value, to_records
from logsluice.sinks.tables import (
    CompactedTable,
    UpsertTable,
    PartitionedTable,
    write_table,
)
from logsluice.sources.tables import create_literal_table, read_table
from tests.support.checks import collect_rows, collect_sorted_tuples

SCHEMA = "name string, amount bigint"


def test_partition_values_round_trip(spark, tmp_path):
    rows = [("", 1), ("007", 2), ("7", 3), ("a/b=c é%", 4)]
    stored_df = write_table(
        create_literal_table(spark, rows, SCHEMA), str(tmp_path / "table"), ["name"]
    )
    assert stored_df.columns == ["name", "amount"]
    assert collect_sorted_tuples(stored_df, "*") == rows


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("data")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "data"


def test_partition_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, split_by=["name"])
    df = create_literal_table(spark, [("a", 1)], SCHEMA)
    with pytest.raises(Exception, match="broken write"):
        table.add(
            1, df.withColumn("amount", raise_error("broken write").cast("bigint"))
        )
    assert table.read().isEmpty() and table.latest().isEmpty()

    table.add(1, df)
    table.add(1, df.withColumn("amount", col("amount") + 1))
    table.add(2, df.limit(0))
    assert collect_sorted_tuples(table.read(), "*") == [("a", 1, 1)]


@pytest.mark.parametrize("split_by", [["name"], []])
def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path, split_by):
    table = CompactedTable(spark, str(tmp_path / "table"), SCHEMA, split_by=split_by)
    expected = []

    def add_partitions(*poll_nos):
        for poll_no in poll_nos:
            table.add(
                poll_no,
                create_literal_table(spark, [("", poll_no), ("007", -poll_no)], SCHEMA),
            )
            expected.extend([("", poll_no, poll_no), ("007", -poll_no, poll_no)])

    assert table.compact() == 0
    add_partitions(1, 2, 4, 5)
    assert table.compact() == table.compact() == 4
    assert len(table.read().inputFiles()) == (4 if split_by else 2)

    add_partitions(9, 10)
    assert table.compact() == 9 and table.next_number() == 11
    assert collect_sorted_tuples(table.read(), "*") == sorted(expected)
    uncompacted_files = [
        file for file in table.read().inputFiles() if "poll_no=" in file
    ]
    assert all("poll_no=10/" in file for file in uncompacted_files)
    assert table.parts() == [
        1,
        2,
        4,
        5,
        9,
        10,
    ], "merged parts are left to retention rules"


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "POLLS_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    for poll_no, name in enumerate("abaca"):
        table.upsert(poll_no, create_literal_table(spark, [(name, poll_no)], SCHEMA))
    table.upsert(4, create_literal_table(spark, [("a", -1)], SCHEMA))
    assert collect_sorted_tuples(table.read(), "*") == [("a", 4), ("b", 1), ("c", 3)]
    assert collect_sorted_tuples(table.read(before=3), "*") == [("a", 2), ("b", 1)]
    assert collect_sorted_tuples(table.read(before=4), "*") == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
    assert all("poll_no=4" in file for file in table.read().inputFiles())


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_work_folder_path(session, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder_path(mock_cluster_session({}), "job")


def test_to_key_value_serializes_full_record(spark, made_up):
    message_df = (
        read_table(spark, made_up.path, "stored_messages")
        .filter("book = 'old'")
        .distinct()
    )
    [record], [kv_pair] = collect_rows(to_records(message_df)), collect_rows(
        to_key_value(message_df)
    )
    assert (kv_pair["key"], json.loads(kv_pair["value"])) == ("old/gw", record)
    assert record["time_text"] == "1969-12-31T23:59:59.000005007Z"
