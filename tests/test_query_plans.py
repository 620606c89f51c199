"""Test the physical plan properties that determine how the jobs scale."""

import pytest

from logsluice.operators.line_assembly import POSITION_SCHEMA, assemble_lines
from logsluice.operators.line_cursor import LineAssemblyOptions
from logsluice.operators.parsing import messages_of, parse_lines
from logsluice.queries import files, learning, monitoring, store
from logsluice.sources.changes import ChangeSource
from logsluice.sources.folder import folder_lines
from logsluice.sources.tables import create_literal_table, read_specs, read_table
from tests.support.checks import session_setting


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_extraction_uses_one_shuffle_and_only_builtin_expressions(
    spark, made_up, plan_of
):
    lines_df = read_table(spark, made_up.path, "log_lines")
    specs = read_specs(spark, made_up.path)
    plan = plan_of(messages_of(parse_lines(lines_df, specs)))
    assert plan.count(") Exchange") == 1
    assert "Python" not in plan and "Join" not in plan
    assert "ReadSchema: struct<file_name:string,line_pos:bigint,line:string>" in plan
    assert plan.count("k=.$") == 1, "a filter has copied the line patterns"


def test_restart_points_push_down_timestamp_filter(spark, made_up, plan_of):
    plan = plan_of(store.last_message_per_stream(spark, made_up.path))
    assert "LessThanOrEqual(message_ts" in plan and "partial_max_by" in plan


def test_file_profiling_avoids_shuffle(spark, made_up, plan_of):
    assert "Exchange" not in plan_of(files.profile_log_files(spark, made_up.path))


def test_line_assembly_uses_single_map_in_arrow(spark, made_up, plan_of):
    changes = ChangeSource.of(read_table(spark, made_up.path, "file_changes")).stream
    assembled = assemble_lines(
        changes, create_literal_table(spark, [], POSITION_SCHEMA), LineAssemblyOptions()
    )
    plan = plan_of(assembled.lines())
    assert plan.count(") MapInArrow") == 1 and "run(" not in plan, "map_rows is back"


def test_folder_line_numbering_avoids_shuffling_and_caching_lines(
    spark, tmp_path, plan_of
):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    plan = plan_of(folder_lines(spark, str(tmp_path)).select("file_name", "line_pos"))
    assert ") Exchange" not in plan and "InMemoryTableScan" not in plan
    assert "line:string" not in plan


def test_template_mining_uses_salted_join(spark, made_up, plan_of):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "_salt" in plan_of(learning.mine_line_templates(spark, made_up.path))


def test_resynced_files_report_avoids_shuffle_and_map_in_arrow(spark, made_up, plan_of):
    plan = plan_of(files.find_resynced_files(spark, made_up.path))
    assert ") Exchange" not in plan and "MapInArrow" not in plan


@pytest.mark.parametrize(
    "query",
    [
        files.find_resynced_files,
        files.hold_open_last_files,
        monitoring.error_context_lines,
        monitoring.route_files_to_aliases,
        monitoring.volume_anomalies,
    ],
)
def test_query_avoids_cartesian_and_nested_loop_joins(spark, made_up, plan_of, query):
    plan = plan_of(query(spark, made_up.path))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
