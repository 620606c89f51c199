"""Test the machine learning jobs for held-out accuracy and output invariants."""

import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from logsluice.operators.monitoring import detect_timezone_skew
from logsluice.operators.parsing import parse_lines
from logsluice.operators.routing import is_routed
from logsluice.operators.spec_inference import infer_specs
from logsluice.plans.learning import predict_aliases, predict_directions
from logsluice.queries import learning
from logsluice.sources.tables import (
    SCHEMAS,
    create_literal_table,
    read_specs,
    read_table,
)
from tests.support import model
from tests.support.checks import Dataset, assert_rows_equal, collect_rows


@pytest.fixture
def logs(data_root):
    return Dataset(data_root / "sf0.01")


def held_out(rows):
    return [row for row in rows if row["data_split"] == "TEST"]


def test_predicts_training_set_alias_for_every_line(spark, dataset):
    known_aliases = {spec["session_alias"] for spec in dataset["alias_specs"]}

    def add_label_and_split(row):
        if row["session_alias"] not in known_aliases:
            return row | {"known_alias": None, "data_split": "UNLABELLED"}
        split = "TRAIN" if row["line_pos"] % 5 else "TEST"
        return row | {"known_alias": row["session_alias"], "data_split": split}

    expected = [
        add_label_and_split(row)
        for row in model.get_distinct_lines(dataset)
        if row["line"]
    ]
    predictions_df = learning.predict_line_alias(spark, dataset.path)
    assert_rows_equal(predictions_df.drop("predicted_alias", "confidence"), expected)
    train_aliases = {
        row["known_alias"] for row in expected if row["data_split"] == "TRAIN"
    }
    for row in collect_rows(predictions_df):
        assert row["predicted_alias"] in train_aliases and 0 <= row["confidence"] <= 1


def test_alias_classifier_is_accurate_without_label_leakage(spark, logs, tmp_path):
    lines_df = read_table(spark, logs.path, "log_lines")
    specs = read_specs(spark, logs.path)
    predictions_df, report_df = predict_aliases(lines_df, specs, f"{tmp_path}/first")
    accuracy = mean(
        r["predicted_alias"] == r["known_alias"]
        for r in held_out(collect_rows(predictions_df))
    )
    assert accuracy >= 0.7 and report_df.first().accuracy == pytest.approx(accuracy)

    corrupted_label = when(col("line_pos") % 5 == 0, specs[0].name).otherwise(
        col("session_alias")
    )
    mislabelled_df = lines_df.withColumn("session_alias", corrupted_label)
    rerun_df, _ = predict_aliases(mislabelled_df, specs, f"{tmp_path}/again")
    assert_rows_equal(
        rerun_df.drop("known_alias", "data_split"), collect_rows(predictions_df)
    )


def test_predicts_direction_for_every_message(spark, dataset):
    messages = model.deduplicate(
        dataset["stored_messages"], "book", "session_alias", "seq_no"
    )
    expected = [
        message | {"data_split": "TRAIN" if message["message_ts"].day % 4 else "TEST"}
        for message in messages
        if message["body"]
    ]
    predictions_df = learning.predict_message_direction(spark, dataset.path)
    assert_rows_equal(predictions_df.drop("p_second", "predicted_direction"), expected)
    for row in collect_rows(predictions_df):
        assert 0 <= row["p_second"] <= 1
        assert row["predicted_direction"] == (
            "SECOND" if row["p_second"] > 0.5 else "FIRST"
        )


def test_direction_classifier_beats_majority_class_baseline(spark, logs):
    test_rows = held_out(
        collect_rows(learning.predict_message_direction(spark, logs.path))
    )
    baseline_accuracy = max(
        Counter(row["direction"] for row in test_rows).values()
    ) / len(test_rows)
    assert (
        mean(row["predicted_direction"] == row["direction"] for row in test_rows)
        >= baseline_accuracy + 0.1
    )


@pytest.mark.parametrize(
    ("direction", "day", "p_second"),
    [("FIRST", 1, 0.0), ("SECOND", 1, 1.0), ("FIRST", 4, None)],
)
def test_direction_classifier_handles_single_class_or_empty_training_set(
    spark, tmp_path, direction, day, p_second
):
    row = ("main", "a", 1, direction, f"2024-01-0{day}T12:00:00Z", 0, "?")
    stored_df = create_literal_table(spark, [row], SCHEMAS["stored_messages"])
    assert (
        predict_directions(stored_df, str(tmp_path)).rows.first().p_second == p_second
    )


def test_templates_match_source_lines(spark, dataset):
    text_by_key = {
        (row["file_name"], row["line_pos"]): row["line"] or ""
        for row in dataset["log_lines"]
    }
    tokens_by_key = {
        key: re.findall("[^ \t\x01]+", text) for key, text in text_by_key.items()
    }
    tokens_by_key = {key: tokens for key, tokens in tokens_by_key.items() if tokens}
    rows = collect_rows(learning.mine_line_templates(spark, dataset.path))
    template_counts = Counter(row["line_template"] for row in rows)
    template_by_text = {}
    assert sorted((row["file_name"], row["line_pos"]) for row in rows) == sorted(
        tokens_by_key
    )
    for row in rows:
        key, template = (row["file_name"], row["line_pos"]), row["line_template"]
        token_pairs = list(zip(template.split(" "), tokens_by_key[key], strict=True))
        assert all(
            template_token in (line_token, "<*>")
            for template_token, line_token in token_pairs
        )
        assert (row["n_tokens"], row["template_lines"]) == (
            len(token_pairs),
            template_counts[template],
        )
        assert template_by_text.setdefault(text_by_key[key], template) == template


def test_templates_meet_coverage_and_specificity_thresholds(spark, logs):
    templates_df = learning.mine_line_templates(spark, logs.path)
    templates = [row["line_template"] for row in collect_rows(templates_df)]
    assert sum(n for _, n in Counter(templates).most_common(300)) >= 0.8 * len(
        templates
    )
    assert (
        mean(
            mean(token != "<*>" for token in template.split(" "))
            for template in templates
        )
        >= 0.35
    )


def test_inferred_specs_load_and_parse_unrouted_files(spark, dataset, tmp_path):
    learning.infer_alias_spec(spark, dataset.path).write.parquet(
        f"{tmp_path}/alias_specs.parquet"
    )
    inferred_specs = read_specs(spark, str(tmp_path))
    existing_specs = read_specs(spark, dataset.path)
    unrouted_df = read_table(spark, dataset.path, "log_lines").filter(
        ~is_routed(existing_specs)
    )
    assert unrouted_df.filter(
        (col("line") != "") & ~is_routed(inferred_specs)
    ).isEmpty()
    emitted_df = (
        parse_lines(unrouted_df, inferred_specs)
        .filter("outcome = 'EMITTED'")
        .select("session_alias")
    )
    assert emitted_df.distinct().count() == len(inferred_specs)
    assert detect_timezone_skew(unrouted_df, inferred_specs).filter("suspect").isEmpty()


def test_inference_recovers_held_out_specs(spark, logs):
    true_specs = {spec["path_filter"]: spec for spec in logs["alias_specs"]}
    inferred_rows = collect_rows(
        infer_specs(read_table(spark, logs.path, "log_lines"), specs=())
    )
    pairs = [
        (row, true_specs[row["path_filter"]])
        for row in inferred_rows
        if row["path_filter"] in true_specs
    ]
    pairs_with_time = [
        (row, spec) for row, spec in pairs if "H" in (spec["timestamp_format"] or "")
    ]
    assert len(pairs_with_time) >= 20
    for row, spec in pairs_with_time:
        assert row["timestamp_format"] == spec["timestamp_format"]
        if (spec["timestamp_zone"] or "").startswith(("+", "-")):
            assert row["timestamp_zone"] == spec["timestamp_zone"]
