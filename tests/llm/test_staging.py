import pytest
from pyspark.sql.functions import col, raise_error, when

from logsluice.llm.staging import run_steps
from tests.support.checks import collect_sorted_tuples


def read_stored_ids(spark, path):
    spark.range(3).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_job_resumes_after_last_completed_step(spark, tmp_path):
    docs = read_stored_ids(spark, tmp_path / "ids")
    output_dir = str(tmp_path / "out")
    started_steps = []

    def make_step(name, id_expr):
        def transform(spark, df, data_dir):
            started_steps.append(name)
            return df.withColumn("id", id_expr)

        return name, transform

    double_step = make_step("doubled", col("id") * 2)
    shift_step = make_step("shifted", col("id") + 1)
    failing_expr = when(col("id") < 4, -1).otherwise(raise_error("made-up crash"))
    with pytest.raises(Exception, match="made-up crash"):
        run_steps(
            docs,
            [double_step, make_step("shifted", failing_expr)],
            "unused",
            output_dir,
        )
    for _ in range(2):
        result = run_steps(docs, [double_step, shift_step], "unused", output_dir)
        assert collect_sorted_tuples(result, "id") == [(1,), (3,), (5,)]
    assert started_steps == ["doubled", "shifted", "shifted"]

    other_docs = read_stored_ids(spark, tmp_path / "other")
    for input_df, steps in (
        (other_docs, [double_step, shift_step]),
        (docs, [shift_step, double_step]),
    ):
        with pytest.raises(ValueError, match="other input files or other steps"):
            run_steps(input_df, steps, "unused", output_dir)
