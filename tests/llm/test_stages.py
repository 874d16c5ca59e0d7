import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobsieve.llm.stages import run_stages


@pytest.fixture
def folder(spark, tmp_path):
    spark.range(12).selectExpr("id AS doc_id", "'word' AS text").write.parquet(
        f"{tmp_path}/in/documents.parquet"
    )
    return f"{tmp_path}/in"


def make_filter_stage(name, condition, calls):
    def apply_filter(spark, docs_df, tables):
        calls.append(name)
        return docs_df.where(condition)

    return name, apply_filter


def test_resumed_run_reruns_only_the_failed_stage(spark, folder, tmp_path):
    calls, output_dir = [], f"{tmp_path}/out"
    even_stage = make_filter_stage("even", "doc_id % 2 = 0", calls)
    low_stage = make_filter_stage("low", "doc_id < 5", calls)
    failing_stage = make_filter_stage(
        "low", F.assert_true(F.col("doc_id") < 10).isNull(), calls
    )
    with pytest.raises(PySparkException):
        run_stages(spark, [even_stage, failing_stage], folder, output_dir)
    results = run_stages(spark, [even_stage, low_stage], folder, output_dir)
    assert [result[:3] for result in results] == [("even", 12, 6), ("low", 6, 3)]
    assert sorted(
        row.doc_id for row in spark.read.parquet(results[-1].path).collect()
    ) == [0, 2, 4]
    assert run_stages(spark, [even_stage, low_stage], folder, output_dir) == results
    assert calls == ["even", "low", "low"]


def test_empty_result_propagates_and_different_run_cannot_reuse_output_dir(
    spark, folder, tmp_path
):
    stages = [
        make_filter_stage("none", "false", []),
        make_filter_stage("all", "true", []),
    ]
    output_dir = f"{tmp_path}/out"
    assert [
        result[1:3] for result in run_stages(spark, stages, folder, output_dir)
    ] == [(12, 0), (0, 0)]
    with pytest.raises(ValueError, match="other tables or stages"):
        run_stages(spark, stages[::-1], folder, output_dir)
