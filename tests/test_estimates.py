"""Tests that compare sketches with exact results and evaluate model-based checks on held-out rows."""

import math
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from jobsieve.models import checks
from jobsieve.models.training import TermFeatures, is_held_out
from jobsieve.operators import sketches
from jobsieve.queries import gold, gold_sql, judge, judge_sql, models, silver_sql
from jobsieve.queries.silver import company_counts_approx
from jobsieve.sources.dataset import load
from tests.support import collect_column, silver, run_duckdb_query


@pytest.fixture(params=["tables", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*run_duckdb_query(sql, data_dir).to_pydict().values()))


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:3]: row[3:]
        for row in fetch_sql_rows(silver_sql.EXACT_DISTINCT_COUNTS, folder)
    }
    approx_counts = {
        row[:3]: row[3:] for row in company_counts_approx(spark, folder).collect()
    }
    assert approx_counts == {
        group: pytest.approx(counts, rel=0.05) for group, counts in exact_counts.items()
    }


def test_salary_percentile_rank_error_is_within_one_percent(spark, folder):
    salaries = {
        row[:2]: row[2] for row in fetch_sql_rows(gold_sql.SORTED_SALARIES, folder)
    }
    actual = gold.salary_quantiles_approx(spark, folder).collect()
    assert {row[:2]: row.salaries for row in actual} == {
        group: len(values) for group, values in salaries.items()
    }
    for row in actual:
        for percentile in (10, 50, 90, 99):
            min_rank = (percentile - 1) * row.salaries // 100
            max_rank = math.ceil((percentile + 1) * row.salaries / 100)
            assert (
                row[f"p{percentile}"]
                in salaries[row[:2]][max(min_rank - 1, 0) : max_rank]
            )


def test_sketch_includes_all_frequent_issues_and_excludes_rare_ones(spark, folder):
    exact_counts = Counter(dict(fetch_sql_rows(judge_sql.EXACT_ISSUE_COUNTS, folder)))
    approx_counts = dict(judge.judge_issues_approx(spark, folder).collect())
    total = exact_counts.total()
    assert {
        issue for issue, count in exact_counts.items() if count >= total / 100
    } <= set(approx_counts)
    assert all(
        exact_counts[issue] >= total / 200 >= abs(count - exact_counts[issue])
        for issue, count in approx_counts.items()
    )


def test_finds_frequent_issues_when_cardinality_exceeds_sketch_capacity(spark):
    issue_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 IN (1, 2) THEN 'warm' ELSE string(id) END"
    verdicts_df = spark.range(150_000).selectExpr(
        "true AS parsed", f"array({issue_expr}) AS issues"
    )
    assert dict(sketches.frequent_issues(verdicts_df).collect()) == pytest.approx(
        {"hot": 50_000, "warm": 2_000}, abs=750
    )


def test_judge_model_beats_mean_baseline(spark, tables):
    pdf = models.judge_score_model(spark, tables).toPandas()
    assert pdf["predicted_score"].between(0, 100).all()
    held_out = pdf[pdf["held_out"]]
    mean = pdf[~pdf["held_out"]]["judge_score"].mean()
    rmses = [
        ((held_out["judge_score"] - prediction) ** 2).mean() ** 0.5
        for prediction in (held_out["predicted_score"], mean)
    ]
    assert rmses[0] <= 0.8 * rmses[1]


def test_salary_model_beats_median_baseline_and_flags_hourly_rates(spark, tables):
    pdf = models.salary_plausibility_model(spark, tables).toPandas()
    assert (
        pdf["suspiciously_low"] == (pdf["salary_min"] < pdf["expected_salary"] / 2)
    ).all()
    assert pdf[pdf["salary_min"] < 500]["suspiciously_low"].all()
    labelled = pdf[pdf["salary_min"].between(1_000, 500_000)]
    held_out = labelled[labelled["held_out"]]
    median = labelled[~labelled["held_out"]]["salary_min"].median()
    maes = [
        (held_out["salary_min"] - prediction).abs().mean()
        for prediction in (held_out["expected_salary"], median)
    ]
    assert maes[0] <= 0.7 * maes[1]


def test_seniority_model_beats_random_baseline_for_every_level(spark, tables):
    pdf = models.seniority_model(spark, tables).toPandas()
    assert (
        1 - pdf[pdf["held_out"]].groupby("seniority")["mismatch"].mean() >= 0.45
    ).all()


def test_held_out_salaries_do_not_leak_into_saved_model(spark, awkward, tmp_path):
    postings_df = load(spark, awkward, "silver_postings")
    altered_df = postings_df.withColumn(
        "salary_min", F.when(is_held_out(), 400_000).otherwise(F.col("salary_min"))
    )
    original, altered = (
        checks.check_salaries(df, str(tmp_path)) for df in (postings_df, altered_df)
    )
    assert collect_column(original.predictions, "expected_salary") == collect_column(
        altered.predictions, "expected_salary"
    )
    assert (
        original.figures["mae"] != altered.figures["mae"]
        and len(PipelineModel.load(original.folder).stages) == 2
    )


def test_held_out_seniority_and_verdicts_do_not_affect_predictions(
    spark, awkward, tmp_path
):
    def predict_with_held_out_labels(seniority, score):
        postings_df = load(spark, awkward, "silver_postings")
        relabelled_df = postings_df.withColumn(
            "seniority", F.when(is_held_out(), seniority).otherwise(F.col("seniority"))
        )
        llm_score = (
            F.when(is_held_out(), score)
            .otherwise(F.length("title") % 100)
            .alias("llm_score")
        )
        verdicts_df = postings_df.select(
            "batch_date", "row_id", F.lit(True).alias("parsed"), llm_score
        )
        return (
            collect_column(
                checks.check_seniority(relabelled_df, str(tmp_path)).predictions,
                "predicted_seniority",
            ),
            collect_column(
                checks.predict_judge_scores(
                    postings_df, verdicts_df, str(tmp_path)
                ).predictions,
                "predicted_score",
            ),
        )

    assert predict_with_held_out_labels("senior", 100) == predict_with_held_out_labels(
        "unheard of", 0
    )


def test_out_of_vocabulary_terms_affect_predictions(spark, tmp_path):
    postings_df = silver(
        spark,
        *[
            {"title": "Cook", "salary_min": 20_000.0},
            {"title": "Pilot", "salary_min": 200_000.0},
        ]
        * 4,
    )
    cook_salary, pilot_salary, *_ = collect_column(
        checks.check_salaries(
            postings_df, str(tmp_path), features=TermFeatures(1, 64)
        ).predictions,
        "expected_salary",
    )
    assert pilot_salary > 5 * cook_salary


def test_model_predicts_with_empty_training_set(spark, tmp_path):
    result = checks.check_salaries(silver(spark, {"salary_min": None}), str(tmp_path))
    assert (
        result.predictions.first().expected_salary > 0 and result.figures["mae"] is None
    )
