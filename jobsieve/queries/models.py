"""ML-based quality checks. Each trains a model, saves it and applies it to every Silver posting."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.judge import providers
from jobsieve.models import checks
from jobsieve.queries.stand_ins import load_recorded_providers
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake


def judge_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each posting's judge score and include the actual score where available."""
    silver_df = load(spark, sf_dir, "silver_postings")
    verdicts_df = providers.request_verdicts(
        providers.to_requests(silver_df), load_recorded_providers(spark, sf_dir)
    )
    return checks.predict_judge_scores(
        silver_df, verdicts_df, Lake.scratch(spark).model_folder("judge_score")
    ).predictions


def salary_plausibility_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each posting's salary and flag implausibly low offers."""
    silver_df = load(spark, sf_dir, "silver_postings")
    return checks.check_salaries(
        silver_df, Lake.scratch(spark).model_folder("salary")
    ).predictions


def seniority_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict seniority from each description and flag mismatches with the title."""
    silver_df = load(spark, sf_dir, "silver_postings")
    return checks.check_seniority(
        silver_df, Lake.scratch(spark).model_folder("seniority")
    ).predictions
