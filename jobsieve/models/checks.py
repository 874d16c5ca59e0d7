"""Three model-based checks. Each model is fitted in closed form from aggregates, so training takes only a few passes."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import string_array_literal
from jobsieve.models.training import (
    FitResult,
    TermFeatures,
    commonest_terms,
    categorical_terms,
    fit_and_store,
    is_held_out,
    telling_terms,
    words,
)
from jobsieve.operators import rules
from jobsieve.settings import NEUTRAL_SCORE, CleaningRules
from jobsieve.sources.scratch import materialize, stage

log = logging.getLogger(__name__)

# Annual salaries outside this range are hourly rates or data entry errors, and are excluded from training.
PLAUSIBLE_SALARY_RANGE = (1_000, 500_000)


def predict_judge_scores(
    silver: DataFrame,
    verdicts: DataFrame,
    model_root: str,
    features: TermFeatures = TermFeatures(512, 128),
) -> FitResult:
    """Predict the LLM judge's score from a posting's fields with ridge regression, to reduce calls to the judge."""
    valid_verdicts = verdicts.where(
        F.col("parsed") & F.col("llm_score").between(0, 100)
    )
    labels = valid_verdicts.select(
        "batch_date", "row_id", F.col("llm_score").alias("judge_score")
    )
    metadata_terms = categorical_terms(
        has_salary=F.col("salary_min").isNotNull(),
        has_range=F.col("salary_max").isNotNull(),
        title_size=_length_bucket("title"),
        description_size=_length_bucket("description"),
    )
    posting_terms = rules.with_field_scores(silver).select(
        "batch_date",
        "row_id",
        is_held_out().alias("held_out"),
        # Uppercase the title and lowercase the description so the same word is a separate feature in each.
        F.concat(
            metadata_terms,
            "field_issues",
            words(F.upper("title")),
            words(F.lower("description")),
        ).alias("terms"),
    )
    postings = stage(posting_terms.join(labels, ["batch_date", "row_id"], "left"))
    actual = F.col("judge_score")
    train_df = postings.where(~F.col("held_out") & actual.isNotNull()).withColumn(
        "label", actual.cast("double")
    )
    ridge = LinearRegression(solver="normal", regParam=2.0)
    model, model_dir = fit_and_store(
        train_df, commonest_terms, features, [ridge], float(NEUTRAL_SCORE), model_root
    )

    predicted = F.round(_clamp(F.col("prediction"), 0, 100), 2).alias("predicted_score")
    predictions = materialize(
        model.transform(postings).select("row_id", "held_out", "judge_score", predicted)
    )
    train_mean = predictions.where("NOT held_out").agg(F.avg(actual)).first()[0]
    metrics = predictions.where("held_out").agg(
        F.sqrt(F.avg((actual - F.col("predicted_score")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((actual - F.lit(train_mean)) ** 2)).alias("baseline_rmse"),
    )
    return _log_fit_result(
        "Judge score", FitResult(predictions, model_dir, metrics.first().asDict())
    )


def check_salaries(
    silver: DataFrame,
    model_root: str,
    min_salary_ratio: float = 0.5,
    features: TermFeatures = TermFeatures(1024, 128),
) -> FitResult:
    """Predict the expected salary from title, seniority, country and remote status, and flag offers far below it."""
    metadata_terms = categorical_terms(
        country=F.col("country"),
        seniority=F.col("seniority"),
        remote=F.col("is_remote"),
    )
    terms = F.concat(metadata_terms, words(F.lower("title"))).alias("terms")
    postings = stage(
        silver.select("row_id", is_held_out().alias("held_out"), "salary_min", terms)
    )
    salary = F.col("salary_min")
    is_plausible = salary.between(*PLAUSIBLE_SALARY_RANGE)
    # Seniority and currency effects are multiplicative, so fit log salary. Rounding to 1/256 makes sums exact in any order.
    train_df = postings.where(~F.col("held_out") & is_plausible).withColumn(
        "label", F.rint(F.log(salary) * 256) / 256
    )
    ridge = LinearRegression(solver="normal", regParam=0.01)
    model, model_dir = fit_and_store(
        train_df, commonest_terms, features, [ridge], 0.0, model_root
    )

    expected = F.round(_clamp(F.exp("prediction"), *PLAUSIBLE_SALARY_RANGE), 0)
    predictions = materialize(
        model.transform(postings).select(
            "row_id",
            "held_out",
            "salary_min",
            expected.alias("expected_salary"),
            F.coalesce(salary < expected * min_salary_ratio, F.lit(False)).alias(
                "suspiciously_low"
            ),
        )
    )
    train_median = (
        predictions.where(~F.col("held_out") & is_plausible)
        .agg(F.percentile_approx(salary, 0.5))
        .first()[0]
    )
    metrics = predictions.where(F.col("held_out") & is_plausible).agg(
        F.avg(F.abs(salary - F.col("expected_salary"))).alias("mae"),
        F.avg(F.abs(salary - F.lit(train_median))).alias("baseline_mae"),
    )
    return _log_fit_result(
        "Salary", FitResult(predictions, model_dir, metrics.first().asDict())
    )


def check_seniority(
    silver: DataFrame, model_root: str, features: TermFeatures = TermFeatures(128, 16)
) -> FitResult:
    """Predict the title-derived seniority from the description with naive Bayes, and flag a ``mismatch`` for review."""
    terms = words(F.lower("description")).alias("terms")
    postings = stage(
        silver.select("row_id", is_held_out().alias("held_out"), "seniority", terms)
    )
    train_df = postings.where(~F.col("held_out")).withColumnRenamed(
        "seniority", "label"
    )
    stages = [
        StringIndexer(
            inputCol="label", outputCol="level", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(labelCol="level", modelType="bernoulli", probabilityCol=""),
    ]
    model, model_dir = fit_and_store(
        train_df,
        telling_terms,
        features,
        stages,
        CleaningRules.default_seniority,
        model_root,
    )

    vectorizer, indexer, classifier = model.stages
    predicted = string_array_literal(*indexer.labelsArray[0])[
        F.col("prediction").cast("int")
    ]
    predictions = materialize(
        classifier.transform(vectorizer.transform(postings)).select(
            "row_id",
            "held_out",
            "seniority",
            predicted.alias("predicted_seniority"),
            (predicted != F.col("seniority")).alias("mismatch"),
        )
    )
    accuracy = (
        predictions.where("held_out")
        .groupBy("seniority")
        .agg(F.avg((~F.col("mismatch")).cast("int")))
    )
    return _log_fit_result(
        "Seniority", FitResult(predictions, model_dir, dict(sorted(accuracy.collect())))
    )


def _length_bucket(col_name: str) -> Column:
    return F.floor(F.log2(F.length(col_name) + 1))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def _log_fit_result(model_name: str, result: FitResult) -> FitResult:
    log.info(
        "%s model in %s, on held-out rows: %s",
        model_name,
        result.folder,
        result.figures,
    )
    return result
