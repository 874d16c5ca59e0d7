"""Shared utilities for the model-based checks: term features, the holdout split, and model persistence."""

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import string_array_literal
from jobsieve.operators.grouping import lookup_join


class TermFeatures(NamedTuple):
    """Feature dimensions: ``own`` is the vocabulary size and ``shared`` the number of hash buckets for other terms."""

    own: int
    shared: int


class FitResult(NamedTuple):
    """Predictions for all postings, the saved model's directory, and evaluation metrics on held-out rows."""

    predictions: DataFrame
    folder: str
    figures: Mapping[str, float | None]


def is_held_out() -> Column:
    """Hold out 3/16 of ids by hash. Rows with the same id share a split, which prevents leakage from duplicates."""
    return F.substring(F.md5(F.coalesce("id", F.lit(""))), 1, 1).isin("0", "1", "2")


def words(text: Column) -> Column:
    """Return the distinct words of the full text, in any language."""
    return F.array_remove(
        F.array_distinct(F.split(F.coalesce(text, F.lit("")), r"\P{L}+")), ""
    )


def categorical_terms(**values: Column) -> Column:
    """Encode categorical values as terms such as ``country=US``. Null is treated as its own category."""
    return F.array(
        *(F.format_string(f"{name}=%s", value) for name, value in values.items())
    )


def commonest_terms(size: int, examples: DataFrame) -> list[str]:
    """Select the top ``size`` terms by document frequency."""
    counts = (
        examples.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("rows"))
    )
    return _select_top_terms(counts, F.col("rows"), size)


def telling_terms(size: int, examples: DataFrame) -> list[str]:
    """Select the ``size`` terms most associated with a categorical label, by the chi-squared statistic."""
    label_counts = examples.groupBy("label").agg(F.count("*").alias("label_rows"))
    label_term_counts = (
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("label", "term")
        .count()
    )
    counts = (
        lookup_join(label_term_counts, label_counts, ["label"])
        .groupBy("term")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.col("count") ** 2 / F.col("label_rows")).alias("squares"),
        )
    )
    term_prob = F.col("rows") / examples.count()
    chi_squared = F.try_divide(
        F.col("squares") - F.col("rows") * term_prob, term_prob * (1 - term_prob)
    )
    # Chi-squared is inflated for very rare terms, so discount one row per term.
    return _select_top_terms(
        counts, F.round(chi_squared * (1 - 1 / F.col("rows")) ** 2, 3), size
    )


def fit_and_store(
    train_df: DataFrame,
    select_terms: Callable[[int, DataFrame], list[str]],
    features: TermFeatures,
    stages: list[Estimator],
    default_label: str | float,
    model_root: str,
) -> tuple[PipelineModel, str]:
    """Fit ``stages`` on all terms of ``(terms, label)`` rows, save the model to a new directory, and reload it.

    If the training set is empty, the model predicts ``default_label``.
    """
    examples = train_df.select("terms", "label")
    if examples.isEmpty():
        examples = (
            train_df.sparkSession.range(1)
            .select(string_array_literal(), F.lit(default_label))
            .toDF(*examples.columns)
        )
    vocabulary = select_terms(features.own, examples)
    vectorizer = PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                vocabulary, "terms", "own", binary=True
            ),
            StopWordsRemover(
                inputCol="terms",
                outputCol="other_terms",
                stopWords=vocabulary,
                caseSensitive=True,
            ),
            HashingTF(
                inputCol="other_terms",
                outputCol="shared",
                numFeatures=features.shared,
                binary=True,
            ),
            VectorAssembler(inputCols=["own", "shared"], outputCol="features"),
        ]
    )
    model_dir = f"{model_root}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    Pipeline(stages=[vectorizer, *stages]).fit(examples).save(model_dir)
    return PipelineModel.load(model_dir), model_dir


def _select_top_terms(counts: DataFrame, score: Column, size: int) -> list[str]:
    # Unlike CountVectorizer, break ties by term so the fitted model is deterministic.
    top_terms = counts.orderBy(score.desc(), "term").limit(size)
    return [row.term for row in top_terms.collect()] or [""]
