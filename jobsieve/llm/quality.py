"""A document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic model uses only a document's words, the other only its metadata and layout. Both start from a bounded
sample of labelled documents. In each round they score a new subset of the remaining documents, and a sample of each
model's confident predictions becomes pseudo-labelled training data for the other. A quarter of the labelled sample is
held out to calibrate each view and to fit the final weights that blend the two.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import pack_rows, unpack_rows
from jobsieve.llm.frames import (
    compute_arrow_columns,
    column_to_numpy,
    checkpoint_and_cleanup,
    as_string,
)
from jobsieve.llm.logistic import Logistic, sigmoid
from jobsieve.llm.quality_views import (
    CONTENT_FEATURES,
    PAGE_FEATURES,
    content_view,
    page_view,
)
from jobsieve.llm.samples import labelled_sample, sample_strata

METADATA_COLUMNS = ("source", "lang")

_VIEWS = {"content": CONTENT_FEATURES, "page": PAGE_FEATURES}
_STUDENT_VIEW = {"content": "page", "page": "content"}
_TEACHER_LABEL_PAIRS = [(teacher, label) for teacher in _VIEWS for label in (0, 1)]
_PENALTY = 0.02
# Sample weight of a pseudo-label from the other view, relative to a ground-truth label.
_PSEUDO_LABEL_WEIGHT = 0.3


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model for each view, their ``blend``, and the number of pseudo-labels each view received."""

    views: dict[str, Logistic]
    blend: Logistic
    metadata_cols: tuple[str, ...]
    pseudo_labels: dict[str, int]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    rounds: int = 3,
    confidence: float = 0.95,
    per_round: int = 1500,
    max_labelled: int = 10_000,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Co-train a quality model on ``docs``, some of which ``labels`` marks as good (1) or bad (0).

    Training collects features to the driver for at most ``max_labelled`` labelled documents, plus ``per_round`` more
    per view and round. Each remaining document is scored in one round, and may be pseudo-labelled if a view predicts a
    label with a probability of at least ``confidence``. Null and conflicting labels are ignored. If either class has
    fewer than two examples, training is skipped and the model scores every document 0.5.
    """
    input_df = docs.select(
        F.col(id_col).alias("id"),
        as_string(text_col).alias("text"),
        _fields(metadata_cols).alias("fields"),
    )
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    sample = checkpoint_and_cleanup(
        _with_views(labelled_sample(input_df, labels_df, max_labelled, math.inf), {})
    )
    seed_set = sample.toArrow().sort_by([("label", "ascending"), ("key", "ascending")])
    label = column_to_numpy(seed_set, "label")
    weight = column_to_numpy(seed_set, "weight")
    if min(np.bincount(label, minlength=2)) < 2:
        fallback_models = {
            view: Logistic(np.zeros(n_features), 0.0)
            for view, n_features in _VIEWS.items()
        }
        return QualityModel(
            fallback_models,
            Logistic(np.zeros(len(_VIEWS)), 0.0),
            tuple(metadata_cols),
            dict.fromkeys(_VIEWS, 0),
        )

    trainers = {
        view: _ViewTrainer(
            _unpack_features(seed_set, view), label, weight / weight.mean()
        )
        for view in _VIEWS
    }
    # Sample pseudo-labels in proportion to the class priors so that neither view drifts towards one class.
    class_priors = np.bincount(label, weight) / weight.sum()
    quotas = {
        stratum: round(per_round * class_priors[label])
        for stratum, (_, label) in enumerate(_TEACHER_LABEL_PAIRS)
    }
    pool = input_df.withColumn("key", F.xxhash64("id", "text")).join(
        F.broadcast(sample.select("key")), "key", "left_anti"
    )
    for round_index in range(rounds):
        models = {view: trainer.fit() for view, trainer in trainers.items()}
        pseudo_labelled = _sample_pseudo_labels(
            pool.where(F.pmod("key", F.lit(rounds)) == round_index),
            models,
            confidence,
            quotas,
        )
        for stratum, (teacher, pseudo_label) in enumerate(_TEACHER_LABEL_PAIRS):
            student = _STUDENT_VIEW[teacher]
            trainers[student].accept(
                _unpack_features(
                    pseudo_labelled.filter(
                        column_to_numpy(pseudo_labelled, "lesson") == stratum
                    ),
                    student,
                ),
                pseudo_label,
            )

    models = {view: trainer.fit() for view, trainer in trainers.items()}
    holdout_logits = np.column_stack(
        [
            models[view].logits(trainer.held_back[0])
            for view, trainer in trainers.items()
        ]
    )
    blend = Logistic.calibrate(holdout_logits, *trainers["content"].held_back[1:])
    return QualityModel(
        models,
        blend,
        tuple(metadata_cols),
        {view: trainer.accepted for view, trainer in trainers.items()},
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and each view's ``content_score`` and ``page_score``.

    Null text is scored as an empty string, and a null in a metadata column is treated as its own category.
    """
    return docs.withColumns(_score_columns(model, text_col))


def filter_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, without adding columns."""
    return docs.where(_score_columns(model, text_col)["score"] >= threshold)


class _ViewTrainer:
    """Trains one view on a growing training set. ``held_back`` holds the calibration features, labels and weights."""

    def __init__(
        self, features: np.ndarray, sorted_labels: np.ndarray, weights: np.ndarray
    ):
        is_holdout = (
            np.arange(len(features)) - np.searchsorted(sorted_labels, sorted_labels)
        ) % 4 == 0
        self.held_back = (
            features[is_holdout],
            sorted_labels[is_holdout],
            weights[is_holdout],
        )
        self.accepted = 0
        self._training = [
            (features[~is_holdout], sorted_labels[~is_holdout], weights[~is_holdout])
        ]

    def accept(self, features: np.ndarray, label: int) -> None:
        self._training.append(
            (
                features,
                np.full(len(features), label),
                np.full(len(features), _PSEUDO_LABEL_WEIGHT),
            )
        )
        self.accepted += len(features)

    def fit(self) -> Logistic:
        model = Logistic.fit(
            *map(np.concatenate, zip(*self._training, strict=True)), _PENALTY
        )
        calibrator = Logistic.calibrate(
            model.logits(self.held_back[0])[:, None], *self.held_back[1:]
        )
        return Logistic(
            model.weights * calibrator.weights[0],
            model.bias * calibrator.weights[0] + calibrator.bias,
        )


def _sample_pseudo_labels(
    df: DataFrame,
    models: dict[str, Logistic],
    confidence: float,
    quotas: dict[int, int],
) -> pa.Table:
    """Sample confident predictions for each (teacher, label) stratum, whose index is in the ``lesson`` column."""
    stratum_exprs = [
        F.when(F.abs(F.col(f"{teacher}_score") - label) <= 1 - confidence, stratum)
        for stratum, (teacher, label) in enumerate(_TEACHER_LABEL_PAIRS)
    ]
    predictions = checkpoint_and_cleanup(_with_views(df, models)).select(
        "key", *_VIEWS, F.explode(F.array(*stratum_exprs)).alias("lesson")
    )
    return sample_strata(predictions, "lesson", quotas).toArrow().sort_by("key")


def _fields(columns: Sequence[str]) -> Column:
    return F.array(*(F.xxhash64(F.lit(column), column) for column in columns)).cast(
        "array<long>"
    )


def _extract_view_features(texts: pa.Array, fields: pa.Array) -> dict[str, np.ndarray]:
    return {
        "content": content_view(texts).astype(np.float16),
        "page": page_view(texts, fields).astype(np.float16),
    }


def _unpack_features(table: pa.Table, view: str) -> np.ndarray:
    return unpack_rows(table[view].combine_chunks(), np.float16, _VIEWS[view])


def _with_views(df: DataFrame, models: dict[str, Logistic]) -> DataFrame:
    """Replace ``text`` and ``fields`` with both views' features, plus a score for each view in ``models``."""

    def compute(texts: pa.Array, fields: pa.Array) -> dict:
        views = _extract_view_features(texts, fields)
        scores = {
            f"{view}_score": sigmoid(model.logits(views[view]))
            for view, model in models.items()
        }
        return {view: pack_rows(features) for view, features in views.items()} | scores

    schema = ", ".join(
        [
            *(f"{view} binary" for view in _VIEWS),
            *(f"{view}_score double" for view in models),
        ]
    )
    return df.withColumns(
        compute_arrow_columns(compute, schema, F.col("text"), F.col("fields"))
    ).drop("text", "fields")


def _score_columns(model: QualityModel, text_col: str) -> dict[str, Column]:
    def compute(texts: pa.Array, fields: pa.Array) -> dict:
        view_logits = {
            view: model.views[view].logits(features)
            for view, features in _extract_view_features(texts, fields).items()
        }
        blended = model.blend.logits(np.column_stack(list(view_logits.values())))
        return {"score": sigmoid(blended)} | {
            f"{view}_score": sigmoid(logits) for view, logits in view_logits.items()
        }

    schema = "score double, content_score double, page_score double"
    return compute_arrow_columns(
        compute, schema, as_string(text_col), _fields(model.metadata_cols)
    )
