"""Detect licence notices with a trained paragraph classifier, using only native Spark expressions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence family or the unknown
class. It is trained on standard notices augmented with word dropout, with hard negatives and corpus paragraphs as
negative examples. The temperature and the unknown-class offset are calibrated on held-out examples. A prediction is
confirmed only if the paragraph also contains most of one of that family's notices. Scanning needs no Python UDFs or
shuffles.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm import license_notices
from jobsieve.llm.frames import as_string
from jobsieve.llm.samples import sample_strata
from jobsieve.sources.scratch import materialize

UNKNOWN = "unknown"
# Matches any line break except a line wrap: a mid-sentence break after 50 or more characters that is followed by text.
PARAGRAPH_BREAK = r"\n(?:(?=[ \t\r]*\n)|(?<![^\n]{49}[^.!?\s][ \r]{0,2}\n))"

_VARIANTS = 12
_MISSING_WORD_ONE_IN = 12
_CALIBRATION_ONE_IN = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. ``weights`` is indexed by [n-gram][class], ``templates`` by class. Class 0 is unknown."""

    classes: list[str]
    grams: list[str]
    templates: list[list[list[str]]]
    weights: list[list[float]]
    intercepts: list[float]


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    background_size: int = 2000,
    separator: str = PARAGRAPH_BREAK,
    text_col: str = "text",
) -> LicenseModel:
    """Train a classifier on ``notices`` (default: the standard notices), using paragraphs of ``docs`` as negatives.

    The unknown class gets one paragraph from each of up to ``background_size`` documents, excluding paragraphs that
    resemble a notice. If ``docs`` is empty, only the built-in negative examples are used.
    """
    texts_by_class = {
        UNKNOWN: license_notices.negative_examples(),
        **(notices or license_notices.standard_notices()),
    }
    records = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_class.values())
        for text in texts
    ]
    rows = F.inline(_literal(records, "array<struct<label: int, text: string>>"))
    labelled = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(rows)
        .withColumn("words", _words(F.col("text")))
    )
    ngrams_by_label = dict(
        labelled.where("label > 0")
        .groupBy("label")
        .agg(F.collect_set(_grams(F.col("words"))))
        .collect()
    )
    templates = [
        sorted(filter(None, ngrams_by_label.get(label, [])))
        for label in range(len(texts_by_class))
    ]
    vocabulary = sorted(
        {ngram for family in templates for template in family for ngram in template}
    )

    negatives = _sample_background(
        docs.select(as_string(text_col).alias("text")),
        background_size,
        separator,
        templates,
    )
    examples = (
        _augment_notices(labelled)
        .union(negatives)
        .withColumn("grams", _filter_to_vocabulary(_grams(F.col("words")), vocabulary))
    )
    examples = materialize(examples.drop("words").repartition(1))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(vectorizer.transform(examples.where("NOT calibrates")))
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(
        list(texts_by_class), vocabulary, templates, weights, intercepts
    )
    return _calibrate(model, examples.where("calibrates"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    separator: str = PARAGRAPH_BREAK,
    text_col: str = "text",
) -> DataFrame:
    """Classify each paragraph of each text and add the ``notices`` and ``license`` columns.

    Paragraphs are split on ``separator`` and indexed from 0. ``notices`` lists those assigned a ``family`` with at
    least ``min_probability``. ``similarity`` is the largest fraction of a template's n-grams found in the paragraph,
    across that family's templates, and a notice is ``confirmed`` if it reaches ``min_similarity``. ``license`` is the
    family of the most probable confirmed notice, with ties going to the first. It is ``unknown`` if none is confirmed,
    including for null and empty texts. By default, a notice wrapped over several lines, as in a file header, is treated
    as one paragraph.
    """
    unigrams = [ngram for ngram in model.grams if " " not in ngram]
    templates = _literal(model.templates, "array<array<array<string>>>")

    def tokenize_paragraph(paragraph: Column, index: Column) -> Column:
        return F.struct(index.alias("paragraph"), _words(paragraph).alias("words"))

    def build_notice(row: Column) -> Column:
        family = _literal(model.classes, "array<string>")[row.best].alias("family")
        fields = (
            row[name].alias(name) for name in ("paragraph", "probability", "similarity")
        )
        return F.struct(
            family, *fields, (row.similarity >= min_similarity).alias("confirmed")
        )

    candidates = F.transform(
        F.split(F.coalesce(as_string(text_col), F.lit("")), separator),
        tokenize_paragraph,
    )
    # Skip paragraphs with no in-vocabulary words: they have no features and cannot match any template.
    candidates = F.filter(
        candidates, lambda row: F.exists(row.words, lambda word: word.isin(unigrams))
    )
    candidates = F.transform(
        candidates,
        lambda row: row.withField(
            "grams", _filter_to_vocabulary(_grams(row.words), model.grams)
        ),
    )
    candidates = F.transform(
        candidates, lambda row: row.withField("logits", _logits(row.grams, model))
    )
    candidates = F.transform(
        candidates, lambda row: row.withField("best", _argmax(row.logits))
    )
    candidates = F.transform(
        candidates,
        lambda row: row.withField("probability", _softmax_at(row.logits, row.best)),
    )
    candidates = F.filter(
        candidates, lambda row: (row.best > 0) & (row.probability >= min_probability)
    )
    candidates = F.transform(
        candidates,
        lambda row: row.withField(
            "similarity", _similarity(row.grams, templates[row.best])
        ),
    )

    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    top_family = F.get(confirmed["family"], _argmax(confirmed["probability"]))
    scanned = docs.withColumn("notices", F.transform(candidates, build_notice))
    return scanned.withColumn("license", F.coalesce(top_family, F.lit(UNKNOWN)))


def _literal(value: Any, data_type: str) -> Column:
    """Build a nested literal column. The value is sent to the JVM as JSON in a single call and parsed once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _words(paragraph: Column) -> Column:
    return F.split(
        F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens")),
        r"[^\p{L}\p{N}]+",
    )


def _grams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams after removing stop words."""
    words = F.filter(words, lambda word: ~word.isin("", *license_notices.STOP_WORDS))
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.array_compact(F.array_union(words, bigrams))


def _filter_to_vocabulary(ngrams: Column, vocabulary: list[str]) -> Column:
    return F.filter(ngrams, lambda ngram: ngram.isin(vocabulary))


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    weights = _literal(
        dict(zip(model.grams, model.weights, strict=True)), "map<string, array<double>>"
    )
    intercepts = _literal(model.intercepts, "array<double>")
    return F.aggregate(
        ngrams,
        intercepts,
        lambda acc, ngram: F.zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
    )


def _argmax(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def _softmax_at(logits: Column, index: Column) -> Column:
    return 1 / F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - logits[index])
    )


def _similarity(ngrams: Column, templates: Column) -> Column:
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
    )


def _augment_notices(labelled: DataFrame) -> DataFrame:
    """Generate variants of each example: one unchanged and the rest with pseudo-random word dropout."""
    variant = F.col("variant")
    words = F.filter(
        "words",
        lambda _, index: (variant == 0)
        | (F.xxhash64("words", variant, index) % _MISSING_WORD_ONE_IN != 0),
    )
    exploded = labelled.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1)))
    )
    return exploded.select(
        "label",
        (variant % _CALIBRATION_ONE_IN == 1).alias("calibrates"),
        words.alias("words"),
    )


def _sample_background(
    texts: DataFrame, size: int, separator: str, templates: list[list[list[str]]]
) -> DataFrame:
    """Sample texts and take one paragraph from each as an example of the unknown class."""
    sample = sample_strata(
        texts.dropna().withColumns({"label": F.lit(0), "key": F.xxhash64("text")}),
        "label",
        {0: size},
    )
    paragraphs = F.split("text", separator)
    sample = sample.withColumn(
        "words", _words(paragraphs[F.pmod("key", F.size(paragraphs))])
    )
    all_templates = [template for family in templates for template in family]
    sample = sample.withColumn(
        "grams",
        _filter_to_vocabulary(
            _grams(F.col("words")), sorted(set().union(*all_templates))
        ),
    )
    sample = materialize(sample.drop("text"))
    is_negative = (F.size("grams") < 2) | (
        _similarity(F.col("grams"), _literal(all_templates, "array<array<string>>"))
        < 0.5
    )
    return sample.where(is_negative).select(
        "label",
        (F.xxhash64("key") % _CALIBRATION_ONE_IN == 0).alias("calibrates"),
        "words",
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search and apply the temperature and unknown-class offset that maximize the likelihood of ``examples``."""
    param_grid = [
        {"temperature": temperature, "offset": offset}
        for temperature, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    trials = examples.select("label", _logits(F.col("grams"), model).alias("logits"))
    trials = trials.select(
        "*",
        F.inline(
            _literal(param_grid, "array<struct<temperature: double, offset: double>>")
        ),
    )
    adjusted_logits = F.transform(
        "logits",
        lambda logit, label: (logit + F.when(label == 0, F.col("offset")).otherwise(0))
        / F.col("temperature"),
    )
    log_likelihood = F.sum(F.log(_softmax_at(F.col("logits"), F.col("label")))).alias(
        "likelihood"
    )
    grid_scores = (
        trials.withColumn("logits", adjusted_logits)
        .groupBy("temperature", "offset")
        .agg(log_likelihood)
    )
    temperature, offset, _ = grid_scores.orderBy(
        F.desc("likelihood"), "temperature", "offset"
    ).first()
    intercepts = [model.intercepts[0] + offset, *model.intercepts[1:]]
    return replace(
        model,
        weights=[[weight / temperature for weight in row] for row in model.weights],
        intercepts=[intercept / temperature for intercept in intercepts],
    )
