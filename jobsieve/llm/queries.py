"""Queries that run the corpus operators on a folder of tables. Each takes ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Models train on a fixed split of the documents and flag the
rest as ``held_out``, so the results can also be used for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    licenses,
    quality,
    substring_dedup,
    toxicity,
)
from jobsieve.llm.jaccard_join import ChosenPathJoin
from jobsieve.sources.dataset import load

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 6/7 of them, and under its count-only baseline."""
    docs = load(spark, folder, "documents").withColumn("held_out", in_fold(2, 7))
    model = language_model.train_language_model(docs.where(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = language_model.score_texts(docs, model, keep=("doc_id", "held_out"))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        load(spark, folder, "documents"), multilingual_vocabulary(), round_trip=True
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents. Return total and removed word counts and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        load(spark, folder, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count, component and keep flag at cosine similarity >= 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        load(spark, folder, "embeddings")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = load(spark, folder, "documents").withColumn("held_out", in_fold(2, 4))
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and each match's edit distance and position."""
    docs = load(spark, folder, "documents")
    items = load(spark, folder, "benchmark")
    scanned = decontamination.find_benchmark_items(docs.select("doc_id", "text"), items)
    return scanned.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.to_json("matches").alias("matches"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, overall and per view, training on 80% of the labels."""
    docs = load(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = quality.train_quality_model(
        docs, load(spark, folder, "labels").where(~held_out)
    )
    scored = quality.score_quality(docs, model).withColumns(
        {"kept": F.col("score") >= 0.5, "held_out": held_out}
    )
    return scored.select(
        "doc_id", "kept", "score", "content_score", "page_score", "held_out"
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's link count, cluster and keep flag at five-word shingle Jaccard similarity >= 0.8."""
    return ChosenPathJoin().classes(load(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family, confirmed notice count and all notices detected by the classifier."""
    docs = load(spark, folder, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    n_confirmed = F.size(F.filter("notices", lambda notice: notice.confirmed))
    return scanned.select(
        "doc_id",
        "license",
        n_confirmed.alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    docs = load(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, load(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
