"""Similarity layer queries, using precomputed posting vectors in place of a sentence embedding model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.operators import results
from jobsieve.plans.evaluation import run_similarity
from jobsieve.queries.output import format_output
from jobsieve.queries.stand_ins import load_precomputed_vectors
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import clusters, encoders, scores, search
from jobsieve.similarity.vectors import VectorSet
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake

EXACT = SimilaritySettings()
APPROXIMATE = SimilaritySettings(approximate=True)


def embedding_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoder input text for each posting."""
    return load(spark, sf_dir, "silver_postings").select(
        "row_id", encoders.embedding_text().alias("text")
    )


def embed_texts(
    spark: SparkSession,
    sf_dir: str,
    model: encoders.SentenceModel | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Encode each distinct posting text with the given or configured model, and return the stored embeddings.

    Texts with embeddings already cached in ``lake`` are not re-encoded.
    """
    embed = encoders.vectors_from_model(
        (lake or Lake.scratch(spark)).embeddings,
        model or encoders.get_configured_model(spark),
    )
    return embed(load(spark, sf_dir, "silver_postings")).select(
        "row_id", "id", "embedding"
    )


def sentence_model_duplicates(
    spark: SparkSession, sf_dir: str, model: encoders.SentenceModel | None = None
) -> DataFrame:
    """Embed posting text and flag duplicates. The ``model`` column records the encoder so a fallback is visible."""
    model = model or encoders.get_configured_model(spark)
    vector_source = encoders.vectors_from_model(Lake.scratch(spark).embeddings, model)
    settings = SimilaritySettings(dimensions=model.dimensions)
    return format_output(
        scores.name_duplicates(
            load(spark, sf_dir, "silver_postings"), vector_source, settings
        )
    ).withColumn("model", F.lit(model.name))


def cap_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 500 postings per batch as a deterministic sample for testing an encoder cheaply."""
    return scores.trial_sample(
        load(spark, sf_dir, "silver_postings").select(
            "row_id", "batch_date", "id", "country"
        )
    )


def evaluate_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the similarity job against stored results, and return each posting's score and max cosine similarity."""
    lake = _run_similarity_job(spark, sf_dir, measure_all=True)
    return format_output(lake.similarity_scores.read().drop("country"))


def merge_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the similarity job against stored results, and return all results after the merge."""
    lake = _run_similarity_job(spark, sf_dir, measure_all=False)
    scored_df = (
        lake.similarity_scores.read()
        .where("similarity_score IS NOT NULL")
        .withColumnRenamed("id", "record_id")
    )
    results_df = results.mark_updated(lake.results.read(), scored_df)
    key_cols = "result_id", "record_id", "batch_date", "country"
    return format_output(
        results_df, *key_cols, "similarity_score", "composite_score", "updated"
    )


def score_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's exact duplicate flag and score, using the fast search that prunes distant pairs."""
    return format_output(
        scores.score_postings(*_postings(spark, sf_dir)),
        "row_id",
        "is_duplicate",
        "similarity_score",
    )


def similarity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the evaluated count, duplicate count and average similarity score per batch."""
    return scores.summarize(
        scores.score_postings(*_postings(spark, sf_dir)), EXACT.threshold
    )


def similarity_scores_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag and score duplicates with locality-sensitive hashing (LSH), for batches too large for exact search."""
    return format_output(scores.name_duplicates(*_postings(spark, sf_dir), APPROXIMATE))


def similarity_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings per source that would be flagged at each candidate similarity threshold."""
    return scores.threshold_sweep(*_postings(spark, sf_dir))


def nearest_neighbor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each posting's nearest neighbor within its batch, regardless of the duplicate threshold."""
    return scores.nearest_postings(*_postings(spark, sf_dir))


def cosine_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all semantic duplicate pairs within each batch using exact search."""
    pairs_df = search.find_similar_pairs(
        search.prepare_batch_vectors(*_postings(spark, sf_dir), EXACT), EXACT
    )
    return pairs_df.withColumnsRenamed({"key_a": "row_id_a", "key_b": "row_id_b"})


def cosine_pairs_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate posting pairs across all batches using LSH."""
    vectors = VectorSet.build(
        load(spark, sf_dir, "posting_vectors"),
        "id",
        [],
        APPROXIMATE.dimensions,
        sketched=True,
    )
    return search.find_similar_pairs(vectors, APPROXIMATE).withColumnsRenamed(
        {"key_a": "id_a", "key_b": "id_b"}
    )


def cross_country_reposts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count jobs reposted under a different id in a different country."""
    return scores.cross_country_reposts(*_postings(spark, sf_dir))


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster semantic duplicates within each batch and flag each cluster's canonical posting."""
    return clusters.find_duplicate_clusters(*_postings(spark, sf_dir))


def deduplicated_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare skill mentions before and after deduplication to measure how much reposts inflate demand."""
    return clusters.compute_skill_demand(
        load(spark, sf_dir, "silver_postings"), duplicate_clusters(spark, sf_dir)
    )


def _postings(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, encoders.VectorSource]:
    return load(spark, sf_dir, "silver_postings"), load_precomputed_vectors(
        spark, sf_dir
    )


def _run_similarity_job(spark: SparkSession, sf_dir: str, measure_all: bool) -> Lake:
    lake, (silver_df, vector_source) = Lake.scratch(spark), _postings(spark, sf_dir)
    lake.results.replace(load(spark, sf_dir, "evaluation_results"))
    run_similarity(silver_df, lake, vector_source, measure_all=measure_all)
    return lake
