"""Queries that run the three-layer evaluation and report on its stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.operators import diagnostics, results
from jobsieve.operators.grouping import union_by_name
from jobsieve.plans.daily import DailyRun
from jobsieve.plans.evaluation import run_all_layers
from jobsieve.plans.release import release_postings
from jobsieve.queries.output import format_output
from jobsieve.queries.stand_ins import load_precomputed_vectors, load_recorded_providers
from jobsieve.schemas import FINDINGS, LAYER_SCORES
from jobsieve.sources import api
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake


def evaluate_three_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score postings with the rule, similarity and judge layers, and return the stored results."""
    lake = Lake.scratch(spark)
    silver = load(spark, sf_dir, "silver_postings")
    run_all_layers(
        silver,
        lake,
        load_precomputed_vectors(spark, sf_dir),
        load_recorded_providers(spark, sf_dir),
    )
    id_columns = "row_id", "batch_date", "record_id", "source", "country"
    return format_output(lake.results.read(), *id_columns, *LAYER_SCORES, *FINDINGS)


def end_to_end_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline from logged searches to the reprocessing queue, and return a report per date."""
    searches = api.build_replay_searches(load(spark, sf_dir, "api_pages"))
    models = load_precomputed_vectors(spark, sf_dir), load_recorded_providers(
        spark, sf_dir
    )
    return DailyRun(Lake.scratch(spark), searches, api.replay_transport, *models).run()


def release_approved_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality gate to every posting, and return the stored released and held postings."""
    lake = Lake.scratch(spark)
    release_postings(
        load(spark, sf_dir, "silver_postings"),
        load(spark, sf_dir, "evaluation_results"),
        lake,
    )
    decisions = union_by_name(
        lake.released.read().withColumn("decision", F.lit(results.RELEASED)),
        lake.held.read(),
    )
    posting_columns = (
        "row_id",
        "batch_date",
        "id",
        "source",
        "country",
        "title",
        "description",
    )
    decision_columns = "result_id", "composite_score", "rejection_reasons", "decision"
    return format_output(
        decisions.withColumnRenamed("_source", "source"),
        *posting_columns,
        *decision_columns
    )


def evaluation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scored record count, flagged duplicate count and mean judge score for each stored batch."""
    return results.summarize(load(spark, sf_dir, "evaluation_results"))


def score_composite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the three-layer composite score of every judged result, and flag stale stored scores."""
    judged = load(spark, sf_dir, "evaluation_results").where(
        F.col("llm_score").isNotNull()
    )
    recomputed_score = results.composite_score()
    compared = judged.withColumns(
        {
            "composite_score": recomputed_score,
            "stale": ~recomputed_score.eqNullSafe(F.col("composite_score")),
        }
    )
    return format_output(compared, "result_id", "composite_score", "stale")


def composite_renormalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renormalize each composite score over the layers that scored the posting, and flag routing changes."""
    blended = results.with_blended_score(load(spark, sf_dir, "evaluation_results"))
    routing_changes = results.is_failing_score(
        F.col("blended_score")
    ) != results.is_failing_score(F.col("composite_score"))
    compared = blended.withColumn("routing_changes", routing_changes)
    return format_output(
        compared, "result_id", "layers", "blended_score", "routing_changes"
    )


def evaluation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings per batch that failed runs left unscored, scored more than once or missing a layer."""
    return diagnostics.reconcile_scoring_coverage(
        load(spark, sf_dir, "silver_postings"),
        load(spark, sf_dir, "evaluation_results"),
    )


def layer_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between the low-cost rule score and the judge score, per source."""
    return diagnostics.layer_agreement(load(spark, sf_dir, "evaluation_results"))


def layer_failure_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each source's failing postings by the layers they failed."""
    return diagnostics.failing_layers(load(spark, sf_dir, "evaluation_results"))


def rejection_reason_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each source's rule and judge rejection reasons by frequency."""
    return diagnostics.reason_ranking(load(spark, sf_dir, "evaluation_results"))


def source_degradation_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods of consecutive days on which more than half of a source's postings failed."""
    return diagnostics.degraded_stretches(load(spark, sf_dir, "evaluation_results"))
