"""LLM judge queries. Except for live scoring, model responses are replayed from the judge call log."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.judge import clients, prompts, providers, verdicts
from jobsieve.judge.verdicts import VERDICT_FIELDS
from jobsieve.operators import results, rules, sketches
from jobsieve.plans import evaluation
from jobsieve.plans.batches import distinct_dates
from jobsieve.queries.output import format_output
from jobsieve.queries.stand_ins import load_recorded_providers
from jobsieve.settings import PASS_THRESHOLD, JudgeSettings
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake

_POSTING_KEY_COLUMNS = ("row_id", "batch_date", "record_id", "country")


def judge_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the judge prompt for every posting."""
    return load(spark, sf_dir, "silver_postings").select(
        "row_id", prompts.prompt().alias("prompt")
    )


def judge_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's deterministic sample of postings for the judge."""
    settings = JudgeSettings()
    sample_df = prompts.draw_sample(
        load(spark, sf_dir, "silver_postings"), settings.sample_size, settings.seed
    )
    return sample_df.select("row_id", "batch_date", "id", "country").withColumnRenamed(
        "id", "record_id"
    )


def judge_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the score, issues and suggestions from each successful call, using defaults for invalid replies."""
    return verdicts.call_verdicts(load(spark, sf_dir, "judge_replies"))


def evaluate_judge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the judge job against stored results and return the verdicts for each batch's sample."""
    lake = Lake.scratch(spark)
    lake.results.replace(load(spark, sf_dir, "evaluation_results"))
    verdicts_df, _ = evaluation.run_judge(
        load(spark, sf_dir, "silver_postings"),
        lake,
        load_recorded_providers(spark, sf_dir),
    )
    return verdicts_df.select(*_POSTING_KEY_COLUMNS, "provider", *VERDICT_FIELDS)


def judge_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every posting without sampling, writing the verdicts in chunks."""
    settings = JudgeSettings(sample_size=None)
    verdicts_df = _run_judge(
        spark, sf_dir, load_recorded_providers(spark, sf_dir), settings
    )
    return verdicts_df.select("row_id", "provider", "call_id", *VERDICT_FIELDS)


def judge_live_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every posting with the models in the session config. If none are configured, no posting gets a reply."""
    settings = JudgeSettings(sample_size=None)
    verdicts_df = _run_judge(
        spark, sf_dir, clients.configured_providers(spark), settings
    )
    return verdicts_df.select(
        *_POSTING_KEY_COLUMNS, "provider", "parsed", *VERDICT_FIELDS
    )


def merge_judge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all logged judge calls into the stored results and return every result, flagging updated rows."""
    lake = Lake.scratch(spark)
    calls_df = load(spark, sf_dir, "judge_replies")
    lake.results.replace(load(spark, sf_dir, "evaluation_results"))
    evaluation.merge_judge_calls(calls_df, lake)
    merged_df = results.mark_updated(lake.results.read(), calls_df)
    id_columns = "result_id", "record_id", "batch_date", "country"
    return format_output(
        merged_df,
        *id_columns,
        "llm_score",
        "composite_score",
        "llm_issues",
        "llm_suggestions",
        "updated"
    )


def judge_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, mean score and failure counts of each batch's judged sample."""
    settings = JudgeSettings()
    chain = load_recorded_providers(spark, sf_dir)
    sample_df = prompts.draw_sample(
        load(spark, sf_dir, "silver_postings"), settings.sample_size, settings.seed
    )
    return verdicts.summarize(
        providers.request_verdicts(providers.to_requests(sample_df), chain),
        chain[0].name,
        PASS_THRESHOLD,
    )


def judge_borderline_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prioritize borderline postings for the judge by how close their rule score is to the pass threshold."""
    return format_output(
        prompts.borderline_queue(
            rules.score_postings(load(spark, sf_dir, "silver_postings"))
        )
    )


def judge_provider_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize failed calls, parse errors and latency per provider and batch."""
    return verdicts.provider_health(load(spark, sf_dir, "judge_replies"))


def judge_issues_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent issues reported by the judge."""
    return sketches.frequent_issues(judge_verdicts(spark, sf_dir))


def _run_judge(
    spark: SparkSession,
    sf_dir: str,
    chain: list[providers.Provider],
    settings: JudgeSettings,
) -> DataFrame:
    silver_df = load(spark, sf_dir, "silver_postings")
    return evaluation.judge_postings(
        silver_df, Lake.scratch(spark), chain, distinct_dates(silver_df), settings
    )
