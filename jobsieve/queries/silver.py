"""Bronze-to-Silver queries: cleaning, validation, deduplication and data quality reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.operators import cleaning, profiling, sketches
from jobsieve.plans import ingestion, silver
from jobsieve.plans.batches import DateRange, distinct_dates
from jobsieve.schemas import SILVER
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import date_filter


def normalize_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's trimmed title and company, country code and ingestion timestamp."""
    return _load_cleaned_postings(spark, sf_dir).select(
        "row_id", "title", "company", "country", "ingested_at"
    )


def strip_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's full description with HTML tags removed."""
    return _load_cleaned_postings(spark, sf_dir).select("row_id", "description")


def classify_seniority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each raw posting's seniority level from its title."""
    return _load_cleaned_postings(spark, sf_dir).select("row_id", "title", "seniority")


def flag_remote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag raw postings as remote based on their country or location."""
    return _load_cleaned_postings(spark, sf_dir).select(
        "row_id", "country", "location", "is_remote"
    )


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned postings that pass validation, before deduplication."""
    return (
        cleaning.valid(_load_cleaned_postings(spark, sf_dir))
        .select(*SILVER)
        .drop("processed_at")
    )


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate valid postings within each batch, keeping the latest version."""
    valid_df = validate_records(spark, sf_dir).select(
        "row_id", *cleaning.BATCH_POSTING_KEY, "ingested_at"
    )
    return cleaning.deduplicate(valid_df)


def silver_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the Silver job and return each batch's valid and rejected counts and quality gate result."""
    return cleaning.preview_quality_gates(_load_cleaned_postings(spark, sf_dir))


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the raw postings as Bronze JSON, run the Silver job for every date, and return the Silver table."""
    lake = Lake.scratch(spark)
    ingestion.import_postings(load(spark, sf_dir, "bronze_postings"), lake)
    silver.build_silver(lake.bronze.read(), lake, lake.bronze.dates())
    return lake.silver.read().drop("processed_at")


def quarantine_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected raw postings and return each with the first validation rule it fails."""
    lake = Lake.scratch(spark)
    cleaned_df = _load_cleaned_postings(spark, sf_dir)
    silver.store_quarantine(cleaned_df, lake, distinct_dates(cleaned_df))
    quarantine_df = lake.quarantine.read().withColumnRenamed("_source", "source")
    return quarantine_df.select(
        "row_id",
        "batch_date",
        "id",
        "source",
        "country",
        "title",
        "description",
        "salary_max",
        "rejection_reason",
    )


def processing_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Silver job and return its audit log: input, output and failed row counts per date and stage."""
    lake = Lake.scratch(spark)
    silver.build_silver(load(spark, sf_dir, "bronze_postings"), lake)
    return lake.audit.read().select(
        "run_date", "stage", "records_in", "records_out", "records_failed", "status"
    )


def silver_backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill existing Silver for the first half of the Bronze dates, resume over all dates, and summarize it."""
    lake = Lake.scratch(spark)
    bronze_df = load(spark, sf_dir, "bronze_postings")
    lake.silver.replace(load(spark, sf_dir, "silver_postings"))
    dates = distinct_dates(bronze_df, "run_date")
    if initial_dates := dates[: len(dates) // 2]:
        silver.backfill(bronze_df, lake, "backfill", DateRange(last=initial_dates[-1]))
    silver.backfill(bronze_df, lake, "backfill")
    return (
        lake.silver.read()
        .groupBy("batch_date", "country")
        .agg(
            F.count("*").alias("postings"),
            F.min("row_id").alias("min_row_id"),
            F.max("row_id").alias("max_row_id"),
            date_filter("batch_date", dates).alias("backfilled"),
        )
    )


def current_postings_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the current postings table from existing Silver, then upsert the new batches in two increments."""
    lake = Lake.scratch(spark)
    cleaned_df = _load_cleaned_postings(spark, sf_dir)
    silver.upsert_current(load(spark, sf_dir, "silver_postings"), lake)
    all_dates = distinct_dates(cleaned_df)
    for dates in (all_dates[: len(all_dates) // 2], all_dates[len(all_dates) // 2 :]):
        # No need to deduplicate first: the upsert keeps the same version as per-batch deduplication would.
        silver.upsert_current(
            cleaning.valid(cleaned_df.where(date_filter("batch_date", dates))).select(
                *SILVER
            ),
            lake,
        )
    return lake.current_postings.read().select(
        *cleaning.POSTING_KEY,
        "row_id",
        "title",
        "company",
        "salary_max",
        "ingested_at",
        F.array_min("batches").alias("first_batch"),
        F.array_max("batches").alias("last_batch"),
        F.size("batches").cast("bigint").alias("batches_seen"),
    )


def source_quality_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return data quality metrics per source, covering validation, deduplication and rule scoring."""
    return profiling.source_scorecard(_load_cleaned_postings(spark, sf_dir))


def company_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile postings by company to identify those with many duplicate or rejected records."""
    return profiling.company_profile(_load_cleaned_postings(spark, sf_dir))


def company_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of companies and postings per source by day, by week and overall."""
    return sketches.distinct_counts(load(spark, sf_dir, "bronze_postings"))


def _load_cleaned_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean(load(spark, sf_dir, "bronze_postings"))
