"""Queries for ingesting search API results and source files into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.instants import parse_instant
from jobsieve.operators import cleaning, feedback, paging, raw_records
from jobsieve.plans import daily, ingestion
from jobsieve.schemas import POSTING_FIELDS
from jobsieve.settings import Settings
from jobsieve.sources import api, bronze_files
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import create_scratch_folder


def ingest_api_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the logged searches, write their records to Bronze, and return the stored records."""
    lake = Lake.scratch(spark)
    ingestion.ingest(
        api.build_replay_searches(load(spark, sf_dir, "api_pages")),
        api.replay_transport,
        lake,
    )
    return lake.bronze.read(also=ingestion.API_LINEAGE).select(
        F.col("_request_id").alias("request_id"),
        F.col("_position").alias("position"),
        "run_date",
        *POSTING_FIELDS,
        "_country",
        "_source",
        parse_instant(F.col("_ingested_at")).alias("ingested_at"),
    )


def fresh_ingestion_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline on postings up to 21 days old and return each country's record counts by outcome."""
    searches = api.build_replay_searches(load(spark, sf_dir, "api_pages"))
    return daily.ingest_and_process(
        searches, api.replay_transport, Lake.scratch(spark), Settings(max_age_days=21)
    )


def paged_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay logged requests under the pagination and retry rules and return each with its record count."""
    searches = api.build_replay_searches(load(spark, sf_dir, "api_pages"))
    return api.fetch_pages(searches, api.replay_transport).drop(
        "started_at", "body", "entries"
    )


def api_page_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each logged fetch's progress and stop reason under the pagination and retry rules."""
    return paging.summarize_fetches(load(spark, sf_dir, "api_pages"))


def ingest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fetches and records per day and requested country, reporting zero for countries with no data."""
    return paging.count_intake(api_page_walk(spark, sf_dir))


def bronze_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived source files and read their records, with a marker row for each corrupt file."""
    folder = create_scratch_folder(spark, "deliveries")
    bronze_files.write_objects(load(spark, sf_dir, "bronze_files"), folder)
    return raw_records.scan_records(
        raw_records.parse_objects(bronze_files.read_objects(spark, folder))
    )


def import_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import source files into Bronze, taking run dates from the file names, and return the stored records."""
    lake = Lake.scratch(spark)
    ingestion.import_files(load(spark, sf_dir, "bronze_files"), lake)
    return lake.bronze.read().drop("_feed")


def bronze_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each source's observed schema with Bronze, flagging unknown fields and type mismatches."""
    return raw_records.schema_drift(
        raw_records.parse_objects(load(spark, sf_dir, "bronze_files"))
    )


def bronze_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the full raw record and source file for every id with a failing result."""
    failing_ids_df = feedback.low_scorers(
        load(spark, sf_dir, "evaluation_results")
    ).select("record_id")
    return raw_records.find_records(
        raw_records.parse_objects(load(spark, sf_dir, "bronze_files")), failing_ids_df
    )


def freshness_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw postings that are at most 21 days old on their run date."""
    recent_df = cleaning.filter_recent_postings(load(spark, sf_dir, "bronze_postings"))
    return recent_df.select("row_id", "run_date", "id", "posted_date", "age_days")
