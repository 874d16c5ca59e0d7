"""Streaming ingestion of raw postings. No watermarks are used, so late rows are still counted and stored."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.instants import utc_hour
from jobsieve.operators import cleaning, raw_records
from jobsieve.operators.grouping import union_by_name
from jobsieve.plans.batches import distinct_dates
from jobsieve.schemas import SILVER
from jobsieve.session import run_concurrently
from jobsieve.settings import CleaningRules
from jobsieve.sources.lake import Lake
from jobsieve.streaming import runner


def validate_files(
    objects: DataFrame,
    lake: Lake,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Split incoming files into valid and rejected records, and log every file in the ledger, even if corrupt."""

    def process_batch(files: DataFrame, label: str) -> None:
        records = cleaning.clean(
            raw_records.scan_records(files).where("NOT corrupt"), rules
        ).persist()
        try:
            run_concurrently(
                lake.spark,
                partial(
                    lake.file_records.append,
                    cleaning.valid(records).hint("rebalance"),
                    label,
                ),
                partial(
                    lake.file_quarantine.append,
                    cleaning.rejected(records).hint("rebalance"),
                    label,
                ),
            )
            lake.file_ledger.append(_build_file_ledger(files, records), label)
        finally:
            records.unpersist()

    return runner.start(
        raw_records.parse_objects(objects), lake, "validate_files", process_batch, every
    )


def maintain_silver(
    bronze: DataFrame,
    lake: Lake,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert valid postings into their Silver date partition and quarantine the invalid ones.

    The Silver table itself serves as the deduplication state. Each micro-batch scans only the keys of the affected
    partitions, and rewrites only the files that contain an existing version of an incoming posting.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = cleaning.valid(batch_df)

        def merge_and_deduplicate(existing: DataFrame) -> DataFrame:
            return cleaning.deduplicate(existing.unionByName(valid_df))

        run_concurrently(
            lake.spark,
            partial(lake.quarantine.append, cleaning.rejected(batch_df), label),
            partial(
                lake.silver.upsert,
                valid_df.select(*cleaning.BATCH_POSTING_KEY),
                merge_and_deduplicate,
                distinct_dates(valid_df),
                label,
            ),
        )

    cleaned_df = cleaning.clean(bronze, rules).select(*SILVER, "rejection_reason")
    return runner.start(cleaned_df, lake, "maintain_silver", upsert_batch, every)


def count_rejections(
    bronze: DataFrame,
    lake: Lake,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain received and rejected counts per UTC hour and source. The state is four counters per group."""
    hourly_counts = (
        cleaning.clean(bronze, rules)
        .groupBy(
            utc_hour(F.col("ingested_at")).alias("window_start"),
            F.col("_source").alias("source"),
        )
        .agg(F.count("*").alias("received"), *cleaning.rejection_counts())
    )
    return runner.start_upsert_stream(
        hourly_counts,
        ["window_start", "source"],
        lake.hourly_rejections,
        lake,
        "rejections",
        every,
    )


def _build_file_ledger(files: DataFrame, records: DataFrame) -> DataFrame:
    file_statuses = files.select(
        "object_key", F.col("entries").isNull().alias("corrupt")
    )
    record_statuses = records.select(
        "object_key", F.col("rejection_reason").isNull().alias("is_valid")
    )
    return (
        union_by_name(file_statuses, record_statuses)
        .groupBy("object_key")
        .agg(
            F.max("corrupt").alias("corrupt"),
            F.count("is_valid").alias("records"),
            F.count_if("is_valid").alias("valid"),
            F.count_if(~F.col("is_valid")).alias("quarantined"),
        )
    )
