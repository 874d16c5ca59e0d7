"""Bronze-to-Silver transformations: clean, validate, then deduplicate.

The order matters: it ensures that a description containing only HTML tags is rejected, and that a newer
invalid row never replaces an older valid one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.instants import parse_instant, utc_date
from jobsieve.functions.json_text import read_string
from jobsieve.functions.sharing import prevent_pushdown, bind_once
from jobsieve.functions.text import strip_tags
from jobsieve.operators.grouping import (
    keep_highest,
    keep_highest_by_range,
    union_by_name,
)
from jobsieve.schemas import SILVER
from jobsieve.settings import CleaningRules

MISSING_TITLE = "MISSING_TITLE"
MISSING_DESCRIPTION = "MISSING_DESCRIPTION"
EXTREME_SALARY = "EXTREME_SALARY_OUTLIER"

POSTING_KEY = ("id", "country")
BATCH_POSTING_KEY = ("batch_date", *POSTING_KEY)


def normalize(bronze: DataFrame) -> DataFrame:
    """Trim title and company, strip HTML tags, standardize the country code and parse the ingestion timestamp."""
    normalized = bronze.withColumnRenamed("run_date", "batch_date").withColumns(
        {
            "title": F.trim("title"),
            "company": F.trim("company"),
            "description": strip_tags(F.col("description")),
            "country": country_code(F.col("_country")),
            "ingested_at": parse_instant(F.col("_ingested_at")),
            "processed_at": F.current_timestamp(),
        }
    )
    return normalized.drop("_country", "_ingested_at")


def country_code(raw_country: Column) -> Column:
    return F.upper(F.trim(raw_country))


def seniority(title: Column, rules: CleaningRules = CleaningRules()) -> Column:
    """Return the first seniority level whose pattern matches the title (ASCII case-insensitive), or the default."""
    levels = [
        F.when(title.rlike(f"(?i){pattern}"), level)
        for level, pattern in rules.seniority_patterns
    ]
    return F.coalesce(*levels, F.lit(rules.default_seniority))


def is_remote(
    country: Column, location: Column, rules: CleaningRules = CleaningRules()
) -> Column:
    """Return whether the country or location indicates a remote job. The result is never null."""
    remote = (country == rules.remote_country) | F.lower(location).rlike(
        rules.remote_pattern
    )
    return F.coalesce(remote, F.lit(False))


def rejection_reason(rules: CleaningRules = CleaningRules()) -> Column:
    """Return the first validation rule a raw posting would fail after normalization, or null if it is valid.

    A null salary is valid.
    """
    title = F.col("title")
    description = F.col("description")
    # The regex short-circuits at the first content character, whereas stripping tags would rewrite the whole string.
    only_tags_and_spaces = description.rlike(r"\A(?: |<[^>]*+>)*+\z")
    # Spark orders NaN above every number, so a NaN salary counts as extreme.
    return (
        F.when(title.isNull() | (F.ltrim(title) == ""), MISSING_TITLE)
        .when(description.isNull() | only_tags_and_spaces, MISSING_DESCRIPTION)
        .when(F.col("salary_max") > float(rules.salary_ceiling), EXTREME_SALARY)
    )


def clean(bronze: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Normalize and classify raw postings and add ``rejection_reason``. No rows are dropped."""
    return normalize(
        bronze.withColumn("rejection_reason", rejection_reason(rules))
    ).withColumns(
        {
            "seniority": seniority(F.col("title"), rules),
            "is_remote": is_remote(F.col("country"), F.col("location"), rules),
        }
    )


def valid(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned postings that passed validation."""
    return cleaned.where(F.col("rejection_reason").isNull()).drop("rejection_reason")


def rejected(cleaned: DataFrame) -> DataFrame:
    """Return the postings that failed validation, including duplicates, with a ``quarantined_at`` timestamp."""
    invalid = cleaned.where(F.col("rejection_reason").isNotNull())
    return invalid.withColumn("quarantined_at", F.current_timestamp())


def rejection_counts() -> list[Column]:
    """Return aggregate expressions that count rejected postings by reason."""
    reasons_by_alias = {
        "missing_title": MISSING_TITLE,
        "missing_description": MISSING_DESCRIPTION,
        "extreme_salary": EXTREME_SALARY,
    }
    return [
        F.count_if(F.col("rejection_reason") == reason).alias(name)
        for name, reason in reasons_by_alias.items()
    ]


def deduplicate(
    postings: DataFrame, row_order: Sequence[str] = CleaningRules.row_order
) -> DataFrame:
    """Keep the latest version of each posting per batch. Ties go to the last row by ``row_order``."""
    return keep_highest(postings, BATCH_POSTING_KEY, ["ingested_at", *row_order])


def deduplicate_by_partition(
    postings: DataFrame, row_order: Sequence[str], max_batch_size: int
) -> DataFrame:
    """Like ``deduplicate``, but cluster the output by batch and country to match Silver's partitioning."""
    return keep_highest_by_range(
        postings,
        ["batch_date", "country", "id"],
        ["ingested_at", *row_order],
        max_batch_size,
    )


def preview_quality_gates(cleaned: DataFrame) -> DataFrame:
    """Count the rows each batch would quarantine and keep. The gate passes if at least one valid row remains."""
    valid_posting_key = F.when(
        F.col("rejection_reason").isNull(), F.struct(*POSTING_KEY)
    )
    counts = cleaned.groupBy("batch_date").agg(
        F.count("*").alias("bronze_rows"),
        F.count("rejection_reason").alias("quarantined"),
        F.count_distinct(valid_posting_key).alias("valid"),
    )
    return counts.withColumn("gate_passed", F.col("valid") > 0)


def merge_current(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert Silver rows into a table with one row per posting across all batches.

    ``batches`` is the set of dates on which a posting was seen. It holds at most one entry per day,
    and updates to it are idempotent and independent of merge order.
    """
    attributes = F.struct(*(name for name in SILVER if name not in POSTING_KEY))
    incoming = silver.groupBy(*POSTING_KEY).agg(
        F.max_by(attributes, F.struct("ingested_at", "batch_date", "row_id")).alias(
            "newest"
        ),
        F.collect_set("batch_date").alias("batches"),
        F.lit(True).alias("incoming"),
    )
    existing = current.select(
        *POSTING_KEY,
        attributes.alias("newest"),
        "batches",
        F.lit(False).alias("incoming"),
    )
    grouped = union_by_name(existing, incoming).groupBy(*POSTING_KEY)
    return grouped.agg(
        F.max_by(
            "newest", F.struct("newest.ingested_at", "newest.batch_date", "incoming")
        ).alias("newest"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("batches")))).alias(
            "batches"
        ),
    ).select(*POSTING_KEY, "newest.*", "batches")


def filter_recent_postings(bronze: DataFrame, max_age_days: int = 21) -> DataFrame:
    """Keep raw postings created at most ``max_age_days`` before their batch, adding ``posted_date`` and ``age_days``.

    The posting time is the ``created`` field in ``extra``. Postings where it is missing or unparseable are dropped.
    """
    return with_age(bronze, F.col("extra")).where(F.col("age_days") <= max_age_days)


def with_age(df: DataFrame, json_col: Column) -> DataFrame:
    """Add ``posted_date``, parsed from the ``created`` field of ``json_col``, and ``age_days`` as of the run date."""
    dated = df.withColumn(
        "posted_date",
        prevent_pushdown(
            utc_date(bind_once(read_string(json_col, "created"), parse_instant))
        ),
    )
    return dated.withColumn("age_days", F.datediff("run_date", "posted_date"))
