"""Schemas for all stored tables, as ordered ``{name: Spark SQL type}`` mappings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Schema = Mapping[str, str]

SCORE = "decimal(5,2)"
TEXT_LIST = "array<string>"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target table's schema."""


def ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast a DataFrame to the schema. Column names must match exactly, and a value that cannot be cast fails the job."""
    missing = set(schema) - set(df.columns)
    unexpected = set(df.columns) - set(schema)
    if missing or unexpected:
        raise SchemaMismatchError(
            f"missing columns {sorted(missing)}, unexpected {sorted(unexpected)}"
        )

    def cast_or_raise(name: str, data_type: str) -> Column:
        cast_error = F.when(
            F.col(name).isNotNull(),
            F.raise_error(F.lit(f"a value of {name} does not fit {data_type}")),
        )
        return F.coalesce(F.col(name).try_cast(data_type), cast_error).alias(name)

    return df.select(
        *(cast_or_raise(name, data_type) for name, data_type in schema.items())
    )


# Ingestion and Bronze

API_REQUESTS = {
    "request_id": "bigint",
    "run_date": "date",
    "country": "string",
    "search_id": "bigint",
    "page": "int",
    "started_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "entries": "int",
    "records": "int",
}

POSTING_FIELDS = {
    "id": "string",
    "title": "string",
    "company": "string",
    "description": "string",
    "location": "string",
    "city": "string",
    "salary_min": "float",
    "salary_max": "float",
    "redirect_url": "string",
}
BRONZE_FIELDS = {
    **POSTING_FIELDS,
    "_country": "string",
    "_source": "string",
    "_ingested_at": "string",
}
BRONZE = {
    "row_id": "bigint",
    "run_date": "date",
    "bronze_key": "string",
    **BRONZE_FIELDS,
}
BRONZE_INDEX = {
    "run_date": "date",
    "version": "string",
    "id": "string",
    "bronze_key": "string",
    "row_id": "bigint",
    "file": "string",
}

# Silver

CLEANED_FIELDS = {
    **POSTING_FIELDS,
    "_source": "string",
    "country": "string",
    "ingested_at": "timestamp",
    "processed_at": "timestamp",
    "seniority": "string",
    "is_remote": "boolean",
}
REJECTION_FIELDS = {"rejection_reason": "string", "quarantined_at": "timestamp"}
SILVER = {"row_id": "bigint", "batch_date": "date", **CLEANED_FIELDS}
QUARANTINE = {**SILVER, **REJECTION_FIELDS}
CURRENT_POSTINGS = {**SILVER, "batches": "array<date>"}

FILE_RECORDS = {"object_key": "string", **CLEANED_FIELDS}
FILE_QUARANTINE = {**FILE_RECORDS, **REJECTION_FIELDS}
FILE_LEDGER = {
    "object_key": "string",
    "corrupt": "boolean",
    "records": "bigint",
    "valid": "bigint",
    "quarantined": "bigint",
}

# Gold and data mart

METRICS_GROUP = {
    "batch_date": "date",
    "source": "string",
    "country": "string",
    "ingestion_date": "date",
}
METRICS_BY_SOURCE = {
    **METRICS_GROUP,
    "job_count": "bigint",
    "company_count": "bigint",
    "avg_salary_min": "double",
    "avg_salary_max": "double",
    "stddev_salary": "double",
    "remote_count": "bigint",
    "remote_pct": "double",
}
PARTIAL_METRICS = {
    **METRICS_GROUP,
    "company": "string",
    "job_count": "bigint",
    "remote_count": "bigint",
    "min_count": "bigint",
    "min_sum": "double",
    "min_variance": "double",
    "max_count": "bigint",
    "max_sum": "double",
}
TOP_SKILLS = {
    "batch_date": "date",
    "country": "string",
    "source": "string",
    "skill": "string",
    "mention_count": "bigint",
}
QUALITY_PCT_COLUMNS = (
    "pct_has_title",
    "pct_has_company",
    "pct_has_description",
    "pct_has_salary",
    "pct_has_location",
    "pct_senior",
    "pct_mid",
    "pct_junior",
    "pct_remote",
)
QUALITY_SUMMARY = {
    "batch_date": "date",
    "total_records": "bigint",
    **dict.fromkeys(QUALITY_PCT_COLUMNS, "double"),
}

# Salary columns remain doubles because a raw salary can overflow any decimal type.
MART_METRICS_BY_SOURCE = {
    **METRICS_BY_SOURCE,
    "remote_pct": "decimal(5,1)",
    "loaded_at": "timestamp",
}
MART_TOP_SKILLS = {**TOP_SKILLS, "loaded_at": "timestamp"}
MART_QUALITY_SUMMARY = {
    **QUALITY_SUMMARY,
    **dict.fromkeys(QUALITY_PCT_COLUMNS, SCORE),
    "loaded_at": "timestamp",
}

# Evaluation

LAYER_SCORES = ("heuristic_score", "similarity_score", "llm_score", "composite_score")
FINDINGS = ("rejection_reasons", "llm_issues", "llm_suggestions")
RESULTS = {
    "result_id": "bigint",
    "record_id": "string",
    "batch_date": "date",
    "source": "string",
    "country": "string",
    **dict.fromkeys(LAYER_SCORES, SCORE),
    **dict.fromkeys(FINDINGS, TEXT_LIST),
    "evaluated_at": "timestamp",
}
# row_id references the source Silver row, unless the result was imported externally.
STORED_RESULTS = {**RESULTS, "row_id": "bigint"}
RELEASED = {
    **SILVER,
    "result_id": "bigint",
    **dict.fromkeys(LAYER_SCORES, SCORE),
    "rejection_reasons": TEXT_LIST,
}
HELD = {**RELEASED, "llm_issues": TEXT_LIST, "decision": "string"}
RULE_SCORES = {
    "row_id": "bigint",
    "batch_date": "date",
    "record_id": "string",
    "source": "string",
    "country": "string",
    "completeness": SCORE,
    "consistency": SCORE,
    "field_issues": TEXT_LIST,
    "uniqueness": SCORE,
    "heuristic_score": SCORE,
    "rejection_reasons": TEXT_LIST,
}
EMBEDDINGS = {"model": "string", "text_key": "string", "embedding": "array<float>"}
SIMILARITY_SCORES = {
    "row_id": "bigint",
    "batch_date": "date",
    "id": "string",
    "country": "string",
    "max_similarity": "double",
    "is_duplicate": "boolean",
    "similarity_score": SCORE,
}
SEEN_VECTORS = {
    "id": "string",
    "first_batch": "date",
    "direction": "binary",
    "vector": "binary",
    "sketch": "binary",
}
SEEN_KEYS = {
    "key": "string",
    "bits": "int",
    "signature": "array<bigint>",
    "table_keys": "array<bigint>",
}
REPOSTS = {
    "id": "string",
    "first_batch": "date",
    "earlier_id": "string",
    "cosine": "double",
}

JUDGE_CALLS = {
    "call_id": "bigint",
    "batch_date": "date",
    "record_id": "string",
    "country": "string",
    "provider": "string",
    "http_status": "int",
    "reply": "string",
}
VERDICTS = {
    "batch_date": "date",
    "request_key": "string",
    "record_id": "string",
    "country": "string",
    "provider": "string",
    "call_id": "bigint",
    "parsed": "boolean",
    "llm_score": "int",
    "llm_issues": TEXT_LIST,
    "llm_suggestions": TEXT_LIST,
}

# Feedback

QUEUE = {
    "queue_key": "string",
    "feedback_date": "date",
    "_queue_source": "string",
    "_result_id": "bigint",
    "row_id": "bigint",
    "run_date": "date",
    **BRONZE_FIELDS,
    "_feedback_date": "string",
    "_failure_scores": "struct<heuristic:double,similarity:double,llm:double,composite:double>",
    "_rejection_reasons": TEXT_LIST,
    "_original_bronze_key": "string",
    "_reprocessing_status": "string",
}
QUEUE_QUARANTINE = {"queue_key": "string", **CLEANED_FIELDS, **REJECTION_FIELDS}
MERGED_POSTINGS = {
    "origin": "string",
    "queue_key": "string",
    "row_id": "bigint",
    **CLEANED_FIELDS,
}
REPROCESSING_LOG = {
    "batch_date": "date",
    "queue_key": "string",
    "record_id": "string",
    "country": "string",
    "cycle": "int",
    "outcome": "string",
    **dict.fromkeys(LAYER_SCORES, SCORE),
    **dict.fromkeys(FINDINGS, TEXT_LIST),
}
FEEDBACK_REPORT = {
    "feedback_run_date": "date",
    "total_evaluated": "bigint",
    "total_low_quality": "bigint",
    "total_reprocessed": "bigint",
    "avg_score_before": "double",
    "top_reason": "string",
    "alert": "boolean",
}
FEEDBACK_HISTORY = {
    "history_id": "bigint",
    "feedback_run_date": "date",
    "total_evaluated": "bigint",
    "total_reprocessed": "bigint",
    "avg_score_before": SCORE,
    "top_reason": "string",
    "reprocessing_bucket": "string",
    "created_at": "timestamp",
}

# Operations

HOURLY_REJECTIONS = {
    "window_start": "timestamp",
    "source": "string",
    **dict.fromkeys(
        ("received", "missing_title", "missing_description", "extreme_salary"), "bigint"
    ),
}
QUALITY_WINDOWS = {
    "window_end": "date",
    "source": "string",
    "total_evaluated": "bigint",
    "below_threshold": "bigint",
    "avg_composite": "double",
    "avg_llm": "double",
}
AUDIT = {
    "run_name": "string",
    "run_date": "date",
    "stage": "string",
    "records_in": "bigint",
    "records_out": "bigint",
    "records_failed": "bigint",
    "duration_secs": "double",
    "status": "string",
    "error_msg": "string",
    "created_at": "timestamp",
}
