"""Boundary tests for report queries, using small synthetic inputs and hand-computed expected values."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobsieve.queries import (
    evaluation,
    feedback,
    gold,
    ingestion,
    judge,
    serving,
    silver,
    similarity,
)
from jobsieve.schemas import LAYER_SCORES
from tests.support import DAY_1, DAY_2, DAY_3, DEFAULT_POSTING

NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)
DEFAULTS = {
    "api_pages": {
        "run_date": DAY_1,
        "country": "us",
        "search_id": 1,
        "page": 1,
        "fetched_at": NOON,
        "http_status": 200,
    },
    "bronze_files": {"modified_at": NOON},
    "bronze_postings": {
        **DEFAULT_POSTING,
        "run_date": DAY_1,
        "bronze_key": "a.json",
        "_country": "us",
    },
    "silver_postings": {
        **DEFAULT_POSTING,
        "batch_date": DAY_1,
        "country": "US",
        "processed_at": NOON,
        "seniority": "mid",
        "is_remote": False,
    },
    "posting_vectors": {},
    "judge_replies": {
        "batch_date": DAY_1,
        "provider": "local",
        "called_at": NOON,
        "http_status": 200,
    },
    "evaluation_results": {
        "batch_date": DAY_1,
        "source": "api",
        "country": "US",
        "evaluated_at": NOON,
    },
    "reprocessing_queue": {
        "_feedback_date": str(DAY_1),
        "_original_bronze_key": "a.json",
        "_country": " us",
    },
}


@pytest.fixture
def run(spark, tables, tmp_path):
    """Return a query runner that builds input tables from overrides of a default row. Rows and IDs are numbered from 1."""

    def run_query(query, **overrides_by_table) -> list[tuple]:
        for table, overrides in overrides_by_table.items():
            schema = pq.read_schema(f"{tables}/{table}.parquet")
            rows = [
                {**DEFAULTS[table], schema.names[0]: n, "id": str(n), **row}
                for n, row in enumerate(overrides, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        result_rows = map(tuple, query(spark, str(tmp_path)).collect())
        return sorted(
            result_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def scored(*scores, **others) -> dict:
    """Build a result row from rule, similarity, judge and composite scores, in that order, skipping missing ones."""
    named_scores = zip(LAYER_SCORES, scores, strict=False)
    return {
        name: Decimal(str(score)) for name, score in named_scores if score is not None
    } | others


def composite(score, **others) -> dict:
    return scored(None, None, None, score, **others)


def vectors(*directions) -> list[dict]:
    return [
        {"embedding": [*direction, *[0] * (384 - len(direction))]}
        for direction in directions
    ]


def day(day_number: int):
    return DAY_1 + timedelta(days=day_number - 1)


def test_pagination_is_limited_to_four_attempts_and_four_pages(run):
    two_record_page = {"body": json.dumps({"results": [{}, 7, {}]})}
    pages = [*[{"http_status": 503}] * 3, two_record_page, {"page": 2, "body": "{}"}]
    pages += [
        *[{"search_id": 2, "http_status": None}] * 4,
        {"search_id": 2, **two_record_page},
    ]
    pages += [
        {"country": "gb", "page": page, **two_record_page} for page in range(1, 6)
    ]
    pages += [{"country": "US", "page": page, **two_record_page} for page in (1, 3)]
    assert [row[1:] for row in run(ingestion.api_page_walk, api_pages=pages)] == [
        ("US", 1, 1, 2, "missing"),
        ("gb", 1, 4, 8, "page_limit"),
        ("us", 1, 1, 2, "empty"),
        ("us", 2, 0, 0, "failed"),
    ]
    assert [row[1:] for row in run(ingestion.ingest_counts)] == [
        ("at", 0, 0),
        ("br", 0, 0),
        ("gb", 1, 8),
        ("us", 2, 2),
    ]


def test_schema_drift_distinguishes_string_salary_from_null(run):
    files = [
        {
            "object_key": "s/a.json",
            "content": '[{"salary_min": "5"}, {"salary_min": null, "ID": true}]',
        },
        {
            "object_key": "s/b.json",
            "content": '[{"salary_min": "6"}]',
            "modified_at": NOON + timedelta(hours=35),
        },
        {"object_key": "s/c.json", "content": '[{"cut": 1}'},
    ]
    assert run(ingestion.bronze_schema_drift, bronze_files=files) == [
        ("s", "ID", "boolean", 1, DAY_1, DAY_1, "unknown_field"),
        ("s", "salary_min", "null", 1, DAY_1, DAY_1, "ok"),
        ("s", "salary_min", "string", 2, DAY_1, DAY_2, "wrong_type"),
    ]


def test_freshness_filter_drops_postings_older_than_21_days_in_utc(run):
    timestamps = [
        "2026-04-10T00:00:00",
        "2026-04-10T01:59:59+02:00",
        "2026-05-03T00:00:00Z",
        "soon",
        None,
    ]
    actual = run(
        ingestion.freshness_filter,
        bronze_postings=[{"extra": json.dumps({"created": ts})} for ts in timestamps],
    )
    assert actual == [(1, DAY_1, "1", day(-20), 21), (3, DAY_1, "3", DAY_3, -2)]


def test_quality_summary_rounds_half_up_and_counts_empty_strings_as_populated(run):
    overrides = {
        "company": None,
        "location": "",
        "seniority": "senior",
        "is_remote": True,
    }
    actual = run(gold.quality_summary, silver_postings=[overrides, *[{}] * 31])
    assert actual == [(DAY_1, 32, 100, 96.88, 100, 100, 100, 3.13, 96.88, 0, 3.13)]


def test_quality_drift_requires_more_than_ten_points_within_seven_days(run):
    day_8_rows = [{"company": None, "location": None}, {"location": None}, *[{}] * 8]
    postings = [
        {},
        *({**row, "batch_date": day(8)} for row in day_8_rows),
        {"batch_date": day(16), "company": None},
    ]
    actual = {
        row[:2]: row[2:] for row in run(gold.quality_drift, silver_postings=postings)
    }
    assert (actual[day(8), "company"], actual[day(8), "location"]) == (
        (90, 100, False),
        (80, 100, True),
    )
    assert actual[day(16), "company"] == (0, None, False)


def test_completeness_outlier_is_at_least_thirty_points_below_batch_average(run):
    null_fields = {"company": None, "salary_min": None, "location": None}
    postings = [
        {},
        null_fields,
        {"batch_date": DAY_2},
        *[{**null_fields, "batch_date": DAY_2}] * 2,
    ]
    assert run(gold.completeness_outliers, silver_postings=postings) == [
        (2, DAY_1, "2", 40, 70, list(null_fields))
    ]


def test_duplicate_is_attributed_to_source_of_dropped_row(run):
    rows = [
        {"_source": None},
        {"id": "1"},
        {"title": " ", "description": None},
        {"description": "<p> </p>"},
    ]
    rows += [{"salary_max": 500_001}, {"salary_max": 500_000, "company": None}]
    assert run(silver.source_quality_scorecard, bronze_postings=rows) == [
        (None, 1, 0, 0, 0, 1, 0, None, 0),
        ("jobs_api", 5, 1, 1, 1, 0, 2, 95, 0),
    ]


def test_company_median_excludes_rejected_rows_and_infinite_salaries(run):
    rows = [
        {"salary_min": 10, "company": " Acme"},
        {"salary_min": 21, "id": "1", "run_date": DAY_2},
    ]
    rows += [
        {"salary_min": 99, "title": None},
        {"salary_min": float("inf"), "id": None},
        {"company": "", "salary_min": None},
    ]
    assert run(silver.company_quality_profile, bronze_postings=rows) == [
        ("", 1, 1, 1, 0, None),
        ("Acme", 4, 2, 2, 1, 15.5),
    ]


def test_cross_country_repost_requires_different_id_and_country(run):
    postings = [
        {},
        {"country": ""},
        {"country": ""},
        {"id": "1", "country": ""},
        {"id": "2", "country": None},
    ]
    actual = run(
        similarity.cross_country_reposts,
        silver_postings=postings,
        posting_vectors=vectors([1], [24, 7], [5]),
    )
    assert actual == [
        ("", "US", 2, 2, pytest.approx(0.98)),
        ("US", "", 2, 1, pytest.approx(0.98)),
    ]


def test_cosine_similarity_equal_to_threshold_is_flagged(run):
    inputs = {
        "silver_postings": [{}] * 5,
        "posting_vectors": vectors([1], [9, 3, 3, 1], [0], [-1]),
    }
    assert [
        row[1:] for row in run(similarity.similarity_threshold_sweep, **inputs)
    ] == [
        *((percent, 4, 2, 0.5) for percent in (85, 88, 90)),
        *((percent, 4, 0, 0) for percent in (92, 95, 98)),
    ]


def test_skill_demand_uses_title_of_last_row_in_repost_cluster(run):
    postings = [{"title": title} for title in ("Java, SQL", "SQL", "SQL", "sql")]
    inputs = {
        "silver_postings": postings,
        "posting_vectors": vectors([24, 7], [1], [24, -7]),
    }
    assert run(similarity.deduplicated_skill_demand, **inputs) == [
        (DAY_1, "java", 1, 0, 1),
        (DAY_1, "sql", 4, 2, 0.5),
    ]


def test_provider_health_deduplicates_calls(run):
    calls = [
        {"latency_ms": 10, "reply": '{"score": 70}'},
        {"latency_ms": 20, "reply": '{"score": 81.9}'},
    ]
    calls += [
        {"latency_ms": 30, "reply": "sorry"},
        {"latency_ms": 40, "http_status": None},
        {**calls[0], "call_id": 1},
    ]
    assert run(judge.judge_provider_health, judge_replies=calls) == [
        (DAY_1, "local", 4, 1, 1, 75.5, 20, 40)
    ]


def test_borderline_range_includes_50_and_excludes_80(run):
    # Penalties: duplicate ID 20 points, missing company 10, missing title 15, missing country 5.
    duplicates = [
        {},
        {"company": None},
        {"company": None, "title": "nan", "country": None},
        {"company": None, "title": "nan"},
    ]
    postings = [{"country": None}, *({**row, "id": "1"} for row in duplicates)]
    actual = run(judge.judge_borderline_queue, silver_postings=postings)
    assert [(row[0], *row[4:]) for row in actual] == [
        (3, 70, 2),
        (4, 50, 3),
        (5, 55, 1),
    ]


def test_renormalized_composite_includes_zero_score_and_excludes_unavailable_judge(run):
    results = [
        scored(100, 0, 50, 57.5, llm_issues=["llm_unavailable"]),
        scored(60, 60, 60, 60),
        composite(10),
    ]
    actual = run(evaluation.composite_renormalized, evaluation_results=results)
    assert actual == [(1, 2, 61.54, True), (2, 3, 60, False), (3, 0, None, True)]


def test_coverage_matches_null_ids_and_ignores_other_dates(run):
    results = [
        scored(90, 100, record_id=None),
        scored(90, record_id=None),
        scored(90, None, 0, record_id="2"),
    ]
    results += [
        *[scored(record_id="3", country="us")] * 2,
        scored(record_id="3", batch_date=DAY_2),
    ]
    actual = run(
        evaluation.evaluation_coverage,
        silver_postings=[{"id": None}, {}, {}],
        evaluation_results=results,
    )
    assert actual == [(DAY_1, 3, 1, 1, 1, 1, 2)]


def test_layer_agreement_uses_pass_threshold_and_excludes_judge_errors(run):
    results = [
        scored(60, None, 50),
        scored(50, None, 60),
        scored(0, None, 50, llm_issues=["llm_parse_error"]),
    ]
    results += [scored(60, None, llm_score, source=None) for llm_score in (60, 65)]
    assert run(evaluation.layer_agreement, evaluation_results=results) == [
        (None, 2, 2, 0, 0, 0, 2.5, None),
        ("api", 2, 0, 1, 1, 0, 10, pytest.approx(-1)),
    ]


def test_layer_failure_breakdown_includes_only_low_composite_scores(run):
    results = [
        scored(60, 59.99, None, 59.5),
        scored(100, 0, None, 40),
        scored(0, 0, 0, 60),
        scored(0, 0, 0),
    ]
    actual = run(evaluation.layer_failure_breakdown, evaluation_results=results)
    assert actual == [("api", "passed", "failed", "absent", 2, 49.75)]


def test_degradation_streak_ends_at_50_percent_failure_rate_or_date_gap(run):
    results = [
        composite(0, batch_date=day(day_number)) for day_number in (1, 2, 2, 3, 4, 6)
    ]
    results += [composite(None, batch_date=DAY_2), composite(60, batch_date=DAY_3)]
    assert [
        row[1:]
        for row in run(evaluation.source_degradation_alerts, evaluation_results=results)
    ] == [
        (DAY_1, DAY_2, 2, 4, 3),
        (day(4), day(4), 1, 1, 1),
        (day(6), day(6), 1, 1, 1),
    ]


def test_score_equal_to_feedback_threshold_is_not_flagged(run):
    actual = run(
        feedback.feedback_threshold_sweep,
        evaluation_results=list(map(composite, (50, 65, 85, None))),
    )
    assert [row[1:] for row in actual] == [
        (50, 4, 0, 0, None),
        (60, 4, 1, 0.25, 50),
        *((threshold, 4, 2, 0.5, 57.5) for threshold in (70, 80, 85)),
    ]


def test_score_distribution_buckets_scores_over_eight_day_window(run):
    results = [
        composite(score, batch_date=DAY_2) for score in (80, 79.99, 60, 59.99, None)
    ]
    results += [composite(0), composite(100, batch_date=day(9), source=None)]
    assert run(serving.score_distribution, evaluation_results=results) == [
        (None, 2, 2, 1),
        ("api", 1, 2, 1),
    ]


def test_reprocessing_outcome_uses_last_score_from_earliest_subsequent_date(run):
    queue = [
        {"queue_key": "a", "_failure_scores": {"composite": 40}},
        {"queue_key": "b"},
        {"queue_key": "c", "id": None},
    ]
    results = [
        composite(score, record_id="1", batch_date=day(n))
        for score, n in ((1, 1), (2, 2), (60, 2), (None, 2), (3, 3))
    ]
    results += [
        composite(59.99, record_id=record_id, batch_date=DAY_3)
        for record_id in ("2", None)
    ]
    assert run(
        feedback.reprocessing_outcomes,
        reprocessing_queue=queue,
        evaluation_results=results,
    ) == [
        ("a", "1", 40, 3, DAY_2, 60, "recovered"),
        ("b", "2", None, 6, DAY_3, 59.99, "still_low"),
        ("c", None, None, None, None, None, "not_seen"),
    ]
