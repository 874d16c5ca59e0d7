"""Tests for cleaning, rule-based scoring and the composite score, using hand-computed expected values."""

from decimal import Decimal

from jobsieve.operators import cleaning, results, rules
from jobsieve.schemas import SCORE
from jobsieve.session import create_local_df
from jobsieve.settings import CleaningRules, ScoringRules
from tests.support import DAY_2, DEFAULT_POSTING, bronze, collect_column, silver


def test_seniority_uses_first_matching_pattern_including_substring_matches(spark):
    seniority_by_title = {
        "Sr. Engineer": "senior",
        "SRE": "senior",
        "Junior Team Lead": "senior",
        "Analyst": "mid",
        None: "mid",
    }
    seniority_by_title |= {
        "Entry-level Analyst": "junior",
        "International Analyst": "junior",
    }
    cleaned_df = cleaning.clean(
        bronze(spark, *({"title": title} for title in seniority_by_title))
    )
    assert collect_column(cleaned_df, "seniority") == list(seniority_by_title.values())


def test_is_remote_is_derived_from_country_or_location(spark):
    missing_location = {"location": None, "_country": None}
    bronze_df = bronze(
        spark,
        {"location": "Anywhere in the UK"},
        {"_country": " remote "},
        missing_location,
    )
    assert collect_column(cleaning.clean(bronze_df), "is_remote") == [True, True, False]


def test_each_row_is_valid_or_rejected_with_first_failed_rule(spark):
    cases = [
        ({"title": " ", "description": None}, "MISSING_TITLE"),
        ({"description": "<p></p>", "salary_max": 1e6}, "MISSING_DESCRIPTION"),
        ({"salary_max": 500_001.0}, "EXTREME_SALARY_OUTLIER"),
        ({"salary_max": float("nan")}, "EXTREME_SALARY_OUTLIER"),
        ({"salary_max": 500_000.0}, None),
        ({"salary_max": None}, None),
    ]
    cleaned_df = cleaning.clean(bronze(spark, *(overrides for overrides, _ in cases)))
    assert collect_column(cleaned_df, "rejection_reason") == [
        reason for _, reason in cases
    ]
    assert (
        collect_column(cleaning.valid(cleaned_df), "row_id") == [5, 6]
        and cleaning.rejected(cleaned_df).count() == 4
    )


def test_deduplicate_keeps_latest_valid_record(spark):
    bronze_df = bronze(
        spark,
        {"id": "a", "_ingested_at": "2026-05-01T09:00:00Z"},
        {"id": "a", "_ingested_at": "2026-05-01T06:00:00-03:00", "_country": " US"},
        {"id": "a", "_ingested_at": "2026-05-01T10:00:00Z", "title": None},
        {"id": "a", "_ingested_at": "unreadable"},
        {"id": "a", "run_date": DAY_2},
        {"id": None},
        {"id": None},
    )
    assert collect_column(
        cleaning.deduplicate(cleaning.valid(cleaning.clean(bronze_df))), "row_id"
    ) == [2, 5, 7]


def test_rule_scores_and_issues(spark):
    invalid_fields = {
        "salary_min": 2e5,
        "redirect_url": "ftp://x",
        "title": "DE",
        "country": "FR",
    }
    missing_field_issues = [
        f"missing_{name}"
        for name in ("title", "company", "description", "location", "country")
    ]
    cases = [
        ({}, "100", []),
        ({"country": None}, "95", ["missing_country"]),
        (
            {"company": "nan", "location": ""},
            "82.5",
            ["missing_company", "missing_location"],
        ),
        ({"salary_min": -1.0, "redirect_url": None}, "90", ["negative_salary"]),
        ({"title": "x" * 201}, "97.75", ["title_too_long"]),
        (
            invalid_fields,
            "77.5",
            [
                "salary_min_exceeds_max",
                "invalid_url_format",
                "title_too_short",
                "unknown_country_FR",
            ],
        ),
        ({"id": "1", "country": "XX"}, "80", ["duplicate_id_in_batch"]),
        ({"id": "1", "batch_date": DAY_2}, "100", []),
        (dict.fromkeys([*DEFAULT_POSTING, "country"]), "50", missing_field_issues),
    ]
    scored_rows = (
        rules.score_postings(silver(spark, *(overrides for overrides, _, _ in cases)))
        .orderBy("row_id")
        .collect()
    )
    assert [(row.heuristic_score, row.rejection_reasons) for row in scored_rows] == [
        (Decimal(score), issues) for _, score, issues in cases
    ]


def test_cleaning_and_scoring_rules_are_configurable(spark):
    cleaning_rules = CleaningRules(
        seniority_patterns=(("staff", r"\bengineer\b"),), salary_ceiling=100_000
    )
    cleaned_row = cleaning.clean(bronze(spark, {}), cleaning_rules).first()
    assert (cleaned_row.seniority, cleaned_row.rejection_reason) == (
        "staff",
        "EXTREME_SALARY_OUTLIER",
    )
    scoring_rules = ScoringRules(
        field_points=(("title", 60), ("city", 40)), known_countries=("FR",)
    )
    scored_row = rules.score_postings(silver(spark, {}), scoring_rules).first()
    assert (scored_row.completeness, scored_row.rejection_reasons) == (
        60,
        ["missing_city", "unknown_country_US"],
    )


def test_composite_score_uses_defaults_for_null_scores_but_preserves_zeros(spark):
    cases = {
        (95, 100, 76): "89.6",
        (95, None, 76): "89.6",
        (95, 3, 50): "56.25",
        (95, 0, 80): "66",
        (None, 0, 0): "20",
    }
    schema = dict.fromkeys(("heuristic_score", "similarity_score", "llm_score"), SCORE)
    scores_df = create_local_df(
        spark, (dict(zip(schema, scores)) for scores in cases), schema
    )
    composite_scores = [
        score for (score,) in scores_df.select(results.composite_score()).collect()
    ]
    assert composite_scores == list(map(Decimal, cases.values()))
