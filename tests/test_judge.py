"""Tests for the LLM judge. The models, their replies and the API key are fakes."""

import io
import json
import urllib.request
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobsieve.judge import verdicts
from jobsieve.judge.providers import (
    LiveProvider,
    request_verdicts,
    build_replay_providers,
    to_requests,
)
from jobsieve.operators import grouping
from jobsieve.queries.judge import judge_live_scoring
from jobsieve.schemas import JUDGE_CALLS
from jobsieve.session import create_local_df
from jobsieve.sources.dataset import load
from tests.support import DAY_1, collect_column, silver


def model(calls_dir: Path, reply: str = '{"score": 90}', refuses: str | None = None):
    """Build a fake model that writes one file per call to ``calls_dir`` and times out on prompts containing ``refuses``."""
    calls_dir.mkdir(exist_ok=True)

    def complete(prompt: str) -> str:
        (calls_dir / uuid.uuid4().hex).write_text(prompt)
        if refuses is not None and refuses in prompt:
            raise TimeoutError
        return "no idea" if "Riddle" in prompt else reply

    return complete


def count(calls_dir: Path) -> int:
    return len(list(calls_dir.iterdir()))


def test_prompt_formats_posting_fields(spark):
    postings_df = silver(
        spark,
        {"company": None, "salary_min": -999.5, "salary_max": 1_234_568.5},
        {"salary_max": None},
    )
    first_prompt, second_prompt = collect_column(to_requests(postings_df), "prompt")
    assert first_prompt == (
        "Evaluate this job posting:\n\nTitle: Data Engineer\nCompany: N/A\nCountry: US\nSeniority: mid\n"
        "Salary: $-1,000 - $1,234,568\nDescription: Build pipelines"
    )
    assert "Salary: From $90,000\n" in second_prompt


def test_parse_reply_handles_valid_and_malformed_replies(spark):
    cases = {
        'Here:\n```json\n{"score": 85.9, "issues": "vague"}\n```': (85, ["vague"], []),
        '{"score": 1, "score": "140", "other": {"a": 1, "a": 2}}': (140, [], []),
        "{}": (50, [], []),
        **dict.fromkeys(
            [
                'Here: {"score": 85}',
                '{"score": "high"}',
                '{"score": 1, "score": null}',
                "[1]",
            ]
        ),
    }
    replies_df = create_local_df(
        spark, ({"reply": reply} for reply in cases), {"reply": "string"}
    )
    assert (
        dict(replies_df.select("reply", verdicts.parse_reply(F.col("reply"))).collect())
        == cases
    )


def test_falls_back_on_failed_call_but_not_on_parse_error(spark, tmp_path):
    local = LiveProvider("local", model(tmp_path / "local", refuses="Hard"), tasks=2)
    hosted = LiveProvider(
        "hosted",
        model(tmp_path / "hosted", '{"score": 70}', refuses="Hardest"),
        tasks=1,
    )
    postings_df = silver(
        spark, *({"title": title} for title in ("Easy", "Riddle", "Hard", "Hardest"))
    )
    verdict_rows = sorted(
        request_verdicts(to_requests(postings_df), [local, hosted]).collect()
    )
    assert [(row.provider, row.llm_score, row.llm_issues) for row in verdict_rows] == [
        ("local", 90, []),
        ("local", 50, ["llm_parse_error"]),
        ("hosted", 70, []),
        ("none", 50, ["llm_unavailable"]),
    ]
    assert (count(tmp_path / "local"), count(tmp_path / "hosted")) == (4, 2)


@pytest.mark.parametrize("broadcast_bound", [0, 100])
def test_limited_to_keeps_only_successful_calls_matching_requests(
    spark, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(grouping, "BROADCAST_KEYS", broadcast_bound)
    successful_call = {
        "batch_date": DAY_1,
        "country": "US",
        "provider": "local",
        "http_status": 200,
        "reply": "{}",
    }
    call_overrides = [
        {"record_id": "1", "country": "GB"},
        {"record_id": "1"},
        {"record_id": "1"},
        {"record_id": "2", "http_status": 500},
        {"record_id": "2", "provider": "hosted"},
        {"record_id": None, "country": None},
        {"record_id": "other"},
    ]
    calls = (
        {**successful_call, "call_id": call_id, **overrides}
        for call_id, overrides in enumerate(call_overrides)
    )
    requests_df = to_requests(
        silver(spark, {}, {}, {"id": None, "country": None}, {}, {"id": "1"})
    )
    providers = build_replay_providers(create_local_df(spark, calls, JUDGE_CALLS))
    filtered_providers = [provider.limited_to(requests_df) for provider in providers]
    assert [
        collect_column(provider.calls, "call_id", "call_id")
        for provider in filtered_providers
    ] == [[1, 2, 5], [4]]
    assert [
        collect_column(request_verdicts(requests_df, chain), "call_id")
        for chain in (providers, filtered_providers)
    ] == [[1, 4, 5, None, 1]] * 2


def test_unavailable_provider_is_called_for_every_posting_with_increasing_backoff(
    spark, tmp_path
):
    unavailable_provider = LiveProvider(
        "local",
        model(tmp_path, refuses=""),
        tasks=1,
        threads=1,
        max_failures=3,
        first_pause_seconds=0.2,
    )
    assert {
        row.provider
        for row in request_verdicts(
            to_requests(silver(spark, *[{}] * 8)), [unavailable_provider]
        ).collect()
    } == {"none"}
    call_times = sorted(call_file.stat().st_mtime for call_file in tmp_path.iterdir())
    assert (
        len(call_times) == 8
        and call_times[3] - call_times[2] > 0.15
        and call_times[6] - call_times[5] > 0.35
    )


def test_live_scoring_without_model_marks_every_posting_llm_unavailable(spark, awkward):
    verdict_counts_df = (
        judge_live_scoring(spark, awkward)
        .groupBy("provider", "llm_score", "llm_issues")
        .count()
    )
    assert verdict_counts_df.collect() == [
        (
            "none",
            50,
            ["llm_unavailable"],
            load(spark, awkward, "silver_postings").count(),
        )
    ]
