"""Generate small versions of all input tables, covering many edge cases.

All data is synthetic, including the malformed JSON and the LLM judge replies.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
DAYS = [date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 9)]
NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)

IDS = [None, "", " 7", *map(str, range(45))]
COUNTRIES = [
    None,
    "",
    "US",
    "US",
    "US",
    "GB",
    "REMOTE",
    "FR",
    "A/B=C%",
    "ÖSTERREICH",
    "\t",
]
SOURCES = [None, "", "jobs_api", "jobs_api", "Jobs_API", "../board"]
TITLES = [
    *(
        "Data Engineer",
        "Sr. T-SQL/PYTHON dev, python",
        "International SRE",
        "entry\nlevel Java",
        "Entry_level dbt",
    ),
    *(
        "PySpark NoSQL Python3 éaws aws_",
        "DE",
        "🚀🚀",
        "\u00a0x\u2003",
        "\t",
        "nan",
        " None\n",
        "NaN",
        "x" * 201,
    ),
]
DESCRIPTIONS = [
    "<p>Build\n<b\n>things</b></p>",
    "a < b <<",
    "\t",
    "nan",
    "&amp; 🚀" * 120,
    '{"a": 1}',
    " \u3000text ",
]
TEXTS = [
    None,
    "",
    " ",
    "Acme",
    " Acme ",
    "acme",
    "None",
    "\u00a0",
    "Anywhere",
    "fully REMOTE",
    'say "hi"\\',
]
URLS = [
    None,
    "",
    "https://example.com/1",
    " http://example.com",
    "HTTP://example.com",
    "nan",
]
SALARIES = [
    None,
    None,
    0.5,
    1.5,
    -1000.0,
    30_000.0,
    54_321.5,
    90_000.0,
    500_000.0,
    500_001.0,
    NAN,
    INFINITY,
    -INFINITY,
]
TIMESTAMPS = [
    *(
        "2026-03-01T08:00:00+00:00",
        "2026-03-01T05:00:00-03:00",
        "2026-03-01T23:59:59.999999",
        "2026-03-02T00:30:00Z",
    ),
    *("1969-12-31T23:59:59.5Z", "2026-02-30T08:00:00Z", "10:00:00", "2026", "", None),
]
SCORES = [
    None,
    *map(Decimal, ("0", "12.35", "49.99", "59.99", "60", "79.99", "80", "100")),
]
LISTS = [
    None,
    [],
    [None],
    ["b", "a", "b"],
    ["a", None],
    ["llm_unavailable"],
    ["x", "llm_parse_error"],
    ["É", ""],
]

REPLIES = [
    *(
        '{"score": 85, "issues": ["Vague ", "vague", " "], "suggestions": "shorten"}',
        "{}",
        '{"score": 0}',
    ),
    *(
        'Sure!\n```json\n{"score": 71.9, "note": {"a": "}"}}\n```\nBye',
        '\u00a0{"score": "-12"}\u2003',
    ),
    *(
        '{"score": -0.9}',
        '{"score": 999}',
        '{"score": 1000}',
        '{"score": "+7"}',
        '{"score": "7.5"}',
        '{"score": " 7"}',
    ),
    *(
        '{"score": true}',
        '{"score": null}',
        '{"score": NaN}',
        '{"issues": null}',
        '{"issues": [null]}',
        "[1]",
        "null",
    ),
    *(
        '{"issues": ["a", 1]}',
        '{"issues": "[\\"a\\"]"}',
        '{"suggestions": {}}',
        '{"score": 80} Thanks',
    ),
    *(
        '{"score": 8},"x":1',
        '{"score": 8}]',
        '{"score": 8,}',
        "{'score': 8}",
        "``` } { ```",
        '{"score": 8',
        "",
        None,
    ),
    *(
        '{"score": 99999999999999999999}',
        '"{}"',
        '{"x": [1,], "score": 8}',
        '{"x": "a\tb", "score": 8}',
    ),
    *('{"score": 8}}', '{"score": 1e2}'),
]
MALFORMED_JSON = [
    "",
    " \n",
    "<html>",
    "null",
    '"[]"',
    "12",
    '[{"id": "1"}',
    '[{"id": "1"}] x',
    '[{"id": "1"}][]',
]
MALFORMED_JSON += [
    '[{"id": "1"},]',
    "[{'id': '1'}]",
    '[{"id": NaN}]',
    '[{"id": "1"}]]',
    '{"id": "1"}{}',
    '{"id": 01}',
]


def write_tables(folder: Path, like: Path) -> None:
    """Write all tables to ``folder``, using the schemas of the matching tables in the ``like`` directory."""
    pick = random.Random(5).choice
    tables = {
        "api_pages": _make_api_pages(pick),
        "bronze_files": _make_bronze_files(pick),
        "bronze_postings": _make_bronze_postings(pick),
        "silver_postings": _make_silver_postings(pick),
        "posting_vectors": _make_posting_vectors(),
        "judge_replies": _make_judge_replies(pick),
        "evaluation_results": _make_evaluation_results(pick),
        "reprocessing_queue": _make_reprocessing_queue(pick),
        "submitted_postings": _make_submitted_postings(pick),
        "mart_top_skills": _make_mart_top_skills(pick),
        "feedback_history": _make_feedback_history(pick),
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(like / f"{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )


def _make_posting(pick) -> dict:
    return {
        "id": pick(IDS),
        "title": pick(TITLES),
        "company": pick(TEXTS),
        "description": pick(DESCRIPTIONS),
        "location": pick(TEXTS),
        "city": pick(TEXTS),
        "salary_min": pick(SALARIES),
        "salary_max": pick(SALARIES),
        "redirect_url": pick(URLS),
        "_source": pick(SOURCES),
    }


def _make_raw_posting(pick) -> dict:
    invalid_fields = pick(
        [{}] * 12
        + [
            {"title": None},
            {"title": "  "},
            {"description": "<p> </p>"},
            {"description": None},
        ]
    )
    return {
        **_make_posting(pick),
        "_country": pick([*COUNTRIES, " us ", "remote"]),
        "_ingested_at": pick(TIMESTAMPS),
        **invalid_fields,
    }


def _make_json_record(pick) -> dict:
    edge_cases = [
        *(
            {"id": 12},
            {"id": 1.5},
            {"id": True},
            {"title": {"b": 1, "a": [1, 2.0]}},
            {"title": ["x"]},
            {"Title": "x"},
        ),
        *(
            {"salary_min": "54000"},
            {"salary_max": "NaN"},
            {"salary_min": {"a": 1}},
            {"salary_max": [1]},
        ),
        *(
            {"company": {}},
            {"company": {"display_name": None}},
            {"company": {"display_name": 7}},
            {"company": [1]},
        ),
        *(
            {"company": '{"display_name": "text"}'},
            {"location": {}},
            {"location": {"area": ["A", "B"]}},
        ),
        *(
            {"location": {"display_name": "L", "area": []}},
            {"location": {"display_name": "L", "area": '["x"]'}},
        ),
        *(
            {"location": {"display_name": "L", "area": ["A", None]}},
            {"position": "lead", "row_id": "x", "a.b/c": 1},
        ),
    ]
    record = {
        **_make_raw_posting(pick),
        "country": pick([*COUNTRIES, "us", " gb"]),
        **pick(edge_cases),
        **pick(edge_cases),
    }
    omitted_field = pick(list(record))
    non_finite = (NAN, INFINITY, -INFINITY)
    return {
        name: value
        for name, value in record.items()
        if name != omitted_field and value not in non_finite
    }


def _make_json_entries(pick) -> list:
    return [
        pick([_make_json_record(pick)] * 8 + [None, 3, '{"id": "1"}', [{}], {}])
        for _ in range(pick([1, 3, 8]))
    ]


def _make_api_pages(pick):
    request_ids = iter(range(2**62, 2**63, 2**40))
    edge_case_bodies = [
        "{}",
        '{"results": null}',
        '{"results": []}',
        '{"results": {}}',
        '{"results": "[{}]"}',
        None,
    ]
    edge_case_bodies += [
        '{"results": [{}]} x',
        '{"results": [{}], "n": NaN}',
        "[{}]",
        '{"results": [{"id": 1}',
    ]
    for search_id in range(48):
        search_fields = {
            "run_date": DAYS[search_id % 2],
            "country": pick(["us", "gb", "US", ""]),
            "search_id": search_id,
        }
        for page in pick([[1, 2, 3, 4, 5]] * 6 + [[1, 3], [2], [0, 7], [2, 1]]):
            for status in pick(
                [[200]] * 12
                + [[200, 200], [429, None, 200], [500] * 4 + [200], [404, 200], [503]]
            ):
                valid_body = json.dumps(
                    {"count": 1, "results": _make_json_entries(pick)},
                    indent=pick([None, 1]),
                )
                yield {
                    **search_fields,
                    "request_id": next(request_ids),
                    "page": page,
                    "fetched_at": NOON
                    + timedelta(microseconds=pick([0, 10, 1_500_000, 43_200_000_000])),
                    "http_status": status,
                    "body": pick([valid_body] * 50 + edge_case_bodies),
                }
    yield {
        "request_id": 1,
        "run_date": DAYS[2],
        "country": "at",
        "search_id": 0,
        "page": 1,
        "fetched_at": NOON,
    }


def _make_bronze_files(pick):
    keys = [
        "top.json",
        "_a/.b.json",
        "a b/c+d%20.json",
        "ü/é:1.json",
        "../up.json",
        "/a//b.json",
        "k=v/[*].json",
    ]
    keys += ["a/x.json.tmp", "a/X.JSON", "a/"]
    keys += [f"source{i % 2}/us/2026-03-0{i % 3}-{i}.json" for i in range(12)]
    contents = {
        key: json.dumps(_make_json_entries(pick), indent=pick([None, 2]))
        for key in keys
    }
    contents.update(
        {
            f"broken/{i}.json": text
            for i, text in enumerate([*MALFORMED_JSON, "[]", "{}"])
        }
    )
    for key, content in contents.items():
        yield {
            "object_key": key,
            "modified_at": NOON + timedelta(hours=pick([0, 12, 13])),
            "content": content,
        }


def _make_bronze_postings(pick):
    created_values = [
        "2026-02-08T00:00:00Z",
        "2026-02-07T23:59:59Z",
        "2026-02-07T22:00:00-03:00",
        *TIMESTAMPS,
        20260301,
    ]
    extras = [
        json.dumps({"created": timestamp, "title": "shadow"}, indent=1)
        for timestamp in created_values
    ]
    extras += [
        None,
        "{}",
        "[]",
        '{"created": "2026-03-01T00:00:00Z"} x',
        '{"a": {"created": "2026-03-01T00:00:00Z"}}',
    ]
    for row_id in range(-5, 400):
        file_metadata = {
            "run_date": pick(DAYS[1:]),
            "bronze_key": pick(["a/1.json", "a/10.json", "Z/1.json", "é/1.json"]),
        }
        yield {
            **_make_raw_posting(pick),
            **file_metadata,
            "row_id": row_id,
            "extra": pick(extras),
        }
    yield {
        "row_id": 2**62,
        "run_date": DAYS[0],
        "bronze_key": "a day without a valid row",
    }


def _make_silver_postings(pick):
    rows_by_key = {}
    for row_id in range(-5, 260):
        row = {
            **_make_posting(pick),
            "row_id": row_id,
            "batch_date": pick([DAYS[0], DAYS[1], date(2026, 2, 22)]),
            "country": pick(COUNTRIES),
            "ingested_at": pick(
                [
                    None,
                    NOON,
                    NOON - timedelta(hours=4),
                    NOON + timedelta(hours=12, minutes=30),
                ]
            ),
            "processed_at": NOON,
            "seniority": pick(["senior", "mid", "junior", "Senior"]),
            "is_remote": pick([True, False]),
        }
        rows_by_key[row["batch_date"], row["id"], row["country"]] = row
    return [
        *rows_by_key.values(),
        {**row, "row_id": 2**62, "batch_date": date(2026, 3, 5), "id": "0"},
    ]


def _make_posting_vectors():
    vectors = np.random.default_rng(3).integers(-16, 17, (43, 384)) / 32
    vectors[1:4] = vectors[0], vectors[0] * 4, vectors[0] * 0.3
    vectors[4:7] = -vectors[0], np.zeros(384), np.zeros(384)
    # Build a chain in which adjacent vectors are similar but the endpoints are not.
    vectors[7:19] = [
        np.cos(step * 0.33) * vectors[19] + np.sin(step * 0.33) * vectors[20]
        for step in range(1, 13)
    ]
    vectors[21:24] = (
        vectors[24] * 1e30,
        vectors[24] * 1e-30,
        vectors[24] + vectors[25] * 0.5,
    )
    embeddings = vectors.tolist()
    embeddings[26][0], embeddings[27][5], embeddings[28][9] = NAN, INFINITY, None
    embeddings[29:31] = [], [1.0]
    embeddings_by_id = {
        **{str(i): embedding for i, embedding in enumerate(embeddings)},
        "": embeddings[31],
    }
    return [
        {"id": posting_id, "embedding": embedding}
        for posting_id, embedding in embeddings_by_id.items()
    ]


def _make_judge_replies(pick):
    for call_id in range(700):
        call = {
            "call_id": call_id,
            "batch_date": pick(DAYS[:2]),
            "record_id": pick(IDS),
            "country": pick(COUNTRIES),
            "provider": pick(["local", "local", "hosted", "hosted", "Local"]),
            "called_at": NOON,
            "latency_ms": pick([0, 5, 5, 20, 60_000, call_id]),
            "http_status": pick([200, 200, 200, 201, 500, None]),
            "reply": REPLIES[call_id % len(REPLIES)],
        }
        yield from [call] * pick([1, 1, 2])


def _make_evaluation_results(pick):
    for result_id in range(500):
        yield {
            "result_id": result_id,
            "record_id": pick([*IDS, "1.5", "true", "nowhere"]),
            "batch_date": pick([*DAYS, date(2026, 3, 3), date(2026, 3, 10)]),
            "source": pick(SOURCES),
            "country": pick(COUNTRIES),
            **{
                f"{layer}_score": pick(SCORES)
                for layer in ("heuristic", "similarity", "llm", "composite")
            },
            **{
                name: pick(LISTS)
                for name in ("rejection_reasons", "llm_issues", "llm_suggestions")
            },
            "evaluated_at": NOON,
        }
    constant_fields = {
        "source": "constant",
        "record_id": "1",
        "heuristic_score": Decimal("70.1"),
        "evaluated_at": NOON,
    }
    for result_id, day, score in ((500, 4, "10"), (501, 4, "20"), (502, 5, "90")):
        scores = {"llm_score": Decimal(score), "composite_score": Decimal(score)}
        yield {
            **constant_fields,
            **scores,
            "result_id": result_id,
            "batch_date": date(2026, 3, day),
        }


def _make_reprocessing_queue(pick):
    for i in range(150):
        yield {
            **_make_raw_posting(pick),
            "queue_key": f"key/{i}.json",
            "_feedback_date": pick(
                ["2026-02-22", "2026-03-01", "2026-03-01", "2026-02-30", "2026", ""]
            ),
            "_failure_scores": pick(
                [None, {"composite": None}, {"composite": 41.5, "llm": 3.0}]
            ),
            "_rejection_reasons": pick(LISTS),
            "_original_bronze_key": "elsewhere.json",
            "_reprocessing_status": pick(["pending"] * 6 + ["PENDING", "done", None]),
        }


def _make_submitted_postings(pick):
    bodies = [
        None,
        "{}",
        "[{}]",
        *MALFORMED_JSON,
        *(json.dumps(_make_json_record(pick)) for _ in range(120)),
    ]
    return [
        {"submission_id": i, "received_at": NOON, "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_mart_top_skills(pick):
    for mart_id in range(150):
        yield {
            "mart_id": mart_id,
            "batch_date": pick([*DAYS, date(2026, 3, 5)]),
            "country": pick([None, "", "US", "US", "us"]),
            "source": pick(SOURCES),
            "skill": pick("abcdefghijklmZé"),
            "mention_count": pick([0, 1, 1, 2**31 - 1]),
            "loaded_at": NOON,
        }


def _make_feedback_history(pick):
    for history_id in range(8):
        metrics = {
            "total_evaluated": pick([None, 9]),
            "avg_score_before": pick(SCORES),
            "top_reason": pick(TEXTS),
        }
        yield {
            "history_id": history_id,
            "feedback_run_date": pick(DAYS),
            "created_at": NOON,
            **metrics,
        }
