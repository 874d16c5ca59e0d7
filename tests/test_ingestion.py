"""Tests for API fetching and Bronze ingestion. The API, its responses and its key are fakes."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pyarrow.parquet as pq

from jobsieve.plans import daily, ingestion
from jobsieve.queries.ingestion import bronze_lookup
from jobsieve.session import create_local_df
from jobsieve.settings import Settings
from jobsieve.sources import api
from tests.support import DAY_1, DAY_2, collect_column


def make_fake_transport(records_by_country: dict, failures: int = 0) -> api.Transport:
    """Build a transport that fails each page ``failures`` times, then returns the country's records on page 1 only."""

    def transport(search, page, attempt):
        results = records_by_country.get(search["country"], []) if page == 1 else []
        return api.Response(
            10 * page + attempt,
            503 if attempt < failures else 200,
            json.dumps({"results": results}),
        )

    return transport


def test_failed_page_is_retried_three_times(spark):
    searches = api.build_daily_searches(spark, DAY_1, ["data"], ["us"])
    recovered_df = api.fetch_pages(
        searches, make_fake_transport({"us": [{}]}, failures=3)
    )
    assert collect_column(recovered_df, "records", "request_id") == [
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
    ]
    exhausted_df = api.fetch_pages(
        searches, make_fake_transport({"us": [{}]}, failures=4)
    )
    assert collect_column(exhausted_df, "page", "request_id") == [1, 1, 1, 1]


def test_ingest_flattens_json_adds_metadata_and_preserves_unknown_fields(spark, lake):
    record = {
        "id": 12,
        "company": {"display_name": "Acme"},
        "salary_min": "50k",
        "category": {"tag": "it"},
    }
    summary = ingestion.ingest(
        api.build_daily_searches(spark, DAY_1, ["data"]),
        make_fake_transport({"gb": [record]}),
        lake,
    )
    assert summary == [(DAY_1, "gb", 1, 0, 0)]

    (file,) = Path(lake.bronze.path).rglob("part-*")
    assert file.parts[-3:-1] == ("run_date=2026-05-01", "feed_folder=jobs_api.gb")
    expected = {
        "id": "12",
        "company": "Acme",
        "salary_min": None,
        "_salary_min_text": "50k",
        "category": {"tag": "it"},
    }
    stored = json.loads(file.read_text())
    assert (
        stored.items() >= {**expected, "_country": "gb", "_source": "jobs_api"}.items()
    )
    assert stored["_ingested_at"].endswith("+00:00")


def test_rerun_overwrites_only_countries_that_returned_records(spark, lake):
    searches = api.build_daily_searches(spark, DAY_1, ["data"])
    ingestion.ingest(
        searches,
        make_fake_transport({"gb": [{"id": "old gb"}], "us": [{"id": "old us"}] * 2}),
        lake,
    )
    ingestion.ingest(searches, make_fake_transport({"us": [{"id": "new us"}]}), lake)
    assert collect_column(lake.bronze.read(), "id") == ["old gb", "new us"]

    ingestion.ingest(
        api.build_daily_searches(spark, DAY_2, ["data"]),
        make_fake_transport({"us": [{"id": "next day"}]}),
        lake,
    )
    assert len(set(collect_column(lake.bronze.read(), "row_id"))) == 3


def test_rerun_with_lower_max_age_overwrites_date_partition_in_every_layer(spark, lake):
    created_values = [
        "2026-04-10T00:00:00Z",
        "2026-04-10T00:59:59+01:00",
        20260501,
        None,
    ]
    transport = make_fake_transport(
        {
            "us": [
                {"id": "1", "title": "SQL", "description": "Query", "created": created}
                for created in created_values
            ]
        }
    )

    def run_pipeline(max_age_days):
        searches = api.build_daily_searches(spark, DAY_1, ["data"], ["us"])
        return daily.ingest_and_process(
            searches, transport, lake, Settings(max_age_days=max_age_days)
        ).collect()

    assert run_pipeline(21) == [
        (DAY_1, "US", 4, 2, 1, 1, 0, 1, 1)
    ] and lake.mart_skills.dates() == [DAY_1]
    assert run_pipeline(20) == [(DAY_1, "US", 4, 2, 2, 0, 0, 0, 0)]
    assert [
        table.dates()
        for table in (lake.bronze, lake.silver, lake.gold_skills, lake.mart_skills)
    ] == [[]] * 4


def make_objects_df(spark, files: dict[str, str]):
    rows = ({"object_key": key, "content": content} for key, content in files.items())
    return create_local_df(spark, rows, {"object_key": "string", "content": "string"})


def test_late_file_is_added_to_its_date_partition_with_ties_broken_by_file_name(
    spark, lake
):
    def make_postings_json(**salaries):
        return json.dumps(
            [
                {
                    "id": record_id,
                    "title": "Cook",
                    "description": "Soup",
                    "salary_min": salary,
                }
                for record_id, salary in salaries.items()
            ]
        )

    daily.backfill_late_files(
        make_objects_df(
            spark,
            {
                "s/us/2026-05-01-2.json": make_postings_json(a=10),
                "s/us/2026-05-02.json": make_postings_json(c=5),
            },
        ),
        lake,
    )
    day_2_listings = [
        table.listing([DAY_2])
        for table in (lake.bronze, lake.silver, lake.mart_metrics)
    ]
    late_files_df = make_objects_df(
        spark,
        {
            "s/us/2026-05-01-1.json": make_postings_json(a=1000, b=20),
            "2026-05-02/undated.json": "[]",
        },
    )
    ingestion.import_files(late_files_df, lake)
    assert daily.backfill_late_files(late_files_df, lake).skipped.collect() == [
        ("2026-05-02/undated.json", False)
    ]
    assert sorted(
        lake.mart_metrics.read().select("job_count", "avg_salary_min").collect()
    ) == [(1, 5), (2, 15)]
    assert lake.bronze.read().count() == 4
    assert day_2_listings == [
        table.listing([DAY_2])
        for table in (lake.bronze, lake.silver, lake.mart_metrics)
    ]


def test_import_preserves_fields_with_reserved_names_and_numeric_precision(spark, lake):
    fields = '"row_id":"own","bronze_key":7,"_position":[1e400],'
    fields += '"_raw_row_id":1.10,"exact":12345678901234567890.123456789'
    ingestion.import_files(
        make_objects_df(spark, {"s/us/2026-05-01.json": f"[{{{fields}}}]"}), lake
    )
    assert json.loads(lake.bronze.read_whole().first().extra, parse_float=str) == {
        "_raw_row_id": "own",
        "_raw_bronze_key": 7,
        "_raw__position": ["1e400"],
        "_raw__raw_row_id": "1.10",
        "exact": "12345678901234567890.123456789",
        "_position": 0,
    }


def test_http_transport_reports_http_errors_and_timeouts_and_backs_off(monkeypatch):
    ok_response = io.BytesIO(b"{}")
    ok_response.status = 200
    outcomes = [
        urllib.error.HTTPError("", 429, "", {}, None),
        TimeoutError(),
        ok_response,
    ]
    urls = []
    delays = []

    def fake_urlopen(url, timeout):
        urls.append(url)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(api.time, "sleep", delays.append)
    transport = api.HttpTransport(
        "https://jobs.example/{country}/{page}?what={term}", {"key": "made-up"}
    )
    responses = [
        transport({"country": "us", "term": "a&b"}, 2, attempt) for attempt in range(3)
    ]
    assert [response[1:] for response in responses] == [
        (429, None),
        (None, None),
        (200, "{}"),
    ]
    assert set(urls) == {
        "https://jobs.example/us/2?what=a%26b&key=made-up"
    } and delays == [1, 2]
    assert "made-up" not in repr(transport)


def test_bronze_lookup_returns_first_full_record_per_failing_id(spark, awkward):
    results = pq.read_table(f"{awkward}/evaluation_results.parquet").to_pylist()
    failing_ids = {
        row["record_id"]
        for row in results
        if row["composite_score"] is not None and row["composite_score"] < 60
    }
    expected = {}
    for file in (
        pq.read_table(f"{awkward}/bronze_files.parquet")
        .sort_by("object_key")
        .to_pylist()
    ):
        if not file["object_key"].endswith(".json") or file["object_key"].startswith(
            "broken/"
        ):
            continue
        for position, record in enumerate(json.loads(file["content"])):
            if (
                isinstance(record, dict)
                and type(record.get("id")) in (str, int)
                and str(record["id"]) in failing_ids
            ):
                expected.setdefault(
                    str(record["id"]),
                    (file["object_key"], position, len(record), record),
                )

    actual = {
        row.record_id: (*row[1:4], json.loads(row.payload))
        for row in bronze_lookup(spark, awkward).collect()
    }
    assert actual == expected and len(actual) > 10
