"""End-to-end CLI tests, from file ingestion to serving metrics. All postings are synthetic."""

import json

import pytest

from jobsieve.cli import main
from tests.support import DEFAULT_POSTING


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(*args: object) -> tuple[int, list[dict]]:
        exit_code = main(["--lake", lake.root, *map(str, args)], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_daily_pipeline_end_to_end(run, lake, tmp_path):
    valid_posting = {
        **DEFAULT_POSTING,
        "title": "Python Engineer",
        "_country": "us",
        "perk": "tea",
    }
    input_files = {
        "2026-05-01.json": json.dumps(
            [{**valid_posting, "id": 1}, {**valid_posting, "id": 2}]
        ),
        "2026-05-02.json": json.dumps([{"id": 3}]),
        "2026-05-03.json": "[{",
    }
    (input_dir := tmp_path / "files" / "board" / "us").mkdir(parents=True)
    for name, content in input_files.items():
        (input_dir / name).write_text(content)

    assert run("import-files", tmp_path / "files") == (
        0,
        [{"object_key": "board/us/2026-05-03.json", "corrupt": True}],
    )
    exit_code, batches = run("process")
    assert exit_code == 1 and [batch["gate_passed"] for batch in batches] == [
        True,
        False,
    ]
    assert run("evaluate", "--date", "2026-05-01") == (0, [])
    assert run("feedback") == (1, [])
    assert all(
        '"perk":"tea"' in record.extra for record in lake.queue.read_whole().collect()
    )

    overall = next(
        line
        for line in run("metrics")[1]
        if "avg_composite" in line and line["source"] is None
    )
    assert (overall["avg_composite"], overall["below_threshold"]) == (57.5, 2)
    assert [
        (line["skill"], line["total_mentions"])
        for line in run("skills", "--country", "us")[1]
    ] == [("python", 2)]
    assert [
        line["id"] for line in run("browse", "--country", "US", "--limit", 1)[1]
    ] == ["1"]
    assert [line["reason"] for line in run("diagnose", "reasons")[1]] == [
        "llm_unavailable"
    ]
    assert run("sql", "SELECT count(*) FROM evaluation_results") == (
        0,
        [{"count(1)": 2}],
    )
    counters = run("counters")[1]
    assert [line["failed_total"] for line in counters if "metric_date" in line] == [
        0,
        1,
    ]
    assert {"stage": "clean", "seconds": 86_400, "runs": 2} in counters


def test_scores_ad_hoc_postings(run, tmp_path):
    (input_file := tmp_path / "postings.jsonl").write_text(
        '{"title": "Data Engineer", "description": "Spark"}\n'
    )
    ((scored,),) = run("score", input_file)[1:]
    assert (scored["score"], scored["passed"]) == (77.5, True)
