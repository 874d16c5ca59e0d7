"""Tests that a small incremental load costs about the same when the existing data grows tenfold."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobsieve import schemas
from jobsieve.operators import results, rules
from jobsieve.plans import ingestion
from jobsieve.plans.silver import upsert_current
from jobsieve.session import create_local_df
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity.encoders import vectors_by_id
from jobsieve.similarity.hashing import Hashing
from jobsieve.streaming import intake, reposts, scoring
from jobsieve.streaming.replay import replay_in_order
from tests.support import DAY_1, DAY_2, bronze, collect_column, silver

ROWS_PER_FILE = 10

pytestmark = pytest.mark.parametrize("history", [20, 200])


def count_rewritten_rows(table) -> int:
    replaced_dir = Path(table.path).with_name(f"_{Path(table.path).name}") / "replaced"
    return sum(
        pq.read_metadata(file).num_rows for file in replaced_dir.rglob("*.parquet")
    )


def test_upserts_rewrite_only_the_file_containing_the_changed_posting(
    spark, lake, history
):
    table_names = "silver", "current_postings", "rule_scores", "results"
    for name in table_names:
        setattr(lake, name, replace(getattr(lake, name), rows_per_file=ROWS_PER_FILE))
    existing_df = silver(spark, *[{}] * history).coalesce(1)
    lake.silver.replace(existing_df)
    upsert_current(existing_df, lake)
    lake.rule_scores.replace(rules.score_postings(existing_df))
    lake.results.replace(
        results.with_result_ids(
            results.from_rule_scores(lake.rule_scores.read()), above=0
        )
    )

    judge_call = {
        "call_id": 1,
        "batch_date": DAY_1,
        "record_id": "1",
        "country": "US",
        "provider": "local",
        "http_status": 500,
    }
    upsert_current(silver(spark, {"title": "Corrected"}), lake)
    replay_in_order(
        [bronze(spark, {"title": "Corrected"})],
        partial(intake.maintain_silver, lake=lake),
    )
    replay_in_order(
        [silver(spark, {"company": None})],
        partial(scoring.maintain_rule_scores, lake=lake),
    )
    replay_in_order(
        [create_local_df(spark, [judge_call], schemas.JUDGE_CALLS)],
        partial(scoring.merge_judge_calls, lake=lake),
    )
    for table in (getattr(lake, name) for name in table_names):
        assert (
            0 < count_rewritten_rows(table) <= ROWS_PER_FILE
            and table.read().count() == history
        )


def test_feedback_indexes_only_new_dates_and_reads_only_matching_bronze_files(
    spark, lake, history
):
    run_dates = [DAY_1 - timedelta(days=i // 10) for i in range(history)]
    ingestion.import_postings(
        bronze(spark, *({"run_date": run_date} for run_date in run_dates)), lake
    )
    assert len(ingestion.index_bronze(lake)) == history // 10

    ingestion.import_postings(
        bronze(spark, {"run_date": DAY_2, "id": "15", "bronze_key": "b.json"}), lake
    )
    assert ingestion.index_bronze(lake) == [DAY_2]
    originals_df = ingestion.find_bronze_records(
        lake, create_local_df(spark, [{"id": "15"}], {"id": "string"})
    )
    assert (
        collect_column(originals_df, "row_id") == [15]
        and len(originals_df.inputFiles()) == 1
    )


def test_repost_stream_hashes_only_new_records(spark, lake, monkeypatch, history):
    matrix = np.random.default_rng(2).normal(size=(history, 48)).astype(np.float32)
    embeddings = [
        *({"id": str(n), "embedding": row} for n, row in enumerate(matrix, 1)),
        {"id": "new", "embedding": matrix[6] + 0.01},
    ]
    vectors = vectors_by_id(
        create_local_df(
            spark, embeddings, {"id": "string", "embedding": "array<float>"}
        )
    )
    original_index, hashed_counts = Hashing.index, []
    monkeypatch.setattr(
        Hashing,
        "index",
        lambda hashing, points: hashed_counts.append(points.count())
        or original_index(hashing, points),
    )

    micro_batches = [
        silver(spark, *[{}] * history),
        silver(spark, {"id": "new", "batch_date": DAY_2}),
    ]
    replay_in_order(
        micro_batches,
        partial(
            reposts.detect_reposts,
            vectors=vectors,
            lake=lake,
            settings=SimilaritySettings(dimensions=48),
        ),
    )
    assert hashed_counts == [history, 1]
    assert lake.reposts.read().select("id", "earlier_id").collect() == [("new", "7")]
