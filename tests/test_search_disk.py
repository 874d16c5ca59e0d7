"""Tests for how similarity search shuffles, sorts and stages vectors, using synthetic data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.operators import grouping
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import tiles
from jobsieve.similarity.encoders import vectors_by_id
from jobsieve.sources import scratch
from tests.support import get_final_plan

SMALL_BLOCK_SETTINGS = SimilaritySettings(block_size=200)


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return incompressible random vectors plus some noisy reposts and scaled duplicates."""
    rng = np.random.default_rng(9)
    originals = rng.normal(size=(1000, 384))
    reposts = originals[:180] + 0.2 * rng.normal(size=(180, 384))
    return np.concatenate([originals, reposts, 2 * originals[170:190]]).astype(
        np.float32
    )


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(grouping, "WIDE_ROWS_PER_TASK", 50, raising=False)


@pytest.fixture
def stored(monkeypatch) -> list[str]:
    """Capture the query plans that write staged vectors to stored blocks."""
    plans, original_stage = [], tiles.stage
    monkeypatch.setattr(
        tiles,
        "stage",
        lambda df, *args: plans.append(get_final_plan(df)) or original_stage(df, *args),
    )
    return plans


def shuffles_only_duplicates(plan: str) -> bool:
    """Return whether the plan has exactly one shuffle and its input is filtered by a semi-join."""
    _, *shuffles = re.split(r"\bExchange ", plan)
    return len(shuffles) == 1 and "LeftSemi" in shuffles[0].partition("FileScan")[0]


@pytest.mark.parametrize(("bound", "alone"), [(2, [1, 3]), (1, [])])
def test_splits_repeated_and_null_keys_only_up_to_broadcast_limit(
    spark, monkeypatch, bound, alone
):
    monkeypatch.setattr(grouping, "BROADCAST_KEYS", bound)
    df = spark.sql("SELECT explode(array(1, 2, 2, NULL, NULL, 3)) AS key")
    unique_df, remaining_df = grouping.split_unique_and_repeated(df, ["key"])
    assert sorted(
        row.key for row in unique_df.collect()
    ) == alone and remaining_df.count() == 6 - len(alone)


def test_embedding_join_parallelism_scales_with_posting_count(spark, small_tasks):
    add_embeddings = vectors_by_id(
        spark.range(1000).withColumn("embedding", F.array("id"))
    )
    embedded_df = add_embeddings(spark.range(1000).withColumn("row_id", F.col("id")))
    actual = embedded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        actual["embedding"].count() == 1000
        and actual.groupby("task").size().max() < 100
    )


def test_stage_wide_reads_small_splits_and_preserves_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    staged_df = scratch.stage_wide(session.range(0, 100, numPartitions=16))
    assert staged_df.rdd.getNumPartitions() == 4 and staged_df.count() == 100
    assert staged_df.sparkSession is session and session.conf.getAll == original_conf
