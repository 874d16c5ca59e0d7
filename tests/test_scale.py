"""Tests for the query plans and operators that handle large and skewed inputs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.operators import grouping, quantiles
from jobsieve.queries import gold, judge, serving, silver, similarity
from tests.support import get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one key and many others have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(0, 6_000, numPartitions=6).withColumns(
        {"key": key, "value": F.xxhash64("id") % 500}
    )


def test_number_rows_distributes_hot_key_and_numbers_consecutively(skewed):
    numbered_df = grouping.number_rows(skewed, ["key"], [F.desc("value"), "id"])
    assert re.search(r"Window .*_range", get_final_plan(numbered_df))
    actual = numbered_df.toPandas().sort_values(
        ["value", "id"], ascending=[False, True]
    )
    assert (
        actual["position"] == actual.groupby("key", dropna=False).cumcount() + 1
    ).all()


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_n_per_group_is_correct_below_and_above_pushdown_limit(skewed, count):
    actual = grouping.top_n_per_group(skewed, ["key"], ["id"], count).toPandas()
    assert sorted(actual["id"]) == sorted(
        skewed.toPandas().groupby("key", dropna=False).head(count)["id"]
    )


def test_groups_are_reduced_before_shuffle(skewed):
    top_n_plan = get_final_plan(grouping.top_n_per_group(skewed, ["key"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", top_n_plan)
    assert re.search(
        r"Exchange.*\n.*partial_max_by",
        get_final_plan(grouping.keep_highest(skewed, ["key"], ["id"])),
    )


def test_keep_highest_by_range_shuffles_once_with_few_folders_per_task(skewed):
    df = skewed.withColumn("value", F.nullif(F.col("value") % 3, F.lit(2)))
    keys = ["folder", "key"]
    df = df.withColumn("folder", F.col("id") % 11)
    deduped_df = grouping.keep_highest_by_range(
        df, keys, ["value", "id"], most_per_key=6_000
    )
    assert get_final_plan(deduped_df).count("Exchange") == 1
    assert set(deduped_df.collect()) == set(
        grouping.keep_highest(df, keys, ["value", "id"]).collect()
    )
    partition_ids, folders = zip(
        *set(deduped_df.select(F.spark_partition_id(), "folder").collect())
    )
    assert len(folders) < len(set(folders)) + len(set(partition_ids))


@pytest.mark.parametrize("broadcast_bound", [0, 100])
def test_keep_highest_by_range_prunes_hot_and_null_keys_before_shuffle(
    skewed, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", 200)
    monkeypatch.setattr(grouping, "BROADCAST_HOT_KEYS", broadcast_bound)
    df = skewed.withColumn("value", F.when(F.col("key") != 0, F.col("value")))
    actual = grouping.keep_highest_by_range(
        df, ["key"], ["value", "id"], most_per_key=6_000
    ).collect()
    assert sorted(actual) == sorted(
        grouping.keep_highest(df, ["key"], ["value", "id"]).collect()
    )
    assert (
        grouping.max_group_size(
            grouping._prune_hot_keys(df, ["key"], F.struct("value", "id")), ["key"]
        )
        <= 200
    )


def test_lookup_join_against_own_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    assert "skew=true" in get_final_plan(
        grouping.lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_prefilter_broadcasts_keys_only_up_to_limit(skewed, monkeypatch):
    keys_df = skewed.where("id < 500").selectExpr("int(id) AS id")
    assert grouping.prefilter_by_key_hash(skewed, keys_df, ["id"]).count() == 500
    monkeypatch.setattr(grouping, "BROADCAST_KEYS", 499)
    unfiltered_df = grouping.prefilter_by_key_hash(skewed, keys_df, ["id"])
    assert unfiltered_df.where(
        "id < 500"
    ).count() == 500 and "Broadcast" not in get_final_plan(unfiltered_df)


def test_attach_distributes_hot_and_null_join_keys_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = grouping.attach(
        df,
        session.range(2000).selectExpr("id AS key", "-id AS wide"),
        "key",
        spread_by="id",
    )
    actual = (
        joined_df.withColumn("task", F.spark_partition_id())
        .fillna(-1, "key")
        .toPandas()
    )
    assert (
        len(actual) == 3000
        and (actual["wide"].notna() == actual["key"].between(0, 1999)).all()
    )
    assert actual.groupby(["key", "task"]).size().max() < 400


def test_quantiles_are_exact(skewed):
    ranked_df = quantiles.rank_values(skewed, ["key"], F.col("value"))
    actual = (
        ranked_df.groupBy("key")
        .agg(quantiles.median(), quantiles.percentile(95))
        .fillna(-1)
        .collect()
    )
    groups = skewed.toPandas().fillna(-1).groupby("key")["value"]
    expected = {
        key: (values.median(), np.percentile(values, 95, method="inverted_cdf"))
        for key, values in groups
    }
    assert {key: (median, p95) for key, median, p95 in actual} == expected


def test_top_skills_scans_four_columns_once(spark, tables):
    (scan,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(gold.top_skills(spark, tables))
    )
    assert re.findall(r"(\w+)#", scan) == ["batch_date", "title", "_source", "country"]


def test_serving_filters_are_pushed_down(spark, tables):
    assert "GreaterThanOrEqual(batch_date" in get_final_plan(
        serving.quality_metrics(spark, tables)
    )
    browse_plan = get_final_plan(serving.browse_records(spark, tables))
    assert (
        "EqualTo(_source,jobs_api)" in browse_plan
        and "TakeOrderedAndProject" in browse_plan
    )


@pytest.mark.parametrize(
    "query", [similarity.cosine_pairs, similarity.cosine_pairs_approx]
)
def test_similarity_searches_avoid_cross_joins(spark, awkward, query):
    assert not re.search("Cartesian|NestedLoop", get_final_plan(query(spark, awkward)))
