import json
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from jobsieve import schemas
from jobsieve.sources import scratch
from jobsieve.sources.files import Folder
from tests.support import DAY_1, DAY_2, Stopped, bronze, collect_column, silver


def test_unwritten_table_reads_as_empty_with_schema(lake):
    assert lake.silver.read().dtypes == list(schemas.SILVER.items())
    assert lake.silver.read().isEmpty() and lake.silver.dates() == []


def test_replace_overwrites_all_partitions_of_given_date_only(spark, lake):
    lake.silver.replace(silver(spark, {}, {"country": "GB"}, {"batch_date": DAY_2}))
    lake.silver.replace(
        silver(spark, {"row_id": 8}, {"row_id": 9, "batch_date": DAY_2}), [DAY_1]
    )
    assert collect_column(lake.silver.read(), "row_id") == [3, 8]

    lake.silver.replace(silver(spark), [DAY_1])
    assert collect_column(lake.silver.read(), "row_id") == [3]
    assert lake.silver.dates() == [DAY_2]
    assert len(list(Path(lake.root, "silver/_postings/replaced").rglob("part-*"))) == 3


def test_external_readers_see_only_current_rows_after_reruns(spark, lake):
    for _ in range(2):
        lake.silver.replace(silver(spark, {}, {"country": "GB"}, {}), [DAY_1])
    assert collect_column(spark.read.parquet(lake.silver.path), "row_id") == [1, 2, 3]
    summary = duckdb.sql(
        f"SELECT count(*), min(batch_date) FROM '{lake.silver.path}/**/*.parquet'"
    )
    assert summary.fetchall() == [(3, DAY_1)]


def test_read_listing_cost_stays_constant_after_repeated_writes(
    spark, lake, monkeypatch
):
    original_find = Folder.find
    listed_entries = []
    listing_counts = []
    monkeypatch.setattr(
        Folder,
        "find",
        lambda *args: listed_entries.extend(entries := original_find(*args)) or entries,
    )
    for _ in range(3):
        lake.silver.replace(silver(spark, {}))
        listed_entries.clear()
        lake.silver.read(lake.silver.dates())
        listing_counts.append(len(listed_entries))
    assert listing_counts == [listing_counts[0]] * 3


@pytest.mark.parametrize("moves_made", [1, 2, 4, 5])
def test_next_read_completes_write_interrupted_between_renames(
    spark, lake, monkeypatch, moves_made
):
    lake.silver.replace(silver(spark, {}, {"batch_date": DAY_2}))
    original_move = Folder.move
    countdown = iter(range(moves_made, -1, -1))

    def move_or_fail(*args):
        if next(countdown, None) == 0:
            raise Stopped
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    with pytest.raises(Stopped):
        lake.silver.replace(lake.silver.read().withColumn("city", F.lit("new")))
    assert collect_column(lake.silver.read(), "city") == ["new", "new"]


def test_upsert_rewrites_only_files_with_matching_keys(spark, lake):
    table = replace(lake.silver, rows_per_file=2)
    table.replace(silver(spark, *[{}] * 7, {"id": None}))
    files_before = set(table.listing().files)
    updates_df = silver(spark, {"row_id": 9, "id": None}, {"row_id": 10, "id": "new"})
    table.upsert(updates_df.select("id"), lambda _: updates_df)
    assert collect_column(table.read(), "row_id") == [*range(1, 8), 9, 10]
    assert len(files_before - set(table.listing().files)) == 1


def test_arbitrary_country_values_round_trip_through_partitioning(spark, lake):
    countries = [None, "", " ", "007", "A/B", "A.B", "..", "Ö", "x" * 400]
    lake.silver.replace(silver(spark, *({"country": country} for country in countries)))
    assert collect_column(lake.silver.read(), "country") == countries


def test_interrupted_self_overwrite_leaves_table_unchanged(
    spark, lake, stop_before_commit
):
    lake.silver.replace(silver(spark, {}, {}))
    stop_before_commit(lake.silver)
    with pytest.raises(Stopped):
        lake.silver.replace(lake.silver.read().withColumn("city", F.lit("lost")))
    assert collect_column(lake.silver.read(), "city") == [None, None]

    lake.silver.replace(lake.silver.read().withColumn("city", F.lit("kept")))
    assert collect_column(lake.silver.read(), "city") == ["kept", "kept"]


def test_labelled_append_is_idempotent(spark, lake):
    for label in ("batch-11", "batch-1", "batch-1"):
        lake.silver.append(silver(spark, {}), label)
    assert lake.silver.read().count() == 2


def test_read_by_date_prunes_other_partitions(spark, lake):
    lake.silver.replace(silver(spark, {}, {"batch_date": DAY_2}))
    assert [
        f"batch_date={DAY_2}" in path for path in lake.silver.read([DAY_2]).inputFiles()
    ] == [True]


def test_bronze_records_are_flattened_on_write_and_restored_on_read(spark, lake):
    bronze_df = bronze(
        spark,
        {"extra": '{\n "tags": ["a"], "title": "shadow"}', "salary_max": float("inf")},
    )
    lake.bronze.append(bronze_df.withColumn("_feed", F.lit("import")))
    (stored_json,) = (
        json.loads(file.read_text()) for file in Path(lake.bronze.path).rglob("part-*")
    )
    assert (stored_json["title"], stored_json["_raw_title"], stored_json["tags"]) == (
        "Data Engineer",
        "shadow",
        ["a"],
    )
    record = lake.bronze.read_whole().first()
    assert (record.salary_max, record.run_date) == (float("inf"), DAY_1)
    assert record.extra == '{"tags":["a"],"_raw_title":"shadow"}'


def test_conform_to_schema_rejects_mismatched_columns(spark):
    with pytest.raises(schemas.SchemaMismatchError, match="posted_date"):
        schemas.conform_to_schema(
            spark.range(1).toDF("posted_date"), {"ingestion_date": "date"}
        )


def test_conform_to_schema_raises_instead_of_casting_to_null(spark):
    with pytest.raises(SparkRuntimeException, match="share does not fit"):
        schemas.conform_to_schema(
            spark.range(1000, 1001).toDF("share"), {"share": "decimal(5,2)"}
        ).collect()


def test_scratch_folders_are_created_under_checkpoint_root(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.checkpoint_root(spark)
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.checkpoint_root(spark)
