"""Ingest raw postings into Bronze and look them up by id.

Bronze is partitioned by run date and *feed* (a source and country pair). A search overwrites only the feeds that
returned records, so an outage never deletes existing data. A delivered file overwrites only the records previously
loaded from that file.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.instants import parse_date
from jobsieve.functions.json_text import (
    merge_json_objects,
    extract_extra_fields,
    read_fields,
)
from jobsieve.operators import cleaning, raw_records
from jobsieve.operators.grouping import (
    keep_lowest,
    prefilter_by_key_hash,
    running_total,
)
from jobsieve.plans.batches import distinct_dates
from jobsieve.schemas import BRONZE_FIELDS
from jobsieve.settings import API_SOURCE, PagingPolicy
from jobsieve.sources.api import Transport, fetch_pages
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import materialize, stage

# Lineage fields that link an ingested record to its position in the request log.
API_LINEAGE = {"_request_id": "bigint", "_position": "int"}
# Each run date has its own row id range, so row ids are unique across dates.
IDS_PER_DATE = 10**12


class IngestionStats(NamedTuple):
    """Counts of fetched and dropped records for one country and run date."""

    run_date: date
    country: str
    fetched: int
    undated: int
    stale: int

    @property
    def landed(self) -> int:
        return self.fetched - self.undated - self.stale


class FileImportResult(NamedTuple):
    """The run ``dates`` of the imported files, and the ``skipped`` files as (object_key, corrupt)."""

    dates: list[date]
    skipped: DataFrame


def ingest(
    searches: DataFrame,
    transport: Transport,
    lake: Lake,
    policy: PagingPolicy = PagingPolicy(),
    source: str = API_SOURCE,
    max_age_days: int | None = None,
) -> list[IngestionStats]:
    """Run the searches and write their records to Bronze.

    If ``max_age_days`` is set, keep only records posted at most that many days before their run date.
    """
    requests = stage(fetch_pages(searches, transport, policy))
    pages = requests.where(F.col("records") > 0).withColumn(
        "_feed", F.concat(F.lit(f"{source}/"), "country")
    )
    order_by = ["request_id", "country", "search_id", "page"]
    records = raw_records.flatten_pages(
        with_first_row_id(pages, order_by, F.col("entries"), lake, "_feed"), source
    )
    if max_age_days is None:
        totals = pages.groupBy("run_date", "country").agg(
            F.sum("records"), F.lit(0), F.lit(0)
        )
    else:
        records = stage(cleaning.with_age(records, F.col("record")))
        age = F.col("age_days")
        totals = records.groupBy("run_date", "country").agg(
            F.count("*"), F.count_if(age.isNull()), F.count_if(age > max_age_days)
        )
        records = records.where(age <= max_age_days)
    bronze_records = records.withColumns(
        {
            "row_id": F.col("first_row_id") + F.col("position"),
            "bronze_key": F.format_string(
                "%s/%s.json", "_feed", F.col("run_date").cast("string")
            ),
            "extra": _extra_fields(
                _request_id=F.col("request_id"), _position=F.col("position")
            ),
        }
    )
    lake.bronze.replace_folders(bronze_records, named_by=pages)
    return sorted(IngestionStats(*row) for row in totals.collect())


def import_files(objects: DataFrame, lake: Lake) -> FileImportResult:
    """Upsert JSON array files named ``<source>/<country>/<date>*.json`` into Bronze, keyed by file.

    A redelivered file overwrites only its own records. Corrupt and undated files are skipped.
    """
    object_key = F.col("object_key")
    files = stage(
        raw_records.parse_objects(
            objects.select("object_key", "content"), exact_numbers=True
        ).withColumns(
            {
                "run_date": parse_date(
                    F.substring(
                        F.substring_index(object_key, "/", -1), 1, len("YYYY-MM-DD")
                    )
                ),
                "_feed": F.regexp_replace(object_key, r"/?[^/]*\z", ""),
                "bronze_key": object_key,
            }
        )
    )
    is_valid = F.col("run_date").isNotNull() & F.col("entries").isNotNull()
    valid_files = files.where(is_valid)
    non_empty_files = valid_files.where(
        F.exists("entries", lambda entry: entry.isNotNull())
    )
    records = raw_records.explode_records(
        with_first_row_id(
            non_empty_files, ["bronze_key"], F.size("entries"), lake, "bronze_key"
        )
    )
    bronze_records = records.select(
        "run_date",
        "_feed",
        "bronze_key",
        (F.col("first_row_id") + F.col("position")).alias("row_id"),
        "position",
        "record",
        F.inline(F.array(read_fields(F.col("record"), BRONZE_FIELDS))),
    ).withColumn("extra", _extra_fields(_position=F.col("position")))
    run_dates = distinct_dates(valid_files, "run_date")
    lake.bronze.upsert(
        valid_files.select("bronze_key"), lambda _: bronze_records, run_dates
    )
    return FileImportResult(
        run_dates,
        files.where(~is_valid).select(
            "object_key", F.col("entries").isNull().alias("corrupt")
        ),
    )


def import_postings(bronze: DataFrame, lake: Lake, feed: str = "import") -> None:
    """Import a table of raw postings into Bronze as a single feed, preserving ``row_id``."""
    lake.bronze.replace_folders(bronze.withColumn("_feed", F.lit(feed)))


def find_bronze_records(lake: Lake, ids: DataFrame) -> DataFrame:
    """Return full Bronze records, including at least the first for each ``id`` in file and row order.

    A narrow index maps ids to files, so only the relevant files are read and only the matching lines are
    parsed.
    """
    index_bronze(lake)
    first_locations = materialize(
        keep_lowest(
            prefilter_by_key_hash(lake.bronze_index.read(), ids, ["id"]),
            ["id"],
            ["bronze_key", "row_id"],
        )
    )
    return lake.bronze.read_files(
        [file for (file,) in first_locations.select("file").distinct().collect()],
        first_locations,
    )


def index_bronze(lake: Lake) -> list[date]:
    """Index the dates whose Bronze files have changed since they were last indexed, and return those dates."""
    files_by_partition = defaultdict(list)
    for file in lake.bronze.listing().files:
        files_by_partition[file.partition("/")[0]].append(file)
    current_versions = {
        folder: hashlib.md5(" ".join(names).encode()).hexdigest()
        for folder, names in files_by_partition.items()
    }
    indexed_versions = {
        file.split("/")[0]: file.split("/")[1].partition("=")[2]
        for file in lake.bronze_index.listing().files
    }
    changed_versions = {
        folder.partition("=")[2]: current_versions.get(folder, "")
        for folder, _ in current_versions.items() ^ indexed_versions.items()
    }
    if run_dates := sorted(map(date.fromisoformat, changed_versions)):
        version = F.create_map(
            *(F.lit(part) for entry in changed_versions.items() for part in entry)
        )[F.col("run_date").cast("string")]
        locations = lake.bronze.locate(
            "run_date", "id", "bronze_key", "row_id", dates=run_dates
        )
        lake.bronze_index.replace(
            keep_lowest(
                locations, ["run_date", "id"], ["bronze_key", "row_id"]
            ).withColumn("version", version),
            run_dates,
        )
    return run_dates


def with_first_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    length: Column,
    lake: Lake,
    overwrite_column: str,
) -> DataFrame:
    """Add ``first_row_id``, the row id of the first entry of each page or file.

    Within a date, ids follow ``order_by``. They start above the highest id of the retained Bronze rows, i.e. those
    whose ``overwrite_column`` value does not appear in ``df`` for that date.
    """
    overwrite_keys = ["run_date", overwrite_column]
    join_keys = ["run_date", *order_by]
    lengths = df.select(
        *dict.fromkeys([*overwrite_keys, *order_by]), length.alias("length")
    )
    end_offsets = running_total(lengths, ["run_date"], order_by, F.col("length"), "end")
    existing_max_ids = (
        lake.bronze.read(distinct_dates(lengths, "run_date"))
        .groupBy(*overwrite_keys)
        .agg(F.max("row_id").alias("taken"))
    )
    retained_max_ids = existing_max_ids.join(
        lengths.select(*overwrite_keys).distinct(), overwrite_keys, "left_anti"
    )
    # Safe to broadcast: one row per run date.
    max_id_by_date = F.broadcast(
        retained_max_ids.groupBy("run_date").agg(F.max("taken").alias("taken"))
    )
    first_row_id = (
        F.greatest("taken", F.unix_date("run_date") * F.lit(IDS_PER_DATE))
        + F.col("end")
        - F.col("length")
        + 1
    )
    start_ids = end_offsets.join(max_id_by_date, "run_date", "left").select(
        *join_keys, first_row_id.alias("first_row_id")
    )
    return df.join(start_ids, join_keys)


def _extra_fields(**lineage: Column) -> Column:
    """Build a JSON object of the lineage, any non-numeric salaries and all fields outside the Bronze schema."""
    record = F.col("record")
    salary_fields = ("salary_min", "salary_max")
    raw_salaries = read_fields(record, dict.fromkeys(salary_fields, "string"))
    metadata = {
        **lineage,
        **{
            f"_{name}_text": F.when(F.col(name).isNull(), raw_salaries[name])
            for name in salary_fields
        },
    }
    metadata_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in metadata.items()))
    )
    return merge_json_objects(
        extract_extra_fields(record, BRONZE_FIELDS, reserved=metadata), metadata_json
    )
