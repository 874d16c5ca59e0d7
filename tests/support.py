"""Test helpers for building small inputs, running SQL in DuckDB, and comparing results."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jobsieve import schemas
from jobsieve.session import create_local_df

DAY_1 = date(2026, 5, 1)
DAY_2 = date(2026, 5, 2)
DAY_3 = date(2026, 5, 3)

# A synthetic posting with no data quality issues.
DEFAULT_POSTING = {
    "title": "Data Engineer",
    "company": "Acme",
    "description": "Build pipelines",
    "location": "Austin",
    "salary_min": 90_000.0,
    "salary_max": 120_000.0,
    "redirect_url": "https://example.com/1",
    "_source": "jobs_api",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def bronze(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a bronze DataFrame with one row per dict of overrides to the default posting. IDs start at 1."""
    defaults = {
        **DEFAULT_POSTING,
        "run_date": DAY_1,
        "bronze_key": "a.json",
        "_country": "us",
        "_ingested_at": "2026-05-01T08:00Z",
    }
    return create_local_df(
        spark,
        _make_numbered_rows(defaults, overrides),
        {**schemas.BRONZE, "extra": "string"},
    )


def silver(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a silver DataFrame of cleaned postings, applying overrides as in ``bronze``."""
    timestamps = dict.fromkeys(
        ("ingested_at", "processed_at"), datetime(2026, 5, 1, tzinfo=UTC)
    )
    defaults = {
        **DEFAULT_POSTING,
        **timestamps,
        "batch_date": DAY_1,
        "country": "US",
        "seniority": "mid",
        "is_remote": False,
    }
    return create_local_df(
        spark, _make_numbered_rows(defaults, overrides), schemas.SILVER
    )


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def compute_exact_cosines(
    data_dir: str, threshold: float = 0.92
) -> dict[tuple[str, str], float]:
    """Return brute-force cosine similarities of at least ``threshold``, keyed by ordered pair of posting IDs."""
    unit_vectors = {}
    for row in pq.read_table(f"{data_dir}/posting_vectors.parquet").to_pylist():
        vector = np.array(row["embedding"], float)
        if len(vector) == 384 and np.isfinite(vector).all() and vector.any():
            unit_vectors[row["id"]] = vector / np.linalg.norm(vector)
    ids = list(unit_vectors)
    matrix = np.array(list(unit_vectors.values()))
    cosines = matrix @ matrix.T
    similar_pairs = np.argwhere(cosines >= threshold)
    return {(ids[i], ids[j]): cosines[i, j] for i, j in similar_pairs if i != j}


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"{actual.schema.to_string(show_schema_metadata=False)}\n--- expected ---\n{expected.schema}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"(got, expected) {mismatches} in {row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def _make_numbered_rows(defaults: dict, overrides: tuple[dict, ...]) -> list[dict]:
    return [
        {**defaults, "row_id": row_id, "id": str(row_id), **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in table.column_names if name not in float_columns
    ] + float_columns

    def to_sort_key(value: object) -> str:
        if isinstance(value, datetime):
            return repr(value.timestamp())
        return f"{value:.6f}" if isinstance(value, float) else repr(value)

    return sorted(
        table.to_pylist(),
        key=lambda row: [to_sort_key(row[name]) for name in sort_columns],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
