"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "ne",
    "ru",
    "sta",
    "tion",
    "ven",
    "wo",
    "zel",
    "dé",
    "lü",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34",
    " 　",
    "😀 \x00 𝒜𝒷",
    "日本語のテキスト",
    "q" * 70_000,
)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCS_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct).coalesce(partitions)


def generate_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(rng, word_count, syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def fetch_sql_rows(query: str, folder: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return sorted(connection.sql(query).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cluster_by_brute_force(ids: Sequence[int | None], is_linked) -> list[tuple]:
    """Return (id, degree, minimum id in its connected component) per row; ``is_linked(i, j)`` compares two rows."""
    neighbours = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for index, row_id in enumerate(ids):
        visited, frontier = {index}, {index}
        while frontier := {j for i in frontier for j in neighbours[i]} - visited:
            visited |= frontier
        results.append(
            (
                row_id,
                len(neighbours[index]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return sorted(results, key=repr)
