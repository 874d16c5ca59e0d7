"""Nearest-neighbour and similar-pair search over a vector set, exact or approximate (LSH)."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsieve.operators.grouping import (
    deal_out,
    top_n_per_group,
    max_group_size,
    lookup_join,
    union_by_name,
)
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import selections
from jobsieve.similarity.cells import Cells
from jobsieve.similarity.encoders import VectorSource
from jobsieve.similarity.hashing import Hashing, build_bucket_entries, find_lsh_edges
from jobsieve.similarity.tiles import (
    Route,
    TileSelector,
    BatchReducer,
    compare_in_tiles,
    link_schema,
)
from jobsieve.similarity.vectors import VectorSet
from jobsieve.sources.scratch import materialize, stage

# Duplicate keys are collected in chunks of about this size, so no single task explodes an entire large group.
_CHUNK_SIZE = 512
_CELLS_PER_BLOCK = 2


def prepare_batch_vectors(
    silver_df: DataFrame,
    source: VectorSource,
    settings: SimilaritySettings,
    *extra_cols: str,
) -> VectorSet:
    """Build a vector set from silver postings, scoped by batch and retaining ``extra_cols``."""
    embeddings = source(silver_df).select(
        "row_id", "batch_date", *extra_cols, "embedding"
    )
    return VectorSet.build(
        embeddings, "row_id", ["batch_date"], settings.dimensions, settings.approximate
    )


def find_edges(
    vectors: VectorSet,
    select: TileSelector,
    floor: float,
    settings: SimilaritySettings,
    thin: BatchReducer = iter,
) -> DataFrame:
    """Return ``(scope, key, other_key, cosine)`` edges between points, including at least those chosen by ``select``.

    LSH only searches down to the configured threshold, regardless of ``floor``. If the rows have a ``passive``
    column, comparisons between two points that represent only passive rows may be skipped.
    """
    scope, points = vectors.scope, vectors.points()
    if settings.approximate:
        lsh = Hashing.per_scope(vectors.directed, scope, settings)
        indexed_points = materialize(
            lsh.index(points.select(*scope, "key", "passive", "sketch"))
        )
        vector_lookup = vectors.directed.select(*scope, "key", "vector", "sketch")
        return find_lsh_edges(
            build_bucket_entries(indexed_points, scope, "passive"),
            vector_lookup,
            scope,
            select,
            lsh,
            settings,
        )
    points, schema = points.select(*scope, "key", "passive", "vector"), link_schema(
        points, scope
    )
    if "passive" in vectors.rows.columns:
        return _compare_groups(
            points.withColumn("cell", F.lit(0)),
            scope,
            select,
            schema,
            floor,
            settings.block_size,
        )
    return run_exact_search(
        vectors, points, select, schema, floor, settings.block_size, thin
    )


def run_exact_search(
    vectors: VectorSet,
    points: DataFrame,
    select: TileSelector,
    schema: StructType,
    floor: float,
    block_size: int,
    thin: BatchReducer = iter,
) -> DataFrame:
    """Pass each pair of points in a scope with cosine similarity of at least ``floor`` to ``select`` exactly once.

    If ``floor`` is zero, only each point's best matches are guaranteed to be passed. A scope that fits in one block
    is treated as a single cell.
    """
    max_scope_size = max_group_size(vectors.directed, vectors.scope)
    if max_scope_size <= block_size:
        sized_points = points.withColumn("population", F.lit(max_scope_size))
        return compare_in_tiles(
            sized_points,
            vectors.scope,
            select,
            schema,
            floor,
            block_size,
            Route(vectors.rows.count()),
        )

    scope = vectors.scope
    target_cell_count = math.ceil(_CELLS_PER_BLOCK * max_scope_size / block_size)
    compare = partial(
        _compare_groups,
        scope=scope,
        select=select,
        schema=schema,
        floor=floor,
        block_size=block_size,
        thin=thin,
    )
    cells = Cells.that_pay_off(vectors.directed, target_cell_count, floor)
    if cells is None:
        return compare(points.withColumn("cell", F.lit(0)))

    assigned_points = stage(points.withColumn("home", cells.home(F.col("vector"))))
    if floor > 0:
        return compare(
            cells.spread(assigned_points.withColumn("floor", F.lit(float(floor))))
        )

    # A point's best similarity within its own cell is a lower bound for any better or tied match in another cell.
    intra_cell_edges = materialize(
        compare(assigned_points.withColumnRenamed("home", "cell"))
    )
    lower_bounds = intra_cell_edges.groupBy(*scope, "key").agg(
        (F.max("cosine") - 2 * selections.TIE_TOLERANCE).alias("floor")
    )
    assigned_points = stage(
        lookup_join(assigned_points, lower_bounds, [*scope, "key"]).fillna(0.0, "floor")
    )
    return intra_cell_edges.unionByName(
        compare(cells.spread(assigned_points).withColumn("met", F.lit(True)))
    )


def compute_max_similarity(
    vectors: VectorSet, floor: float, settings: SimilaritySettings
) -> DataFrame:
    """Add ``max_similarity`` to every row: its highest cosine similarity to another row, or null if below ``floor``."""
    edges = _find_nearest_edges(vectors, floor, settings)
    max_similarities = edges.groupBy(*vectors.scope, "point").agg(
        F.max("cosine").alias("max_similarity")
    )
    scored_rows = lookup_join(
        vectors.members(), max_similarities, [*vectors.scope, "point"]
    )
    return scored_rows.withColumn(
        "max_similarity",
        F.when(F.col("copies") > 1, 1.0).otherwise(F.col("max_similarity")),
    )


def find_nearest_neighbors(
    vectors: VectorSet, floor: float, settings: SimilaritySettings
) -> DataFrame:
    """Like ``compute_max_similarity``, but also add the nearest row's key as ``neighbor``. Break ties by lowest key."""
    point_cols = [*vectors.scope, "point"]
    members = materialize(vectors.members())
    edges = _find_nearest_edges(vectors, floor, settings)
    # For any row in a duplicate group, the lowest key other than its own is one of the group's two lowest keys.
    lowest_duplicates = top_n_per_group(
        members.where(F.col("copies") > 1), point_cols, ["key"], 2
    )
    candidates = union_by_name(
        edges,
        lowest_duplicates.select(
            *point_cols, F.col("key").alias("other"), F.lit(1.0).alias("cosine")
        ),
    )
    # Each point has only a few candidates per tile, regardless of how many rows are similar to it.
    scored_candidates = candidates.withColumn(
        "max_similarity", F.max("cosine").over(Window.partitionBy(*point_cols))
    )
    best_matches = (
        scored_candidates.where(
            F.col("cosine") >= F.col("max_similarity") - selections.TIE_TOLERANCE
        )
        .groupBy(*point_cols)
        .agg(
            F.max("max_similarity").alias("max_similarity"),
            F.min("other").alias("for_copies"),
            F.min(F.when(F.col("other") != F.col("point"), F.col("other"))).alias(
                "for_point"
            ),
        )
    )
    neighbor = F.when(F.col("key") == F.col("point"), F.col("for_point")).otherwise(
        F.col("for_copies")
    )
    return (
        lookup_join(members, best_matches, point_cols)
        .withColumn("neighbor", neighbor)
        .drop("for_point", "for_copies")
    )


def find_similar_pairs(vectors: VectorSet, settings: SimilaritySettings) -> DataFrame:
    """Return ``(scope, key_a, key_b, cosine)`` for each pair of rows at or above the threshold, lower key first.

    A group of n duplicates produces n(n-1)/2 pairs. Prefer scores or clusters, which never enumerate these pairs.
    """
    scope = list(vectors.scope)
    edges = find_edges(
        vectors,
        partial(selections.close_pairs, settings.threshold),
        settings.threshold,
        settings,
    )
    endpoints = [
        F.least("key", "other_key").alias("point_a"),
        F.greatest("key", "other_key").alias("point_b"),
    ]
    edges = edges.select(*scope, *endpoints, "cosine")
    if settings.approximate:
        edges = edges.groupBy(*scope, "point_a", "point_b").agg(
            F.max("cosine").alias("cosine")
        )

    chunk_id = F.pmod(F.xxhash64("key"), F.ceil(F.col("copies") / _CHUNK_SIZE)).alias(
        "chunk"
    )
    duplicates = vectors.members().where(F.col("copies") > 1)
    key_chunks = materialize(
        duplicates.groupBy(*scope, "point", chunk_id).agg(
            F.collect_list("key").alias("keys")
        )
    )
    self_edges = key_chunks.select(
        *scope, F.col("point").alias("point_a"), F.col("point").alias("point_b")
    ).distinct()
    pairs = edges.unionByName(self_edges.withColumn("cosine", F.lit(1.0)))
    for side in "ab":
        endpoint_keys = key_chunks.select(
            *scope,
            F.col("point").alias(f"point_{side}"),
            F.col("keys").alias(f"keys_{side}"),
        )
        pairs = pairs.join(endpoint_keys, [*scope, f"point_{side}"], "left")
    pairs = deal_out(pairs)
    for side in "ab":
        pairs = pairs.withColumn(
            side, F.explode(F.coalesce(f"keys_{side}", F.array(f"point_{side}")))
        )
    return pairs.where(
        (F.col("point_a") != F.col("point_b")) | (F.col("a") < F.col("b"))
    ).select(
        *scope,
        F.least("a", "b").alias("key_a"),
        F.greatest("a", "b").alias("key_b"),
        "cosine",
    )


def _compare_groups(
    points: DataFrame,
    scope: Sequence[str],
    select: TileSelector,
    schema: StructType,
    floor: float,
    block_size: int,
    thin: BatchReducer = iter,
) -> DataFrame:
    """Compare points within each ``cell``, skipping pairs where both are ``passive``."""
    group_cols = [*scope, "cell"]
    active_count = F.count_if(~F.col("passive"))
    passive_count = F.count_if("passive")
    group_sizes = materialize(
        points.groupBy(*group_cols).agg(
            active_count.alias("population"), passive_count.alias("passive_population")
        )
    )
    # A scope is a batch, so the broadcast holds at most MAX_CELLS rows per calendar day.
    sized_points = points.join(F.broadcast(group_sizes), group_cols)
    return compare_in_tiles(
        sized_points,
        group_cols,
        select,
        schema,
        floor,
        block_size,
        Route.cheapest(group_sizes, block_size),
        thin,
    )


def _find_nearest_edges(
    vectors: VectorSet, floor: float, settings: SimilaritySettings
) -> DataFrame:
    edges = find_edges(
        vectors,
        partial(selections.closest, floor),
        floor,
        settings,
        selections.still_closest,
    )
    return edges.withColumnsRenamed({"key": "point", "other_key": "other"})
