"""Exact pairwise comparison of arbitrarily large vector groups using tiled matrix multiplication.

Each group is split into blocks. A block pair is one unit of work, and its cosines are computed one
bounded-size *tile* at a time. Only the results the caller selects from a tile, such as each row's best
match, are emitted, so cosines are never shuffled in bulk.

Co-locating block pairs with a shuffle replicates each block once per pair. When replication is high, the blocks
are instead *stored* once in the shared checkpoint directory, and only their file paths are paired.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.operators.grouping import deal_out, num_sort_partitions
from jobsieve.similarity.vectors import row_slices, l2_normalize, unpack
from jobsieve.sources.files import Folder
from jobsieve.sources.scratch import checkpoint_root, materialize, stage

log = logging.getLogger(__name__)

# The cosine matrix of a full tile takes 19 MB.
_TILE_SIZE = 1536
# Well above the rounding error of a float32 dot product of unit vectors.
_FLOAT32_TOLERANCE = 1e-3
# Storing a point costs one write and at most one shuffle.
_MIN_REPLICATION_TO_STORE = 2
# Each task writes files for every group it holds. Above this many groups, repartition first to avoid small files.
_MAX_SMALL_GROUP_COUNT = 32
# Stored blocks consist of whole files, so they deviate from the target block size by less than this fraction.
_FILE_SHARE = 0.25
# Columns that determine which blocks a point's block is compared with.
_BLOCK_ASSIGNMENT_COLUMNS = ["passive", "population", "passive_population", "met"]
# Tasks process square batches of adjacent block pairs and may buffer one edge per point in a batch.
_LONGEST_SQUARE_EDGE, _SQUARES_PER_TASK = 16, 2


class Tile(NamedTuple):
    """Cosine similarity matrix between two sets of rows sorted by key. Self-similarity is masked with ``-inf``."""

    left: pa.Table
    right: pa.Table
    cosines: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        return self.left is self.right

    def sides(self) -> Iterator["Tile"]:
        """Yield this tile and, unless it is diagonal, its transpose."""
        yield self
        if not self.is_diagonal:
            yield Tile(self.right, self.left, self.cosines.T)

    def links(self, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        """Return the given left rows with the corresponding right row's key (``other_key``) and their ``cosine``."""
        edges = self.left.take(rows).append_column(
            "other_key", self.right["key"].take(columns)
        )
        return edges.append_column(
            "cosine", pa.array(np.minimum(self.cosines[rows, columns], 1.0))
        )


TileSelector = Callable[[Tile], Iterable[pa.Table]]
# Prunes redundant edges from the combined output of multiple tiles.
BatchReducer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Route(NamedTuple):
    """Strategy for co-locating blocks: the number of vectors ``shuffled`` and whether the blocks are ``stored``."""

    shuffled: int
    stored: bool = False

    @classmethod
    def cheapest(cls, sizes_df: DataFrame, block_size: int) -> "Route":
        """The route for groups of these ``population`` and ``passive_population``."""
        num_groups, num_points, num_replicas = sizes_df.agg(
            F.count("*"), *_point_and_replica_counts(block_size)
        ).first()
        if should_store_blocks(sizes_df, block_size):
            return cls(
                num_points if num_groups > _MAX_SMALL_GROUP_COUNT else 0, stored=True
            )
        return cls(num_replicas or 0)


def link_schema(points_df: DataFrame, scope: Sequence[str]) -> StructType:
    """Return the ``(scope, key, other_key, cosine)`` edge schema shared by all searches."""
    return points_df.select(
        *scope, "key", F.col("key").alias("other_key"), F.lit(0.0).alias("cosine")
    ).schema


def should_store_blocks(sizes_df: DataFrame, block_size: int) -> bool:
    """Whether groups of these ``population`` and ``passive_population`` take less disk as stored blocks."""
    num_points, num_replicas = _point_and_replica_counts(block_size)
    rows_saved = (
        sizes_df.agg(num_replicas - _MIN_REPLICATION_TO_STORE * num_points).first()[0]
        or 0
    )
    return rows_saved > 0 and _can_arrow_read_checkpoints(sizes_df.sparkSession)


def compare_in_tiles(
    points_df: DataFrame,
    group_cols: Sequence[str],
    select: TileSelector,
    schema: StructType,
    floor: float,
    block_size: int,
    route: Route,
    thin: BatchReducer = iter,
) -> DataFrame:
    """Apply ``select`` to every tile of every group and project the results to ``schema``.

    Points must have ``key``, ``vector`` and ``population`` (group size) columns. If ``floor`` is positive, each tile
    omits rows whose cosines in that tile are all provably below it. Optional columns exclude further pairs:

    * ``passive``: skip pairs of passive points. These count towards ``passive_population``, not ``population``.
    * ``met``: skip pairs of active points in a group that has already been compared.
    * ``elsewhere``: skip pairs whose bitmasks overlap.

    With stored blocks, the results of each batch of block pairs are reduced with ``thin``.
    """
    defaults = {"passive": False, "passive_population": 0, "met": False, "elsewhere": 0}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in points_df.columns
    }
    assigned_df = _assign_blocks(
        points_df.withColumns(missing_cols), block_size, F.xxhash64("key")
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_block_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _compute_tiles(pa.Table.from_batches(batches), floor):
            for result in select(tile):
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    def compare_stored_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pairs in batch["square"]:
                yield from thin(
                    result
                    for pair in block_pairs.as_py()
                    for result in compare_block_pair(_read_block_pair(**pair))
                )

    if route.stored:
        if route.shuffled:
            assigned_df = assigned_df.repartition(
                num_sort_partitions(route.shuffled), *group_cols, "_block"
            )
        return deal_out(
            _batch_block_pairs(
                _store_block_pairs(assigned_df, group_cols, block_size), group_cols
            )
        ).mapInArrow(compare_stored_pairs, schema)
    pair_cols = [*group_cols, "_left", "_right"]
    replicated_df = _replicate_to_block_pairs(assigned_df)
    return (
        deal_out(replicated_df, pair_cols, num_sort_partitions(route.shuffled))
        .groupBy(*pair_cols)
        .applyInArrow(compare_block_pair, schema)
    )


def _point_and_replica_counts(block_size: int) -> tuple[Column, Column]:
    """Return aggregates for the total point count and the row count after replicating blocks to all their pairs."""
    active_count = F.col("population")
    passive_count = F.col("passive_population")
    num_replicas = (active_count + passive_count) * F.ceil(
        active_count / block_size
    ) + active_count * F.ceil(passive_count / block_size)
    return F.sum(active_count + passive_count), F.sum(num_replicas)


def _assign_blocks(df: DataFrame, block_size: int, partition_key: Column) -> DataFrame:
    """Assign each row a ``_block`` by ``partition_key``, and the range ``_first`` to ``_last`` of blocks to pair with.

    Passive blocks are numbered after active blocks.
    """
    active_blocks, passive_blocks = (
        F.ceil(F.col(name) / block_size)
        for name in ("population", "passive_population")
    )
    block_id = F.when(
        F.col("passive"), active_blocks + F.pmod(partition_key, passive_blocks)
    ).otherwise(F.pmod(partition_key, active_blocks))
    start = F.when(F.col("met") & ~F.col("passive"), active_blocks).otherwise(0)
    end = F.when(F.col("passive"), active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    block_cols = {"_block": block_id, "_first": start, "_last": end - 1}
    return df.where((active_blocks > 0) & (start < end)).withColumns(block_cols)


def _replicate_to_block_pairs(assigned_df: DataFrame) -> DataFrame:
    """Replicate each row once per ``(_left, _right)`` block pair that includes its block."""
    exploded_df = assigned_df.withColumn(
        "_partner", F.explode(F.sequence("_first", "_last"))
    )
    other_block = F.col("_partner")
    paired_df = exploded_df.withColumns(
        {
            "_left": F.least("_block", other_block),
            "_right": F.greatest("_block", other_block),
        }
    )
    return paired_df.drop("_partner", "_first", "_last", *_BLOCK_ASSIGNMENT_COLUMNS)


def _store_block_pairs(
    assigned_df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Write the points without shuffling them and return each block ``pair`` with the file paths of both blocks.

    Blocks are rebuilt from consecutive files, so a block's points need not come from the same task.
    """
    partition_cols = [*group_cols, "passive"]
    with_folder_df = assigned_df.withColumn(
        "folder", F.concat(F.lit("f"), F.md5(F.to_json(F.struct(*partition_cols))))
    )
    staged_df = stage(
        with_folder_df.drop("_block", "_first", "_last"),
        "folder",
        math.ceil(_FILE_SHARE * block_size),
    )
    files_df = (
        staged_df.select(*group_cols, *_BLOCK_ASSIGNMENT_COLUMNS, "_metadata.file_path")
        .groupBy(*group_cols, *_BLOCK_ASSIGNMENT_COLUMNS, "file_path")
        .count()
    )
    last_row_index = (
        F.sum("count").over(Window.partitionBy(*partition_cols).orderBy("file_path"))
        - 1
    )
    blocks_df = _assign_blocks(
        files_df.withColumn("_run", F.floor(last_row_index / block_size)),
        block_size,
        F.col("_run"),
    )
    block_id_cols = F.col("_left").alias("left"), F.col("_right").alias("right")
    pair = F.struct(
        *block_id_cols, F.collect_list(F.struct("_block", "file_path")).alias("files")
    ).alias("pair")
    return materialize(
        _replicate_to_block_pairs(blocks_df)
        .groupBy(*group_cols, "_left", "_right")
        .agg(pair)
    )


def _batch_block_pairs(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Batch pairs that share blocks, making the batches as large as possible while still giving every task work."""
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_per_side = min(
        max(math.isqrt(pairs_df.count() // (_SQUARES_PER_TASK * num_partitions)), 1),
        _LONGEST_SQUARE_EDGE,
    )
    grouped_pairs = pairs_df.groupBy(
        *group_cols,
        *(F.floor(F.col(side) / blocks_per_side) for side in ("_left", "_right"))
    )
    return grouped_pairs.agg(
        F.sort_array(F.collect_list("pair")).alias("square")
    ).select("square")


def _read_block_pair(
    left: int, right: int, files: Sequence[dict]
) -> Iterator[pa.RecordBatch]:
    for file_entry in files:
        file_system, path = FileSystem.from_uri(file_entry["file_path"])
        with pq.ParquetFile(path, filesystem=file_system) as file:
            columns = [
                name
                for name in file.schema_arrow.names
                if name not in _BLOCK_ASSIGNMENT_COLUMNS
            ]
            for batch in file.iter_batches(
                _TILE_SIZE, columns=columns, use_threads=False
            ):
                for name, block_id in (
                    ("_block", file_entry["_block"]),
                    ("_left", left),
                    ("_right", right),
                ):
                    batch = batch.append_column(name, pa.repeat(block_id, len(batch)))
                yield batch


def _can_arrow_read_checkpoints(spark: SparkSession) -> bool:
    uri = Folder(spark, checkpoint_root(spark)).uri
    try:
        file_system, path = FileSystem.from_uri(uri)
        is_readable = file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        is_readable = False
    if not is_readable:
        log.warning(
            "Arrow cannot open %s, so vectors are shuffled once for each block that they meet",
            uri,
        )
    return is_readable


def _compute_tiles(table: pa.Table, floor: float) -> Iterator[Tile]:
    vectors = unpack(table["vector"])
    metadata = table.drop_columns("vector").combine_chunks()
    bound_vectors = _build_upper_bound_vectors(vectors, floor) if floor > 0 else None
    exclusion_masks = table["elsewhere"].to_numpy()
    for left, right in _iter_tile_indices(metadata):
        is_diagonal = left is right
        if bound_vectors is not None:
            is_candidate = (
                bound_vectors[left] @ bound_vectors[right].T
                >= floor - _FLOAT32_TOLERANCE
            )
            if is_diagonal:
                np.fill_diagonal(is_candidate, False)
            left = left[is_candidate.any(axis=1)]
            right = left if is_diagonal else right[is_candidate.any(axis=0)]
        if not left.size:
            continue

        cosines = _compute_cosines(vectors[left], vectors[right])
        left_rows = metadata.take(left)
        if is_diagonal:
            np.fill_diagonal(cosines, -np.inf)
        for row in np.flatnonzero(exclusion_masks[left]):
            cosines[row, exclusion_masks[left[row]] & exclusion_masks[right] != 0] = (
                -np.inf
            )
        yield Tile(
            left_rows, left_rows if is_diagonal else metadata.take(right), cosines
        )


def _iter_tile_indices(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the left and right row indices of each tile in a block pair."""
    sorted_indices = pc.sort_indices(table["key"]).to_numpy()
    block_ids = table["_block"].to_numpy()[sorted_indices]

    def split_block(block_id: int) -> list[np.ndarray]:
        indices = sorted_indices[block_ids == block_id]
        return [
            indices[start : start + _TILE_SIZE]
            for start in range(0, len(indices), _TILE_SIZE)
        ]

    left = table["_left"][0].as_py()
    right = table["_right"][0].as_py()
    return (
        combinations_with_replacement(split_block(left), 2)
        if left == right
        else product(split_block(left), split_block(right))
    )


def _build_upper_bound_vectors(vectors: np.ndarray, floor: float) -> np.ndarray:
    """Build short float32 vectors whose dot products are upper bounds on the cosines.

    The suffix of each unit vector is replaced by its norm (Cauchy-Schwarz). A higher ``floor`` needs a
    shorter prefix to prune unrelated rows: about a third of the dimensions at 0.92.
    """
    prefix_dims = int(vectors.shape[1] * np.clip(4.2 * (1 - floor), 0.125, 1))
    bound_vectors = np.empty((len(vectors), prefix_dims + 1), np.float32)
    for rows in row_slices(len(vectors)):
        unit_vectors = l2_normalize(vectors[rows])
        bound_vectors[rows, :prefix_dims], bound_vectors[rows, prefix_dims] = (
            unit_vectors[:, :prefix_dims],
            np.linalg.norm(unit_vectors[:, prefix_dims:], axis=1),
        )
    return bound_vectors


def _compute_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    cosines = left @ right.T
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    # A single square root of the product of squared norms keeps the result symmetric and exact for duplicates.
    # Normalizing row by row avoids allocating a second matrix.
    for row, left_sq_norm in zip(cosines, np.einsum("ij,ij->i", left, left)):
        row /= np.sqrt(left_sq_norm * right_sq_norms)
    return cosines
