"""Partition vector space into Voronoi cells so exact search shuffles a vector only to cells that may hold a match.

Each vector's home cell is that of its nearest centroid. The distance between vectors in different cells is at least
the sum of their *margins*, their distances to the hyperplane separating those cells. A vector is therefore replicated
to a higher-numbered cell only if its margin plus that cell's minimum margin is within the search radius. Centroids are
fitted on a sample, which affects performance but never results. Data with no cluster structure gets no pruning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.similarity.vectors import row_slices, l2_normalize, unpack

# Tasks hold one value per pair of cells. Past this limit, cells get larger and are compared block by block.
MAX_CELLS = 1024
# Size of the sample collected to fit the centroids: at most 31 MB at 384 dimensions.
_SAMPLE_BASE, _SAMPLE_PER_CELL = 2048, 8
_KMEANS_ITERATIONS = 8
_PROBES = 256
_TOLERANCE = 1e-6
# Partitioning is worthwhile only if it averages few replicas per vector and prunes at least half of all pairs.
_MOST_VISITS, _MOST_PAIRS = 2, 0.5


@dataclass(frozen=True)
class Cells:
    """A Voronoi partitioning, defined by its centroids (``centres``) and their pairwise distances (``gaps``)."""

    centres: np.ndarray
    gaps: np.ndarray

    @classmethod
    def learn(cls, points_df: DataFrame, num_cells: int) -> "Cells":
        """Fit about ``num_cells`` cells to a sample of the ``vector`` column."""
        num_cells = min(num_cells, MAX_CELLS)
        return cls._around(_sample_vectors(points_df, num_cells), num_cells)

    @classmethod
    def that_pay_off(
        cls, points_df: DataFrame, num_cells: int, floor: float
    ) -> "Cells | None":
        """Fit cells like ``learn``, using fewer if searching down to similarity ``floor`` would cost too much.

        Return None if none of the cell counts tried meets the replication and pruning limits.
        """
        num_cells = min(num_cells, MAX_CELLS)
        sample = _sample_vectors(points_df, num_cells)
        floor = floor or _estimate_min_neighbor_similarity(l2_normalize(unpack(sample)))
        while num_cells > 1:
            if (cells := cls._around(sample, num_cells))._pay_off(sample, floor):
                return cells
            num_cells = num_cells * 2 // 3
        return None

    def home(self, vector: Column) -> Column:
        """Return the home cell ID of a packed vector."""

        @F.arrow_udf("bigint")
        def assign_home_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(self._homes(vectors))

        return assign_home_cells(vector)

    def spread(self, points_df: DataFrame) -> DataFrame:
        """Assign each ``(vector, home, floor)`` row to its home ``cell`` and add ``passive`` replicas in nearby cells.

        Any two rows whose cosine similarity reaches either row's ``floor`` are co-located exactly once with at least
        one of them in its home cell.
        """
        min_margins, min_floors = self._extremes(points_df)

        def find_target_cells(
            vectors: pa.Array, home_cells: pa.Array, floors: pa.Array
        ) -> pa.Array:
            home_ids = home_cells.to_numpy()
            cell_ids = np.arange(len(self.centres))
            radius = (
                np.sqrt(2 * (1 - np.minimum(floors.to_numpy()[:, None], min_floors)))
                + _TOLERANCE
            )
            replica_mask = (
                self._depths(vectors, home_ids) + min_margins.T[home_ids] <= radius
            ) & (cell_ids > home_ids[:, None])
            rows, columns = np.nonzero(replica_mask | (cell_ids == home_ids[:, None]))
            return pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(home_ids) + 1)).astype(np.int32),
                columns,
            )

        @F.arrow_udf("array<bigint>")
        def assign_cells(
            vectors: pa.Array, home_cells: pa.Array, floors: pa.Array
        ) -> pa.Array:
            chunks = [
                find_target_cells(vectors[rows], home_cells[rows], floors[rows])
                for rows in row_slices(len(vectors))
            ]
            return pa.concat_arrays(chunks)

        replicated_df = points_df.withColumn(
            "cell", assign_cells("vector", "home", "floor")
        ).withColumn("cell", F.explode_outer("cell"))
        return replicated_df.withColumn("passive", F.col("cell") != F.col("home")).drop(
            "home", "floor"
        )

    @classmethod
    def _around(cls, sample: pa.Array, num_cells: int) -> "Cells":
        centroids = _fit_centroids(l2_normalize(unpack(sample)), num_cells)
        return cls(
            centroids,
            np.array(
                [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
            )
            + _TOLERANCE,
        )

    def _pay_off(self, sample: pa.Array, floor: float) -> bool:
        home_ids = self._homes(sample)
        cell_ids = np.arange(len(self.centres))
        margins = self._depths(sample, home_ids)
        min_margins = np.full(self.gaps.shape, np.inf)
        np.minimum.at(min_margins, home_ids, margins)
        # Halve the sampled minimum margins, since the full dataset has vectors closer to the cell boundaries.
        replica_mask = (
            margins + min_margins.T[home_ids] / 2 <= np.sqrt(2 * (1 - floor))
        ) & (cell_ids > home_ids[:, None])
        cell_fractions = np.bincount(home_ids, minlength=len(cell_ids)) / len(home_ids)
        pair_fraction = (
            cell_fractions @ cell_fractions
            + 2 * replica_mask.mean(axis=0) @ cell_fractions
        )
        return (
            replica_mask.sum(axis=1).mean() <= _MOST_VISITS
            and pair_fraction <= _MOST_PAIRS
        )

    def _homes(self, vectors: pa.Array) -> np.ndarray:
        normalized_chunks = (
            l2_normalize(unpack(vectors[rows])) for rows in row_slices(len(vectors))
        )
        return np.concatenate(
            [
                _compute_centroid_scores(chunk, self.centres).argmax(axis=1)
                for chunk in normalized_chunks
            ]
        )

    def _depths(self, vectors: pa.Array, home_ids: np.ndarray) -> np.ndarray:
        """Return each vector's distance to the hyperplane between its home cell and each other cell."""
        scores = _compute_centroid_scores(l2_normalize(unpack(vectors)), self.centres)
        return (
            np.take_along_axis(scores, home_ids[:, None], axis=1) - scores
        ) / self.gaps[home_ids]

    def _extremes(self, points_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's minimum margin to every other cell and its minimum ``floor``, over all its points."""
        shape = len(self.centres), len(self.centres) + 1

        def compute_partition_minima(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            minima = np.full(shape, np.inf)
            for chunk in (
                batch[rows] for batch in batches for rows in row_slices(len(batch))
            ):
                home_ids = chunk["home"].to_numpy()
                np.minimum.at(
                    minima,
                    home_ids,
                    np.column_stack(
                        [self._depths(chunk["vector"], home_ids), chunk["floor"]]
                    ),
                )
            finite_indices = np.flatnonzero(np.isfinite(minima))
            yield pa.record_batch(
                {"place": finite_indices, "value": minima.ravel()[finite_indices]}
            )

        partition_minima_df = points_df.select("vector", "home", "floor").mapInArrow(
            compute_partition_minima, "place bigint, value double"
        )
        minima_table = (
            partition_minima_df.groupBy("place")
            .agg(F.min("value").alias("value"))
            .toArrow()
        )
        global_minima = np.full(shape, np.inf)
        global_minima.ravel()[minima_table["place"].to_numpy()] = minima_table[
            "value"
        ].to_numpy()
        return global_minima[:, :-1], global_minima[:, -1]


def _sample_vectors(points_df: DataFrame, num_cells: int) -> pa.Array:
    sample_size = _SAMPLE_BASE + _SAMPLE_PER_CELL * num_cells
    sample = (
        points_df.select("vector")
        .sample(min(sample_size / points_df.count(), 1.0), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    return sample["vector"].unique()


def _estimate_min_neighbor_similarity(unit_vectors: np.ndarray) -> float:
    """Estimate the lowest nearest-neighbor similarity, which a search with no similarity floor must reach."""
    similarities = unit_vectors[:_PROBES] @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    return min(similarities.max(axis=1).min(), 1.0)


def _compute_centroid_scores(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Score each unit vector against each centroid as a constant minus half their squared distance."""
    return unit_vectors @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run k-means with farthest-first initialization so that no cluster is missed."""
    seed_indices = [0]
    max_similarity = sample @ sample[0]
    while len(seed_indices) < min(num_centroids, len(sample)):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
    centroids = sample[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _compute_centroid_scores(sample, centroids).argmax(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
