"""Tile selectors. All except ``close_pairs`` emit only a few edges per row, however similar the rows are."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from jobsieve.similarity.tiles import Tile

# Cosines within this tolerance are treated as tied when choosing a nearest neighbour.
TIE_TOLERANCE = 1e-9
# Number of edges to buffer before pruning those that cannot be a best match.
_EDGE_BATCH_SIZE = 250_000


def close_pairs(threshold: float, tile: Tile) -> Iterator[pa.Table]:
    """Yield each pair at or above the threshold exactly once."""
    is_match = tile.cosines >= threshold
    yield tile.links(*np.nonzero(np.triu(is_match) if tile.is_diagonal else is_match))


def closest(floor: float, tile: Tile) -> Iterator[pa.Table]:
    """Yield each row's best match at or above ``floor``, plus any lower-key matches that could still tie with it."""
    for side in tile.sides():
        max_cosines = side.cosines.max(axis=1)
        is_candidate = (
            side.cosines >= np.maximum(max_cosines - TIE_TOLERANCE, floor)[:, None]
        )
        candidate_counts = np.count_nonzero(is_candidate, axis=1)
        rows = [np.flatnonzero(candidate_counts == 1)]
        columns = [is_candidate.argmax(axis=1)[candidate_counts == 1]]
        for row in np.flatnonzero(candidate_counts > 1):
            # Columns are sorted by key, so keep a candidate only if its cosine exceeds all earlier ones.
            tied_columns = np.flatnonzero(is_candidate[row])
            running_max = np.maximum.accumulate(side.cosines[row, tied_columns])
            columns.append(tied_columns[np.diff(running_max, prepend=-1) > 0])
            rows.append(np.full(len(columns[-1]), row))
        yield side.links(np.concatenate(rows), np.concatenate(columns))


def still_closest(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce ``closest`` results across tiles of one scope to the edges that could tie with each row's best match."""
    buffer, pending_count = [], 0
    for batch in filter(len, links):
        buffer.append(batch)
        if (pending_count := pending_count + len(batch)) > _EDGE_BATCH_SIZE:
            buffer = [_filter_best_edges(pa.concat_batches(buffer))]
            pending_count = 0
    if buffer:
        yield _filter_best_edges(pa.concat_batches(buffer))


def closest_earlier(floor: float, rank: str, tile: Tile) -> Iterator[pa.Table]:
    """Yield each row's best match at or above ``floor`` among rows with a lower value in the ``rank`` column."""
    for side in tile.sides():
        is_earlier = side.right[rank].to_numpy() < side.left[rank].to_numpy()[:, None]
        cosines = np.where(is_earlier, side.cosines, -np.inf)
        rows = np.flatnonzero(cosines.max(axis=1) >= floor)
        yield side.links(rows, cosines.argmax(axis=1)[rows])


def spanning_links(threshold: float, tile: Tile) -> Iterator[pa.Table]:
    """Yield a sparse subset of the similar pairs that has the same connected components (Boruvka's algorithm)."""
    adjacency = tile.cosines >= threshold
    right_offset = 0 if tile.is_diagonal else len(tile.left)
    labels = np.arange(right_offset + len(tile.right))
    while adjacency.any():
        matched_rows = np.flatnonzero(adjacency.any(axis=1))
        matched_columns = np.flatnonzero(adjacency.any(axis=0))
        rows = np.concatenate([matched_rows, adjacency.argmax(axis=0)[matched_columns]])
        columns = np.concatenate(
            [adjacency.argmax(axis=1)[matched_rows], matched_columns]
        )
        yield tile.links(rows, columns)
        labels = label_components(
            labels[rows], labels[right_offset + columns], len(labels)
        )[labels]
        adjacency &= labels[: len(tile.left), None] != labels[right_offset:]


def aggregate_cross_country_matches(threshold: float, tile: Tile) -> Iterator[pa.Table]:
    """Yield the match count (``partners``) and ``cosine_sum`` for each row and ``other_country``.

    Input rows must have a ``country`` column and a ``copies`` count, which is used to weight the matches.
    """
    for side in tile.sides():
        countries, country_indices = np.unique(
            side.right["country"].to_numpy(), return_inverse=True
        )
        weights_by_country = (
            np.eye(len(countries))[country_indices]
            * side.right["copies"].to_numpy()[:, None]
        )
        is_match = side.cosines >= threshold
        match_counts = is_match.astype(np.float64) @ weights_by_country
        cosine_sums = (
            np.where(is_match, np.minimum(side.cosines, 1.0), 0.0) @ weights_by_country
        )
        rows, columns = np.nonzero(
            (match_counts > 0) & (side.left["country"].to_numpy()[:, None] != countries)
        )
        matches = side.left.take(rows).append_column(
            "other_country", pa.array(countries[columns], pa.string())
        )
        matches = matches.append_column(
            "partners", pa.array(match_counts[rows, columns])
        )
        yield matches.append_column("cosine_sum", pa.array(cosine_sums[rows, columns]))


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component. Node IDs start at 0."""
    labels = np.arange(num_nodes)
    while ((src_labels := labels[src]) != (dst_labels := labels[dst])).any():
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _filter_best_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    key_indices = links["key"].dictionary_encode().indices.to_numpy()
    cosines = links["cosine"].to_numpy()
    max_cosines = np.full(len(key_indices), -np.inf)
    np.maximum.at(max_cosines, key_indices, cosines)
    return links.filter(cosines >= max_cosines[key_indices] - TIE_TOLERANCE)
