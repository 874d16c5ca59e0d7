"""Byte-pair merging using a bucket queue, with a hierarchical bitmap to find the lowest rank.

The symbols of all pre-tokens in a batch form one doubly linked list. Each rank has a bucket holding the start positions
of pairs with that rank. Deletion is lazy: an entry whose pair has changed stays in its bucket and is skipped when
popped. The cost of a merge is therefore independent of the pre-token's length.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from jobsieve.llm.arrays import offsets_to_row_indices, run_offsets

NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of positions by rank. Bitmaps mark non-empty buckets and the non-zero words of each lower level."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK`` entries."""
        order = np.flatnonzero(ranks != NO_RANK)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist()), strict=True
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break


class SymbolList:
    """Linked list of pre-token symbols. ``get_rank`` returns the merged token for a symbol pair, or ``NO_RANK``."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        n_ranks: int,
        get_rank: Callable[..., np.ndarray],
    ):
        # A shared sentinel, whose symbol never merges, precedes and follows every pre-token.
        sentinel = len(symbols)
        self._bounds = offsets
        self._rank_of = get_rank
        self._queue = RankQueue(n_ranks)
        self._symbol = np.append(symbols, np.int32(NO_RANK))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = self._next[
            sentinel
        ] = sentinel
        self._pair_rank = np.full(sentinel + 1, NO_RANK, np.int32)
        self._enqueue(np.arange(sentinel, dtype=np.int32))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs by ascending rank, breaking ties left to right. Return the remaining tokens and their offsets."""
        while self._queue:
            rank, candidates = self._queue.pop()
            valid_positions = np.sort(candidates[self._pair_rank[candidates] == rank])
            if len(valid_positions):
                self._join(
                    rank,
                    self._until_overtaken(
                        rank, self._without_overlaps(valid_positions)
                    ),
                )
        remaining = np.flatnonzero(self._symbol != NO_RANK)
        return self._symbol[remaining], np.searchsorted(remaining, self._bounds)

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._rank_of(
            self._symbol[positions], self._symbol[self._next[positions]]
        )
        self._pair_rank[positions] = ranks
        self._queue.push(ranks, positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run such as ``aaaaa``, since the preceding merge consumes its first symbol."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _until_overtaken(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Keep each pre-token's merges through the first that creates a lower-rank pair, and requeue the rest."""
        pretoken_ids = np.searchsorted(self._bounds, positions, side="right")
        if not (pretoken_ids[1:] == pretoken_ids[:-1]).any():
            return positions
        merged = np.full(len(positions), rank)
        successors = self._next[self._next[positions]]
        prev_symbols = np.where(
            np.append(False, successors[:-1] == positions[1:]),
            rank,
            self._symbol[self._previous[positions]],
        )
        preempts = (
            np.minimum(
                self._rank_of(prev_symbols, merged),
                self._rank_of(merged, self._symbol[successors]),
            )
            < rank
        )
        prior_preemptions = np.cumsum(preempts) - preempts
        runs = run_offsets(pretoken_ids)
        is_deferred = (
            prior_preemptions > prior_preemptions[runs[offsets_to_row_indices(runs)]]
        )
        deferred_positions = np.concatenate(
            [positions[is_deferred], self._next[positions[is_deferred]]]
        )
        self._enqueue(deferred_positions[self._pair_rank[deferred_positions] == rank])
        return positions[~is_deferred]

    def _join(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbol[positions] = rank
        self._symbol[right_positions] = self._pair_rank[right_positions] = NO_RANK
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._enqueue(
            np.concatenate(
                [
                    positions,
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != positions[:-1]],
                ]
            )
        )
