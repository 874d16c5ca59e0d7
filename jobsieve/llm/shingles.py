"""Word shingle sets: construction, MinHash signatures, and pairwise intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from jobsieve.llm.arrays import (
    sizes_to_offsets,
    enumerate_rows,
    mix64,
    reduce_rows,
    run_offsets,
)
from jobsieve.llm.texts import RollingHash, split_on_whitespace

SKETCH_SIZE = 128

_MULTIPLIERS = mix64(np.arange(1, SKETCH_SIZE + 1)).astype(np.uint32) | 1
_CELLS_AT_ONCE = 1 << 20
# Approximate cost of enumerating one pair, measured in matrix product cells.
_LISTING_COST = 500


@dataclass(frozen=True)
class Sets:
    """A batch of sets in CSR layout: set i contains the distinct values ``members[bounds[i]:bounds[i + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Sets":
        """Hash each text's ``width``-word shingles. A shorter text yields one shingle and an empty text yields none."""
        words = split_on_whitespace(texts, lower=True)
        widths = np.clip(words.counts, 1, width)
        counts = words.counts - widths + 1
        text_idx, pos = enumerate_rows(counts)
        hashes = RollingHash(words.hashes()).of(
            words.bounds[text_idx] + pos, widths[text_idx]
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = pos == 0
        is_first[1:] |= hashes[1:] != hashes[:-1]
        return cls(hashes[is_first], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of members of each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        return np.column_stack(
            [
                reduce_rows(np.add, hashes, self.bounds)
                for hashes in (self.members, mix64(self.members))
            ]
        )

    def samples(self, num_hashes: int) -> np.ndarray:
        """Return ``num_hashes`` MinHash values per set. The match probability of two sets is their Jaccard similarity."""
        multipliers = mix64(np.arange(-num_hashes, 0)) | 1
        return mix64(
            np.column_stack(
                [
                    reduce_rows(np.minimum, self.members * m, self.bounds)
                    for m in multipliers
                ]
            )
            + multipliers
        )

    def sketches(self) -> np.ndarray:
        """Return ``SKETCH_SIZE`` additional MinHash values per set, truncated to 16 bits each."""
        members = self.members.astype(np.uint32)
        min_hashes = [
            reduce_rows(np.minimum, members * m, self.bounds) for m in _MULTIPLIERS
        ]
        return mix64(np.column_stack(min_hashes)).astype(np.uint16)

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``left`` with each set in ``right``.

        Frequent members are counted with a matrix product, and rare members by enumerating their pairs.
        """
        (left_members, left_sets), (right_members, right_sets) = self._postings(
            left
        ), self._postings(right)
        offsets = run_offsets(left_members)
        left_starts = offsets[:-1]
        left_counts = np.diff(offsets)
        right_starts = np.searchsorted(right_members, left_members[left_starts])
        right_counts = (
            np.searchsorted(right_members, left_members[left_starts], side="right")
            - right_starts
        )

        counts = np.zeros((len(left), len(right)), np.int64)
        pair_counts = left_counts * right_counts
        frequent = np.flatnonzero(pair_counts * _LISTING_COST > counts.size)
        rare = np.flatnonzero(
            (pair_counts > 0) & (pair_counts * _LISTING_COST <= counts.size)
        )
        for chunk in _split_into_chunks(
            frequent, np.full(len(frequent), len(left) + len(right))
        ):
            left_matrix = _membership_matrix(
                left_sets, left_starts[chunk], left_counts[chunk], len(left)
            )
            right_matrix = _membership_matrix(
                right_sets, right_starts[chunk], right_counts[chunk], len(right)
            )
            counts += (left_matrix @ right_matrix.T).astype(np.int64)
        for chunk in _split_into_chunks(rare, pair_counts[rare]):
            row_idx, pos = enumerate_rows(pair_counts[chunk])
            member_idx = chunk[row_idx]
            i, j = np.divmod(pos, right_counts[member_idx])
            flat_idx = (
                left_sets[left_starts[member_idx] + i] * len(right)
                + right_sets[right_starts[member_idx] + j]
            )
            counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
        return counts

    def _postings(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build an inverted index: the sorted members of the given sets, each with its set's index in ``set_ids``."""
        row_idx, pos = enumerate_rows(self.sizes[set_ids])
        members = self.members[self.bounds[set_ids][row_idx] + pos]
        order = np.argsort(members)
        return members[order], row_idx[order]


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching MinHash values between each sketch in ``left`` and each sketch in ``right``."""
    counts = np.empty((len(left), len(right)), np.uint8)
    for rows in _split_into_chunks(
        np.arange(len(left)), np.full(len(left), right.size)
    ):
        counts[rows] = np.bitwise_count(
            (left[rows, None] == right).view(np.uint64)
        ).sum(axis=2, dtype=np.uint8)
    return counts


def _split_into_chunks(items: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    return [
        items[start:end]
        for start, end in pairwise(
            run_offsets(np.cumsum(cell_counts) // _CELLS_AT_ONCE)
        )
    ]


def _membership_matrix(
    set_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build a binary matrix with a row per set and a column per member, set to 1 where the set contains the member."""
    member_idx, pos = enumerate_rows(counts)
    matrix = np.zeros((num_sets, len(starts)), np.float32)
    matrix[set_ids[starts[member_idx] + pos], member_idx] = 1
    return matrix
