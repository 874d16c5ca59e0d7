"""Hamming-distance search over the signatures in one task's hash buckets. Rows are indexed in key order."""

from collections.abc import Iterator

import numpy as np

_MULTIPLIERS = np.random.RandomState(3).randint(-(2**63), 2**63, 9, np.int64) | 1
# Rows to sample from a large slot; their match counts distinguish near-duplicate groups from hash collisions.
_PROBES = 4


def compute_slot_keys(
    buckets: np.ndarray, signatures: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Hash each row's bucket together with the signature bits selected by ``mask``."""
    return buckets * _MULTIPLIERS[0] + (signatures & mask) @ _MULTIPLIERS[1:]


def assign_leaders(
    buckets: np.ndarray,
    signatures: np.ndarray,
    is_passive: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
    max_group_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and leaders such that matching rows in a slot share a leader, unless both are passive.

    The leader is the lowest index among a row and its matches, so a near-duplicate group yields about one entry per
    member and its pairs are never enumerated. Slots containing a near-duplicate group of more than
    ``max_group_size`` rows are skipped, and all their rows are assigned leader -1.
    """
    num_rows = len(buckets)
    leaders = np.arange(num_rows)
    in_oversized_slot = np.zeros(num_rows, bool)
    assignments = [np.empty(0, np.int64)]
    for mask in masks:
        order, starts, sizes = _sort_into_slots(
            compute_slot_keys(buckets, signatures, mask)
        )
        sorted_signatures, should_search = signatures.take(
            order, axis=0
        ), np.logical_or.reduceat(~is_passive[order], starts)
        for slot in np.flatnonzero(should_search & (sizes > max_group_size)):
            slot_slice = slice(starts[slot], starts[slot] + sizes[slot])
            probes = sorted_signatures[slot_slice][:: sizes[slot] // _PROBES + 1]
            if any(
                np.count_nonzero(
                    _popcount(sorted_signatures[slot_slice] ^ probe) <= max_distance
                )
                > max_group_size
                for probe in probes
            ):
                in_oversized_slot[order[slot_slice]], should_search[slot] = True, False

        ranks = (np.arange(num_rows) - np.repeat(starts, sizes)) * np.repeat(
            should_search, sizes
        )
        mask_assignments = [np.empty(0, np.int64)]
        for positions, offset in _iter_hamming_matches(
            sorted_signatures, ranks, max_distance
        ):
            lower, higher = order[positions - offset], order[positions]
            should_link = (leaders[lower] != leaders[higher]) & ~(
                is_passive[lower] & is_passive[higher]
            )
            lower, higher = lower[should_link], higher[should_link]
            leaders[higher] = np.minimum(leaders[higher], lower)
            mask_assignments += [
                endpoints * num_rows + leaders[higher] for endpoints in (lower, higher)
            ]
        assignments.append(np.unique(np.concatenate(mask_assignments)))

    rows, assigned_leaders = np.divmod(np.unique(np.concatenate(assignments)), num_rows)
    return np.append(rows, np.flatnonzero(in_oversized_slot)), np.append(
        assigned_leaders, np.full(in_oversized_slot.sum(), -1)
    )


def _sort_into_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices sorted by slot, along with each slot's start offset and size.

    Row indices overwrite the low bits of the keys, which can merge slots but never split them.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(keys >> index_bits << index_bits | np.arange(len(keys)))
    starts = np.append(0, 1 + np.flatnonzero(np.diff(packed >> index_bits)))
    return packed & (1 << index_bits) - 1, starts, np.diff(starts, append=len(keys))


def _iter_hamming_matches(
    signatures: np.ndarray, ranks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(positions, offset)`` for rows within ``max_distance`` of the row ``offset`` positions earlier.

    Offsets are visited in descending order. ``ranks`` gives the maximum offset for each row.
    """
    candidates_by_level = [np.flatnonzero(ranks)]
    while candidates_by_level[-1].size:
        candidates_by_level.append(
            candidates_by_level[-1][
                ranks[candidates_by_level[-1]] >= 2 ** len(candidates_by_level)
            ]
        )
    for offset in range(ranks.max(), 0, -1):
        positions = candidates_by_level[offset.bit_length() - 1]
        positions = positions[ranks[positions] >= offset]
        differing_bits = signatures.take(positions, axis=0)
        differing_bits ^= signatures.take(positions - offset, axis=0)
        if (matches := positions[_popcount(differing_bits) <= max_distance]).size:
            yield matches, offset


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)).astype(np.float32) @ np.ones(
        words.shape[1], np.float32
    )
