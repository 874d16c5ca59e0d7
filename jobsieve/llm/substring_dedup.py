"""Substring deduplication: remove passages that already appear in an earlier document.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. The hashes are shuffled into buckets to find
the smallest document id (``owner``) for each one. Occurrences in all other documents are marked as duplicates, merged
into maximal spans, and removed from the text.

A row per window would be several times the size of the corpus, so windows are packed for the shuffle, at about nine
bytes each. Every input slice and intermediate bucket deduplicates hashes before forwarding them, so a very common
passage does not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from jobsieve.functions.sharing import prevent_pushdown
from jobsieve.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    mix64,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from jobsieve.llm.frames import (
    MEGABYTE,
    compute_arrow_columns,
    column_to_numpy,
    checkpoint_and_cleanup,
    slice_batches,
    as_string,
)
from jobsieve.llm.texts import RollingHash, Words, split_on_whitespace, sliding_windows

WINDOW_WORDS = 13

_PACKET_SCHEMA = "repeated boolean, bucket int, hashes binary, owners binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_SLICE_BYTES = 4 * MEGABYTE
# Maximum number of destination buckets per slice or bucket. The cap keeps a few dozen windows in each packet.
MAX_FAN_OUT = 1 << 14
# A shuffle creates a block for every pair of map and reduce tasks, so each task processes several buckets.
_BUCKETS_PER_TASK = 12
_TASKS_PER_CORE = 3


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 6 * MEGABYTE,
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also occurs in a document with a smaller id.

    Returns ``docs`` with the deduplicated text, plus ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (maximal half-open intervals of zero-based word positions). Words are split on ASCII whitespace and compared
    exactly. A passage is removed along with its trailing whitespace; all other whitespace is preserved.

    A null text stays null and has no words. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching and keep their text. With n distinct windows, each has a hash
    collision probability of n / 2^64. ``bucket_bytes`` sets the amount of text per bucket and does not affect results.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    owner = F.col(id_col).cast("long").alias("owner")
    texts = docs.select(owner, as_string(text_col).alias("text")).dropna()
    repeats = checkpoint_and_cleanup(repeated_windows(texts, window, bucket_bytes))

    rows = docs.select(F.struct("*").alias("row"), owner)
    with_id = rows.where(F.col("owner").isNotNull())
    without_id = rows.where(F.col("owner").isNull())
    joined = with_id.join(repeats, "owner", "left").unionByName(
        without_id, allowMissingColumns=True
    )
    row = F.col("row")
    result_cols = compute_arrow_columns(
        partial(_remove_spans, window=window),
        _RESULT_SCHEMA,
        row[text_col].cast("string"),
        F.col("hashes"),
    )
    for name, column in result_cols.items():
        row = row.withField(text_col if name == "text" else name, column)
    return joined.select(prevent_pushdown(row).alias("row")).select("row.*")


def repeated_windows(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Given (owner, text) rows, return each owner's window ``hashes`` that also occur under a smaller owner id."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    route = _Route.to(math.ceil(total_bytes / bucket_bytes))
    min_partitions = min(
        route.buckets,
        _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = max(
        min_partitions, min(math.ceil(route.buckets / _BUCKETS_PER_TASK), MAX_FAN_OUT)
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = split_on_whitespace(batch["text"])
            text_idx, starts = sliding_windows(words.bounds, window)
            hashes = RollingHash(words.hashes()).of(starts, window)
            owners = column_to_numpy(batch, "owner")[text_idx]
            source_bucket = (
                int(mix64(column_to_numpy(batch, "owner")).sum()) % route.buckets
            )
            yield from route.sift(hashes, owners, source_bucket, hop=0)

    def collect_hashes_by_owner(packets: pa.Table) -> pa.Table:
        hashes, owners = _unpack(packets)
        order = np.argsort(owners, kind="stable")
        offsets = run_offsets(owners[order])
        return pa.table(
            {
                "owner": owners[order[offsets[:-1]]],
                "hashes": to_lists(hashes[order].view(np.int64), offsets),
            }
        )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(num_partitions, "bucket").groupBy("bucket")

    packets = texts.mapInArrow(hash_windows, _PACKET_SCHEMA)
    for hop in range(1, 2 * route.hops):
        packets = group_by_bucket(packets).applyInArrow(
            route.counting(hop), _PACKET_SCHEMA
        )
    return group_by_bucket(packets).applyInArrow(
        collect_hashes_by_owner, "owner long, hashes array<long>"
    )


@dataclass(frozen=True)
class _Route:
    """Multi-hop shuffle routing. A bucket id has ``hops`` digits in base ``fan_out``, and each shuffle sets one digit.

    Windows are partitioned by hash for duplicate detection, then by owner once they are marked as duplicates.
    One hop handles up to about 100 GB of text, and two handle a petabyte.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, min_buckets: int) -> "_Route":
        hops = max(math.ceil(math.log(min_buckets, MAX_FAN_OUT)), 1)
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def counting(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        """Return the ``applyInArrow`` function that processes a bucket's packets before the given hop."""

        def process_bucket(packets: pa.Table) -> pa.Table:
            is_repeated = column_to_numpy(packets, "repeated")
            bucket = packets["bucket"][0].as_py()
            forwarded = self.pack(
                *_unpack(packets.filter(is_repeated)), bucket, hop, repeated=True
            )
            return pa.Table.from_batches(
                [
                    forwarded,
                    *self.sift(*_unpack(packets.filter(~is_repeated)), bucket, hop),
                ]
            )

        return process_bucket

    def sift(
        self, hashes: np.ndarray, owners: np.ndarray, bucket: int, hop: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit local duplicates, and forward each hash's first occurrence unless it has reached its target bucket."""
        is_first, is_repeated = _mark_first_and_repeated(hashes, owners)
        yield self.pack(
            hashes[is_repeated], owners[is_repeated], bucket, hop, repeated=True
        )
        if hop < self.hops:
            yield self.pack(
                hashes[is_first], owners[is_first], bucket, hop, repeated=False
            )

    def pack(
        self,
        hashes: np.ndarray,
        owners: np.ndarray,
        bucket: int,
        hop: int,
        repeated: bool,
    ) -> pa.RecordBatch:
        """Pack the windows in ``bucket`` into one row per destination bucket."""
        stride = self.fan_out ** (hop % self.hops)
        digits = (
            (mix64(owners) if repeated else hashes) // stride % self.fan_out
        ).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        offsets = run_offsets(digits[order])
        groups = [order[start:end] for start, end in pairwise(offsets)]
        digit_deltas = (
            digits[order[offsets[:-1]]].astype(np.int32)
            - bucket // stride % self.fan_out
        )
        # Group the owner id bytes by significance (byte stream split) so shuffle compression removes nearly all of them.
        byte_planes = [
            owners[group].view(np.uint8).reshape(-1, 8).T.tobytes() for group in groups
        ]
        return pa.record_batch(
            {
                "repeated": np.full(len(groups), repeated),
                "bucket": bucket + digit_deltas * stride,
                "hashes": pa.array(
                    [hashes[group].tobytes() for group in groups], pa.binary()
                ),
                "owners": pa.array(byte_planes, pa.binary()),
            }
        )


def _mark_first_and_repeated(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each hash in its smallest owner, and all occurrences in other owners."""
    codes, uniques = pd.factorize(hashes)
    min_owner = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_owner, codes, owners)
    is_repeated = owners > min_owner[codes]
    first_idx = np.empty(len(uniques), np.int64)
    is_first = np.zeros(len(hashes), bool)
    first_idx[codes[~is_repeated]] = np.flatnonzero(~is_repeated)
    is_first[first_idx] = True
    return is_first, is_repeated


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(b"".join(packets["hashes"].to_pylist()), np.uint64)
    byte_planes = np.hstack(
        [
            np.frombuffer(buf, np.uint8).reshape(8, -1)
            for buf in [b"", *packets["owners"].to_pylist()]
        ]
    )
    return hashes, np.frombuffer(byte_planes.T.tobytes(), np.int64)


def _remove_spans(texts: pa.Array, repeats: pa.Array, window: int) -> dict:
    words = split_on_whitespace(texts)
    text_idx, starts, ends = _find_repeated_spans(words, repeats, window)
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    start_byte = words.starts[starts]
    end_byte = np.minimum(
        np.append(words.starts, len(words.units))[ends], words.unit_bounds[text_idx + 1]
    )
    segment_sizes = np.diff(
        np.column_stack([start_byte, end_byte]).ravel(),
        prepend=0,
        append=len(words.units),
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    deduped = to_binary(
        words.units[keep_mask],
        words.unit_bounds - sizes_to_offsets(end_byte - start_byte)[span_offsets],
    )
    nullable_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_idx], ends - words.bounds[text_idx]],
        ["start", "end"],
    )
    return {
        "text": deduped.view(pa.large_string()).take(nullable_idx),
        "n_words": words.counts,
        "n_removed": reduce_rows(np.add, ends - starts, span_offsets),
        "removed_spans": to_lists(spans, span_offsets),
    }


def _find_repeated_spans(
    words: Words, repeats: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the windows in each text's ``repeats`` into maximal spans. Return their text indices, starts and ends."""
    repeated_hashes, offsets = from_lists(repeats)
    text_idx, starts = sliding_windows(words.bounds, window)
    has_repeats = (np.diff(offsets) > 0)[text_idx]
    text_idx = text_idx[has_repeats]
    starts = starts[has_repeats]
    keys = RollingHash(words.hashes()).of(starts, window).view(np.int64) + text_idx
    is_repeated = pd.Index(keys).isin(repeated_hashes + offsets_to_row_indices(offsets))
    text_idx = text_idx[is_repeated]
    starts = starts[is_repeated]

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(text_idx) > 0)
    return (
        text_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window,
    )
