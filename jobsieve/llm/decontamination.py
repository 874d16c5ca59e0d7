"""Detect benchmark contamination in a corpus by approximate matching on word-level edit distance.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, any passage within k edits contains
at least one piece unchanged. Documents are scanned for the pieces by hash, and the window around each hit is verified
with Myers' bit-parallel edit distance (1999). There are no false negatives, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import enumerate_rows, run_offsets
from jobsieve.llm.frames import MEGABYTE, compute_arrow_columns, as_string
from jobsieve.llm.texts import RollingHash, alphabet, normalized_words, sliding_windows
from jobsieve.sources.scratch import materialize

ERROR_RATE = 0.2
MIN_WORDS = 8
SHARD_BYTES = 8 * MEGABYTE

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, distance: int, item_words: int, end_word: long>>"
)
_HITS_PER_CHUNK = 1 << 20


def find_benchmark_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Add ``matches``, the benchmark items (item_id, text) found in each document, and a ``contaminated`` flag.

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to some passage is at most
    ``error_rate`` times its word count. Words are case-insensitive runs of letters and digits. Each match reports the
    minimum ``distance`` and the exclusive ``end_word`` of the first passage with it. Matches are sorted by item id.

    Null items are ignored, as are items shorter than ``min_words``, which could match by chance. Items are
    deduplicated, and an item without an id matches with a null id. Null and empty texts are never contaminated. Items
    are sent to tasks in shards of about ``shard_bytes``; a larger benchmark takes one pass over the corpus per shard.
    """
    matches_df = _rows_with_matches(docs, items, **options)
    row = (
        F.col("row")
        .withField("matches", F.col("matches"))
        .withField("contaminated", F.size("matches") > 0)
    )
    return matches_df.select(row.alias("row")).select("row.*")


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_benchmark_items`` flags, leaving the rest unchanged."""
    return (
        _rows_with_matches(docs, items, **options)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _rows_with_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words at least 1"
        )
    items = (
        items.select(F.col("item_id").cast("long"), as_string("text"))
        .dropna(subset="text")
        .distinct()
    )
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / shard_bytes
    )
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        index = PieceIndex(shard_items, alphabet(digits=True), error_rate, min_words)
        shard_matches = compute_arrow_columns(
            index.search,
            f"matches {_MATCHES_SCHEMA}",
            F.col("row")[text_col].cast("string"),
        )["matches"]
        df = (materialize(df) if shard else df).withColumn(
            "matches", F.concat("matches", shard_matches)
        )
    return df.withColumn("matches", F.sort_array("matches"))


class PieceIndex:
    """Inverted index of benchmark item pieces by length and hash, recording each piece's source item and offset."""

    def __init__(
        self, items: pa.Table, char_table: np.ndarray, error_rate: float, min_words: int
    ):
        self._ids = items["item_id"].to_pylist()
        self._units = char_table
        words = normalized_words(items["text"].combine_chunks(), char_table)
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._budgets = np.floor(self._sizes * error_rate + 1e-9).astype(np.int64)

        item, piece = enumerate_rows(
            np.where(self._sizes >= min_words, self._budgets + 1, 0)
        )
        offsets, ends = (
            self._sizes[item] * split // (self._budgets[item] + 1)
            for split in (piece, piece + 1)
        )
        hashes = RollingHash(self._words).of(
            self._bounds[item] + offsets, ends - offsets
        )
        order = np.argsort(hashes)
        self._widths = np.unique(ends - offsets).tolist()
        self._item = item[order]
        self._offset = offsets[order]
        self._uses = run_offsets(hashes[order])
        self._pieces = pd.Index(hashes[order[self._uses[:-1]]])

    def search(self, texts: pa.Array) -> dict:
        """Return the ``matches`` column, with each text's best match per item."""
        words = normalized_words(texts, self._units)
        tokens = words.hashes()
        best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for doc, item, start, end in self._candidates(tokens, words.bounds):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]]
            passage = tokens[start:end]
            distance, match_end = best_alignment(pattern.tolist(), passage.tolist())
            if distance <= self._budgets[item]:
                match = (distance, start + match_end - int(words.bounds[doc]))
                best_matches[doc][item] = min(match, best_matches[doc].get(item, match))
        return {
            "matches": [
                [
                    (self._ids[item], distance, int(self._sizes[item]), end)
                    for item, (distance, end) in matches.items()
                ]
                for matches in best_matches
            ]
        }

    def _candidates(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield ``[doc, item, start, end]`` for the candidate windows around exact piece matches."""
        rolling_hash = RollingHash(tokens)
        entry_counts = np.diff(self._uses)
        for width in self._widths:
            doc, starts = sliding_windows(offsets, width)
            piece = self._pieces.get_indexer(rolling_hash.of(starts, width))
            hits = np.flatnonzero(piece >= 0)
            # Expand hits in chunks, since many items may share a piece, such as a common instruction prefix.
            for start, end in pairwise(
                run_offsets(np.cumsum(entry_counts[piece[hits]]) // _HITS_PER_CHUNK)
            ):
                row, position = enumerate_rows(entry_counts[piece[hits[start:end]]])
                hit = hits[start:end][row]
                yield from self._stretches(
                    doc[hit], starts[hit], self._uses[piece[hit]] + position, offsets
                )

    def _stretches(
        self, doc: np.ndarray, pos: np.ndarray, entry: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Expand each hit to its item's length, pad both sides by the maximum edit distance, and merge overlaps."""
        item = self._item[entry]
        item_start = pos - self._offset[entry]
        order = np.lexsort((item_start, item, doc))
        doc = doc[order]
        item = item[order]
        item_start = item_start[order]
        starts = np.maximum(item_start - self._budgets[item], offsets[doc])
        ends = np.minimum(
            item_start + self._sizes[item] + self._budgets[item], offsets[doc + 1]
        )
        breaks = np.ones(len(doc) + 1, bool)
        breaks[1:-1] = (
            (np.diff(doc) != 0) | (np.diff(item) != 0) | (starts[1:] > ends[:-1])
        )
        return np.column_stack(
            [doc[breaks[:-1]], item[breaks[:-1]], starts[breaks[:-1]], ends[breaks[1:]]]
        ).tolist()


def best_alignment(pattern: Sequence[int], passage: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``passage``, and the first such span's end.

    Each column of the edit distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    token_masks: dict[int, int] = {}
    for position, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, token in enumerate(passage, 1):
        match_mask = token_masks.get(token, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
