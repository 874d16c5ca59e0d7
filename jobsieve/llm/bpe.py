"""Byte-level BPE encoding and decoding with a given vocabulary. Neither needs a shuffle."""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    from_lists,
    to_binary,
    to_lists,
)
from jobsieve.llm.frames import MEGABYTE, compute_arrow_columns, as_string
from jobsieve.llm.rank_queue import NO_RANK, SymbolList
from jobsieve.llm.texts import SPACE

# Standard byte-level BPE pre-tokenisation: contractions, runs of letters, digits or symbols with an optional leading
# space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens are deduplicated per slice before merging, so larger slices use more memory but less CPU.
_SLICE_BYTES = 4 * MEGABYTE


class Vocabulary:
    """BPE vocabulary in which a token's rank is also its id. Serialised to every task; 50,000 tokens take 2 MB."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = pattern
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, merged_ranks = zip(*pairs, (np.iinfo(np.int64).max, NO_RANK), strict=True)
        self._pair_keys = np.array(keys)
        self._pair_ranks = np.array(merged_ranks, np.int32)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = from_binary(texts)
        split_points = self._certain_cuts(data, offsets)
        segments = pc.dictionary_encode(
            to_binary(data, split_points).view(pa.large_string())
        )
        matches = list(
            map(
                regex.compile(self._pattern).findall,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        match_offsets = sizes_to_offsets(list(map(len, matches)))
        pretokens = pc.dictionary_encode(
            pa.array(list(chain.from_iterable(matches)), pa.large_binary())
        )
        del matches
        segment_token_ids = _gather_lists(
            self._encode_pieces(pretokens.dictionary), pretokens.indices, match_offsets
        )
        return _gather_lists(
            segment_token_ids, segments.indices, np.searchsorted(split_points, offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = pc.list_flatten(ids)
        sizes = pc.list_value_length(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = to_lists(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            sizes_to_offsets(sizes.fill_null(0).to_numpy()),
        )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())),
            None,
        )

    def _certain_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find context-independent pre-token boundaries, so the segments between them can be matched separately.

        With the default pattern, these include every space adjacent to a visible ASCII character.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern == SPLIT_PATTERN:
            is_visible = (data > SPACE) & (data < 0x7F)
            is_boundary[1:-2] = (data[1:-1] == SPACE) & (
                is_visible[:-2] | is_visible[2:]
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges. A pre-token already in the vocabulary starts as one symbol; others start as bytes."""
        data, offsets = from_binary(pretokens)
        token_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        is_token = (token_ids >= 0) & (np.diff(offsets) > 0)
        sizes = np.diff(offsets)
        symbols = self._byte_ranks[data]
        keep_mask = np.repeat(~is_token, sizes)
        symbols[offsets[:-1][is_token]], keep_mask[offsets[:-1][is_token]] = (
            token_ids[is_token],
            True,
        )
        offsets = sizes_to_offsets(np.where(is_token, 1, sizes))
        return to_lists(
            *SymbolList(
                symbols[keep_mask], offsets, len(self._tokens), self._rank_of
            ).merge()
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_RANK
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``round_trip``, also add ``decoded``, the ids decoded back to bytes.

    Null and empty texts produce no tokens. No special tokens are added or recognised. Invalid UTF-8 bytes are read as
    the Unicode replacement character.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts)
        return (
            {"token_ids": ids, "decoded": vocabulary.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    ddl = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    columns = compute_arrow_columns(
        encode_batch,
        ddl,
        F.make_valid_utf8(as_string(text_col)),
        slice_bytes=_SLICE_BYTES,
    )
    return docs.withColumns(columns).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null for a null list or any null or unknown id."""

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids).cast(pa.binary())

    return df.withColumn("decoded", decode_batch(ids_col))


def _gather_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate them within each row delimited by ``offsets``."""
    values, value_offsets = from_lists(lists.take(indices))
    return to_lists(values, value_offsets[offsets])
