"""Feature extraction for the quality classifier's two views. Their feature sets are disjoint."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from jobsieve.llm.arrays import (
    sizes_to_offsets,
    enumerate_rows,
    from_binary,
    from_lists,
    reduce_rows,
    offsets_to_row_indices,
)
from jobsieve.llm.texts import SPACE, Words, split_on_whitespace

_WORD_BUCKETS, _FIELD_BUCKETS = 128, 64
CONTENT_FEATURES = _WORD_BUCKETS + 6
PAGE_FEATURES = _FIELD_BUCKETS + 8

# Measure lexical diversity in fixed-size chunks, since over a whole text it would decrease with length.
_STRETCH_WORDS, _STRETCH_BYTES = 100, 4096


def content_view(texts: pa.Array) -> np.ndarray:
    """Extract content features: a hashed bag of words, word repetition rates and word length statistics."""
    words = split_on_whitespace(texts, lower=True)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = np.maximum(words.counts, 1)
    text_indices, positions = enumerate_rows(words.counts)
    flat_indices = text_indices * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    term_freqs = (
        np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
            -1, _WORD_BUCKETS
        )
        / word_counts[:, None]
    )

    chunk_starts = np.arange(len(hashes)) - positions % _STRETCH_WORDS
    word_features = [
        pd.Index(hashes + chunk_starts.view(np.uint64)).duplicated(),
        (hashes == np.roll(hashes, 1)) & (positions > 0),
        lengths == 1,
        lengths <= 3,
        lengths > 15,
        np.log(lengths) / 3,
    ]
    means = [
        reduce_rows(np.add, values, words.bounds, np.float64) / word_counts
        for values in word_features
    ]
    return np.column_stack([term_freqs, *means])


def page_view(texts: pa.Array, fields: pa.Array) -> np.ndarray:
    """Extract page features: hashed metadata ``fields``, size, layout, character class ratios and compression ratio."""
    hashes, field_offsets = from_lists(fields)
    metadata = np.zeros((len(texts), _FIELD_BUCKETS))
    metadata[offsets_to_row_indices(field_offsets), hashes % _FIELD_BUCKETS] = 0.1

    data, offsets = from_binary(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    lines = Words.where(data != ord("\n"), data, offsets)
    max_line_length = reduce_rows(np.maximum, lines.ends - lines.starts, lines.bounds)
    layout = [
        np.log1p(values) / 10 for values in (sizes, lines.counts, max_line_length)
    ]

    is_upper = data - ord("A") < 26
    is_digit = data - ord("0") < 10
    is_space = data <= SPACE
    is_punct = ~(
        is_upper | is_digit | is_space | (data - ord("a") < 26) | (data > 0x7F)
    )
    char_ratios = [
        reduce_rows(np.add, mask, offsets, np.int32) / sizes
        for mask in (is_upper, is_digit, is_space, is_punct)
    ]
    return np.column_stack(
        [
            metadata,
            *layout,
            *char_ratios,
            np.minimum(_compressed_sizes(data, offsets) / sizes, 1),
        ]
    )


def _compressed_sizes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    chunk_counts = -(-np.diff(offsets) // _STRETCH_BYTES)
    text_indices, chunk_indices = enumerate_rows(chunk_counts)
    codec = pa.Codec("lz4_raw")
    chunk_offsets = np.append(
        offsets[text_indices] + chunk_indices * _STRETCH_BYTES, len(data)
    )
    sizes = [
        len(codec.compress(data[start:end], asbytes=True))
        for start, end in pairwise(chunk_offsets.tolist())
    ]
    return reduce_rows(
        np.add, np.array(sizes, np.int64), sizes_to_offsets(chunk_counts)
    )
