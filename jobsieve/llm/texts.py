"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from jobsieve.llm.arrays import sizes_to_offsets, enumerate_rows, from_binary, mix64

SPACE = 0x20

_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word i is ``units[starts[i]:ends[i]]``, and text t spans words ``bounds[t]:bounds[t + 1]``."""

    units: np.ndarray
    unit_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(
        cls, in_word: np.ndarray, units: np.ndarray, unit_bounds: np.ndarray
    ) -> "Words":
        """Split each text into the maximal runs of code units for which the ``in_word`` mask is true."""
        continues = np.zeros(len(units) + 1, bool)
        continues[1:-1] = in_word[:-1] & in_word[1:]
        continues[unit_bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        last_idx = np.flatnonzero(in_word & ~continues[1:])
        return cls(
            units,
            unit_bounds,
            starts,
            last_idx + 1,
            np.searchsorted(starts, unit_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight bytes at a time."""
        data = np.concatenate([self.units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts * self.units.itemsize
        sizes = (self.ends - self.starts) * self.units.itemsize
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        row_idx, block_idx = enumerate_rows((sizes[long_words] - 1) // 8)
        word_idx = long_words[row_idx]
        offset = 8 * (block_idx + 1)
        blocks = (
            uint64_view[starts[word_idx] + offset]
            & _LOW_BYTES[np.minimum(sizes[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(blocks + offset.view(np.uint64) * _BASE))
        return mix64(hashes)


def split_on_whitespace(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into UTF-8 words on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
    data, offsets = from_binary(texts)
    if lower:
        data = data | (data - ord("A") < 26).view(np.uint8) * 0x20
    return Words.where((data != SPACE) & (data - 0x09 > 0x0D - 0x09), data, offsets)


@cache
def alphabet(digits: bool) -> np.ndarray:
    """Build a lookup table from code points to normalised 16-bit code units.

    Letters are lowercased, digits are kept if ``digits`` is set, and everything else maps to a space. The rare letters
    above U+FFFF are mapped into the surrogate range, where they may collide.
    """
    char_map = np.full(sys.maxunicode + 1, SPACE, np.uint16)
    for char in filter(
        str.isalnum if digits else str.isalpha, map(chr, range(len(char_map)))
    ):
        code_point = ord(char.lower()[0])
        char_map[ord(char)] = (
            code_point
            if code_point <= 0xFFFF
            else _FIRST_SURROGATE + code_point % _SURROGATES
        )
    return char_map


def encode_characters(
    texts: pa.Array, char_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with an ``alphabet`` lookup table. Return one code unit per character, and the text offsets."""
    strings = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return char_map.take(code_points), sizes_to_offsets(
        [len(string) for string in strings]
    )


def normalized_words(texts: pa.Array, char_map: np.ndarray) -> Words:
    """Tokenise texts with an ``alphabet`` lookup table, ignoring differences in case, punctuation and whitespace."""
    encoded, offsets = encode_characters(texts, char_map)
    return Words.where(encoded != SPACE, encoded, offsets)


class RollingHash:
    """Rabin-Karp hashing of any span of a token sequence in constant time, using prefix sums modulo 2^64."""

    def __init__(self, tokens: np.ndarray):
        powers = np.cumprod(np.full(len(tokens), _BASE, np.uint64))
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), _INVERSE_BASE, np.uint64)
        )

    def of(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``width`` tokens beginning at each index in ``starts``."""
        return mix64(
            (self._prefixes[starts + width] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start token of every window of ``width`` tokens that fits within a single text."""
    text_idx, pos = enumerate_rows(np.maximum(np.diff(offsets) - width + 1, 0))
    return text_idx, offsets[text_idx] + pos
