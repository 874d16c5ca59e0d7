"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, after lowercasing and padding each word with
a space on both sides. A document is assigned the language whose profile has the smallest out-of-place distance to its
own.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import (
    sizes_to_offsets,
    count_distinct,
    enumerate_rows,
    reduce_rows,
)
from jobsieve.llm.frames import (
    MEGABYTE,
    compute_arrow_columns,
    slice_batches,
    as_string,
)
from jobsieve.llm.texts import SPACE, alphabet, encode_characters
from jobsieve.operators.grouping import top_n_per_group

UNDETERMINED = "und"
# Profiles are shipped to every task, so their number is capped. The cap exceeds the number of written languages.
MAX_LANGUAGES = 5000

# An n-gram is packed as three zero-padded 16-bit code units. The rest of the 64-bit key holds the index of its text
# within the slice.
_UNIT_BITS, _GRAM_BITS = 16, 48
_GRAM_MASK = (1 << _GRAM_BITS) - 1
_SLICE_BYTES = MEGABYTE // 4


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first. An n-gram missing from a profile incurs a penalty of ``size``."""

    grams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(
    docs: DataFrame, size: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per language, breaking ties alphabetically.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
    """
    char_table = alphabet(digits=False)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            languages = pc.dictionary_encode(batch["lang"])
            lang_ids, ngrams, counts = _count_ngrams(
                batch["text"], languages.indices.to_numpy(), char_table
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_ids),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    labelled = docs.select(
        as_string(lang_col).alias("lang"), as_string(text_col).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_n_per_group(counts, ["lang"], [F.desc("n"), "gram"], size, "place")
    profiles = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    )
    rows = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values, so it cannot be a language"
        )
    return LanguageProfiles(
        {
            language: [_decode_ngram(ngram) for ngram in ngrams]
            for language, ngrams in rows
        },
        size,
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = 400,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the ``document_size`` most frequent n-grams of the full text.

    ``score`` is 1 - distance / maximum possible distance. Ties are broken alphabetically by language. The result is
    ``und`` with a score of 0 if the text is null, it has no letters, or there are no profiles.
    """
    char_table = alphabet(digits=False)
    penalty = profiles.size
    languages = sorted(profiles.grams)
    encoded_profiles = [
        pd.Index([_encode_ngram(ngram) for ngram in profiles.grams[language]])
        for language in languages
    ]
    labels = pa.array([*languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> dict:
        ngrams, doc_ranks, offsets = _document_profiles(
            texts, char_table, document_size
        )
        codes, unique_ngrams = pd.factorize(ngrams)
        sizes = np.diff(offsets)
        best_lang = np.full(len(texts), len(languages))
        best_score = np.full(len(texts), -1.0)
        for lang_id, profile in enumerate(encoded_profiles):
            lang_ranks = profile.get_indexer(unique_ngrams)[codes]
            distances = np.where(
                lang_ranks < 0,
                penalty,
                np.minimum(np.abs(lang_ranks - doc_ranks), penalty),
            )
            similarity = 1 - reduce_rows(np.add, distances, offsets) / (
                np.maximum(sizes, 1) * penalty
            )
            is_better = (similarity > best_score) & (sizes > 0)
            best_lang[is_better], best_score[is_better] = lang_id, similarity[is_better]
        return {"lang_pred": labels.take(best_lang), "score": np.maximum(best_score, 0)}

    return docs.withColumns(
        compute_arrow_columns(
            predict_batch,
            "lang_pred string, score double",
            as_string(text_col),
            slice_bytes=_SLICE_BYTES,
        )
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, char_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group id, n-gram and count arrays, sorted by group and n-gram. Text i belongs to ``group_ids[i]``."""
    encoded, offsets = encode_characters(texts, char_table)
    encoded = np.append(
        np.insert(encoded, offsets[:-1], SPACE), np.uint16(SPACE)
    ).astype(np.int64)
    group_bits = np.repeat(
        group_ids.astype(np.int64) << _GRAM_BITS, np.diff(offsets) + 1
    )[1:]
    # Count the trigram centred on each letter, then derive shorter n-grams from this much smaller set of counts.
    trigrams = (
        group_bits
        | encoded[:-2] << 2 * _UNIT_BITS
        | encoded[1:-1] << _UNIT_BITS
        | encoded[2:]
    )
    trigrams, counts = count_distinct(trigrams[encoded[1:-1] != SPACE])

    group_bits = trigrams & ~_GRAM_MASK
    bigrams = trigrams << _UNIT_BITS & _GRAM_MASK
    is_word_start = (trigrams & _GRAM_MASK) >> 2 * _UNIT_BITS == SPACE
    unigrams = bigrams >> 2 * _UNIT_BITS << 2 * _UNIT_BITS
    start_bigrams = trigrams[is_word_start] >> _UNIT_BITS << _UNIT_BITS
    keys, inverse = np.unique(
        np.concatenate(
            [trigrams, group_bits | bigrams, group_bits | unigrams, start_bigrams]
        ),
        return_inverse=True,
    )
    totals = np.bincount(
        inverse, np.concatenate([counts, counts, counts, counts[is_word_start]])
    ).astype(np.int64)
    return keys >> _GRAM_BITS, keys & _GRAM_MASK, totals


def _document_profiles(
    texts: pa.Array, char_table: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's most frequent n-grams, their zero-based ranks, and per-text offsets into both arrays."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), char_table)
    order = np.argsort((text_ids << 32) - counts, kind="stable")
    sizes = np.bincount(text_ids, minlength=len(texts))
    _, ranks = enumerate_rows(sizes)
    return (
        ngrams[order[ranks < size]],
        ranks[ranks < size],
        sizes_to_offsets(np.minimum(sizes, size)),
    )


def _decode_ngram(key: int) -> str:
    return "".join(
        chr(key >> _UNIT_BITS * position & 0xFFFF) for position in (2, 1, 0)
    ).rstrip("\0")


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _UNIT_BITS * (2 - position) for position, char in enumerate(ngram)
    )
