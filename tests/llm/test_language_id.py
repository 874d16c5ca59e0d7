import random
import re
from collections import Counter

import pytest

from jobsieve.llm import queries
from jobsieve.llm.language_id import LanguageProfiles, identify_language, learn_profiles
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, fetch_sql_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": ("Ta", "ki", "mo", "nu"),
    "bb": ("schü", "ßer", "Äch", "ta"),
    "cc": ("жи", "ра", "Ко", "да"),
}


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_language(text, profiles, document_size):
    ngrams = build_ngram_profile([text], document_size)
    scores = {}
    for language, profile in sorted(profiles.grams.items()):
        rank_distances = [
            abs(profile.index(ngram) - rank) if ngram in profile else profiles.size
            for rank, ngram in enumerate(ngrams)
        ]
        scores[language] = 1 - sum(rank_distances) / (len(ngrams) * profiles.size)
    return max(scores, key=scores.get), pytest.approx(max(scores.values()))


def test_profiles_and_distances_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(1, 40), SYLLABLES_BY_LANGUAGE[lang])
            + ", 7!x",
            lang,
        )
        for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 12)
    ]
    docs = make_df(
        spark,
        [*rows, rows[0], (90, "unlabelled", None), (91, None, "dd"), (92, "123", "ee")],
        LABELLED_SCHEMA,
    )
    profiles = learn_profiles(docs, size=45)
    texts = {
        language: [text for _, text, lang in [*rows, rows[0]] if lang == language]
        for language in SYLLABLES_BY_LANGUAGE
    }
    assert profiles.grams == {
        language: build_ngram_profile(texts[language], 45)
        for language in SYLLABLES_BY_LANGUAGE
    }
    for row in identify_language(
        make_df(spark, rows, LABELLED_SCHEMA), profiles, document_size=30
    ).collect():
        assert (row.lang_pred, row.score) == find_nearest_language(
            row.text, profiles, 30
        )


def test_handles_edge_case_texts_ties_and_conflicting_columns(spark):
    identical_profiles = LanguageProfiles({"b": ["x", "q"], "a": ["x", "q"]}, 10)
    docs = make_df(
        spark,
        [(None, text, "old") for text in EDGE_CASE_TEXTS],
        "doc_id long, text string, score string",
    )
    actual = identify_language(docs, identical_profiles).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "a",
        "und",
        "und",
        "a",
        "a",
        "a",
    ]
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_long_text_is_not_truncated(spark):
    profiles = LanguageProfiles(
        {
            language: build_ngram_profile(syllables, 99)
            for language, syllables in SYLLABLES_BY_LANGUAGE.items()
        },
        99,
    )
    docs = make_df(spark, [(1, "ta ki mo " * 20_000 + "жи ра да " * 90_000)])
    assert identify_language(docs, profiles, document_size=15).first().lang_pred == "cc"


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_language(make_df(spark, [(1, "words")]), profiles).first()[2:] == (
        "und",
        0.0,
    )
    assert identify_language(make_df(spark, []), profiles).collect() == []


def test_held_out_accuracy(spark, tables):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", tables))
    held_out = [
        row
        for row in queries.document_languages(spark, tables).collect()
        if row.held_out
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 200
    )
