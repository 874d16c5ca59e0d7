import base64
import hashlib
import os
import random
import unicodedata
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from jobsieve.llm import bpe, queries
from jobsieve.llm.rank_queue import NO_RANK, RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    get_executed_plan,
    fetch_sql_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_rank_queue_pops_in_order_across_bitmap_words():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_RANK, 4096, 63, 64]), np.arange(6))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([9]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (0, [9]),
        (64, [1, 5]),
        (4096, [3]),
        (299_999, [0]),
    ]
    assert not queue


def test_encoding_matches_tiktoken_on_random_and_unicode_texts(
    vocabulary, expected_ids
):
    rng = random.Random(2)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "ll",
        "a",
        "the",
        "é",
        "7",
        "日本",
        "😀",
        "!",
        "\0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assigned_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cs", "Cn", "Co")
    ]
    texts += [
        "".join(f"a{c} {c}1" for c in assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    texts += ["<|endoftext|>"]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids):
    rng = random.Random(3)
    texts = [
        "a" * 20_001,
        " " * 5000,
        "ab" * 9000,
        "".join(rng.choices("etaoinshr", k=30_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]
    large_input = pa.array(["".join(rng.choices("etaoinshr", k=1_000_000))])
    assert (
        vocabulary.decode(vocabulary.encode(large_input)).cast(pa.string())
        == large_input
    )


def test_encoding_matches_tiktoken_when_merges_create_lower_rank_pairs():
    rng = random.Random(4)
    candidates = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    for _ in range(150):
        ranks = BYTE_RANKS | {
            token: rank
            for rank, token in enumerate(
                rng.sample(candidates, rng.randint(5, 50)), 256
            )
        }
        texts = [
            "".join(
                rng.choices(
                    ["a", "b", "aaaaa", " "], [4, 4, 2, 1], k=rng.randint(1, 25)
                )
            )
            for _ in range(30)
        ]
        actual = bpe.Vocabulary(ranks, r"\S+|\s").encode(pa.array(texts)).to_pylist()
        assert actual == list(map(make_tiktoken_encoder(ranks, r"\S+|\s"), texts))


def test_edge_case_rows_round_trip_through_encode_and_decode(spark, vocabulary):
    rows = [
        (doc_id, text, "old")
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    ]
    docs = make_df(spark, rows, "doc_id long, text string, token_ids string")
    actual = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [row.decoded for row in actual] == [
        (text or "").encode() for _, text, _ in rows
    ]
    assert (actual[0].token_ids, actual[0].n_tokens) == ([], 0)
    assert bpe.encode(make_df(spark, []), vocabulary).collect() == []


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_df(
        spark,
        enumerate([None, [None], [-1], [64, 10**6], []]),
        "doc_id long, token_ids array<long>",
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, vocabulary).collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]


def test_query_matches_tiktoken_digests_in_one_pass(spark, tables, expected_ids):
    result = queries.bpe_round_trip(spark, tables)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    actual = collect_by_id(result)
    for doc_id, text, digest in fetch_sql_rows(
        "SELECT doc_id, text, sha256(text) FROM documents", tables
    ):
        ids = expected_ids(text)
        assert actual[doc_id][1:] == (
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            digest,
        )
