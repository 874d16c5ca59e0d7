import random
import re

import pytest

from jobsieve.llm import queries
from jobsieve.llm.decontamination import (
    best_alignment,
    decontaminate,
    find_benchmark_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    get_executed_plan,
    generate_text,
    fetch_sql_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which of the seven rivers runs through the old town of Velmora before it meets the sea?"


def reference_edit_distance(pattern, passage):
    column = list(range(len(pattern) + 1))
    alignments = [(len(pattern), 0)]
    for end, token in enumerate(passage, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != token),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        alignments.append((column[-1], end))
    return min(alignments)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(6)
    for _ in range(400):
        pattern, passage = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        assert best_alignment(pattern, passage) == reference_edit_distance(
            pattern, passage
        )


@pytest.mark.parametrize("shard_bytes", [10**6, 200])
def test_find_benchmark_items_matches_brute_force(spark, shard_bytes):
    rng = random.Random(7)
    items = [rng.choices("abc", k=rng.randint(8, 20)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 90)) for _ in range(120)]
    docs = make_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = collect_by_id(
        find_benchmark_items(docs, benchmark, error_rate=0.25, shard_bytes=shard_bytes)
    )
    for doc_id, text in enumerate(texts):
        alignments = [
            (item_id, len(item), *reference_edit_distance(item, text))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (item_id, edits, size, end)
            for item_id, size, edits, end in alignments
            if edits <= size // 4
        ]
        assert actual[doc_id].matches == expected
    assert 20 < sum(row.contaminated for row in actual.values()) < 110


def test_handles_edge_case_rows_and_reworded_item_at_end_of_long_text(spark):
    reworded = (
        QUESTION.upper()
        .replace("SEVEN", "7")
        .replace(" OLD", ",\n")
        .replace("SEA", "OPEN SEA")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "too short",
        f"{generate_text(random.Random(8), 200_000)} {reworded}",
    ]
    rows = [
        (doc_id, text, "own", 5)
        for doc_id, text in [*enumerate(texts), (None, QUESTION), (1, "")]
    ]
    docs = make_df(spark, rows, "doc_id long, text string, matches string, row int")
    items = make_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
        ITEMS_SCHEMA,
    )
    contaminated = collect_by_id(
        find_benchmark_items(docs, items).where("contaminated")
    )
    assert {
        doc_id: [match[:2] for match in row.matches]
        for doc_id, row in contaminated.items()
    } == {
        len(texts) - 1: [(None, 3), (1, 3)],
        None: [(None, 0), (1, 0)],
    }
    assert list(map(tuple, decontaminate(docs, items).collect())) == [
        row for row in rows if row[0] not in contaminated
    ]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            make_df(spark, [(1, QUESTION)]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_benchmark_items(
            make_df(spark, []), make_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_all_exact_matches_without_shuffle(spark, tables):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    result = queries.benchmark_contamination(spark, tables)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    items = [
        normalise(text)
        for (text,) in fetch_sql_rows("SELECT text FROM benchmark", tables)
    ]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", tables)
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 2
    )
