"""Tests for column expressions. The malformed JSON and timestamps are synthetic."""

import json
import random
import time
from decimal import Decimal

from pyspark.sql import functions as F

from jobsieve.functions import instants, json_text, numbers, text
from jobsieve.session import create_local_df


def evaluate_expression(spark, expression, inputs) -> dict:
    df = create_local_df(
        spark, ({"text": value} for value in inputs), {"text": "string"}
    )
    return dict(df.select("text", expression(F.col("text"))).collect())


def test_parse_instant_accepts_only_iso_8601_and_normalizes_to_utc(spark):
    cases = {
        "2026-05-01T08:00:00.123456789Z": "2026-05-01T08:00:00.123456+00:00",
        "2026-05-01T08:00:00-03:00": "2026-05-01T11:00:00+00:00",
        "2026-05-01 08:00:00,5": "2026-05-01T08:00:00.5+00:00",
        "2026-05-01T08:30+0530": "2026-05-01T03:00:00+00:00",
        "20260501T083000+01": "2026-05-01T07:30:00+00:00",
        "2026-05-01": "2026-05-01T00:00:00+00:00",
        **dict.fromkeys(
            [
                "2026",
                "08:00:00",
                "now",
                "2026-02-30T08:00:00Z",
                "31/05/2026 08:00",
                "",
                None,
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark,
            lambda value: instants.format_timestamp(instants.parse_instant(value)),
            cases,
        )
        == cases
    )


def test_strip_tags_removes_only_tags(spark):
    cases = {
        "<b>a</b><i\n>b</i> &amp;": "ab &amp;",
        "a < b": "a < b",
        "<a<b>c> d <e": "c> d <e",
        "$1<p>": "$1",
    }
    assert evaluate_expression(spark, text.strip_tags, cases) == cases


def test_strip_tags_runs_in_linear_time_on_unclosed_brackets(spark):
    pathological_input = "<p>" + "<" * 1_000_000
    start_time = time.monotonic()
    assert evaluate_expression(spark, text.strip_tags, [pathological_input]) == {
        pathological_input: pathological_input[3:]
    }
    assert time.monotonic() - start_time < 60


def test_skills_match_whole_words_and_may_contain_punctuation(spark):
    cases = {
        "T-SQL, sql and C++": ["sql", "c++"],
        "NoSQL sql_ ésql": [],
        "Power BI/Java": ["power bi", "java"],
    }
    assert (
        evaluate_expression(
            spark,
            lambda title: text.find_whole_words(
                title, ["sql", "C++", "power bi", "java"]
            ),
            cases,
        )
        == cases
    )


def test_is_object_accepts_only_a_single_strict_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"error": "x", "value": 1, "unused": []}',
    ]
    malformed = [
        "{} x",
        "{}{}",
        "{}}",
        "{}]",
        '{},"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\t"}',
    ]
    expected = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys([*malformed, "[]", "", None], False),
    }
    assert evaluate_expression(spark, json_text.is_object, expected) == expected


def test_objects_in_array_preserves_positions_and_returns_null_for_non_objects(spark):
    cases = {
        '[1, {"a": "{"}, "{}", "\\u007b}", null, [{}]]': [
            None,
            '{"a":"{"}',
            None,
            None,
            None,
            None,
        ],
        "{}": None,
    }
    assert evaluate_expression(spark, json_text.objects_in_array, cases) == cases


def test_field_types_keeps_last_type_for_duplicate_keys(spark):
    record = '{"a": 1, "b\\":": "\\\\", "a": "true", "c": {"d": 1, "d": 2}}'
    actual = evaluate_expression(spark, json_text.field_types, [record])[record]
    assert sorted(map(tuple, actual)) == [
        ("a", "string"),
        ('b":', "string"),
        ("c", "object"),
    ]


def test_extract_extra_fields_preserves_types_and_unparseable_text(spark):
    record = '{"id": 1, "n": 2.5, "s": "2", "z": null, "o": {"x": [true]}}'
    actual = evaluate_expression(
        spark,
        lambda value: json_text.extract_extra_fields(value, ["id"]),
        [record, "{oops"],
    )
    assert json.loads(actual[record]) == {
        "n": 2.5,
        "s": "2",
        "z": None,
        "o": {"x": [True]},
    }
    assert json.loads(actual["{oops"]) == {"_unparsed": "{oops"}


def test_ratios_round_half_up_exactly_even_for_large_counts(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (2675, 1000): "2.68",
        (10**12 - 1, 8 * 10**12): "0.12",
    }
    ratios_df = spark.range(1).select(
        *(
            numbers.rounded_ratio(F.lit(numerator), F.lit(denominator))
            for numerator, denominator in cases
        )
    )
    assert list(ratios_df.first()) == [Decimal(expected) for expected in cases.values()]


def test_objects_in_array_matches_python_parser_on_fuzzed_json(spark):
    choice = random.Random(1).choice
    valid_json = (
        '[{"a": [1, -2.5e3, null], "b\\"": {"c": "\\u00e9 }"}}, "{}", true, {}]'
    )

    def mutate_json() -> str:
        pos = choice(range(len(valid_json)))
        return (
            valid_json[:pos]
            + choice(["", "/**/", "NaN", *",:{}[]\"'\\ \n\x00x+.0"])
            + valid_json[pos + choice([0, 1, 5]) :]
        )

    def parse_objects(document: str) -> list | None:
        try:
            value = json.loads(document, parse_constant=int)
        except ValueError:
            return None
        return (
            [entry if isinstance(entry, dict) else None for entry in value]
            if isinstance(value, list)
            else None
        )

    for document, entries in evaluate_expression(
        spark, json_text.objects_in_array, {mutate_json() for _ in range(5_000)}
    ).items():
        assert (
            entries and [entry and json.loads(entry) for entry in entries]
        ) == parse_objects(document), document
