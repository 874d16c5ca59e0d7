import random
import textwrap

import pytest
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.license_notices import standard_notices
from jobsieve.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    get_executed_plan,
    generate_text,
    fetch_sql_rows,
)

# Texts that are not among the notice templates. All names in them are fictional.
UNSEEN_LICENSE_TEXTS = {
    "Copyright (c) 2031 Velmora Press. ALL RIGHTS RESERVED": "proprietary",
    "Our little parser is released under the MIT licence, so have fun.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Photo by Ilo Venn, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Photo by Ilo Venn, licensed under CC BY 4.0": "CC-BY",
    "The library is distributed under the terms of the GNU Lesser General Public License, version 2.1": "LGPL",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "Licensed under the Velmora Community Licence, Version 2.0.": "unknown",
    "After MIT he got a pilot's license.": "unknown",
    "We reserved a table for all of us.": "unknown",
    "Wir fahren mit dem Rad und mit der Bahn.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(make_df(spark, []))


def test_classifies_standard_and_unseen_notices(spark, model):
    expected = {
        text: family for family, texts in standard_notices().items() for text in texts
    } | UNSEEN_LICENSE_TEXTS
    scanned_df = scan_licenses(make_df(spark, enumerate(expected)), model)
    assert dict(scanned_df.select("text", "license").collect()) == expected


@pytest.mark.parametrize(("width", "line_break"), [(72, "\n"), (76, "\r\n * ")])
def test_detects_line_wrapped_notices(spark, model, width, line_break):
    expected = {
        line_break.join(textwrap.wrap(text, width)): family
        for family, texts in standard_notices().items()
        for text in texts
        if len(text) > width
    }
    docs_df = make_df(spark, enumerate(expected))
    assert (
        dict(scan_licenses(docs_df, model).select("text", "license").collect())
        == expected
    )
    assert (
        dict(
            scan_licenses(docs_df, model, separator="\n")
            .select("text", "license")
            .collect()
        )
        != expected
    )


def test_notices_on_adjacent_lines_are_not_merged(spark, model):
    lines = [
        "// SPDX-License-Identifier: GPL-2.0-only",
        "// Our little parser and all of its tables are released under the MIT License.",
        "// All rights reserved",
    ]
    notices = (
        scan_licenses(make_df(spark, [(1, "\n".join(lines))]), model).first().notices
    )
    assert [(notice.paragraph, notice.family) for notice in notices] == [
        (0, "GPL"),
        (1, "MIT"),
        (2, "proprietary"),
    ]


def test_handles_edge_cases_and_notices_at_end_of_long_text(spark, model):
    long_text = f"{generate_text(random.Random(19), 100_000)} all rights reserved\n\nReleased under the MIT License.\r\n"
    docs_df = make_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    ).withColumn("notices", F.lit(1))
    actual = scan_licenses(docs_df, model).collect()
    assert [(row.license, row.notices) for row in actual[:-2]] == [
        ("unknown", [])
    ] * len(EDGE_CASE_TEXTS)
    assert [
        (notice.paragraph, notice.family, notice.confirmed)
        for notice in actual[-1].notices
    ] == [
        (0, "proprietary", True),
        (2, "MIT", True),
    ]
    assert actual[-1] == actual[-2]
    assert scan_licenses(make_df(spark, []), model).collect() == []


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    row = scan_licenses(
        make_df(spark, [(1, "Is the GNU Affero General any good?")]), model
    ).first()
    assert (
        row.license,
        [(notice.family, notice.confirmed) for notice in row.notices],
    ) == (
        "unknown",
        [("AGPL", False)],
    )


def test_query_matches_substring_search_without_python_udfs_or_shuffles(spark, tables):
    phrases = {
        "MIT": "under the MIT License",
        "Apache": "under the Apache License",
        "GPL": "GNU General Public License",
        "CC-BY-NC": "CC BY-NC",
        "proprietary": "All rights reserved",
    }
    result_df = queries.document_licenses(spark, tables)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", tables):
        matched_families = [
            family
            for family, phrase in phrases.items()
            if phrase.lower() in text.lower()
        ]
        assert rows_by_id[doc_id].license in (matched_families or ["unknown"])
