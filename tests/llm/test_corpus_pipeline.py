import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobsieve.llm import bpe, queries
from jobsieve.sources.dataset import load
from jobsieve.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    generate_words,
    get_executed_plan,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "score",
    "n_words",
    "others",
    "matches",
    "key",
    "with.dot",
)


def write_tables(spark, folder, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    ).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(25)
    clean_texts = {n: generate_text(rng, rng.randint(150, 400)) for n in range(40)}
    low_quality_texts = {
        n: "$$ ".join(generate_words(rng, 1) * 200) for n in range(100, 115)
    }
    benchmark_item = generate_text(rng, 30)
    unique_text = generate_text(rng, 150)
    overlapping_texts = {
        200: clean_texts[0],
        201: f"{clean_texts[1]} extra",
        202: f"{' '.join(clean_texts[2].split()[:60])} {unique_text}",
        203: " ".join(clean_texts[3].split()[:100]),
        204: f"{generate_text(rng, 150)} {benchmark_item}",
    }
    labels = [*((n, 1) for n in range(30)), *((n, 0) for n in range(100, 110))]
    folder = write_tables(
        spark,
        tmp_path,
        [
            *(clean_texts | low_quality_texts | overlapping_texts).items(),
            (5, clean_texts[5]),
        ],
        labels,
        [benchmark_item],
    )
    result = bpe.decode(
        corpus_pipeline.run(spark, folder), queries.multilingual_vocabulary()
    )
    assert sorted((row.doc_id, row.decoded.decode()) for row in result.collect()) == [
        *clean_texts.items(),
        (202, unique_text),
    ]
    assert collect_by_id(result)[202].n_chars == len(unique_text)


@pytest.mark.parametrize(
    "texts", [[], [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]], ids=["empty", "odd"]
)
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path, texts):
    folder = write_tables(spark, tmp_path, texts, [], [])
    docs = load(spark, folder, "documents")
    expected = collect_by_id(docs)
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result = transform(spark, docs, folder)
        assert get_executed_plan(result).count("ArrowEvalPython") <= 1
        docs = stage(result)
        assert collect_by_id(docs) == expected
    assert corpus_pipeline.encode_tokens(spark, docs, folder).count() == len(texts)
