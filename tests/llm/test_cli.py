import random

import pytest
from pyspark.errors import AnalysisException

from jobsieve.llm import bpe, cli, queries
from tests.llm.corpus import collect_by_id, make_df, generate_text


def test_jobs_write_texts_and_tokens_and_refuse_to_overwrite(spark, tmp_path):
    passage = generate_text(random.Random(31), 20)
    texts = {1: passage, 2: f"{passage} and more"}
    make_df(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")

    def run_and_read_output(job):
        cli.main([job, str(tmp_path), f"{tmp_path}/{job}"], spark)
        return spark.read.parquet(f"{tmp_path}/{job}")

    assert dict(
        run_and_read_output("cut-passages").select("doc_id", "text").collect()
    ) == {1: passage, 2: "and more"}
    decoded = collect_by_id(
        bpe.decode(run_and_read_output("encode"), queries.multilingual_vocabulary())
    )
    assert {doc_id: row.decoded.decode() for doc_id, row in decoded.items()} == texts
    with pytest.raises(AnalysisException, match="already exists"):
        run_and_read_output("encode")
