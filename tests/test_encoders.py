import sys
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from jobsieve.queries.similarity import (
    embed_texts,
    embedding_text,
    sentence_model_duplicates,
)
from jobsieve.similarity import encoders
from tests.support import collect_column, silver


def make_byte_count_loader(dimensions: int = 384):
    """Return a loader for a stub model that encodes each text as a histogram of its bytes."""
    return lambda: lambda texts: np.array(
        [np.bincount(list(text.encode()), minlength=dimensions) for text in texts]
    )


def test_custom_model_embeds_each_posting_and_rerun_uses_cache(spark, awkward, lake):
    texts = collect_column(embedding_text(spark, awkward), "text")
    expected = [
        [text.encode().count(byte) for byte in range(256)] + [0] * 128 for text in texts
    ]
    for loader in (make_byte_count_loader(), lambda: lambda texts: 1 / 0):
        assert (
            collect_column(
                embed_texts(
                    spark, awkward, encoders.SentenceModel("bytes", loader), lake
                ),
                "embedding",
            )
            == expected
        )


def test_rejects_model_with_wrong_embedding_dimension(spark, awkward):
    with pytest.raises((PySparkException, Py4JJavaError), match="not 384 wide"):
        embed_texts(
            spark,
            awkward,
            encoders.SentenceModel("narrow", make_byte_count_loader(300)),
        )


def test_loads_configured_model_and_warns_on_fallback(spark, monkeypatch, caplog):
    session = spark.newSession()
    assert (
        encoders.get_configured_model(session).name == "hashed-words"
        and "miss reworded duplicates" in caplog.text
    )

    caplog.clear()
    session.conf.set("spark.jobsieve.encoder.model", "mini")
    stub_module = SimpleNamespace(
        SentenceTransformer=lambda name: SimpleNamespace(
            encode=lambda texts, **_: [name, *texts]
        )
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    assert (
        encoders.get_configured_model(session).load()(["text"]) == ["mini", "text"]
        and not caplog.text
    )


def test_detects_duplicates_by_embedding_rather_than_wording(spark, tmp_path):
    postings_df = silver(
        spark,
        *(
            {"title": title, "description": ""}
            for title in ("listen", "silent", "quacky")
        ),
    )
    postings_df.write.parquet(f"{tmp_path}/silver_postings.parquet")
    result_df = sentence_model_duplicates(
        spark, str(tmp_path), encoders.SentenceModel("bytes", make_byte_count_loader())
    )
    assert sorted(result_df.select("row_id", "neighbor_row_id", "model").collect()) == [
        (1, 2, "bytes"),
        (2, 1, "bytes"),
        (3, None, "bytes"),
    ]


def test_hashing_encoder_similarity_reflects_word_overlap():
    text = "Data Engineer. Build and run the pipelines that feed our warehouse with Spark and Airflow"
    vectors = encoders.HashingEncoder()(
        [text, f"Senior {text.upper()}!", "Cook. Prepare soup for guests"]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        unit_vectors[0] @ unit_vectors[1] > 0.92
        and abs(unit_vectors[0] @ unit_vectors[2]) < 0.3
    )


def test_embeddings_are_batched_and_cached_per_model(spark, lake):
    def embed(df, model_name: str, run_id: int) -> list:
        def load_encoder():
            return lambda texts: np.array([[run_id, len(texts)]] * len(texts))

        vector_source = encoders.vectors_from_model(
            lake.embeddings,
            encoders.SentenceModel(model_name, load_encoder, 2, dimensions=2),
        )
        return collect_column(vector_source(df), "embedding")

    initial_embeddings = embed(
        silver(spark, *({"title": title} for title in "aabcde")), "one", 1
    )
    assert (
        max(batch_size for _, batch_size in initial_embeddings) == 2
        and lake.embeddings.read().count() == 5
    )
    incremental_df = silver(spark, {"title": "a"}, {"title": "f"})
    assert [run_id for run_id, _ in embed(incremental_df, "one", 2)] == [1, 2]
    assert [run_id for run_id, _ in embed(incremental_df, "other", 3)] == [3, 3]


def test_onnx_encoder_mean_pools_all_tokens_and_ignores_padding(tmp_path, monkeypatch):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[PAD]": 0, "a": 1, "b": 2}, "[PAD]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    one_hot_model = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [np.eye(3)[inputs["input_ids"]]],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: one_hot_model)
    assert encoders.OnnxEncoder(str(tmp_path), window=3)(["a b b b", "a"]).tolist() == [
        [0, 0.25, 0.75],
        [0, 1, 0],
    ]
