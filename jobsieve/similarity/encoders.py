"""Add sentence embeddings to postings, from a lookup table or a model that runs on the executors."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.text import strip
from jobsieve.operators.grouping import attach
from jobsieve.settings import SimilaritySettings
from jobsieve.sources.table import Table

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.jobsieve.encoder"

# Adds an ``embedding`` column to postings, null where no embedding is available.
VectorSource = Callable[[DataFrame], DataFrame]
# Encodes texts as a matrix with one row per text, like ``SentenceTransformer.encode``.
Encoder = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class SentenceModel:
    """A model whose embeddings are cached under ``name``. Each task loads it once and encodes texts in batches."""

    name: str
    load: Callable[[], Encoder]
    batch_size: int = 32
    dimensions: int = SimilaritySettings.dimensions


def get_configured_model(
    spark: SparkSession, name: str | None = None, onnx_dir: str | None = None
) -> SentenceModel:
    """The model given here, or else by the setting ``spark.jobsieve.encoder.model`` or ``spark.jobsieve.encoder.onnx``.

    ``name`` is the name or path of a sentence-transformers model, and ``onnx_folder`` that of an exported one. With
    neither, this warns and falls back to hashed words.
    """
    if not (name or onnx_dir):
        name, onnx_dir = (
            spark.conf.get(f"{SETTING_PREFIX}.{suffix}", None)
            for suffix in ("model", "onnx")
        )
    if name:
        return SentenceModel(name, partial(load_sentence_transformer, name))
    if onnx_dir:
        return SentenceModel(onnx_dir, partial(OnnxEncoder, onnx_dir))
    log.warning(
        "No %s.model is set: hashed words find shared wording, but miss reworded duplicates",
        SETTING_PREFIX,
    )
    return hashed_words()


def hashed_words() -> SentenceModel:
    """Return the feature-hashing fallback, which needs no pretrained model."""
    return SentenceModel("hashed-words", HashingEncoder, batch_size=2048)


def load_sentence_transformer(name_or_path: str) -> Encoder:
    """Load a model with the sentence-transformers package, which must be installed on the executors."""
    from sentence_transformers import SentenceTransformer

    return partial(
        SentenceTransformer(name_or_path).encode,
        show_progress_bar=False,
        convert_to_numpy=True,
    )


def embedding_text(description_length: int = 200) -> Column:
    """Build the encoder input from the title and the start of the description, which identifies the actual job."""
    title, description = (
        F.coalesce(strip(F.col(col_name)), F.lit(""))
        for col_name in ("title", "description")
    )
    return strip(
        F.concat(title, F.lit(". "), F.substring(description, 1, description_length))
    )


def encode(text: Column, model: SentenceModel) -> Column:
    """Compute embeddings for a text column. The job fails if the model's output does not have the declared shape."""

    @F.arrow_udf("array<float>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = model.load()
        for texts in batches:
            matrix = np.vstack(
                [
                    encoder(list(chunk))
                    for chunk in batched(texts.to_pylist(), model.batch_size)
                ]
            )
            if matrix.shape != (len(texts), model.dimensions):
                raise ValueError(
                    f"{model.name} gave a {matrix.shape} matrix for {len(texts)} texts, not {model.dimensions} wide"
                )
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * model.dimensions
            yield pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())

    return encode_batches(text)


def vectors_by_id(vectors: DataFrame) -> VectorSource:
    """Return a vector source that looks up each posting in an ``(id, embedding)`` table."""
    return partial(
        attach, table=vectors.select("id", "embedding"), key="id", spread_by="row_id"
    )


def vectors_from_model(cache_table: Table, model: SentenceModel) -> VectorSource:
    """Return a vector source that encodes postings and caches the embeddings so each text is encoded only once."""

    def read_cached_embeddings() -> DataFrame:
        return (
            cache_table.read()
            .where(F.col("model") == model.name)
            .select("text_key", "embedding")
        )

    def add_embeddings(postings_df: DataFrame) -> DataFrame:
        keyed_df = postings_df.withColumn("text_key", F.md5(embedding_text()))
        texts_df = keyed_df.select(
            "text_key", embedding_text().alias("text")
        ).distinct()
        uncached_df = texts_df.join(read_cached_embeddings(), "text_key", "left_anti")
        cache_table.append(
            uncached_df.withColumns(
                {"model": F.lit(model.name), "embedding": encode(F.col("text"), model)}
            )
        )
        return attach(
            keyed_df, read_cached_embeddings(), "text_key", spread_by="row_id"
        ).drop("text_key")

    return add_embeddings


def vectors_from_feature_hashing(cache_table: Table) -> VectorSource:
    """Return ``vectors_from_model`` configured with the feature-hashing encoder."""
    return vectors_from_model(cache_table, hashed_words())


class HashingEncoder:
    """Signed feature hashing of words. Needs no model and captures lexical rather than semantic similarity."""

    def __init__(self, dimensions: int = 384):
        self.dimensions = dimensions

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        words = pd.Series(texts).str.lower().str.findall(r"\w+").explode().dropna()
        signs, feature_indices = np.divmod(
            pd.util.hash_array(words.to_numpy(object)), self.dimensions
        )
        vectors = np.zeros((len(texts), self.dimensions), np.float32)
        np.add.at(
            vectors,
            (words.index, feature_indices.astype(int)),
            np.where(signs % 2, 1, -1),
        )
        return vectors


class OnnxEncoder:
    """A sentence transformer exported to ONNX, such as MiniLM, with mean pooling over all tokens of a text.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` on every executor, e.g. shipped with ``--archives``.
    Texts longer than ``window`` tokens are encoded in multiple chunks.
    """

    def __init__(self, folder: str, window: int = 128):
        import onnxruntime
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/tokenizer.json")
        self._tokenizer.enable_truncation(window)
        self._tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._model = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        chunks_by_text = [
            [encoding, *encoding.overflowing]
            for encoding in self._tokenizer.encode_batch(list(texts))
        ]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        inputs = {
            "input_ids": np.array([chunk.ids for chunk in chunks], np.int64),
            "attention_mask": np.array(
                [chunk.attention_mask for chunk in chunks], np.int64
            ),
            "token_type_ids": np.array([chunk.type_ids for chunk in chunks], np.int64),
        }
        token_embeddings = self._model.run(
            None, {spec.name: inputs[spec.name] for spec in self._model.get_inputs()}
        )[0]
        mask = inputs["attention_mask"][:, :, None]
        offsets = np.cumsum([0, *map(len, chunks_by_text[:-1])])
        sums, counts = (
            np.add.reduceat(values.sum(axis=1), offsets)
            for values in (token_embeddings * mask, mask)
        )
        return sums / np.maximum(counts, 1)
