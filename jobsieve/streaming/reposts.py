"""Detect reposts: postings with a new id that are near-duplicates of a posting from any earlier batch."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.operators.grouping import (
    keep_highest,
    keep_lowest,
    lookup_join,
    prefilter_by_key_hash,
    union_by_name,
)
from jobsieve.schemas import REPOSTS
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import selections
from jobsieve.similarity.encoders import VectorSource
from jobsieve.similarity.hashing import Hashing, build_bucket_entries, find_lsh_edges
from jobsieve.similarity.vectors import pack
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import materialize
from jobsieve.streaming import runner

# LSH keys are sized for the id count rounded up to a power of this factor, and recomputed only when that is exceeded.
_GROWTH_FACTOR = 16


def detect_reposts(
    silver: DataFrame,
    vectors: VectorSource,
    lake: Lake,
    settings: SimilaritySettings = SimilaritySettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Append a repost record for each new posting that is similar to one first seen in a strictly earlier batch.

    Postings must arrive in batch order. Every id is stored, but only the first with a given vector direction
    keeps its vector and takes part in the similarity search; later duplicates are matched by digest alone. LSH keys
    are persisted, so each micro-batch hashes only its new postings.
    """

    def process_batch(postings: DataFrame, label: str) -> None:
        seen_df = lake.seen_vectors.read()
        packed_df = materialize(
            _pack_unseen_postings(postings, seen_df, vectors, settings.dimensions)
        )
        new_vectors = materialize(_with_originals(packed_df, seen_df))
        hashing = _fit_stored_keys(
            lake, seen_df.count() + new_vectors.count(), settings
        )
        new_keys = materialize(_compute_hash_keys(new_vectors, hashing))
        # Write reposts first: once the ids are marked as seen, a retried micro-batch finds no new postings.
        lake.reposts.append(
            _find_reposts(new_vectors, new_keys, lake, hashing, settings), label
        )
        lake.seen_keys.append(new_keys, label)
        lake.seen_vectors.append(new_vectors, label)

    return runner.start(
        silver.where(F.col("id").isNotNull()), lake, "reposts", process_batch, every
    )


def _pack_unseen_postings(
    postings: DataFrame, seen_df: DataFrame, vectors: VectorSource, dimensions: int
) -> DataFrame:
    earliest_df = keep_lowest(postings, ["id"], ["batch_date", "row_id"])
    unseen_df = materialize(
        earliest_df.join(
            prefilter_by_key_hash(seen_df, postings, ["id"]), "id", "left_anti"
        )
    )
    embeddings = vectors(unseen_df).select(
        "id", F.col("batch_date").alias("first_batch"), "embedding"
    )
    return pack(embeddings, dimensions, sketched=True)


def _with_originals(packed_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Add ``original``, the earliest posting with the same direction. Only originals keep their vector and sketch."""
    new_df = packed_df.where(F.col("direction").isNotNull())
    combined_df = _union_seen_and_new(
        prefilter_by_key_hash(seen_df, new_df, ["direction"]), new_df
    )
    # Break ties within a batch in favor of new ids, because only new ids are used as search queries.
    candidates = combined_df.select(
        "direction", F.struct("first_batch", "passive", "id").alias("original")
    )
    joined_df = lookup_join(
        new_df,
        candidates.groupBy("direction").agg(F.min("original").alias("original")),
        ["direction"],
    )
    is_original = F.col("id") == F.col("original.id")
    return joined_df.withColumns(
        {name: F.when(is_original, F.col(name)) for name in ("vector", "sketch")}
    )


def _union_seen_and_new(seen_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_by_name(
        seen_df.withColumn("passive", F.lit(True)),
        new_df.withColumn("passive", F.lit(False)),
    )


def _fit_stored_keys(lake: Lake, num_ids: int, settings: SimilaritySettings) -> Hashing:
    hashing = Hashing.sized_for(
        _GROWTH_FACTOR ** math.ceil(math.log(max(num_ids, 1), _GROWTH_FACTOR)), settings
    )
    stored_params = lake.seen_keys.read().select("bits", F.size("table_keys")).first()
    if stored_params and tuple(stored_params) not in {
        (tables.bits, tables.count) for tables in hashing.tables.values()
    }:
        lake.seen_keys.replace(_compute_hash_keys(lake.seen_vectors.read(), hashing))
    return hashing


def _compute_hash_keys(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    return hashing.index(
        vectors.where(F.col("sketch").isNotNull()).select(
            F.col("id").alias("key"), "sketch"
        )
    )


def _find_reposts(
    new_vectors: DataFrame,
    new_keys: DataFrame,
    lake: Lake,
    hashing: Hashing,
    settings: SimilaritySettings,
) -> DataFrame:
    new_entries = build_bucket_entries(new_keys)
    entries = _union_seen_and_new(
        prefilter_by_key_hash(
            build_bucket_entries(lake.seen_keys.read()), new_entries, ["bucket"]
        ),
        new_entries,
    )
    originals = union_by_name(lake.seen_vectors.read(), new_vectors).where(
        F.col("sketch").isNotNull()
    )
    vectors = originals.select(
        F.col("id").alias("key"), "first_batch", "vector", "sketch"
    )
    select_closest = partial(
        selections.closest_earlier, settings.threshold, "first_batch"
    )
    edges = find_lsh_edges(entries, vectors, [], select_closest, hashing, settings)
    joined_df = lookup_join(
        new_vectors.select(
            "id", "first_batch", "original", F.col("original.id").alias("key")
        ),
        keep_highest(edges, ["key"], ["cosine", "other_key"]),
        ["key"],
    )
    is_later_duplicate = F.col("original.first_batch") < F.col("first_batch")
    candidates = joined_df.withColumns(
        {
            "earlier_id": F.when(is_later_duplicate, F.col("key")).otherwise(
                F.col("other_key")
            ),
            "cosine": F.when(is_later_duplicate, 1.0).otherwise(F.col("cosine")),
        }
    )
    return candidates.where(F.col("earlier_id").isNotNull()).select(*REPOSTS)
