"""Cluster semantic duplicates as connected components of the posting similarity graph."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.gold import skill_mentions
from jobsieve.operators.grouping import max_group_size, lookup_join
from jobsieve.settings import SKILLS, SimilaritySettings
from jobsieve.similarity import search, selections
from jobsieve.similarity.encoders import VectorSource
from jobsieve.sources.scratch import materialize

# Maximum edges per batch to process in a single task: 20 MB of input.
MAX_EDGES_PER_TASK = 1_000_000


def find_duplicate_clusters(
    silver_df: DataFrame,
    vector_source: VectorSource,
    settings: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Assign each posting to a duplicate cluster within its batch.

    ``cluster_id`` is the cluster's lowest ``row_id``, and ``is_canonical`` marks its most recently ingested row.
    """
    vectors = search.prepare_batch_vectors(
        silver_df, vector_source, settings, "ingested_at"
    )
    selector = partial(selections.spanning_links, settings.threshold)
    components_df = connected_components(
        search.find_edges(vectors, selector, settings.threshold, settings)
    )
    joined_df = lookup_join(vectors.members(), components_df, ["batch_date", "point"])
    members_df = materialize(
        joined_df.select(
            "row_id",
            "batch_date",
            "ingested_at",
            F.coalesce("family", "point").alias("family"),
        )
    )
    cluster_stats_df = members_df.groupBy("batch_date", "family").agg(
        F.min("row_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.max_by("row_id", F.struct("ingested_at", "row_id")).alias("newest"),
    )
    return lookup_join(members_df, cluster_stats_df, ["batch_date", "family"]).select(
        "row_id",
        "batch_date",
        "cluster_id",
        "cluster_size",
        (F.col("row_id") == F.col("newest")).alias("is_canonical"),
    )


def compute_skill_demand(
    silver_df: DataFrame, clusters_df: DataFrame, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Count mentions of each skill per batch, before and after deduplicating to canonical postings."""
    mentions_df = skill_mentions(silver_df, skills).join(
        clusters_df, ["batch_date", "row_id"]
    )
    counts_df = mentions_df.groupBy("batch_date", "skill").agg(
        F.count("*").alias("mentions"),
        F.count_if("is_canonical").alias("distinct_mentions"),
    )
    return counts_df.withColumn(
        "repost_share",
        (F.col("mentions") - F.col("distinct_mentions")) / F.col("mentions"),
    )


def connected_components(
    input_edges_df: DataFrame, task_limit: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(batch_date, point, family)`` for each vertex in the edge list ``(batch_date, key, other_key)``.

    While any batch has more than ``task_limit`` edges, the graph is reduced by randomized contraction
    (Bögeholz, Brand and Todor, 2020), which takes a logarithmic number of iterations even on a long chain.
    The remaining edges of each batch are then processed in a single task.
    """
    edges = materialize(input_edges_df.select("batch_date", "key", "other_key"))
    leader_mappings: list[DataFrame] = []
    while max_group_size(edges, ["batch_date"]) > task_limit:
        leader_mappings.append(
            materialize(_assign_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    components_df = edges.groupBy("batch_date").applyInArrow(
        _compute_local_components, "batch_date date, point bigint, family bigint"
    )
    for leaders_df in reversed(leader_mappings):
        joined_df = lookup_join(
            leaders_df,
            components_df.withColumnRenamed("point", "leader"),
            ["batch_date", "leader"],
        )
        components_df = materialize(
            joined_df.select(
                "batch_date", "point", F.coalesce("family", "leader").alias("family")
            )
        )
    return components_df


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex a ``leader``: the vertex with the lowest hash among itself and its neighbors."""

    def hash_vertex(col_name: str) -> Column:
        return F.xxhash64(col_name, F.lit(seed))

    endpoints_df = edges.select(
        "batch_date",
        F.when(hash_vertex("key") < hash_vertex("other_key"), F.col("key"))
        .otherwise(F.col("other_key"))
        .alias("leader"),
        F.explode(F.array("key", "other_key")).alias("point"),
    )
    return endpoints_df.groupBy("batch_date", "point").agg(
        F.min_by("leader", hash_vertex("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("key", "other_key"):
        joined_df = lookup_join(
            edges,
            leaders_df.withColumnRenamed("point", endpoint),
            ["batch_date", endpoint],
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    ordered_endpoints = [
        F.least("key", "other_key").alias("key"),
        F.greatest("key", "other_key").alias("other_key"),
    ]
    return (
        edges.where(F.col("key") != F.col("other_key"))
        .select("batch_date", *ordered_endpoints)
        .distinct()
    )


def _compute_local_components(edges: pa.Table) -> pa.Table:
    vertices, vertex_indices = np.unique(
        np.concatenate([edges["key"], edges["other_key"]]), return_inverse=True
    )
    labels = selections.label_components(*np.split(vertex_indices, 2), len(vertices))
    batch_dates = pa.repeat(edges["batch_date"][0], len(vertices))
    return pa.table(
        {"batch_date": batch_dates, "point": vertices, "family": vertices[labels]}
    )
