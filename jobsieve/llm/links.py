"""Cluster similar rows into duplicate groups without materializing the matching pairs.

Each candidate bucket is split into tiles of bounded size, and each task compares one pair of tiles. The task aggregates
its links to one row per node: the local link count and the smallest connected node. A cluster of a million
near-duplicates therefore still requires the comparisons, but does not emit a row for every pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.frames import column_to_numpy, checkpoint_and_cleanup

_NODE_SCHEMA = "struct<unnamed: boolean, id: long, content: long>"
LINKS_SCHEMA = f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, links long"


def make_node_id(id_col: str, content: Column) -> Column:
    """Build a node identifier that tolerates duplicate or null ids. Nodes sort by id, with null ids last."""
    row_id = F.col(id_col).cast("long")
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(content).alias("content"),
    )


def tile_pairs(members: DataFrame) -> DataFrame:
    """Hash rows (node, bucket, tiles) into their bucket's tiles and replicate each to every ``pair`` with its tile.

    ``side`` is -1 or 1 for the two tiles of a pair, and 0 when a tile is paired with itself.
    """
    own_tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    other_tile = F.col("other")
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    )
    pair = F.xxhash64(
        "bucket", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
    )
    return replicated.withColumns(
        {"pair": pair, "side": F.sign(own_tile - other_tile).cast("byte")}
    ).drop("bucket", "tiles", "other")


def sides(pair: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of each tile in a pair, and whether both are the same tile."""
    side = column_to_numpy(pair, "side")
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0), not side.any()


class LinkAccumulator:
    """Accumulates links among the rows (node, copies) of one tile pair as counts and a union-find forest."""

    def __init__(self, pair: pa.RecordBatch):
        self._nodes = pair["node"]
        self._copies = column_to_numpy(pair, "copies")
        self._links = np.zeros(len(pair), np.int64)
        self._by_rank = pc.sort_indices(self._nodes.field("id")).to_numpy()
        self._rank = np.argsort(self._by_rank)
        self._root = np.arange(len(pair))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Link rows ``src[i]`` and ``dst[i]``. Each undirected link must be added only once."""
        for nodes, neighbours in ((src, dst), (dst, src)):
            np.add.at(self._links, nodes, self._copies[neighbours])
        src, dst = self._rank[src], self._rank[dst]
        while (roots_differ := self._root[src] != self._root[dst]).any():
            src = self._root[src[roots_differ]]
            dst = self._root[dst[roots_differ]]
            np.minimum.at(self._root, np.maximum(src, dst), np.minimum(src, dst))
            while (self._root != (grandparents := self._root[self._root])).any():
                self._root = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return one ``LINKS_SCHEMA`` row for each input row with at least one link."""
        linked = np.flatnonzero(self._links)
        roots = self._by_rank[self._root[self._rank[linked]]]
        return pa.record_batch(
            {
                "node": self._nodes.take(linked),
                "root": self._nodes.take(roots),
                "links": self._links[linked],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (node, root), return each non-root node with the smallest node of its component as ``root``.

    Alternates the small-star and large-star operations of Kiveris et al. (2014). Each node connects its smaller
    neighbours to the smallest of them, then every edge is redirected to the smallest neighbour of its lower endpoint.
    Long chains halve in length on each iteration.
    """

    def collect_smaller_neighbours(pairs: DataFrame) -> DataFrame:
        return checkpoint_and_cleanup(
            pairs.groupBy("node").agg(
                F.collect_set("root").alias("below"), F.max("moved").alias("moved")
            )
        )

    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    graph = collect_smaller_neighbours(
        edges.where(F.col("node") != F.col("root")).select(
            *endpoints, F.lit(True).alias("moved")
        )
    )
    min_neighbour = F.array_min("below")
    while not graph.where("moved").isEmpty():
        relinked_node = F.explode(
            F.array_append(F.array_remove("below", min_neighbour), F.col("node"))
        )
        stars = graph.select(
            relinked_node.alias("node"),
            min_neighbour.alias("low"),
            (F.size("below") > 1).alias("moved"),
        )
        parents = graph.select(
            F.col("node").alias("low"), min_neighbour.alias("parent")
        )
        updates = {
            "root": F.coalesce("parent", "low"),
            "moved": F.col("moved") | F.col("parent").isNotNull(),
        }
        graph = collect_smaller_neighbours(
            stars.join(parents, "low", "left").withColumns(updates)
        )
    return graph.select("node", min_neighbour.alias("root"))


def assign_components(
    df: DataFrame, distinct_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the component ``root`` for each row (node, fingerprint).

    ``distinct_df`` has one representative row (fingerprint, node, copies) per fingerprint, and ``links`` connects those
    representatives. A row with a null fingerprint forms a singleton component.
    """
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = distinct_df.join(link_counts, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    # Checkpoint so that both sides of the final join are plain shuffles, which lets AQE split skewed partitions.
    components = checkpoint_and_cleanup(
        components.select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    singletons = df.where(F.col("fingerprint").isNull()).select(
        "node", F.lit(0).cast("long"), "node"
    )
    return (
        df.join(components, "fingerprint")
        .select("node", "n_links", "root")
        .union(singletons)
    )
