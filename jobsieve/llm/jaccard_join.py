"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Convert each text to a set of word shingles and deduplicate identical sets.
2. In each run, bucket every set twice, each time by a shingle sampled from it. Two sets sample the same shingle with
   probability equal to their Jaccard similarity. Split large buckets recursively until they are small or too similar to
   benefit from splitting. Independent runs, executed in the same Spark jobs, raise recall to the target.
3. Compare all pairs in each final bucket: filter candidates on short sketches, then verify them exactly on their texts.
   A pair that shares several buckets is compared only in the first, so each link is counted once.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import from_lists, pack_rows, to_lists, unpack_rows
from jobsieve.llm.frames import (
    compute_arrow_columns,
    map_groups,
    checkpoint_and_cleanup,
    as_string,
)
from jobsieve.llm.links import (
    LINKS_SCHEMA,
    LinkAccumulator,
    assign_components,
    make_node_id,
    sides,
    tile_pairs,
)
from jobsieve.llm.shingles import SKETCH_SIZE, Sets, count_sketch_matches

_BRANCHES = 2
_SKETCH_SCHEMA = "fingerprint binary, size long, samples array<long>, sketch binary"
_CANDIDATE_COLUMNS = ["pair", "side", "node", "copies", "earlier"]


@dataclass(frozen=True)
class ChosenPathJoin:
    """Link texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace and A-Z is lowercased. There are no false positives. A pair exactly at the
    threshold is found with probability at least ``recall``, and more similar pairs with higher probability. Buckets of
    up to ``bucket_sets`` sets are not split further. Tiles are capped at roughly ``tile_sets`` sets or
    ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    bucket_sets: int = 512
    tile_sets: int = 1024
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not (
            0.6 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must be from 0.6 to 1, recall between 0 and 1, and a shingle at least one word"
            )

    @property
    def least_agreements(self) -> int:
        """Minimum sketch matches for a pair to be verified exactly. Uses half of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 2, side="right"
            )
        )

    @property
    def runs(self) -> int:
        """Number of runs needed to stay within the other half of the false-negative budget at any split depth.

        A pair that matches on a fraction s of its sketch shares a bucket in each of two branches with probability s.
        The extinction probability of this branching process is ((1 - s) / s)^2.
        """
        match_rate = np.maximum(np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE, 0.5)
        branch_miss_probs = 1 - self.threshold * (
            1 - ((1 - match_rate) / match_rate) ** 2
        )
        for num_runs in range(1, 65):
            if (
                self._agreement_odds() @ branch_miss_probs ** (_BRANCHES * num_runs)
                <= (1 - self.recall) / 2
            ):
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    def classes(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_links`` to other rows, ``class_id`` and ``kept`` for each row of ``docs``.

        ``class_id`` is the smallest id in the row's connected component, and ``kept`` flags the row with that id. Texts
        shorter than one shingle link to texts with the same words. Null and blank texts are never linked. Duplicate
        rows link to each other and get the same result. Null ids sort last.
        """
        return self._classify(docs, id_col, text_col).select(
            F.col("node.id").alias(id_col),
            "n_links",
            F.col("root.id").alias("class_id"),
            (F.col("node") == F.col("root")).alias("kept"),
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the ``kept`` row of each connected component unchanged, deduplicated by id and text."""
        duplicates = (
            self._classify(docs, id_col, text_col)
            .where(F.col("node") != F.col("root"))
            .select("node")
            .distinct()
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            make_node_id(id_col, as_string(text_col)).alias("node"),
        )
        return (
            keyed_docs.dropDuplicates(["node"])
            .join(duplicates, "node", "left_anti")
            .select("row.*")
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of sketch matches for a pair exactly at the threshold."""
        similarity, size = self.threshold, SKETCH_SIZE
        return np.array(
            [
                math.comb(size, n) * similarity**n * (1.0 - similarity) ** (size - n)
                for n in range(size + 1)
            ]
        )

    def _classify(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        texts = docs.select(
            make_node_id(id_col, as_string(text_col)).alias("node"),
            as_string(text_col).alias("text"),
        )
        sketched = checkpoint_and_cleanup(self._sketch(texts))
        by_fingerprint = sketched.dropna(subset="fingerprint").groupBy("fingerprint")
        first_aggs = (
            F.first(column).alias(column) for column in ("size", "samples", "sketch")
        )
        sets = checkpoint_and_cleanup(
            by_fingerprint.agg(
                F.min("node").alias("node"), F.count("*").alias("copies"), *first_aggs
            )
        )

        pairs = tile_pairs(self._memberships(sets))
        sketch_filter = partial(
            _filter_candidates, least_agreements=self.least_agreements
        )
        candidates = checkpoint_and_cleanup(
            map_groups(
                pairs,
                "pair",
                sketch_filter,
                pairs.select(_CANDIDATE_COLUMNS).schema.toNullable(),
            )
        )
        links = map_groups(
            candidates.join(texts.dropDuplicates(["node"]), "node"),
            "pair",
            self._verify,
            LINKS_SCHEMA,
        )
        return assign_components(sketched, sets, checkpoint_and_cleanup(links))

    def _sketch(self, texts: DataFrame) -> DataFrame:
        num_samples = _BRANCHES * self.runs

        def sketch_batch(batch: pa.Array) -> dict:
            sets = Sets.of_shingles(batch, self.shingle_words)
            return {
                "fingerprint": pack_rows(sets.fingerprints()),
                "size": sets.sizes,
                "samples": to_lists(
                    sets.samples(num_samples).view(np.int64).ravel(),
                    np.arange(len(batch) + 1) * num_samples,
                ),
                "sketch": pack_rows(sets.sketches()),
            }

        sketched = texts.withColumns(
            compute_arrow_columns(sketch_batch, _SKETCH_SCHEMA, F.col("text"))
        ).drop("text")
        return sketched.withColumn(
            "fingerprint", F.when(F.col("size") > 0, F.col("fingerprint"))
        )

    def _memberships(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and final bucket, with its sketch and ``earlier`` buckets (ordered largest first)."""
        leaf = F.struct((-F.col("members")).alias("order"), "bucket", "tiles")
        leaves = (
            self._final_buckets(sets)
            .groupBy("node")
            .agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
        )
        memberships = leaves.join(sets, "node").select(
            "*", F.posexplode("leaves").alias("place", "leaf")
        )
        earlier_buckets = F.slice("leaves.bucket", 1, F.col("place")).alias("earlier")
        return memberships.select(
            "node", "copies", "sketch", earlier_buckets, "leaf.bucket", "leaf.tiles"
        )

    def _final_buckets(self, sets: DataFrame) -> DataFrame:
        """Split the buckets of all runs breadth-first and return the leaves as (node, bucket, members, tiles) rows."""
        level = sets.select(
            "node",
            "size",
            F.explode("samples").alias("bucket"),
            F.lit(math.inf).alias("before"),
        )
        leaf_dfs = []
        while True:
            bucket_stats = checkpoint_and_cleanup(self._measure(level))
            memberships = level.drop("before").join(bucket_stats, "bucket")
            is_last_level = bucket_stats.where("splits").isEmpty()
            memberships = (
                memberships if is_last_level else checkpoint_and_cleanup(memberships)
            )
            leaf_dfs.append(
                memberships.where(~F.col("splits")).select(
                    "node", "bucket", "members", "tiles"
                )
            )
            if is_last_level:
                return reduce(DataFrame.union, leaf_dfs)

            parents = memberships.where("splits")
            if "sketch" not in parents.columns:
                parents = parents.join(sets.select("node", "sketch"), "node")
            branches = [
                F.xxhash64("bucket", F.lit(branch)) for branch in range(_BRANCHES)
            ]
            offsets = [
                2 * F.pmod(branch, F.lit(SKETCH_SIZE)).cast("int") + 1
                for branch in branches
            ]
            children = [
                F.xxhash64(branch, F.substring("sketch", offset, 2))
                for branch, offset in zip(branches, offsets, strict=True)
            ]
            child = F.explode(F.array(*children)).alias("bucket")
            level = checkpoint_and_cleanup(
                parents.select(
                    "node", "size", "sketch", child, F.col("members").alias("before")
                )
            )

    def _measure(self, level: DataFrame) -> DataFrame:
        """Return buckets with at least two ``members``, along with their ``tiles`` count and ``splits`` flag."""
        bucket_stats = level.groupBy("bucket", "before").agg(
            F.count("*").alias("members"),
            F.sum("size").alias("shingles"),
            F.bit_xor(F.xxhash64("node")).alias("who"),
        )
        num_members = F.col("members")
        # Two branches that each keep a fraction s of a bucket keep 2 s^2 of its pairs, so split only if 2 s^2 < 1.
        should_split = (num_members > self.bucket_sets) & (
            num_members < F.col("before") / math.sqrt(_BRANCHES)
        )
        num_tiles = F.ceil(
            F.greatest(
                num_members / self.tile_sets, F.col("shingles") / self.tile_shingles
            )
        )
        # Most runs put a near-duplicate pair in its own bucket, so deduplicate final buckets with identical members.
        dedup_key = (
            F.when(should_split, F.col("bucket")).otherwise(F.col("who")).alias("same")
        )
        grouped = bucket_stats.where(num_members > 1).groupBy(
            dedup_key, "members", should_split.alias("splits"), num_tiles.alias("tiles")
        )
        return grouped.agg(F.min("bucket").alias("bucket")).drop("same")

    def _verify(self, pair: pa.RecordBatch) -> pa.RecordBatch:
        left, right, compare_mask = _uncompared_pairs(pair)
        sets = Sets.of_shingles(pair["text"], self.shingle_words)
        overlap = sets.shared(left, right)
        left_matches, right_matches = np.nonzero(
            compare_mask
            & (
                overlap / (sets.sizes[left, None] + sets.sizes[right] - overlap)
                >= self.threshold
            )
        )
        accumulator = LinkAccumulator(pair)
        accumulator.add(left[left_matches], right[right_matches])
        return accumulator.rows()


def _filter_candidates(pair: pa.RecordBatch, least_agreements: int) -> pa.RecordBatch:
    """Return the sets in a tile pair that have at least one candidate match based on their sketches."""
    left, right, compare_mask = _uncompared_pairs(pair)
    row_mask = compare_mask.any(axis=1)
    col_mask = compare_mask.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    sketches = unpack_rows(pair["sketch"], np.uint16, SKETCH_SIZE)
    is_candidate = compare_mask[np.ix_(row_mask, col_mask)] & (
        count_sketch_matches(sketches[left], sketches[right]) >= least_agreements
    )
    return pair.select(_CANDIDATE_COLUMNS).take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    )


def _uncompared_pairs(
    pair: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both tiles and a mask of the pairs that share no earlier bucket."""
    left, right, same_tile = sides(pair)
    earlier_buckets = Sets(*from_lists(pair["earlier"]))
    compare_mask = (
        earlier_buckets.shared(left, right) == 0
        if len(earlier_buckets.members)
        else np.ones((len(left), len(right)), bool)
    )
    return left, right, np.triu(compare_mask, 1) if same_tile else compare_mask
