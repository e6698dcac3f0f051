"""Candidate pair generation using an LSH forest over MinHash signatures.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
Each set has one label of MinHash digits per tree, and a tree is represented by its sorted labels. A
longer common prefix indicates more similar sets. A *region* is an LSH bucket: the labels that match
up to the minimum depth. Within a region the depth adapts: a prefix grows until few labels share it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    substring,
    xxhash64,
)

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_texts,
    mix64,
    sizes_to_offsets,
    sliding_minimum,
)
from marquee.llm.documents import prefilter_by_keys
from marquee.operators.joins import lookup_join
from marquee.storage.scratch import materialize

MISS_RATE = 1e-5
MAX_TREES = 64
PREFERRED_DEPTH = 6


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. A label is a one-byte tree index followed by ``max_depth`` digits."""

    trees: int
    min_depth: int
    max_depth: int = 12
    leaf_size: int = 8
    neighbours: int = 2

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float = MISS_RATE) -> "Forest":
        """Size a forest so sets at the threshold share no region with probability <= ``miss_rate``."""
        for depth in range(PREFERRED_DEPTH, 0, -1):
            tree_miss_rate = max(1 - threshold**depth, miss_rate)
            if (
                num_trees := math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
            ) <= MAX_TREES:
                return cls(num_trees, depth)
        raise ValueError(
            f"a similarity of {threshold} is too low to search for with MinHash"
        )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Return each set's signature: its concatenated labels for all trees. No set may be empty."""
        if not shingle_sets:
            return []
        shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | 1
        offsets = sizes_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[
            :-1
        ]
        seeds = (
            np.arange(1, self.trees * self.max_depth + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        labels = np.empty((len(shingle_sets), self.trees, 1 + self.max_depth), np.uint8)
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = (
            mix64(minhashes.T.astype(np.uint64)).reshape(
                len(shingle_sets), self.trees, -1
            )
            >> 56
        )
        return [signature.tobytes() for signature in labels]

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build index entries from ``(node, signature)`` rows, dropping singleton regions.

        Each entry has ``node``, ``label``, ``region`` and the region's ``size``. A node's
        ``centrality`` sums these sizes and is highest for the original in a near-duplicate cluster.
        """
        label_width = 1 + self.max_depth
        starts = explode(lit(list(range(1, self.trees * label_width, label_width))))
        entries = (
            signatures.withColumn("start", starts)
            .select(
                "node", substring("signature", col("start"), label_width).alias("label")
            )
            .withColumn("region", xxhash64(substring("label", 1, 1 + self.min_depth)))
        )
        region_sizes = (
            entries.groupBy("region").agg(count("*").alias("size")).where("size > 1")
        )
        region_sizes = materialize(region_sizes, "regions")
        colliding_entries = lookup_join(
            prefilter_by_keys(entries, "region", region_sizes),
            region_sizes,
            "region",
            skewed_like=entries,
        )
        centrality = F.sum("size").over(Window.partitionBy("node"))
        return materialize(
            colliding_entries.withColumn("centrality", centrality), "forest"
        )

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Return distinct candidate pairs ``(one, other)``, a few per node at any cluster size.

        Each node is paired with the neighbours that have the longest total common prefix across all
        trees. In regions larger than one leaf, the most central node connects the leaves.
        """
        sort_cols = ["label", "node"]
        sorted_labels = (
            entries.select(*sort_cols)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        adjacent = sorted_labels.mapInArrow(
            self._adjacent, "node bigint, other bigint, prefix bigint"
        )
        rank_window = Window.partitionBy("node").orderBy(desc("prefixes"), "other")
        nearest = (
            adjacent.repartition("node")
            .groupBy("node", "other")
            .agg(F.sum("prefix").alias("prefixes"))
            .withColumn("place", row_number().over(rank_window))
            .where(col("place") <= self.neighbours)
        )

        large_region_entries = entries.where(col("size") > self.leaf_size).select(
            "region", "node", "centrality"
        )
        hubs = large_region_entries.groupBy("region").agg(
            F.max(struct("centrality", "node")).alias("hub")
        )
        hubs_by_node = lookup_join(
            large_region_entries, materialize(hubs, "hubs"), "region"
        ).groupBy("node")
        pairs = nearest.select("node", "other").union(
            hubs_by_node.agg(F.max("hub")["node"])
        )
        endpoints = [
            least("node", "other").alias("one"),
            greatest("node", "other").alias("other"),
        ]
        return pairs.where("node != other").select(*endpoints).distinct()

    def depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return, per pair of adjacent labels, the minimum depth at which a leaf fits ``leaf_size``.

        ``prefix_lengths`` holds each pair's common prefix length. A run of ``leaf_size`` consecutive
        values of at least n means that too many labels share a prefix of length n.
        """
        overflow_depths = sliding_minimum(
            np.pad(prefix_lengths, self.leaf_size - 1), self.leaf_size
        )
        max_overflow_depths = -sliding_minimum(-overflow_depths, self.leaf_size)
        return np.clip(max_overflow_depths + 1, self.min_depth, self.max_depth)

    def _adjacent(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the adjacent pairs in each sorted batch that share a leaf, in both directions."""
        for batch in batches:
            labels = concat_texts(batch["label"])[0].reshape(-1, 1 + self.max_depth)
            prefix_lengths = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            pair_indices = np.flatnonzero(prefix_lengths >= self.depths(prefix_lengths))
            nodes = batch["node"].to_numpy()
            for src, dst in (
                (pair_indices, pair_indices + 1),
                (pair_indices + 1, pair_indices),
            ):
                yield pa.record_batch(
                    {
                        "node": nodes[src],
                        "other": nodes[dst],
                        "prefix": prefix_lengths[pair_indices],
                    }
                )
