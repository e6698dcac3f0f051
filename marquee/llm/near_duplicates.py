"""Near-duplicate detection by Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. An LSH forest generates a few candidate pairs per node, which are verified on their full sets.
   The resulting edges connect nearly every duplicate cluster, in time linear in its size.
3. In forest regions that still span several components, nodes outside the main component are
   compared with the whole region, in blocks. Limiting the candidates therefore costs no recall:
   two similar nodes that share any region end up in the same group.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from marquee.llm.arrays import (
    chunk_batches,
    is_duplicated,
    map_texts,
    pack_by_shard,
    unpack_columns,
    encode_utf8,
)
from marquee.llm.documents import (
    document_key,
    split_by_bitmap_filter,
    unique_column_name,
    prefilter_by_keys,
    exclude_documents,
)
from marquee.llm.lsh_forest import Forest
from marquee.llm.shingles import ShingleSimilarity
from marquee.operators.components import connected_components
from marquee.operators.joins import lookup_join
from marquee.session import shuffle_partitions
from marquee.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 1 << 18
BLOCK_NODES = 128
SHARD_SHINGLES = 1 << 21

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)
_EDGE_SCHEMA = "one bigint, other bigint"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    forest: Forest | None = None,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least the
    threshold. Each group is a connected component, identified by its smallest id, which is the
    document that is kept. There are no false positives, and the default forest misses 1 in 100,000
    edges at the threshold.

    A text that is null or has no words matches nothing. Null ids sort last. Ties between different
    texts with the same id are broken by hash, and identical rows get the same result. Other columns
    are ignored. Empty input returns no rows.
    """
    similarity = ShingleSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    forest = forest or Forest.for_threshold(threshold)
    texts = docs.select("doc_id", "text")
    sketched = texts.select(
        document_key().alias("key"), _compute_sketch(similarity, forest).alias("own")
    )
    sketches = materialize(sketched.select("key", "own.*"), "sketches")
    nodes = _distinct_shingle_sets(sketches)
    entries = forest.plant(nodes.select("node", "signature"))
    node_texts = _get_node_texts(texts, nodes.join(entries, "node", "semi"))

    edges = _verify_candidate_pairs(forest.candidates(entries), node_texts, similarity)
    components = connected_components(edges, "one", "other")
    missed_edges = _find_missed_edges(
        _find_unresolved_groups(entries, components), node_texts, similarity
    )
    components = connected_components(missed_edges.union(components), "one", "other")

    doc_digests = sketches.select("key", "n_shingles", "digest")
    representative = coalesce("keeper", "key")
    return lookup_join(
        doc_digests, _select_representatives(nodes, components), "digest", "left"
    ).select(
        "key",
        "key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`group_near_duplicates`."""
    key_counts = (
        group_near_duplicates(docs, shingle_words, threshold)
        .groupBy("key", "kept")
        .count()
    )
    duplicates = materialize(key_counts.where("NOT kept OR count > 1"), "surplus")
    candidate_docs, unaffected_docs = split_by_bitmap_filter(
        docs, document_key(), duplicates.select("key")
    )
    key_col = unique_column_name(docs, "key")
    retained_docs = exclude_documents(
        candidate_docs, duplicates.where("NOT kept")
    ).withColumn(key_col, document_key())
    return unaffected_docs.union(retained_docs.dropDuplicates([key_col]).drop(key_col))


def _compute_sketch(similarity: ShingleSimilarity, forest: Forest) -> Column:
    """Compute each shingle set's size and, if non-empty, its 128-bit digest and MinHash signature."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        signatures = iter(
            forest.signatures([shingles for shingles in shingle_sets if len(shingles)])
        )
        rows = [
            (
                (len(shingles), xxhash.xxh3_128_digest(shingles), next(signatures))
                if len(shingles)
                else empty_sketch
            )
            for shingles in shingle_sets
        ]
        return pa.array(rows, _SKETCH_TYPE)

    empty_sketch = (0, None, None)
    return map_texts(sketch_batch, _SKETCH_TYPE)


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set, with its ``first`` document and document count."""
    grouped = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_sets = grouped.agg(
        F.min(sort_key).alias("first"), count("*").alias("documents")
    )
    return materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
    )


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one text per node, prefiltering so that few other texts are shuffled."""
    node_keys = materialize(nodes.select("first.key", "node", "n_shingles"), "wanted")
    keyed_texts = texts.select(document_key().alias("key"), encode_utf8().alias("text"))
    candidate_texts = prefilter_by_keys(keyed_texts, "key", node_keys).dropDuplicates(
        ["key"]
    )
    return materialize(candidate_texts.join(node_keys, "key").drop("key"), "bodies")


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            is_similar = similarity.pairs_alike(chunk["text"], chunk["other_text"])
            yield chunk.select(["one", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pairs = materialize(pairs, "candidates")
    texts = node_texts.select("node", "text")
    with_left_text = lookup_join(pairs, texts.toDF("one", "text"), "one")
    with_both_texts = lookup_join(
        with_left_text, texts.toDF("other", "other_text"), "other", skewed_like=pairs
    )
    return with_both_texts.mapInArrow(filter_similar_pairs, _EDGE_SCHEMA)


def _find_unresolved_groups(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(group, node, component, outside)`` rows for regions that span several components.

    Regions with the same hub (most central node) are merged into one group, to avoid comparing
    their nodes once per tree. A node is ``outside`` if it is not in the hub's component.
    """
    labelled_entries = _with_component(
        entries.select("region", "node", "centrality"), components
    )
    labelled_entries = materialize(labelled_entries, "placed")
    regions = labelled_entries.groupBy("region").agg(
        F.max(struct("centrality", "node", "component")).alias("hub"),
        (F.min("component") < F.max("component")).alias("open"),
    )
    members = lookup_join(
        labelled_entries, materialize(regions.where("open"), "open-regions"), "region"
    ).select(
        col("hub.node").alias("group"),
        "node",
        "component",
        (col("component") != col("hub.component")).alias("outside"),
    )
    return members.distinct()


def _find_missed_edges(
    members: DataFrame, node_texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Find edges between components by comparing each group's ``outside`` nodes to all its members.

    Both sides are split into blocks of bounded size, and each task compares one pair of blocks.
    """
    members = materialize(
        members.join(node_texts.select("node", "n_shingles"), "node"), "members"
    )
    large_groups = materialize(
        _block_counts(members).where("blocks > 1").select("group"), "crowds"
    )
    if not large_groups.isEmpty():
        large_group_members = lookup_join(members, large_groups, "group", "semi")
        texts = prefilter_by_keys(node_texts, "node", large_group_members).join(
            large_group_members, "node", "semi"
        )
        isolated_nodes = _find_isolated_nodes(materialize(texts, "crowded"), similarity)
        # Prune isolated nodes from large groups only, as they may still match in a small group.
        small_group_members = lookup_join(members, large_groups, "group", "anti")
        remaining_members = large_group_members.join(isolated_nodes, "node", "anti")
        members = materialize(
            small_group_members.unionByName(remaining_members), "members"
        )

    block_counts = materialize(
        _block_counts(members).where("query_blocks > 0"), "blocks"
    )
    node_hash = xxhash64("node")
    query_block = when(col("outside"), pmod(node_hash, "query_blocks"))
    member_block = pmod(xxhash64(node_hash), "blocks")

    def block_indices(count_col: str) -> Column:
        return sequence(lit(0).cast("bigint"), col(count_col) - 1)

    member_tiles = transform(
        block_indices("query_blocks"), lambda row: array(row, member_block)
    )
    query_tiles = transform(
        block_indices("blocks"), lambda column: array(query_block, column)
    )
    tiles = when(col("outside"), array_union(member_tiles, query_tiles)).otherwise(
        member_tiles
    )
    tiled = (
        lookup_join(members, block_counts, "group")
        .join(
            prefilter_by_keys(node_texts.select("node", "text"), "node", members),
            "node",
        )
        .withColumn("tile", explode(tiles))
        .withColumn("is_query", query_block.eqNullSafe(col("tile")[0]))
        .select("group", "tile", "component", "is_query", "text")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        query_indices = np.flatnonzero(tile["is_query"])
        component_ids = tile["component"].to_numpy()
        shingle_sets = similarity.sets(tile["text"].combine_chunks())
        rows, columns = np.nonzero(similarity.block_alike(shingle_sets, query_indices))
        return _spanning_forest(
            component_ids[query_indices[rows]], component_ids[columns]
        )

    return tiled.groupBy("group", "tile").applyInArrow(find_tile_edges, _EDGE_SCHEMA)


def _block_counts(members: DataFrame) -> DataFrame:
    block_fraction = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES))
    return members.groupBy("group").agg(
        ceil(F.sum(block_fraction)).alias("blocks"),
        ceil(F.sum(when(col("outside"), block_fraction))).alias("query_blocks"),
    )


def _find_isolated_nodes(
    node_texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the nodes with too many unique shingles to match any other input node.

    Documents that only share boilerplate can fill a region without being near-duplicates. This
    prunes them in linear time without losing any true match.
    """
    total_shingles = node_texts.agg(F.sum("n_shingles")).first()[0]
    num_shards = max(
        shuffle_partitions(node_texts.sparkSession),
        math.ceil(total_shingles / SHARD_SHINGLES),
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = similarity.sets(chunk["text"])
            nodes = np.repeat(
                chunk["node"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            shingles = np.concatenate(shingle_sets).view(np.int64)
            yield pack_by_shard(shingles % num_shards, node=nodes, shingle=shingles)

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        nodes, shingles = unpack_columns(shard, "node", "shingle")
        node_ids, counts = np.unique(
            nodes[~is_duplicated(shingles)], return_counts=True
        )
        return pa.table({"node": node_ids, "own": counts})

    sharded = node_texts.select("node", "text").mapInArrow(
        shard_shingles, "shard int, node array<bigint>, shingle array<bigint>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_unique_shingles, "node bigint, own bigint"
    )
    unique_counts = partial_counts.groupBy("node").agg(F.sum("own").alias("own"))
    set_size = col("n_shingles")
    return node_texts.join(unique_counts, "node").where(
        ~similarity.is_reached(set_size - col("own"), set_size)
    )


def _spanning_forest(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.Table:
    """Reduce the edges to a spanning forest with union-find. Deterministic across task retries."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for src, dst in sorted(
        set(zip(src_nodes.tolist(), dst_nodes.tolist(), strict=True))
    ):
        low, high = sorted((find_root(src), find_root(dst)))
        if low != high:
            parents[high] = low
    endpoints = (
        pa.array(node_ids, pa.int64())
        for node_ids in (list(parents), list(parents.values()))
    )
    return pa.table(list(endpoints), ["one", "other"])


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the key of the group's representative document."""
    labelled_nodes = _with_component(
        nodes.select("node", "digest", "first", "documents"), components
    )
    labelled_nodes = materialize(labelled_nodes, "placed")
    groups = labelled_nodes.groupBy("component").agg(
        F.min("first")["key"].alias("keeper"), F.sum("documents").alias("size")
    )
    duplicate_groups = materialize(groups.where("size > 1"), "groups")
    return materialize(
        lookup_join(labelled_nodes, duplicate_groups, "component").select(
            "digest", "keeper"
        ),
        "keepers",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
