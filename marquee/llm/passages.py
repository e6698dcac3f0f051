"""Substring deduplication: remove passages that already appear in an earlier document.

As in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), a passage is
any fixed-size byte window, matched using suffix arrays. The index is distributed across shards:

1. Windows are partitioned by anchor, so identical windows land in the same shard. An anchor-only
   first pass avoids shuffling windows whose anchor appears in no other document.
2. Each shard inserts its windows in batches, in document order, into a logarithmic family of
   suffix arrays, which compares the actual bytes.
3. The matches are joined back to their documents and removed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from marquee.llm.anchors import LANE_BYTES, find_segments
from marquee.llm.arrays import (
    chunk_batches,
    concat_texts,
    is_duplicated,
    sizes_to_offsets,
    pack_by_shard,
    chunk_ranges,
    run_starts,
    expand_ranges,
    unpack_columns,
    encode_utf8,
)
from marquee.llm.documents import (
    document_key,
    split_by_bitmap_filter,
    exclude_documents,
)
from marquee.llm.suffix_arrays import SuffixArrayFamily
from marquee.operators.joins import lookup_join
from marquee.operators.skew import EXPECTED_SAMPLE_HITS
from marquee.session import shuffle_partitions
from marquee.storage.scratch import materialize

MIN_BYTES = 50
MAP_CHUNK_BYTES = 1 << 23
TEXT_BYTES_PER_SHARD = 1 << 24
SEGMENTS_PER_SHARD = 1 << 16
BATCH_WINDOWS = 1 << 17

_ANCHOR_SCHEMA = (
    "shard int, checksum array<bigint>, tag array<int>, known array<boolean>"
)
_SEGMENT_SCHEMA = """
    shard int, doc_id array<bigint>, checksum array<bigint>, start array<int>, windows array<int>,
    known array<boolean>, content binary
"""
_MATCH_SCHEMA = "doc_id bigint, checksum bigint, start int, end int"
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, remaining binary
"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``remaining`` bytes for every row.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also appears under a
    smaller id. Spans are maximal half-open ranges ``[start, end)``. They may split a multi-byte
    character, so ``remaining`` is binary.

    Null text is treated as empty. Rows that share an id are processed independently and are not
    deduplicated against each other. Rows with a null id are left intact and never cause a removal.
    Other columns are ignored, and empty input returns no rows.

    Matches are grouped by a checksum of id and text, so an id shared by many rows, including null,
    does not cause skew.
    """
    if min_bytes < LANE_BYTES:
        raise ValueError(f"a passage has at least {LANE_BYTES} bytes")
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8().alias("text"))
    texts = texts.withColumn("checksum", xxhash64("doc_id", "text"))
    eligible = texts.where(col("doc_id").isNotNull() & (length("text") >= min_bytes))
    duplicates, total_bytes = _find_exact_duplicates(eligible)
    candidates, deduplicated = split_by_bitmap_filter(
        eligible, document_key(), duplicates.select("key")
    )
    deduplicated = deduplicated.union(
        _sort_deterministically(exclude_documents(candidates, duplicates))
    )

    anchors = _find_shared_anchors(deduplicated, min_bytes, total_bytes)
    matches = _matches(texts, anchors, min_bytes).unionByName(duplicates.drop("key"))
    spans = matches.groupBy("checksum").agg(
        collect_set(struct("doc_id", "start", "end"))
    )
    return _join_on_checksum(texts, spans, "left").mapInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return a full-text match for each exact duplicate of a smaller id, and the total input bytes.

    Exact duplicates add nothing to the index, however many there are.
    """
    digests = texts.select(
        document_key().alias("key"),
        "doc_id",
        "checksum",
        lit(0).alias("start"),
        length("text").alias("end"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests = materialize(digests, "text-digests")
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    shared_digests = materialize(digest_stats.where("n > 1").drop("n"), "copied-texts")
    duplicates = (
        lookup_join(digests, shared_digests, "digest")
        .where("doc_id > first")
        .drop("digest", "first")
    )
    return materialize(duplicates, "copies"), digests.agg(F.sum("end")).first()[0] or 0


def _find_shared_anchors(texts: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Return ``(checksum, tag)`` for anchors shared by multiple rows, with rare false positives.

    Two occurrences per chunk are enough for an anchor's shard to detect that it is shared. Further
    occurrences are flagged as known and spread across shards, so frequent anchors cause no skew.
    """
    num_shards = _shard_count(texts, total_bytes / TEXT_BYTES_PER_SHARD)

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, MAP_CHUNK_BYTES):
            segments = find_segments(*concat_texts(chunk["text"]), width)
            segments = segments.where(np.argsort(segments.anchors, stable=True))
            segments = segments.where(run_starts(segments.anchors, segments.texts))
            known_shared = np.zeros(len(segments.anchors), bool)
            known_shared[2:] = segments.anchors[2:] == segments.anchors[:-2]
            # Sorting by position keeps each text's checksums adjacent, so they compress well.
            order = np.argsort(segments.starts)
            segments = segments.where(order)
            known_shared = known_shared[order]
            checksums = chunk["checksum"].to_numpy()[segments.texts]
            shard_ids = np.where(
                known_shared, segments.starts % num_shards, segments.shards(num_shards)
            )
            yield pack_by_shard(
                shard_ids, checksum=checksums, tag=segments.tags(), known=known_shared
            )

    def filter_shared(shard: pa.Table) -> pa.Table:
        checksums, tags, known_shared = unpack_columns(
            shard, "checksum", "tag", "known"
        )
        is_shared = known_shared | is_duplicated(tags)
        return pa.table({"checksum": checksums[is_shared], "tag": tags[is_shared]})

    by_shard = texts.mapInArrow(partition_anchors, _ANCHOR_SCHEMA).groupBy("shard")
    return materialize(
        by_shard.applyInArrow(filter_shared, "checksum bigint, tag int"),
        "shared-anchors",
    )


def _matches(texts: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """Find byte ranges seen in an earlier document. Checksums distinguish texts sharing an id."""
    num_anchors = anchors.count()
    num_shards = _shard_count(texts, num_anchors / SEGMENTS_PER_SHARD)
    hot_tags = _find_hot_tags(anchors, max(2, num_anchors // num_shards))

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, MAP_CHUNK_BYTES):
            yield _pack_segments(chunk, width, num_shards, hot_tags)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, width)

    tagged = _join_on_checksum(
        texts, anchors.groupBy("checksum").agg(collect_set("tag")), "inner"
    )
    segments = _sort_deterministically(tagged).mapInArrow(
        partition_segments, _SEGMENT_SCHEMA
    )
    return segments.groupBy("shard").applyInArrow(search, _MATCH_SCHEMA)


def _find_hot_tags(anchors: DataFrame, rows_per_shard: int) -> np.ndarray:
    """Sample for anchor tags frequent enough to fill a shard (at most about one per shard)."""
    fraction = min(1.0, EXPECTED_SAMPLE_HITS / rows_per_shard)
    tag_counts = anchors.select("tag").sample(fraction, seed=1).groupBy("tag").count()
    return (
        tag_counts.where(col("count") >= rows_per_shard * fraction)
        .toArrow()["tag"]
        .to_numpy()
    )


def _pack_segments(
    chunk: pa.RecordBatch, width: int, num_shards: int, hot_tags: np.ndarray
) -> pa.RecordBatch:
    """Pack the chunk's segments that have a shared anchor by target shard.

    Segments with a hot anchor are split into single windows, each partitioned by its own hash. A
    segment that appears under a smaller id in this chunk is a known match, so it can go to any
    shard and its content is omitted.
    """
    (data, offsets), doc_ids = concat_texts(chunk["text"]), chunk["doc_id"].to_numpy()
    segments = find_segments(data, offsets, width)
    is_shared = pc.is_in(pa.array(segments.tags()), chunk["found"].flatten())
    segments = segments.where(is_shared.to_numpy(zero_copy_only=False))

    is_duplicate = _is_duplicate_of_smaller_id(
        segments.contents(data, width), doc_ids[segments.texts]
    )
    is_hot = np.isin(segments.tags(), hot_tags) & ~is_duplicate
    hot_windows = segments.where(is_hot).singly(data, width)
    is_duplicate = np.append(
        is_duplicate[~is_hot],
        _is_duplicate_of_smaller_id(
            hot_windows.contents(data, width), doc_ids[hot_windows.texts]
        ),
    )
    segments = segments.where(~is_hot).followed_by(hot_windows)

    candidates = segments.where(~is_duplicate)
    duplicates = segments.where(is_duplicate)
    starts, ends = _merge_intervals(
        duplicates.starts, duplicates.starts + duplicates.windows
    )
    duplicate_rows = np.searchsorted(offsets, starts, "right") - 1
    rows = np.append(candidates.texts, duplicate_rows)
    packed = pack_by_shard(
        np.append(candidates.shards(num_shards), starts % num_shards),
        doc_id=doc_ids[rows],
        checksum=chunk["checksum"].to_numpy()[rows],
        start=(np.append(candidates.starts, starts) - offsets[rows]).astype(np.int32),
        windows=np.append(candidates.windows, ends - starts).astype(np.int32),
        known=np.arange(len(rows)) >= len(candidates.texts),
        content=pa.concat_arrays(
            [candidates.contents(data, width), pa.repeat(b"", len(starts))]
        ),
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    content = [
        compress(concat_texts(payload.values)[0]) for payload in packed["content"]
    ]
    return packed.drop_columns("content").append_column(
        "content", pa.array(content, pa.binary())
    )


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    """Find the duplicate byte ranges among one shard's segments."""
    columns = unpack_columns(shard, "doc_id", "checksum", "start", "windows", "known")
    doc_ids, checksums, starts, window_counts, is_duplicate = columns
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, shard["content"].to_pylist())
    )
    offsets = sizes_to_offsets(np.where(is_duplicate, 0, window_counts + width - 1))
    contents = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_ids),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    is_duplicate = is_duplicate | _is_duplicate_of_smaller_id(contents, doc_ids)

    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[np.argsort(doc_ids[candidates], stable=True)]
    run_segments, run_offsets, run_lengths = _find_duplicate_windows(
        contents.take(candidates), doc_ids[candidates], width
    )
    rows = np.append(np.flatnonzero(is_duplicate), candidates[run_segments])
    first_window = np.append(
        starts[is_duplicate], starts[candidates[run_segments]] + run_offsets
    ).astype(np.int32)
    last_window = (
        first_window
        + np.append(window_counts[is_duplicate], run_lengths).astype(np.int32)
        - 1
    )
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "checksum": checksums[rows],
            "start": first_window,
            "end": last_window + width,
        }
    )


def _find_duplicate_windows(
    contents: pa.Array, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and length of each run of windows seen under a smaller id.

    Segments must be sorted by id, so that a smaller id corresponds to an earlier buffer position.
    """
    data, offsets = concat_texts(contents)
    starts = offsets[:-1]
    window_counts = np.diff(offsets) - width + 1
    document_starts = starts[np.searchsorted(doc_ids, doc_ids)]
    suffix_index = SuffixArrayFamily(data, width)
    matched = []
    for first, end in chunk_ranges(window_counts, BATCH_WINDOWS):
        positions = expand_ranges(starts[first:end], window_counts[first:end])
        window_doc_starts = np.repeat(
            document_starts[first:end], window_counts[first:end]
        )
        matched.append(positions[suffix_index.add(positions) < window_doc_starts])
    positions = np.concatenate(matched)
    match_starts, match_ends = _merge_intervals(positions, positions + 1)
    segment_indices = np.searchsorted(offsets, match_starts, "right") - 1
    return (
        segment_indices,
        match_starts - starts[segment_indices],
        match_ends - match_starts,
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        texts = chunk["text"].to_pylist()
        removed = []
        remaining = []
        match_doc_ids, starts, ends = (
            field.to_numpy() for field in chunk["found"].flatten().flatten()
        )
        match_offsets = sizes_to_offsets(
            chunk["found"].value_lengths().fill_null(0).to_numpy()
        )
        for row, (doc_id, text) in enumerate(
            zip(chunk["doc_id"].to_pylist(), texts, strict=True)
        ):
            indices = np.arange(match_offsets[row], match_offsets[row + 1])
            indices = indices[match_doc_ids[indices] == doc_id]
            span_starts, span_ends = (
                bounds.tolist()
                for bounds in _merge_intervals(starts[indices], ends[indices])
            )
            removed.append(list(zip(span_starts, span_ends, strict=True)))
            gaps = zip([0, *span_ends], [*span_starts, len(text)], strict=True)
            remaining.append(b"".join(text[start:end] for start, end in gaps))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, _SPANS_TYPE),
                "remaining": pa.array(remaining, pa.binary()),
            }
        )


def _join_on_checksum(
    texts: DataFrame, arrays_by_checksum: DataFrame, how: str
) -> DataFrame:
    """Join each checksum's array onto the texts as ``found``.

    A non-nullable join key adds no filter to the scan, so both joins reuse one shuffle of texts.
    """
    return texts.join(
        arrays_by_checksum.toDF("checksum", "found").hint("shuffle_hash"),
        "checksum",
        how,
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort shuffled rows within partitions so that task retries see the same order.

    A record's target shard depends on its chunk. Shards that have already read a lost task's output
    are not recomputed, so the retry must produce identical output.
    """
    return texts.sortWithinPartitions("doc_id", "text")


def _is_duplicate_of_smaller_id(contents: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    return min_ids[codes] < doc_ids


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _shard_count(df: DataFrame, min_shards: float) -> int:
    return max(shuffle_partitions(df.sparkSession), math.ceil(min_shards))
