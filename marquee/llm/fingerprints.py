"""Similarity digests built from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte window is
ranked by how rare its entropy is in the corpus. Each run of 64 consecutive windows votes for its
rarest window, and windows with enough votes become features. Features are inserted into a sequence
of small Bloom filters, and two digests are scored by how far their bit overlap exceeds chance.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from marquee.llm.arrays import (
    concat_texts,
    map_texts,
    mix64,
    sizes_to_offsets,
    sliding_view,
    sliding_minimum,
    encode_utf8,
    within_one_text,
)

WINDOW = 64
MIN_VOTES = 16
ENTROPY_CLASSES = 1001
MIN_ENTROPY_CLASS = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
CHANCE_DEVIATIONS = 3
BLOCK_BYTES = 1 << 16

# c * log2(c) in fixed point, so that a rolling sum is exact wherever it starts.
_WEIGHTS = np.rint(
    [count * np.log2(max(count, 1)) * 4096 for count in range(WINDOW + 1)]
)
_WEIGHTS = _WEIGHTS.astype(np.int32)
_INVALID_CLASS = ENTROPY_CLASSES


def fit_rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank entropy classes by their window count across the corpus, with 0 as the rarest.

    Ties go to the lower entropy, so an empty table ranks by entropy. Store the ranks with the
    fingerprints: only fingerprints computed with the same ranks are comparable.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(_INVALID_CLASS + 1, np.int64)
        for batch in batches:
            data, offsets = concat_texts(batch["text"])
            for start in range(0, len(data), BLOCK_BYTES):
                classes = _entropy_classes(data, offsets, start, start + BLOCK_BYTES)
                histogram += np.bincount(classes, minlength=len(histogram))
        seen_classes = np.flatnonzero(histogram[:_INVALID_CLASS])
        yield pa.record_batch(
            {"entropy": seen_classes, "windows": histogram[seen_classes]}
        )

    counts_df = docs.select(encode_utf8().alias("text")).mapInArrow(
        count_windows, "entropy bigint, windows bigint"
    )
    totals = dict(counts_df.groupBy("entropy").sum("windows").collect())
    order = np.argsort(
        [totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)], stable=True
    )
    return np.argsort(order).tolist()


def fingerprint(text: Column | str, rarity_ranks: Sequence[int]) -> Column:
    """Compute the full text's digest as base64-encoded Bloom filters, roughly one per 9 kB.

    The digest depends only on the text and the ranks from :func:`fit_rarity_ranks`. A text too
    short or repetitive to yield features is hashed as one feature. Null or empty text returns "".
    """
    ranks = np.array([*rarity_ranks, _INVALID_CLASS], np.uint32)
    ranks[:MIN_ENTROPY_CLASS] = _INVALID_CLASS
    return map_texts(lambda texts: _compute_digests(texts, ranks), pa.string(), text)


def with_fingerprints(
    docs: DataFrame, rarity_ranks: Sequence[int] | None = None
) -> DataFrame:
    """Add ``fingerprint`` to each row regardless of id, fitting ranks on ``docs`` if not given."""
    ranks = fit_rarity_ranks(docs) if rarity_ranks is None else rarity_ranks
    return docs.withColumn("fingerprint", fingerprint("text", ranks))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of features that two digests share, from 0 to 1.

    Identical digests score 1, even if empty. An empty digest scores 0 against a non-empty one.
    Null is treated as empty.
    """

    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_digest_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return arrow_udf(compare_digests, "double")(encode_utf8(one), encode_utf8(other))


def _entropy_classes(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Compute the entropy of each window starting in ``[start, end)``, normalized to 0-1000.

    Windows not contained in a single text get ``_INVALID_CLASS``. Entropy is a rolling sum, since
    sliding by one byte only changes the counts of the outgoing and incoming bytes.
    """
    classes = np.full(end - start, _INVALID_CLASS, np.int32)
    valid_start = max(start, 0)
    valid_end = min(end, len(data) - WINDOW + 1)
    if valid_start >= valid_end:
        return classes
    block = data[valid_start : valid_end + WINDOW - 1]
    matches_before, matches_after = np.zeros((2, len(block)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (block[distance:] == block[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    weight_diffs = np.diff(_WEIGHTS)
    deltas = np.empty(valid_end - valid_start, np.int32)
    deltas[0] = _WEIGHTS[np.bincount(block[:WINDOW])].sum()
    deltas[1:] = weight_diffs.take(matches_before[WINDOW:]) - weight_diffs.take(
        matches_after[:-WINDOW]
    )
    raw_entropy = _WEIGHTS[WINDOW] - np.cumsum(deltas, dtype=np.int32)
    entropy = raw_entropy * (ENTROPY_CLASSES - 1) // _WEIGHTS[WINDOW]
    in_bounds = within_one_text(offsets, WINDOW, valid_start, valid_end)
    classes[valid_start - start : valid_end - start] = np.where(
        in_bounds, entropy, _INVALID_CLASS
    )
    return classes


def _select_feature_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return feature start offsets. Invalid windows stop votes from crossing text boundaries."""
    margin = WINDOW - 1
    feature_starts = [np.empty(0, np.int64)]
    position_bits = (BLOCK_BYTES + 2 * margin).bit_length()
    for start in range(0, len(data), BLOCK_BYTES):
        end = min(start + BLOCK_BYTES, len(data))
        rank = ranks.take(_entropy_classes(data, offsets, start - margin, end + margin))
        sort_keys = rank << position_bits | np.arange(len(rank), dtype=np.uint32)
        min_positions = sliding_minimum(sort_keys, WINDOW) & ((1 << position_bits) - 1)
        is_feature = (np.bincount(min_positions, minlength=len(rank)) >= MIN_VOTES) & (
            rank != _INVALID_CLASS
        )
        feature_starts.append(start + np.flatnonzero(is_feature[margin:-margin]))
    return np.concatenate(feature_starts)


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and hash in document order, deduplicated per text."""
    data, offsets = concat_texts(texts)
    starts = _select_feature_windows(data, offsets, ranks)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, WINDOW, 8):
        hashes = mix64(hashes + sliding_view(data, "<u8")[starts + offset])

    featureless = np.setdiff1d(np.flatnonzero(np.diff(offsets)), text_indices)
    text_hashes = np.array(
        [xxhash.xxh3_64_intdigest(texts[row].as_py()) for row in featureless], np.uint64
    )
    text_indices = np.concatenate([text_indices, featureless])
    hashes = np.concatenate([hashes, text_hashes])
    _, unique_indices = np.unique(
        hashes + mix64(text_indices.astype(np.uint64)), return_index=True
    )
    unique_indices = unique_indices[
        np.lexsort((unique_indices, text_indices[unique_indices]))
    ]
    return text_indices[unique_indices], hashes[unique_indices]


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    text_indices, hashes = _extract_features(texts, ranks)
    feature_counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    feature_indices = (
        np.arange(len(text_indices)) - sizes_to_offsets(feature_counts)[text_indices]
    )
    filter_indices = (
        filter_offsets[text_indices] + feature_indices // FEATURES_PER_FILTER
    )
    filters = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        filters[filter_indices, bit_indices] = True
    digests = np.split(np.packbits(filters, axis=1), filter_offsets[1:-1])
    return pa.array(
        [base64.b64encode(digest.tobytes()) for digest in digests], pa.string()
    )


def _digest_similarity(one: bytes, other: bytes) -> float:
    """Average each filter's best overlap with the other digest, weighted by its set-bit count.

    Filters from both digests are included. Overlap is scaled from 0 (expected for unrelated
    filters) to 1 (all of the filter's set bits), and scores 0 within a few standard deviations of
    chance.
    """
    if one == other or not (one and other):
        return float(one == other)
    shorter, longer = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((one, other), key=lambda digest: (len(digest), digest))
    )
    shorter_bits, longer_bits = (
        np.bitwise_count(f).sum(axis=1, dtype=float) for f in (shorter, longer)
    )
    weighted_sum = 0.0
    best_scores = np.zeros(len(longer))
    for bloom_filter, set_bits in zip(shorter, shorter_bits, strict=True):
        expected = set_bits * longer_bits / FILTER_BITS
        stddev = np.sqrt(
            expected * (1 - set_bits / FILTER_BITS) * (1 - longer_bits / FILTER_BITS)
        )
        excess = np.bitwise_count(bloom_filter & longer).sum(axis=1) - expected
        excess[
            excess < np.maximum(CHANCE_DEVIATIONS * stddev, BITS_PER_FEATURE / 2)
        ] = 0
        weighted_sum += set_bits * (excess / (set_bits - expected)).max()
        best_scores = np.maximum(best_scores, excess / (longer_bits - expected))
    return min(
        1.0,
        (weighted_sum + best_scores @ longer_bits)
        / (shorter_bits.sum() + longer_bits.sum()),
    )
