"""Split texts into segments so that identical windows share an anchor regardless of position.

A window's anchor is its minimizer: the minimum hash of its n-grams, with n about half the window
width. See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison"
(2004). Adjacent windows usually share a minimizer, so they can be shuffled as a single segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    run_starts,
    sliding_view,
    sliding_minimum,
    expand_ranges,
    within_one_text,
)

BLOCK_BYTES = 1 << 15
LANE_BYTES = 8


class Segments(NamedTuple):
    """Runs of consecutive windows: text index, buffer start offset, window count and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, selector: np.ndarray) -> "Segments":
        """Select segments by boolean mask or index array."""
        return Segments(*(column[selector] for column in self))

    def followed_by(self, other: "Segments") -> "Segments":
        """Concatenate these segments with ``other``."""
        return Segments(*map(np.append, self, other))

    def contents(self, data: np.ndarray, width: int) -> pa.Array:
        """Return each segment's bytes, from its first window's start to its last window's end."""
        slices = map(
            slice,
            self.starts.tolist(),
            (self.starts + self.windows + width - 1).tolist(),
        )
        return pa.array(
            map(data.tobytes().__getitem__, slices), pa.binary(), size=len(self.starts)
        )

    def tags(self) -> np.ndarray:
        """Return the low 32 bits of each anchor, which are not used for sharding."""
        return self.anchors.astype(np.int32)

    def shards(self, num_shards: int) -> np.ndarray:
        """Return each anchor's shard id, derived from its high 32 bits."""
        return ((self.anchors >> 32) % num_shards).astype(np.int32)

    def singly(self, data: np.ndarray, width: int) -> "Segments":
        """Explode into one segment per window, using the hash of the full window as its anchor."""
        starts = expand_ranges(self.starts, self.windows)
        anchors = np.zeros(len(starts), np.uint64)
        for offset in _lane_offsets(width):
            anchors = mix64(anchors + sliding_view(data, "<u8")[starts + offset])
        return Segments(
            np.repeat(self.texts, self.windows), starts, np.ones_like(starts), anchors
        )


def find_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Assign every ``width``-byte window contained in a single text to exactly one segment."""
    ngram_size = max(LANE_BYTES, width // 2 - 1)
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - width + 1, BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + width - 1]
        anchors = sliding_minimum(
            _gram_hashes(block, ngram_size), width - ngram_size + 1
        )
        in_bounds = within_one_text(offsets, width, start, start + len(anchors))
        run_offsets = np.flatnonzero(run_starts(anchors, in_bounds))
        window_counts = np.diff(run_offsets, append=len(anchors))
        is_valid = in_bounds[run_offsets]
        parts.append(
            (
                start + run_offsets[is_valid],
                window_counts[is_valid],
                anchors[run_offsets[is_valid]],
            )
        )
    starts, window_counts, anchors = map(np.concatenate, zip(*parts, strict=True))
    return Segments(
        np.searchsorted(offsets, starts, "right") - 1,
        starts,
        window_counts,
        mix64(anchors),
    )


def _gram_hashes(block: np.ndarray, ngram_size: int) -> np.ndarray:
    lanes = sliding_view(block, "<u8") * GOLDEN_RATIO_64
    lanes ^= lanes >> 29
    hashes = np.zeros(len(block) - ngram_size + 1, np.uint64)
    for offset in _lane_offsets(ngram_size):
        hashes += lanes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _lane_offsets(length: int) -> list[int]:
    """Return the offsets of 8-byte reads that together cover exactly ``length`` bytes."""
    return [*range(0, length - LANE_BYTES, LANE_BYTES), length - LANE_BYTES]
