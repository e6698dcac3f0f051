"""Sets of word shingles, and exact Jaccard comparisons between them."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from marquee.llm.arrays import mix64, sizes_to_offsets, run_starts

MATRIX_CELLS = 1 << 22

Sizes = TypeVar("Sizes", int, np.ndarray, Column)


@dataclass(frozen=True)
class ShingleSimilarity:
    """The shingle size in words and the minimum Jaccard similarity for two texts to match."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
        size yields a single shingle of all its words, and a text without words yields none.
        """
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
        )

        # Zero padding separates consecutive texts and completes the shingle of a short text.
        padded = np.zeros(len(text_indices) + self.words * (len(texts) + 1), np.uint64)
        padded[np.arange(len(text_indices)) + self.words * text_indices] = hashes[
            words.indices.to_numpy()
        ]
        shingles = padded[: -self.words]
        for offset in range(1, self.words):
            shingles = mix64(shingles) + padded[offset : offset - self.words]

        word_counts = np.bincount(text_indices, minlength=len(texts))
        starts = sizes_to_offsets(word_counts + self.words)[:-1]
        ends = starts + np.maximum(
            word_counts - self.words + 1, np.minimum(word_counts, 1)
        )
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        return [
            text_shingles[run_starts(text_shingles)]
            for text_shingles in sorted_shingles
        ]

    def is_reached(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Return whether ``intersection_size / union_size`` meets the Jaccard threshold."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def pairs_alike(self, left_texts: pa.Array, right_texts: pa.Array) -> list[bool]:
        """Return whether each element-wise pair of texts meets the similarity threshold."""
        is_similar = []
        for left, right in zip(
            self.sets(left_texts), self.sets(right_texts), strict=True
        ):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            is_similar.append(
                self.is_reached(
                    intersection_size, len(left) + len(right) - intersection_size
                )
            )
        return is_similar

    def block_alike(
        self, shingle_sets: Sequence[np.ndarray], query_indices: np.ndarray
    ) -> np.ndarray:
        """Return a boolean similarity matrix of the sets at ``query_indices`` against all sets.

        Intersection sizes are products of binary matrices over shingles shared by multiple sets.
        """
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        is_run_start = run_starts(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1

        num_shared = np.count_nonzero(is_run_start[is_shared])
        step = max(1, MATRIX_CELLS // len(shingle_sets))
        intersection_sizes = np.zeros((len(query_indices), len(shingle_sets)), np.int64)
        for start in range(0, num_shared, step):
            cells = slice(*np.searchsorted(columns, [start, start + step]))
            matrix = np.zeros(
                (len(shingle_sets), min(step, num_shared - start)), np.float32
            )
            matrix[rows[cells], columns[cells] - start] = 1
            intersection_sizes += (matrix[query_indices] @ matrix.T).astype(np.int64)
        return self.is_reached(
            intersection_sizes, sizes[query_indices, None] + sizes - intersection_sizes
        )
