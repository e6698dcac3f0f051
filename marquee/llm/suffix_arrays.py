"""A logarithmic family of suffix arrays, used by each task to index its shard of a corpus.

Based on Bentley and Saxe, "Decomposable Searching Problems I" (1980). Each new batch of suffixes is
sorted independently and looked up in the existing levels. Levels of equal size then merge, like
carries in a binary counter, so each suffix is moved only O(log n) times.
"""

import numpy as np

from marquee.llm.arrays import run_starts, sliding_view


class SuffixArrayFamily:
    """Suffix arrays over one buffer, ordered by the first ``depth`` bytes of each suffix.

    Only matches of that length matter, so only the first occurrence of each prefix is stored.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._prefixes = sliding_view(data, f"S{depth}")
        self.levels: list[np.ndarray] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch and return, for each suffix, the earliest position with the same prefix.

        Positions must be increasing, both within and across batches.
        """
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, stable=True)
        suffix_array = positions[order]
        prefixes = prefixes[order]
        is_run_start = run_starts(prefixes)
        first_positions = suffix_array[is_run_start]
        prefixes = prefixes[is_run_start]

        unmatched = np.arange(len(first_positions))
        for level in self.levels:
            insertion_points, matched = self._scan(level, prefixes[unmatched])
            first_positions[unmatched[matched]] = level[insertion_points[matched]]
            unmatched = unmatched[~matched]
        self._carry(first_positions[unmatched])

        earliest = np.empty_like(positions)
        earliest[order] = first_positions[np.cumsum(is_run_start) - 1]
        return earliest

    def _scan(
        self, level: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search a level for sorted prefixes; return insertion points and a match mask."""
        level_prefixes = self._prefixes[level]
        insertion_points = np.searchsorted(level_prefixes, prefixes)
        return (
            insertion_points,
            level_prefixes.take(insertion_points, mode="clip") == prefixes,
        )

    def _carry(self, level: np.ndarray) -> None:
        """Append a level, merging in trailing levels of the same or a smaller size class."""
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            previous_level = self.levels.pop()
            insertion_points = np.searchsorted(
                self._prefixes[previous_level], self._prefixes[level]
            )
            level = np.insert(previous_level, insertion_points, level)
        if len(level):
            self.levels.append(level)
