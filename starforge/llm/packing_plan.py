"""Build a bin-packing plan from a histogram of piece lengths.

Runtime depends on the sequence capacity, not on the number of pieces: each pattern is reused as
many times as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_PARTS = 3


class PackingPattern(NamedTuple):
    """A count of `pieces` per length, and the number of `sequences` packed that way."""

    pieces: Counter[int]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


class PiecePool:
    """Unassigned pieces, indexed by the sums of one, two and three of their lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        # `_ways[k][total]` counts the ordered tuples of `k` available lengths that sum to `total`.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_PARTS):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def lengths(self) -> list[int]:
        return np.flatnonzero(self.counts)[::-1].tolist()

    def complements(self, gap: int, part_count: int) -> Iterator[tuple[int, ...]]:
        """Yield available lengths that sum to `gap`, even splits first to save short pieces for small gaps."""
        if not self._ways[part_count][gap]:
            return
        if part_count == 0:
            yield ()
            return
        candidates = np.flatnonzero(
            self._ways[1][: gap + 1] * self._ways[part_count - 1][gap::-1]
        )
        for first in candidates[candidates * part_count >= gap].tolist():
            for rest in self.complements(gap - first, part_count - 1):
                yield (first, *rest)

    def supply(self, pieces: Counter[int]) -> int:
        """Return how many sequences of these pieces the pool can fill."""
        return min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )

    def take(self, pieces: Counter[int]) -> PackingPattern:
        pattern = PackingPattern(pieces, self.supply(pieces))
        for length, count in pieces.items():
            self.counts[length] -= count * pattern.sequences
            if not self.counts[length]:
                self._forget(length)
        return pattern

    def _forget(self, length: int) -> None:
        """Remove an exhausted length from the index by subtracting the tuples that use it one to three times."""
        size = len(self.counts)
        for part_count in range(1, MAX_PARTS + 1):
            for uses in range(1, min(part_count, (size - 1) // length) + 1):
                shift = uses * length
                self._ways[part_count][shift:] -= (
                    comb(part_count, uses)
                    * self._ways[part_count - uses][: size - shift]
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover every piece once: exact fits first, then best-fit decreasing."""
    pool = PiecePool(histogram, capacity)
    patterns = []
    unmatched = {}
    # Two pieces that exactly fill a sequence are paired in some optimal packing, so match them first.
    for length in pool.lengths():
        pair = Counter([length, capacity - length])
        if pool.supply(pair):
            patterns.append(pool.take(pair))
    for length in pool.lengths():
        while pool.counts[length]:
            if pieces := _find_exact_fit(pool, length, capacity):
                patterns.append(pool.take(pieces))
            else:
                unmatched[length] = pool.take(Counter([length])).sequences
    return patterns + pack_best_fit_decreasing(unmatched, capacity)


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the smallest gap that fits. Identical sequences are filled in bulk."""
    by_gap: list[tuple[int, PackingPattern]] = []

    def insert_pattern(gap: int, pattern: PackingPattern) -> None:
        insort(by_gap, (gap, pattern), key=lambda entry: entry[0])

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(by_gap, length, key=lambda entry: entry[0])
            gap, target = (
                by_gap.pop(index)
                if index < len(by_gap)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            filled = min(target.sequences, remaining // per_sequence)
            insert_pattern(
                gap - per_sequence * length,
                PackingPattern(target.pieces + Counter({length: per_sequence}), filled),
            )
            if target.pieces and filled < target.sequences:
                insert_pattern(
                    gap, PackingPattern(target.pieces, target.sequences - filled)
                )
            remaining -= per_sequence * filled
    return [pattern for _, pattern in by_gap]


def _find_exact_fit(
    pool: PiecePool, longest: int, capacity: int
) -> Counter[int] | None:
    """Return available pieces that exactly fill a sequence and include `longest`, or None if none are found.

    Greedily add the longest piece that fits until at most three more can close the gap.
    """
    selected, gap = Counter([longest]), capacity - longest
    while True:
        for part_count in range(MAX_PARTS + 1):
            for complement in pool.complements(gap, part_count):
                if pool.supply(pieces := selected + Counter(complement)):
                    return pieces
        candidates = (
            length
            for length in pool.lengths()
            if length <= gap and pool.counts[length] > selected[length]
        )
        if (length := next(candidates, None)) is None:
            return None
        selected[length] += 1
        gap -= length
