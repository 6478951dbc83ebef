"""A suffix array and wavelet tree that support vectorized batch queries.

The index covers the sequences in one slice of a task's input. Each sequence is delimited by unique
separators, so a match never crosses a sequence boundary.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Range successor queries over non-negative integers, using the wavelet matrix layout.

    Each level stably partitions the values by one bit, most significant first, and stores the
    prefix counts of zero bits (Claude, Navarro and Ordonez, 2015).
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_zero = values & (1 << bit) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self.levels.append((bit, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, start: np.ndarray, end: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``min_value`` in ``values[start:end]``, or -1 if none."""
        num_below = self._count_below(start, end, min_value)
        exists = (num_below < end - start) & (min_value < 1 << len(self.levels))
        result = np.full(len(start), -1)
        result[exists] = self._select(start[exists], end[exists], num_below[exists])
        return result

    def _count_below(
        self, start: np.ndarray, end: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        span = np.array([start, end])
        count = np.zeros(len(start), np.int64)
        for bit, zero_counts in self.levels:
            left = zero_counts.take(span)
            go_right = limit & (1 << bit) != 0
            count += go_right * (left[1] - left[0])
            span = np.where(go_right, zero_counts[-1] + span - left, left)
        return count

    def _select(
        self, start: np.ndarray, end: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        span = np.array([start, end])
        value = np.zeros(len(start), np.int64)
        for bit, zero_counts in self.levels:
            left = zero_counts.take(span)
            go_right = rank >= left[1] - left[0]
            rank = rank - go_right * (left[1] - left[0])
            value += go_right * (1 << bit)
            span = np.where(go_right, zero_counts[-1] + span - left, left)
        return value


class SuffixIndex:
    """Suffix index over the sequences ``codes[offsets[i]:offsets[i + 1]]``.

    Positions include the separators. ``owner`` maps a position to its sequence, and ``place`` to
    its offset within that sequence. ``ranks[k]`` maps each position to the start of the suffix
    array range that shares its next ``2**k`` symbols. The last level is the first with no ties.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        separators = offsets + np.arange(len(offsets))
        sizes = np.append(np.diff(separators), 1)
        self.owner = np.repeat(np.arange(len(offsets), dtype=np.int32), sizes)
        self.place = (np.arange(sizes.sum()) - np.repeat(separators + 1, sizes)).astype(
            np.int32
        )
        symbols = np.insert(codes.astype(np.int64) + 1, offsets, 0)
        suffixes, self.ranks = _sort_suffixes(
            self.owner.astype(np.int64) << 32 | symbols
        )
        self._tree = WaveletTree(np.maximum(self.place, 0)[suffixes])

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Find the aligned blocks of ``2**level`` symbols that repeat within their sequence.

        Returns three rows: each block's position, and the start and end of its suffix array range.
        """
        ranks = self.ranks[level]
        aligned = np.flatnonzero(self.place & ((1 << level) - 1) == 0)
        start = ranks[aligned]
        occurrences = np.bincount(ranks)[start]
        return np.array([aligned, start, start + occurrences])[:, occurrences > 1]

    def next_shift(self, blocks: np.ndarray, min_shift: np.ndarray) -> np.ndarray:
        """Return the smallest shift >= ``min_shift`` where each block recurs; negative if none."""
        position, start, end = blocks
        offset = self.place[position]
        return self._tree.successor(start, end, offset + min_shift) - offset

    def stretch(
        self, position: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the ``period`` symbols at each position both ways to a maximal periodic run."""
        start, end = position.copy(), position.copy()
        for level, ranks in reversed(list(enumerate(self.ranks[:-1]))):
            step = 1 << level
            end += step * (ranks.take(end) == ranks.take(end + period))
            # Position 0 is a separator, so a step clamped to it never matches.
            prev_start = np.maximum(start - step, 0)
            start -= step * (ranks.take(prev_start) == ranks.take(prev_start + period))
        return start, end + period


def _sort_suffixes(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffixes = np.arange(len(keys))
    tied = np.arange(len(keys))
    rank, ranks = np.zeros(len(keys), np.int32), []
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], suffixes[tied[order]]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffixes[tied]
        keys = (
            rank[tied_suffixes].astype(np.int64) << 32
            | rank[tied_suffixes + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
    return suffixes, ranks
