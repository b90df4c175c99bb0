"""Multi-pattern search, based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

Texts and patterns are arrays of integer symbols. The text is split into lanes whose cursors advance in lockstep.
"""

from collections.abc import Iterator

import numpy as np

from subferry.llm.batches import HASH_MULTIPLIER, bounded_slices, concat_ranges

_LANE_SIZE = 128
_COMPARE_BATCH_SIZE = 1 << 18


class Matcher:
    """Wu-Manber matcher for equal-length patterns, given as the rows of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._block = min(self.length, 3 if self.length > 5 else 2)
        self._table_bits = min(max((8 * patterns.size).bit_length(), 10), 25)
        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1

        # Shift table: how far a cursor at the end of a block can advance without skipping the end of a match.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(symbols, ends - shift)] = shift

        buckets = self._buckets_at(symbols, ends)
        self._patterns = patterns
        self._order = np.argsort(buckets)
        self._buckets = buckets[self._order]

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * HASH_MULTIPLIER
        return (hashes >> (64 - self._table_bits)).view(np.int64)

    def _buckets_at(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return bucket keys with the last block's hash in the high bits and the first block's in the low bits."""
        return self._block_hashes(symbols, ends) << 32 | self._block_hashes(
            symbols, ends - self.length + self._block
        )

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(text), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of start offsets and pattern indices for all matches, including overlapping ones."""
        ends = self._possible_ends(text)
        buckets = self._buckets_at(text, ends)
        bucket_starts = np.searchsorted(self._buckets, buckets)
        bucket_sizes = np.searchsorted(self._buckets, buckets, "right") - bucket_starts
        for batch in bounded_slices(bucket_sizes, _COMPARE_BATCH_SIZE):
            starts = np.repeat(ends[batch] - self.length + 1, bucket_sizes[batch])
            pattern_idx = self._order[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_match = (
                text[starts[:, None] + np.arange(self.length)]
                == self._patterns[pattern_idx]
            ).all(axis=1)
            yield starts[is_match], pattern_idx[is_match]
