"""Wu-Manber multi-pattern matching, using words as the alphabet."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from martwright.llm.texts import Words, mix64, concat_ranges

BLOCK_WORDS = 2
# Cursors start this many words apart and advance together, so each step is one vectorized operation.
LANE_WORDS = 96
# Minimum number of shift table slots per block, since hash collisions shorten the shifts.
SLOTS_PER_BLOCK = 8


class PatternSet:
    """A set of equal-length patterns that begin at positions `starts` in `words`."""

    def __init__(self, words: Words, starts: np.ndarray, length: int) -> None:
        self._words = words
        self._starts = starts
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._slot_bits = (
            SLOTS_PER_BLOCK * min(len(words.starts), len(starts) * length)
        ).bit_length()
        hashes = words.hashes.values
        max_shift = length - self._block + 1

        # Shift table: how far a window ending in a given block can advance without missing a match.
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slots(hashes, starts + offset)] = max_shift - 1 - offset

        keys = self._bucket_keys(hashes, starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def occurrences(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and pattern index of every match that lies within a single text."""
        hashes = text.hashes
        starts = self.possible_starts(hashes.values)
        starts = starts[
            starts + self.length <= hashes.bounds[hashes.owner_of(starts) + 1]
        ]

        keys = self._bucket_keys(hashes.values, starts)
        lower_bounds = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, side="right") - lower_bounds
        starts = np.repeat(starts, counts)
        pattern_indices = self._bucketed[concat_ranges(lower_bounds, counts)]

        for offset in range(self.length if len(starts) else 0):
            expected = self._words.spelled(self._starts[pattern_indices] + offset)
            is_match = pc.equal(text.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices

    def possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table neither skips nor rules out."""
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + (self.length - self._block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _combine_hashes(hashes, block_starts, self._block) >> (
            64 - self._slot_bits
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by the last block's slot and sort by prefix hash, for binary search within a bucket."""
        prefix_length = self.length - self._block
        bucket = self._slots(hashes, starts + prefix_length) << (64 - self._slot_bits)
        return bucket | (
            _combine_hashes(hashes, starts, prefix_length) >> self._slot_bits
        )


def _combine_hashes(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, count):
        combined = mix64(combined) ^ hashes[starts + offset]
    return combined
