"""Build Burrows-Wheeler transforms (BWTs) of byte string collections and merge them without re-sorting suffixes.

A BWT lists the symbol preceding each suffix in sorted suffix order: the byte value plus one, or 0 at the start
of a string. Every string has a unique terminator, so common prefixes never cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from martwright.llm.texts import RaggedArray, concat_ranges, run_starts

SYMBOL_DTYPE = np.dtype("<u2")


def transform(strings: RaggedArray) -> np.ndarray:
    symbols = np.zeros(len(strings.values) + len(strings), SYMBOL_DTYPE)
    symbols[
        concat_ranges(strings.bounds[:-1] + np.arange(len(strings)), strings.lengths)
    ] = strings.values + SYMBOL_DTYPE.type(1)
    sort_keys = symbols + np.int64(len(strings) - 1)
    sort_keys[symbols == 0] = np.arange(len(strings))
    return symbols[_build_suffix_array(sort_keys, len(strings) + 256) - 1]


class BwtMerge:
    """The merged suffix order of several BWTs, comparing only the first `depth` bytes of each suffix.

    Rows index into the concatenated BWTs. `interleave` lists the rows in merged order, and `common` holds
    the length of each row's longest common prefix (LCP) with the previous row, capped at `depth`.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        self.depth = depth
        self.symbols = np.concatenate(transforms)
        # The last-to-first (LF) mapping within each BWT: the row of the suffix that is one symbol longer.
        self._longer = np.empty(len(self.symbols), np.int32)
        offset = 0
        for symbols in transforms:
            self._longer[offset + np.argsort(symbols, kind="stable")] = np.arange(
                offset, offset + len(symbols)
            )
            offset += len(symbols)
        self.interleave, self.common = self._refined()

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string ID, start and stop of each run of `depth`-byte windows that occur more than once.

        The occurrences of a window form one interval of the merged order, within which every LCP equals `depth`.
        """
        string_ids, suffix_lengths, string_lengths = self._coordinates()
        matches_prev = self.common == self.depth
        repeated_rows = self.interleave[
            matches_prev | np.append(matches_prev[1:], False)
        ]

        # Pad each string with one False entry so runs from different strings do not merge.
        mask = RaggedArray.of_lengths(
            np.zeros(len(string_ids), bool), string_lengths + 1
        )
        mask.values[
            mask.bounds[string_ids[repeated_rows] + 1]
            - 1
            - suffix_lengths[repeated_rows]
        ] = True
        starts, stops = (
            np.flatnonzero(np.diff(mask.values, prepend=False)).reshape(-1, 2).T
        )
        owner_ids = mask.owner_of(starts)
        return (
            owner_ids,
            starts - mask.bounds[owner_ids],
            stops - 1 + self.depth - mask.bounds[owner_ids],
        )

    def _refined(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the interleave and LCP arrays with the Holt-McMillan algorithm.

        Each pass stably sorts the rows by BWT symbol, which orders the suffixes that are one symbol longer.
        After pass h, the suffixes in each block share their first h + 1 symbols. A block can only split if
        its source block split in the previous pass, so only those blocks are visited. The pass in which
        a boundary appears gives the LCP at that position.
        """
        indices = np.arange(len(self.symbols))
        sort_keys = self.symbols.astype(np.min_scalar_type(self.symbols.max()))
        sort_order = np.argsort(self.symbols, kind="stable")
        rows = self._longer[sort_order]
        first_symbols = self.symbols[sort_order]
        is_start = run_starts(first_symbols) | (first_symbols == 0)
        lcp = np.where(is_start, 0, np.int32(self.depth))
        # A block's ID is its start position in the interleave, and its rows are in ascending order.
        block_ids = np.maximum.accumulate(indices * is_start, dtype=np.int32)
        block_id_by_row = np.empty_like(block_ids)
        block_id_by_row[rows] = block_ids

        for prefix_length in range(1, self.depth):
            # A whole string maps to a terminator, which is in a singleton block and so causes no split.
            sort_order = np.argsort(sort_keys.take(rows), kind="stable")
            rows = self._longer.take(rows).take(sort_order).astype(np.intp)
            old_block_ids = block_id_by_row.take(rows)
            is_old_start = run_starts(old_block_ids)
            is_start = run_starts(block_ids.take(sort_order))
            splits = np.flatnonzero(is_start > is_old_start)
            if not len(splits):
                break

            old_block_starts = np.maximum.accumulate(
                indices[: len(rows)] * is_old_start
            )
            lcp[old_block_ids[splits] + splits - old_block_starts[splits]] = (
                prefix_length
            )
            is_split = np.zeros(len(rows), bool)
            is_split[old_block_starts[splits]] = True
            active = np.flatnonzero(is_split.take(old_block_starts))
            positions = old_block_ids + (
                indices[: len(rows)] - old_block_starts
            ).astype(np.int32)
            rows = rows.take(active)
            block_ids = np.maximum.accumulate(
                (positions * (is_old_start | is_start)).take(active)
            )
            block_id_by_row[rows] = block_ids
        return (
            np.sort(block_id_by_row * np.int64(len(indices)) + indices) % len(indices),
            lcp,
        )

    def _coordinates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk back from the terminators to get each row's string ID and suffix length, and each string's length."""
        rows = self._longer[self.symbols == 0]
        string_ids = np.empty_like(self._longer)
        suffix_lengths = np.empty_like(self._longer)
        string_lengths = np.empty_like(rows)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows], string_lengths[active_ids] = (
                active_ids,
                length,
                length,
            )
            has_more = self.symbols[rows] != 0
            rows = self._longer[rows[has_more]]
            active_ids = active_ids[has_more]
            length = length + 1
        return string_ids, suffix_lengths, string_lengths


def _build_suffix_array(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    keys, depth = symbols, 1
    while alphabet_size**2 < 2**63:
        keys = keys * alphabet_size + np.roll(keys, -depth)
        alphabet_size = alphabet_size**2
        depth = 2 * depth
    suffix_array = np.empty_like(symbols)
    ranks = np.empty_like(symbols)
    positions = suffixes = np.arange(len(symbols))
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_starts(keys[sort_order])
        suffix_array[positions], ranks[suffixes] = suffixes, np.maximum.accumulate(
            positions * is_run_start
        )
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array
