"""Executor-side text utilities: flat byte views of Arrow columns, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A task processes about this much text at a time, which bounds memory use and keeps its arrays in the CPU cache.
SLICE_BYTES = 256 * 1024

_BYTES = [bytes([value]) for value in range(256)]
# Two definitions of a word, as lookup tables of the bytes it may contain.
NOT_WHITE_SPACE = np.array([not byte.isspace() for byte in _BYTES])
ALPHANUMERIC_OR_NOT_ASCII = np.array(
    [byte.isalnum() or not byte.isascii() for byte in _BYTES]
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices. The input must be sorted by row index."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def of_texts(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric array column. Nulls become empty rows."""
        column = _combine_chunks(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def slices(
        self, max_values: int = SLICE_BYTES
    ) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield chunks of consecutive rows with at most `max_values` values. A longer row is yielded alone, unsplit."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.bounds, self.bounds[start] + max_values, side="right"
                    )
                )
                - 1,
            )
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), RaggedArray(
                self.values[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = stop

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: their byte offsets in `data`, and their hashes grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: RaggedArray

    @classmethod
    def of(
        cls,
        texts: RaggedArray,
        word_bytes: np.ndarray = NOT_WHITE_SPACE,
        fold_case: bool = False,
    ) -> Words:
        """Split texts into words, defined as maximal runs of `word_bytes`. `fold_case` lowercases ASCII letters."""
        data = (
            np.frombuffer(texts.values.tobytes().lower(), np.uint8)
            if fold_case
            else texts.values
        )
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            starts,
            stops,
            RaggedArray(
                _span_hashes(data, starts, stops), starts.searchsorted(texts.bounds)
            ),
        )

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given positions."""
        return substrings(self.data, self.starts[positions], self.stops[positions])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def binary_column(texts: RaggedArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return binary_column(
        RaggedArray.of_lengths(
            data[concat_ranges(starts, stops - starts)], stops - starts
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to combine each window with a later one, growing the window size from 1 to `width`."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    for level, step in enumerate(doubling_steps(width), start=1):
        hashes = hashes[:-step] * pow(_GOLDEN, 3**level, 1 << 64) + hashes[step:]
    return mix64(hashes)


def _span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte blocks, so most words need a single read."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN
        )

    lengths = stops - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_reads = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_reads)
    offsets = 8 * concat_ranges(np.ones_like(extra_reads), extra_reads)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(starts[span_indices] + offsets, lengths[span_indices] - offsets),
    )
    return hashes


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
