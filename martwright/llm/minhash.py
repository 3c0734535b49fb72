"""Word n-gram hashing, MinHash LSH banding, and exact Jaccard similarity for small groups of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from martwright.llm.texts import (
    RaggedArray,
    Words,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)

# Intersection sizes are computed by multiplying binary text-by-n-gram matrices, this many n-grams at a time.
_NGRAMS_PER_BATCH = 4096


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"a recall of {recall} at a similarity of {threshold} takes at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: RaggedArray) -> np.ndarray:
        """Return band hashes with shape (texts, bands). Every text must have at least one n-gram."""
        ngram_hashes32 = (ngrams.values >> 32).astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.rows, self.bands)
        band_hashes = np.tile(seeds[0], (len(ngrams), 1))
        for multipliers in seeds.astype(np.uint32) | 1:
            minhashes = [
                np.minimum.reduceat(ngram_hashes32 * multiplier, ngrams.bounds[:-1])
                for multiplier in multipliers
            ]
            band_hashes = mix64(band_hashes + np.stack(minhashes, axis=1))
        return band_hashes.view(np.int64)


def word_ngrams(texts: RaggedArray, size: int) -> RaggedArray:
    """Return 64-bit hashes of all n-grams of `size` words. A shorter, non-empty text yields a single n-gram."""
    word_hashes = Words.of(texts, fold_case=True).hashes
    starts = word_hashes.bounds[:-1] + (size - 1) * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + (size - 1) * len(word_hashes), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    ngram_counts = np.maximum(word_hashes.lengths - size + 1, word_hashes.lengths > 0)
    return RaggedArray.of_lengths(
        window_hashes(padded, size)[concat_ranges(starts, ngram_counts)], ngram_counts
    )


def pairwise_jaccard(
    ngrams: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact n-gram Jaccard similarity between each text in `left` and each text in `right`."""
    hashes, text_ids = _build_inverted_index(ngrams)
    set_sizes = np.bincount(text_ids, minlength=len(ngrams))

    is_first = run_starts(hashes)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _NGRAMS_PER_BATCH):
        batch = slice(*columns.searchsorted([start, start + _NGRAMS_PER_BATCH]))
        incidence = np.zeros((len(ngrams), columns[batch][-1] - start + 1), np.float32)
        incidence[text_ids[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return np.where(
        left[:, None] == right,
        1,
        intersections / (set_sizes[left, None] + set_sizes[right] - intersections),
    )


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the Jaccard similarity of two sets. At least one must be non-empty."""
    return len(np.intersect1d(left, right)) / len(np.union1d(left, right))


def majority_ngrams(ngrams: RaggedArray) -> np.ndarray:
    """Return the n-grams that occur in more than half of the texts."""
    hashes, doc_frequencies = np.unique(
        _build_inverted_index(ngrams)[0], return_counts=True
    )
    return hashes[2 * doc_frequencies > len(ngrams)]


def _build_inverted_index(ngrams: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs as parallel arrays, sorted by hash."""
    order = np.argsort(ngrams.values, kind="stable")
    hashes = ngrams.values[order]
    text_ids = ngrams.owners[order]
    distinct = run_starts(hashes, text_ids)
    return hashes[distinct], text_ids[distinct]
