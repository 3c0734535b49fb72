"""Prefilter text to the spans that may contain duplicate windows, with no false negatives.

A window's anchor (minimizer) is the shorter n-gram of tokens (words or bytes) within it with the smallest hash.
Identical windows have identical anchors, so a window whose anchor is unique in the corpus cannot be a duplicate.
Adjacent windows usually share an anchor, which makes anchors far cheaper to shuffle than windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import ScratchSpace, digest, spread
from martwright.llm.texts import RaggedArray, doubling_steps, run_starts, window_hashes
from martwright.operators.joins import lookup_join

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SLICE_BYTES = 64 * 1024


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor. The windows begin at positions in [`starts`, `stops`)."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> AnchorSpans:
        return AnchorSpans(*(column[mask] for column in self))


@dataclass(frozen=True)
class AnchorScheme:
    window: int
    anchor: int

    @classmethod
    def for_window(cls, window: int) -> AnchorScheme:
        """Choose an anchor length: longer anchors match by chance less often, shorter ones change less often."""
        if window < 1:
            raise ValueError("a window needs a length of at least 1")
        return cls(window, max(1, window * 2 // 5))

    def stretches(self, token_hashes: RaggedArray) -> AnchorSpans:
        """Group each text's windows into spans by anchor. Ties are broken by taking the leftmost minimum."""
        hashes = window_hashes(token_hashes.values, self.anchor)
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        for step in doubling_steps(self.window - self.anchor + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        is_span_start = run_starts(minima)
        boundaries = np.concatenate(
            [token_hashes.bounds, token_hashes.bounds - self.window + 1]
        )
        is_span_start[boundaries[(boundaries >= 0) & (boundaries < len(minima))]] = True
        starts = np.flatnonzero(is_span_start)
        rows = token_hashes.owner_of(starts)
        anchors = hashes[minima[starts] & _POSITION_MASK].view(np.int64)
        spans = AnchorSpans(rows, starts, np.append(starts, len(minima))[1:], anchors)
        return spans.where(starts + self.window <= token_hashes.bounds[rows + 1])

    def shared_stretches(
        self, token_hashes: RaggedArray, shared_anchors: np.ndarray
    ) -> AnchorSpans:
        """Return the spans with an anchor in `shared_anchors`, merging nearby same-anchor spans in periodic text."""
        spans = self.stretches(token_hashes)
        bucket_ids = (spans.starts - token_hashes.bounds[spans.rows]) // self.window
        is_run_start = run_starts(spans.rows, spans.anchors, bucket_ids)
        merged_spans = spans.where(is_run_start)._replace(
            stops=spans.stops[np.roll(is_run_start, -1)]
        )
        return merged_spans.where(np.isin(merged_spans.anchors, shared_anchors))


def texts_with_shared_anchors(
    texts_df: DataFrame,
    hash_tokens: Callable[[RaggedArray], RaggedArray],
    scheme: AnchorScheme,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each distinct `text` that may have a duplicate window, with `digest`, `copies` and `shared` anchors."""

    @F.arrow_udf("array<long>")
    def extract_anchors(column: pa.Array) -> pa.Array:
        anchor_arrays = []
        for _, batch in RaggedArray.of_texts(column).slices(_SLICE_BYTES):
            spans = scheme.stretches(hash_tokens(batch))
            is_run_start = run_starts(spans.rows, spans.anchors)
            # Keep at most two consecutive occurrences, which is enough to mark an anchor as shared.
            spans = spans.where(is_run_start | np.roll(is_run_start, 1))
            anchor_arrays.append(
                RaggedArray.of_owners(spans.anchors, spans.rows, len(batch)).to_arrow()
            )
        return pa.concat_arrays(anchor_arrays)

    # Hash collisions on this short join key are harmless: colliding texts just gain some of each other's anchors.
    key = F.xxhash64("text").alias("key")
    anchors_df = spread(texts_df).select(key, extract_anchors("text").alias("anchors"))
    anchors_df = scratch.store(
        "anchors", anchors_df.select("key", F.explode("anchors").alias("anchor"))
    )
    shared_df = scratch.store(
        "shared anchors",
        anchors_df.groupBy("anchor").count().where("count > 1").drop("count"),
    )
    by_text_df = (
        lookup_join(anchors_df, shared_df, "anchor", "semi")
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("shared"))
    )
    candidates_df = lookup_join(
        texts_df.select(key, "text"),
        scratch.store("anchors", by_text_df),
        "key",
        "inner",
    )
    return candidates_df.groupBy(digest(F.col("text")).alias("digest")).agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("shared").alias("shared"),
    )
