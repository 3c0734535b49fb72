"""Remove repeated word sequences, detected as compacted paths of a de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Edges that occur more
than once are chained into nonbranching paths, and each occurrence of a path is then verified once
against the actual words. The window hashes therefore only generate candidates for removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.anchors import AnchorScheme, texts_with_shared_anchors
from martwright.llm.frames import (
    ScratchSpace,
    total_span_length,
    digest,
    materialize_result,
    merge_spans,
    spans_or_empty,
    span,
    with_lookup,
)
from martwright.llm.texts import (
    RaggedArray,
    Words,
    binary_column,
    concat_ranges,
    window_hashes,
)
from martwright.operators.joins import key_join, lookup_join

_OCCURRENCE_SCHEMA = (
    "source long, position long, copies long, edge long, successor long"
)


def remove_repeated_words(
    documents: DataFrame, *, window_words: int = 35, text_column: str = "text"
) -> DataFrame:
    """Remove every window of `window_words` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first.
    Replaces the text, preserving whitespace outside the removed spans, and adds `n_words`,
    `removed_spans` (maximal runs of word positions) and `n_removed`.

    Null text stays null and, like empty text, has zero words. Text shorter than a window is unchanged.
    Duplicate rows count as separate occurrences, so all their windows are removed. Document IDs are not read.
    """
    text = named(text_column)
    anchor_scheme = AnchorScheme.for_window(window_words)
    with ScratchSpace() as scratch:
        sources = texts_with_shared_anchors(
            documents.select(text.alias("text")), _word_hashes, anchor_scheme, scratch
        )
        sources = scratch.store(
            "sources", sources.withColumn("source", F.monotonically_increasing_id())
        )
        occurrences = scratch.store(
            "occurrences", _edge_occurrences(sources, anchor_scheme)
        )
        edges = scratch.store("edges", repeated_edges(occurrences))
        paths = locate_paths(occurrences, scratch.store("path ends", path_ends(edges)))
        removed_spans = materialize_result(
            _verified(
                scratch.store(
                    "occurrences", _with_path_digests(paths, sources, window_words)
                )
            )
        )
    return with_lookup(
        documents,
        digest(text),
        removed_spans,
        lambda match: _remove_word_spans(text, match["spans"], text_column),
    )


def repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated edge with its `multiplicity`, and its `successor` if all occurrences share the same one."""
    has_unique_successor = (F.min("successor") == F.max("successor")) & (
        F.count("successor") == F.count("*")
    )
    successor = F.when(has_unique_successor, F.min("successor")).alias("successor")
    return (
        occurrences.groupBy("edge")
        .agg(F.sum("copies").alias("multiplicity"), successor)
        .where("multiplicity > 1")
    )


def path_ends(edges: DataFrame) -> DataFrame:
    """Return the first (`opens`) and last (`closes`) edges of each maximal nonbranching path, dropping interior edges.

    An edge is linked to its unique successor if their multiplicities match, since that rules out other predecessors.
    """
    links = edges.where("successor IS NOT NULL").select(
        F.col("edge").alias("before"), "successor", "multiplicity"
    )
    links = key_join(
        links.withColumnRenamed("successor", "edge"),
        edges,
        ["edge", "multiplicity"],
        "semi",
    )
    linked_edges = links.unpivot([], ["before", "edge"], "side", "joined").select(
        F.col("joined").alias("edge"), "side"
    )
    sides_by_edge = (
        edges.select("edge", F.lit("").alias("side"))
        .union(linked_edges)
        .groupBy("edge")
    )
    is_start, is_end = (
        ~F.bool_or(F.col("side") == side) for side in ("edge", "before")
    )
    return sides_by_edge.agg(is_start.alias("opens"), is_end.alias("closes")).where(
        "opens OR closes"
    )


def locate_paths(occurrences: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the positions of the first and last edges of the paths in each source.

    A source that enters a nonbranching path follows it to the end, so the two sorted arrays align by index.
    A single join can therefore compact paths of any length.
    """
    first_positions, last_positions = (
        F.sort_array(F.collect_list(F.when(F.col(flag), F.col("position"))))
        for flag in ("opens", "closes")
    )
    endpoint_occurrences = lookup_join(
        occurrences.select("source", "position", "edge"), endpoints, "edge", "inner"
    )
    return endpoint_occurrences.groupBy("source").agg(
        first_positions.alias("firsts"), last_positions.alias("lasts")
    )


def _word_hashes(texts: RaggedArray) -> RaggedArray:
    return Words.of(texts).hashes


def _edge_occurrences(sources: DataFrame, anchor_scheme: AnchorScheme) -> DataFrame:
    """Return each candidate window with its successor, which is null at the end of the text."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in RaggedArray.of_texts(batch["text"]).slices():
                chunk = batch[rows]
                word_hashes = _word_hashes(texts)
                candidates = anchor_scheme.shared_stretches(
                    word_hashes, RaggedArray.of_lists(chunk["shared"]).values
                )
                starts = concat_ranges(
                    candidates.starts, candidates.stops - candidates.starts
                )
                row_indices = word_hashes.owner_of(starts)
                edges = window_hashes(word_hashes.values, anchor_scheme.window).view(
                    np.int64
                )
                is_last = (
                    starts + anchor_scheme.window == word_hashes.bounds[row_indices + 1]
                )
                yield pa.record_batch(
                    {
                        "source": chunk["source"].take(row_indices),
                        "position": starts - word_hashes.bounds[row_indices],
                        "copies": chunk["copies"].take(row_indices),
                        "edge": edges[starts],
                        "successor": pa.array(edges[starts + ~is_last], mask=is_last),
                    }
                )

    return sources.select("source", "copies", "text", "shared").mapInArrow(
        extract_occurrences, _OCCURRENCE_SCHEMA
    )


def _with_path_digests(
    paths: DataFrame, sources: DataFrame, window_words: int
) -> DataFrame:
    """Return each path occurrence with a digest of the actual words in its span."""

    @F.udf("array<binary>", useArrow=True)
    def hash_spans(text: bytes, starts: list[int], stops: list[int]) -> list[bytes]:
        words = bytes(text).split()
        return [
            hashlib.sha256(b" ".join(words[start:stop])).digest()
            for start, stop in zip(starts, stops)
        ]

    stops = F.transform("lasts", lambda last: last + window_words)
    span_digests = hash_spans(F.col("text").cast("binary"), "firsts", stops)
    occurrences = F.arrays_zip(
        F.zip_with("firsts", stops, span).alias("span"), span_digests.alias("spelling")
    )
    return key_join(sources, paths, "source", "inner").select(
        "digest", "copies", F.inline(occurrences)
    )


def _verified(occurrences: DataFrame) -> DataFrame:
    """For each text, merge the word spans of the paths whose content digest occurs more than once."""
    repeated = (
        occurrences.groupBy("spelling")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    confirmed = lookup_join(occurrences, repeated, "spelling", "semi")
    return confirmed.groupBy("digest").agg(
        merge_spans(F.collect_list("span")).alias("spans")
    )


def _remove_word_spans(text: Column, spans: Column, text_column: str) -> Column:
    @F.arrow_udf("kept binary, n_words long")
    def remove_spans(column: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        chunks = [
            _cut_word_ranges(
                texts,
                RaggedArray.of_lists(starts[rows]),
                RaggedArray.of_lists(stops[rows]),
            )
            for rows, texts in RaggedArray.of_texts(column).slices()
        ]
        return pa.concat_arrays(chunks)

    result = remove_spans(text, spans["start"], spans["stop"])
    spans = spans_or_empty(spans)
    return F.struct(
        F.when(F.size(spans) > 0, result["kept"].cast("string"))
        .otherwise(text)
        .alias(text_column),
        result["n_words"].alias("n_words"),
        spans.alias("removed_spans"),
        total_span_length(spans).alias("n_removed"),
    )


def _cut_word_ranges(
    texts: RaggedArray, starts: RaggedArray, stops: RaggedArray
) -> pa.StructArray:
    """Return the remaining bytes of each modified text (empty if unmodified) and every text's original word count."""
    words = Words.of(texts)
    word_offsets = words.hashes.bounds[starts.owners]
    byte_starts = words.starts[word_offsets + starts.values]
    byte_stops = words.stops[word_offsets + stops.values - 1]
    keep_mask = np.repeat(starts.lengths > 0, texts.lengths)
    keep_mask[concat_ranges(byte_starts, byte_stops - byte_starts)] = False
    remaining = RaggedArray(
        texts.values[keep_mask], np.flatnonzero(keep_mask).searchsorted(texts.bounds)
    )
    return pa.StructArray.from_arrays(
        [binary_column(remaining), words.hashes.lengths], ["kept", "n_words"]
    )
