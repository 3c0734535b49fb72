"""Remove repeated byte substrings, detected as intervals of merged Burrows-Wheeler transforms (BWTs).

Candidate ranges that may contain a repeat are extracted as pieces, and identical pieces are counted rather
than indexed twice. Identical windows have the same anchor, so anchors partition the suffix order into
independent buckets. Each shard of a bucket is transformed separately, and only the BWTs are shuffled to
the task that merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.anchors import AnchorScheme, texts_with_shared_anchors
from martwright.llm.burrows_wheeler import SYMBOL_DTYPE, BwtMerge, transform
from martwright.llm.frames import (
    ScratchSpace,
    total_span_length,
    digest,
    gaps_between,
    materialize_result,
    let,
    merge_spans,
    spans_or_empty,
    span,
    with_lookup,
)
from martwright.llm.texts import RaggedArray, mix64, substrings
from martwright.operators.joins import lookup_join

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result. A merge needs about 60 bytes of memory per input byte.

    An anchor with more than `crowded_bytes` of distinct pieces, e.g. at the boundary of very common boilerplate,
    is too large for one merge. Its windows are instead distributed individually and counted exactly.
    """

    bucket_bytes: int = 256 * 1024
    shards_per_bucket: int = 4
    crowded_bytes: int = 2 * 1024 * 1024


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    window_bytes: int = 200,
    sharding: ShardingConfig = ShardingConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of `window_bytes` bytes that occurs more than once, within or across documents.

    Occurrences may overlap but never cross document boundaries, and all of them are removed. Adds `kept_bytes`,
    `n_bytes`, `removed_spans` (maximal runs of byte positions) and `n_removed`. Replaces the text with the
    remaining bytes, substituting U+FFFD for partially removed characters.

    Null text stays null and, like empty text, has zero bytes. Text shorter than a window is unchanged.
    Duplicate rows count as separate occurrences, so all their windows are removed. Document IDs are not read.
    """
    text = named(text_column)
    anchor_scheme = AnchorScheme.for_window(window_bytes)
    with ScratchSpace() as scratch:
        sources = texts_with_shared_anchors(
            documents.select(text.alias("text")), _byte_hashes, anchor_scheme, scratch
        )
        key_columns = {"key": digest(F.col("piece")), "size": F.length("piece")}
        occurrences = scratch.store(
            "places", _extract_pieces(sources, anchor_scheme).withColumns(key_columns)
        )
        pieces = scratch.store(
            "pieces",
            occurrences.groupBy("anchor", "key", "size").agg(
                F.sum("copies").alias("copies")
            ),
        )
        # If every piece of an anchor is duplicated, all its windows repeat, so it does not need indexing.
        anchor_stats = pieces.groupBy("anchor").agg(
            F.sum("size").alias("size"), F.min("copies").alias("fewest")
        )
        unresolved = scratch.store("undecided", anchor_stats.where("fewest = 1"))
        is_skewed = F.col("size") > sharding.crowded_bytes
        num_buckets = (
            1 + (unresolved.agg(F.sum("size")).first()[0] or 0) // sharding.bucket_bytes
        )

        shards = _build_bwt_shards(
            _pieces_for_anchors(unresolved.where(~is_skewed), occurrences),
            num_buckets,
            sharding.shards_per_bucket,
        )
        skewed_pieces = _pieces_for_anchors(
            scratch.store("crowded", unresolved.where(is_skewed)), occurrences
        )
        duplicates = pieces.where("copies > 1").select("key", F.lit(0), "size")
        repeats = (
            _find_repeated_spans(shards, window_bytes)
            .union(_find_repeated_windows(skewed_pieces, window_bytes, scratch))
            .union(duplicates)
        )
        piece_span = span(F.col("start"), F.col("stop"))
        repeats = repeats.groupBy("key").agg(
            merge_spans(F.collect_list(piece_span)).alias("spans")
        )

        matches = lookup_join(
            occurrences.select("digest", "offset", "key"),
            scratch.store("pieces", repeats),
            "key",
            "inner",
        )
        matches = matches.select("digest", "offset", F.inline("spans"))
        text_span = span(
            F.col("offset") + F.col("start"), F.col("offset") + F.col("stop")
        )
        removed_spans = materialize_result(
            matches.groupBy("digest").agg(
                merge_spans(F.collect_list(text_span)).alias("spans")
            )
        )
    return with_lookup(
        documents,
        digest(text),
        removed_spans,
        lambda match: _remove_byte_spans(
            text, spans_or_empty(match["spans"]), text_column
        ),
    )


def _byte_hashes(texts: RaggedArray) -> RaggedArray:
    return RaggedArray(_BYTE_HASHES.take(texts.values), texts.bounds)


def _extract_pieces(sources: DataFrame, anchor_scheme: AnchorScheme) -> DataFrame:
    """Extract the bytes of each range with a shared anchor. Pieces overlap, but each window belongs to only one."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in RaggedArray.of_texts(batch["text"]).slices():
                chunk = batch[rows]
                candidates = anchor_scheme.shared_stretches(
                    _byte_hashes(texts), RaggedArray.of_lists(chunk["shared"]).values
                )
                yield pa.record_batch(
                    {
                        "digest": chunk["digest"].take(candidates.rows),
                        "copies": chunk["copies"].take(candidates.rows),
                        "offset": candidates.starts - texts.bounds[candidates.rows],
                        "anchor": candidates.anchors,
                        "piece": substrings(
                            texts.values,
                            candidates.starts,
                            candidates.stops - 1 + anchor_scheme.window,
                        ),
                    }
                )

    return sources.mapInArrow(
        extract_batches,
        "digest binary, copies long, offset long, anchor long, piece binary",
    )


def _pieces_for_anchors(anchors: DataFrame, occurrences: DataFrame) -> DataFrame:
    return lookup_join(
        occurrences.select("anchor", "key", "piece"), anchors, "anchor", "semi"
    ).distinct()


def _build_bwt_shards(
    pieces: DataFrame, num_buckets: int, shards_per_bucket: int
) -> DataFrame:
    """Return one row per shard with its BWT and the keys of its pieces."""

    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "symbols": [transform(RaggedArray.of_texts(shard["piece"])).tobytes()],
                "keys": [shard["key"].to_pylist()],
            }
        )

    sharded = pieces.withColumns(
        {
            "bucket": F.pmod("anchor", num_buckets),
            "shard": F.pmod(F.hash("key"), shards_per_bucket),
        }
    )
    schema = "bucket long, symbols binary, keys array<binary>"
    return sharded.groupBy("bucket", "shard").applyInArrow(build_shard, schema)


def _find_repeated_spans(shards: DataFrame, window_bytes: int) -> DataFrame:
    """Find each piece's repeated spans from the common prefixes in its bucket's merged suffix order."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        merged = BwtMerge(
            [
                np.frombuffer(symbols, SYMBOL_DTYPE)
                for symbols in bucket["symbols"].to_pylist()
            ],
            window_bytes,
        )
        piece_indices, starts, stops = merged.repeated_spans()
        return pa.table(
            {
                "key": bucket["keys"].combine_chunks().flatten().take(piece_indices),
                "start": starts,
                "stop": stops,
            }
        )

    return shards.groupBy("bucket").applyInArrow(
        merge_bucket, "key binary, start long, stop long"
    )


def _find_repeated_windows(
    pieces: DataFrame, window_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    start = F.explode(F.sequence(F.lit(0), F.length("piece") - window_bytes)).alias(
        "start"
    )
    window_digest = digest(
        F.substring("piece", F.col("start") + 1, window_bytes)
    ).alias("window")
    windows = scratch.store(
        "windows", pieces.select("*", start).select("key", "start", window_digest)
    )
    repeated = windows.groupBy("window").count().where("count > 1")
    return lookup_join(windows, repeated, "window", "semi").select(
        "key", "start", F.col("start") + window_bytes
    )


def _remove_byte_spans(text: Column, spans: Column, text_column: str) -> Column:
    def concat_remaining(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return F.substring(data, gap["start"] + 1, gap["stop"] - gap["start"]).cast(
                "string"
            )

        return F.array_join(
            F.transform(gaps_between(spans, F.length(data)), extract_gap), ""
        )

    remaining = F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_remaining)
    ).otherwise(text)
    return F.struct(
        F.make_valid_utf8(remaining).alias(text_column),
        F.coalesce(remaining, F.lit("")).cast("binary").alias("kept_bytes"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        spans.alias("removed_spans"),
        total_span_length(spans).alias("n_removed"),
    )
