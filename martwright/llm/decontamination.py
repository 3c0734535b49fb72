"""Detect benchmark contamination in training documents by matching word n-grams."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.frames import (
    ScratchSpace,
    total_span_length,
    digest,
    materialize_result,
    merge_spans,
    spans_or_empty,
    spread,
    with_fields,
    with_lookup,
)
from martwright.llm.texts import ALPHANUMERIC_OR_NOT_ASCII, RaggedArray, Words
from martwright.llm.wu_manber import PatternSet

# A shard's index uses about ten times the size of its text in memory on every Python worker.
SHARD_BYTES = 8 * 1024 * 1024

_HITS_SCHEMA = "hit_spans array<struct<start: int, stop: int>>, item_ids array<string>, n_words long"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Flag the word spans in each document that match an n-gram of any item in `benchmark` (item_id, text).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
    An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter. Adds
    `n_words`, `hit_spans` (merged ranges of word positions), `item_ids` (as sorted strings), `n_hit`
    and `contaminated`.

    A benchmark of up to `shard_bytes` is broadcast and the documents are not shuffled. A larger one is
    searched one shard of about that size at a time, and the hits are joined to the documents.

    Null and empty texts have no words, in either input. Items that share an id count as one. An item with a
    null id produces hits but is omitted from `item_ids`. Duplicate documents each get the same result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.col("text") != "")
        .distinct()
    )
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    text = named(text_column)
    if benchmark_bytes <= shard_bytes:
        annotated = with_fields(
            spread(documents),
            _find_hits_broadcast(text, _broadcast_index(items, window_words)),
        )
    else:
        hits_by_digest = _find_hits_sharded(
            documents.select(text.alias("text")),
            items,
            window_words,
            -(-benchmark_bytes // shard_bytes),
        )
        n_words = _find_hits_broadcast(
            text, _broadcast_index(items.limit(0), window_words)
        )["n_words"]

        def build_hit_fields(hits: Column) -> Column:
            spans = spans_or_empty(hits["hit_spans"])
            item_ids = F.coalesce(hits["item_ids"], F.array())
            return F.struct(
                spans.alias("hit_spans"),
                item_ids.alias("item_ids"),
                n_words.alias("n_words"),
            )

        annotated = with_lookup(
            documents, digest(text), hits_by_digest, build_hit_fields
        )
    return annotated.withColumns(
        {
            "n_hit": total_span_length(F.col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


class _ItemIndex:
    """Index of distinct benchmark n-grams. Each length has its own tables, so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._ids = items["item_id"].combine_chunks().drop_null().unique().sort()
        index_by_id = {item_id: i for i, item_id in enumerate(self._ids.to_pylist())}
        words = _words(RaggedArray.of_texts(items["text"]))
        word_codes = (
            words.spelled(np.arange(len(words.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )

        ngrams_by_length = defaultdict(list)
        for item_id, offset, word_count in zip(
            items["item_id"].to_pylist(), words.hashes.bounds, words.hashes.lengths
        ):
            if length := min(int(word_count), window_words):
                starts = np.arange(offset, offset + word_count - length + 1)
                ngrams_by_length[length].append(
                    np.stack(
                        [starts, np.full_like(starts, index_by_id.get(item_id, -1))]
                    )
                )

        self._searches = []
        for length, ngrams in ngrams_by_length.items():
            starts, item_indices = np.concatenate(ngrams, axis=1)
            ngram_codes = np.lib.stride_tricks.sliding_window_view(word_codes, length)[
                starts
            ]
            ngram_keys = ngram_codes.view(f"V{length * word_codes.itemsize}").ravel()
            _, first_indices, pattern_ids = np.unique(
                ngram_keys, return_index=True, return_inverse=True
            )
            pattern_ids, item_indices = _distinct_pairs(
                pattern_ids[item_indices >= 0], item_indices[item_indices >= 0]
            )
            items_by_pattern = RaggedArray.of_owners(
                item_indices, pattern_ids, len(first_indices)
            )
            self._searches.append(
                (PatternSet(words, starts[first_indices], length), items_by_pattern)
            )

    def search(self, texts: RaggedArray) -> pa.StructArray:
        words = _words(texts)
        empty_pairs = np.zeros((2, 0), np.int64)
        spans = [empty_pairs]
        row_item_pairs = [empty_pairs]
        for patterns, items_by_pattern in self._searches:
            starts, pattern_ids = patterns.occurrences(words)
            spans.append(np.stack([starts, starts + patterns.length]))
            row_indices, pattern_ids = _distinct_pairs(
                words.hashes.owner_of(starts), pattern_ids
            )
            item_indices = items_by_pattern.take(pattern_ids)
            row_item_pairs.append(
                np.stack([row_indices[item_indices.owners], item_indices.values])
            )
        row_indices, item_indices = _distinct_pairs(
            *np.concatenate(row_item_pairs, axis=1)
        )
        item_ids = RaggedArray.of_owners(
            self._ids.take(item_indices), row_indices, len(texts)
        ).to_arrow()
        columns = [
            _merge_word_spans(words.hashes, *np.sort(np.concatenate(spans, axis=1))),
            item_ids,
            words.hashes.lengths,
        ]
        return pa.StructArray.from_arrays(columns, ["hit_spans", "item_ids", "n_words"])


def _words(texts: RaggedArray) -> Words:
    return Words.of(texts, ALPHANUMERIC_OR_NOT_ASCII, fold_case=True)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _merge_word_spans(
    words: RaggedArray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word spans within each text. `starts` and `stops` must be sorted."""
    row_indices = words.owner_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    row_indices = row_indices[is_boundary[:-1]]
    endpoints = [
        (positions - words.bounds[row_indices]).astype(np.int32)
        for positions in (starts[is_boundary[:-1]], stops[is_boundary[1:]])
    ]
    return RaggedArray.of_owners(
        pa.StructArray.from_arrays(endpoints, ["start", "stop"]),
        row_indices,
        len(words),
    ).to_arrow()


def _broadcast_index(items: DataFrame, window_words: int) -> Broadcast:
    index = _ItemIndex(items.toArrow(), window_words)
    return items.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))


def _find_hits_broadcast(text: Column, index_broadcast: Broadcast) -> Column:
    @F.arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pickle.loads(index_broadcast.value)
        for batch in batches:
            yield pa.concat_arrays(
                [
                    index.search(texts)
                    for _, texts in RaggedArray.of_texts(batch).slices()
                ]
            )

    return search(text)


def _find_hits_sharded(
    texts: DataFrame, items: DataFrame, window_words: int, num_shards: int
) -> DataFrame:
    """Return the `hit_spans` and `item_ids` of each contaminated text, keyed by its digest."""
    with ScratchSpace() as scratch:
        items, all_hits = scratch.store("items", items), None
        for shard in range(num_shards):
            index_broadcast = _broadcast_index(
                items.where(F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard),
                window_words,
            )
            shard_hits = texts.select(
                digest(F.col("text")).alias("digest"),
                F.inline(F.array(_find_hits_broadcast(F.col("text"), index_broadcast))),
            )
            shard_hits = (
                shard_hits.where(F.size("hit_spans") > 0)
                .drop("n_words")
                .dropDuplicates(["digest"])
            )
            merged_hits = (
                (shard_hits if all_hits is None else shard_hits.unionByName(all_hits))
                .groupBy("digest")
                .agg(
                    merge_spans(F.flatten(F.collect_list("hit_spans"))).alias(
                        "hit_spans"
                    ),
                    F.sort_array(
                        F.array_distinct(F.flatten(F.collect_list("item_ids")))
                    ).alias("item_ids"),
                )
            )
            all_hits = (
                materialize_result(merged_hits)
                if shard == num_shards - 1
                else scratch.store("found", merged_hits)
            )
            index_broadcast.destroy()
        return all_hits
