"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.decontamination import SHARD_BYTES, find_contamination
from martwright.llm.texts import RaggedArray, Words
from martwright.llm.wu_manber import PatternSet
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import generate_overlapping_texts, prose, find_contiguous_spans

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text, items, window_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        length = min(len(item), window_size)
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        find_contiguous_spans(hit_positions),
        sorted(map(str, matched_ids - {None})),
        len(hit_positions),
        bool(hit_positions),
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 300])
def test_matches_brute_force_with_and_without_benchmark_sharding(
    documents_of, frame, shard_bytes
):
    texts = generate_overlapping_texts(
        0, [*"abcdefgh", "A", "É", "é", "x1", "0"], [" ", ", ", "_", "\n", "-"]
    )
    items = [
        *zip(range(8, 16), texts[12:20]),
        (9, texts[21]),
        (9, texts[21]),
        (None, texts[22]),
        (1, None),
        (2, "?!"),
    ]
    items += [
        (3, "X1"),
        (4, "é É"),
        (5, "a b c"),
        (100, "a b c"),
        (6, "a a a a a a a a"),
    ]
    texts.append(f"{prose(random.Random(0), 60_000)} {texts[12]}")
    documents_df = documents_of(
        texts + texts[12:14], ids=[*range(len(texts)), None, 13]
    )
    rows = find_contamination(
        documents_df,
        frame(ITEMS_SCHEMA, *items),
        window_words=5,
        shard_bytes=shard_bytes,
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        actual = (
            row.n_words,
            list(map(tuple, row.hit_spans)),
            row.item_ids,
            row.n_hit,
            row.contaminated,
        )
        assert (
            actual == expected_contamination(row.text, items, 5)
            and row["_fields"] == "_fields"
        )


def test_does_not_match_across_documents_or_shuffle_them(documents_of, frame):
    result_df = find_contamination(
        documents_of(["x a b", "c d x"]).coalesce(1),
        frame(ITEMS_SCHEMA, (1, "a b c d")),
    )
    assert collect_sorted_rows(result_df.select("contaminated")) == [
        (False,),
        (False,),
    ] and "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_corpus_or_benchmark(documents_of, frame):
    assert (
        find_contamination(documents_of([]), frame(ITEMS_SCHEMA, (1, "a"))).collect()
        == []
    )
    assert collect_sorted_rows(
        find_contamination(documents_of(["a b"]), frame(ITEMS_SCHEMA)).select(
            "n_words", "n_hit"
        )
    ) == [(2, 0)]


def test_shift_table_prunes_most_positions_in_unrelated_text():
    item_words, document_words = (
        Words.of(RaggedArray.of_texts(pa.array([prose(random.Random(n), n)])))
        for n in (500, 50_000)
    )
    assert (
        len(
            PatternSet(item_words, np.arange(491), 10).possible_starts(
                document_words.hashes.values
            )
        )
        < 1500
    )


def test_hash_collision_is_not_a_match():
    item_words, document_words = (
        Words.of(RaggedArray.of_texts(pa.array([text]))) for text in ("a b c", "a x c")
    )
    document_words.hashes.values[:] = item_words.hashes.values
    assert (
        len(PatternSet(item_words, np.arange(1), 3).occurrences(document_words)[0]) == 0
    )
