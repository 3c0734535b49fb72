"""Tests for line, word and byte deduplication, checked against a brute-force sliding-window search."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import repeated_words
from martwright.llm.anchors import AnchorScheme
from martwright.llm.burrows_wheeler import BwtMerge, transform
from martwright.llm.line_runs import remove_repeated_lines
from martwright.llm.repeated_bytes import ShardingConfig, remove_repeated_bytes
from martwright.llm.repeated_words import (
    path_ends,
    locate_paths,
    remove_repeated_words,
    repeated_edges,
)
from martwright.llm.texts import RaggedArray, Words, mix64
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import generate_overlapping_texts, prose, find_contiguous_spans

WORDS = [*"abcdefgh", "A", "é", "a,", "a-very-long-word-indeed"]
WHITESPACE_SEPARATORS = [" ", " ", " ", "  ", "\n", "\t\r"]


def repeated_positions(sequences, width):
    """Return, for each sequence, the positions covered by a window that occurs more than once."""
    windows = [
        [tuple(seq[i : i + width]) for i in range(len(seq) - width + 1)]
        for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    return [
        {
            i + j
            for i, window in enumerate(seq_windows)
            if counts[window] > 1
            for j in range(width)
        }
        for seq_windows in windows
    ]


def without(sequence, positions):
    return [item for position, item in enumerate(sequence) if position not in positions]


def assert_words_removed(result, texts, width):
    sequences = [(text or "").encode().split() for text in texts]
    rows = result.orderBy("doc_id").collect()
    for row, text, words, removed in zip(
        rows, texts, sequences, repeated_positions(sequences, width), strict=True
    ):
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            len(removed),
            find_contiguous_spans(removed),
        )
        assert (
            (row.text.encode().split() == without(words, removed))
            if removed
            else (row.text == text)
        )
        assert (row["_key"], row["a.b"]) == ("_key", "a.b")


def assert_bytes_removed(result, texts, width):
    sequences = [(text or "").encode() for text in texts]
    rows = result.orderBy("doc_id").collect()
    for row, text, data, removed in zip(
        rows, texts, sequences, repeated_positions(sequences, width), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.removed_spans) == (
            len(data),
            len(removed),
            find_contiguous_spans(removed),
        )
        assert row.kept_bytes == bytes(without(data, removed)) and row["a.b"] == "a.b"
        assert row.text == (
            None if text is None else row.kept_bytes.decode(errors="replace")
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=30), max_size=6), st.integers(1, 9)
)
def test_each_window_is_anchored_once_and_equal_windows_share_an_anchor(
    sequences, width
):
    hashes = RaggedArray.of_lengths(
        mix64(np.array(sum(sequences, []), np.uint64)),
        np.array(list(map(len, sequences)), int),
    )
    scheme = AnchorScheme.for_window(width)
    stretches = scheme.shared_stretches(hashes, scheme.stretches(hashes).anchors)
    anchored_starts = [
        (start, anchor)
        for _, *bounds, anchor in zip(*stretches)
        for start in range(*bounds)
    ]
    expected_starts = [
        start
        for first, stop in pairwise(hashes.bounds)
        for start in range(first, stop - width + 1)
    ]
    assert [start for start, _ in anchored_starts] == expected_starts
    window_anchor_pairs = {
        (hashes.values[start : start + width].tobytes(), anchor)
        for start, anchor in anchored_starts
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize("width", [1, 6])
def test_word_deduplication_matches_brute_force(documents_of, as_if_large, width):
    texts = generate_overlapping_texts(width, WORDS, WHITESPACE_SEPARATORS)
    assert_words_removed(
        remove_repeated_words(documents_of(texts), window_words=width), texts, width
    )


def test_word_deduplication_handles_long_texts_and_window_size_boundary(documents_of):
    rng = random.Random(0)
    at_threshold = prose(rng, 35)
    below_threshold = prose(rng, 34)
    repeated_passage = prose(rng, 9000)
    long_text = " ".join(
        [
            prose(rng, 60_000),
            repeated_passage,
            "|",
            repeated_passage,
            below_threshold,
            "|",
            at_threshold,
        ]
    )
    texts = [
        long_text,
        f"< {at_threshold} >",
        below_threshold,
        below_threshold,
        "la " * 36,
        "na " * 35,
        "ha " * 5000,
    ]
    assert_words_removed(remove_repeated_words(documents_of(texts)), texts, 35)


def test_paths_end_where_the_graph_branches(frame):
    walks = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 6], 3: [7, 3, 4, 5]}
    rows = [
        (source, position, 1, edge, successor)
        for source, walk in walks.items()
        for position, (edge, successor) in enumerate(zip(walk, [*walk[1:], None]))
    ]
    occurrences = frame(
        "source long, position long, copies long, edge long, successor long", *rows
    )
    paths = locate_paths(occurrences, path_ends(repeated_edges(occurrences)))
    assert collect_sorted_rows(paths) == [
        (1, [0, 2, 4], [1, 3, 4]),
        (2, [0, 2], [1, 3]),
        (3, [1, 3], [2, 3]),
    ]


def test_hash_collisions_do_not_remove_distinct_words(documents_of, monkeypatch):
    monkeypatch.setattr(
        repeated_words,
        "_word_hashes",
        lambda texts: Words.of(texts, fold_case=True).hashes,
    )
    texts = ["a b c d", "A B C D", "e f g", "e f g h"]
    assert_words_removed(
        remove_repeated_words(documents_of(texts), window_words=3), texts, 3
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00\xff", max_size=25), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_bwt_merge_matches_naive_suffix_order_and_lcp(shards):
    shards, depth = [[text.encode("latin-1") for text in shard] for shard in shards], 7
    transforms = [
        transform(RaggedArray.of_texts(pa.array(shard, pa.binary())))
        for shard in shards
    ]
    suffixes = [
        suffix
        for shard in shards
        for suffix in sorted(text[i:] for text in shard for i in range(len(text) + 1))
    ]
    merged = BwtMerge(transforms, depth)
    prefixes = [suffixes[index][:depth] for index in merged.interleave]
    assert sorted(merged.interleave) == list(
        range(len(suffixes))
    ) and prefixes == sorted(prefixes)
    assert merged.common[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]

    full_merge = BwtMerge(transforms, 26)
    assert (
        full_merge.symbols[full_merge.interleave].tolist()
        == transform(RaggedArray.of_texts(pa.array(sum(shards, [])))).tolist()
    )


@pytest.mark.parametrize(
    "width, sharding",
    [
        (1, ShardingConfig()),
        (16, ShardingConfig(2000, 3)),
        (16, ShardingConfig(2000, 2, 60)),
    ],
)
def test_byte_deduplication_matches_brute_force_regardless_of_sharding(
    documents_of, as_if_large, width, sharding
):
    texts = generate_overlapping_texts(
        width, [*WORDS, "è", "😀", "😁"], [" ", " ", " ", ""]
    )
    result = remove_repeated_bytes(
        documents_of(texts), window_bytes=width, sharding=sharding
    )
    assert_bytes_removed(result, texts, width)


def test_byte_deduplication_handles_long_texts_and_window_size_boundary(documents_of):
    rng = random.Random(0)
    at_threshold = prose(rng, 99)[:200]
    below_threshold = prose(rng, 99)[:199]
    repeated_passage = prose(rng, 2000)
    long_text = "|".join(
        [
            prose(rng, 12_000),
            repeated_passage,
            repeated_passage,
            below_threshold,
            at_threshold,
        ]
    )
    texts = [
        long_text,
        f"<{at_threshold}>",
        below_threshold,
        below_threshold,
        "x" * 201,
        "y" * 200,
        "ab" * 4000,
    ]
    texts += [f"é{below_threshold[::-1]}é", f"{below_threshold[::-1]}è"]
    assert_bytes_removed(remove_repeated_bytes(documents_of(texts)), texts, 200)


def find_duplicate_line_numbers(texts, width):
    """Yield, for each text, the line numbers spanned by a previously seen run of `width` non-blank lines."""
    seen = set()
    for text in texts:
        lines = [line.strip(" \t\r\f\v") for line in (text or "").split("\n")]
        non_blank, duplicates = [
            number for number, line in enumerate(lines) if line
        ], set()
        for run in zip(*(non_blank[offset:] for offset in range(width))):
            if (run_content := tuple(lines[number] for number in run)) in seen:
                duplicates.update(range(run[0], run[-1] + 1))
            seen.add(run_content)
        yield duplicates


@pytest.mark.parametrize("width", [1, 3, 5])
def test_line_deduplication_matches_brute_force(documents_of, as_if_large, width):
    long_text = "\n".join(f"line {number % 15_000}" for number in range(20_000))
    texts = [
        *generate_overlapping_texts(
            width,
            [f"{word} line" for word in WORDS],
            ["\n", "\n", "\r\n", "\n\n", "\n \n  "],
        ),
        long_text,
    ]
    result = remove_repeated_lines(documents_of(texts), run_lines=width)
    for row, text, removed in zip(
        result.orderBy("doc_id").collect(),
        texts,
        find_duplicate_line_numbers(texts, width),
        strict=True,
    ):
        lines = text.split("\n") if text else []
        assert (row.n_lines, row.n_removed, row.removed_spans) == (
            len(lines),
            len(removed),
            find_contiguous_spans(removed),
        )
        assert (
            row.text == ("\n".join(without(lines, removed)) if removed else text)
            and row["a.b"] == "a.b"
        )
    assert "Python" not in get_physical_plan(result)


def test_single_lines_option_removes_both_duplicate_lines_and_runs(
    documents_of, as_if_large
):
    texts = generate_overlapping_texts(
        3, [f"{word} line" for word in WORDS], ["\n", "\n", "\r\n", "\n\n", "\n \n  "]
    )
    result = remove_repeated_lines(documents_of(texts), single_lines=True)
    expected = [
        find_contiguous_spans(line_duplicates | run_duplicates)
        for line_duplicates, run_duplicates in zip(
            find_duplicate_line_numbers(texts, 1), find_duplicate_line_numbers(texts, 3)
        )
    ]
    assert [row.removed_spans for row in result.orderBy("doc_id").collect()] == expected


def test_line_deduplication_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(
    documents_of,
):
    result = remove_repeated_lines(documents_of(["a\nb\nc"] * 4, ids=[None, 7, 7, 9]))
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, ""),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (9, ""),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_duplicate_rows_count_as_repeats_regardless_of_id(documents_of, remove):
    duplicate_text, unique_text = (prose(random.Random(seed), 50) for seed in range(2))
    result = remove(
        documents_of(
            [duplicate_text, duplicate_text, unique_text], ids=[None, None, None]
        )
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, ""),
        (None, ""),
        (None, unique_text),
    ]


@pytest.mark.parametrize(
    "remove", [remove_repeated_lines, remove_repeated_words, remove_repeated_bytes]
)
def test_empty_input_returns_no_rows(documents_of, remove):
    assert remove(documents_of([])).collect() == []
