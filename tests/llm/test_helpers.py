"""Tests for in-task tokenization and hashing, span merging, scratch tables and connected components."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.components import component_roots
from martwright.llm.frames import ScratchSpace, merge_spans
from martwright.llm.texts import (
    ALPHANUMERIC_OR_NOT_ASCII,
    RaggedArray,
    Words,
    window_hashes,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import find_contiguous_spans

texts = st.lists(st.none() | st.text("aAb é_\n\x00", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(texts, st.integers(1, 30))
def test_tokenizes_every_slice_and_maps_words_to_hashes_one_to_one(
    input_texts, slice_size
):
    actual, word_hash_pairs = [], []
    for _, text_slice in RaggedArray.of_texts(
        pa.array(["skipped", *input_texts], pa.string())[1:]
    ).slices(slice_size):
        words = Words.of(text_slice, ALPHANUMERIC_OR_NOT_ASCII, fold_case=True)
        tokens = RaggedArray(
            words.spelled(np.arange(len(words.starts))).to_pylist(), words.hashes.bounds
        )
        actual += [tokens[row] for row in range(len(tokens))]
        word_hash_pairs += zip(tokens.values, words.hashes.values)
    assert actual == [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in input_texts
    ]
    assert (
        len(set(word_hash_pairs))
        == len({word for word, _ in word_hash_pairs})
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_long_word_and_window_hashes_depend_on_every_position():
    variants = ["x" * position + "y" + "x" * (69 - position) for position in range(70)]
    assert (
        len(set(Words.of(RaggedArray.of_texts(pa.array(variants))).hashes.values)) == 70
    )
    word_hashes = Words.of(
        RaggedArray.of_texts(pa.array([" ".join(variants[34])]))
    ).hashes.values
    assert len(set(window_hashes(word_hashes, 35))) == 36


def test_merges_overlapping_and_adjacent_spans(frame):
    rng = random.Random(0)
    start_lists = [rng.choices(range(40), k=count) for count in range(30)]
    span_lists = [
        [{"start": start, "stop": start + rng.randint(1, 6)} for start in starts]
        for starts in start_lists
    ]
    merged_df = frame(
        "spans array<struct<start: int, stop: int>>", *zip(span_lists)
    ).select(merge_spans(F.col("spans")))
    expected = [
        find_contiguous_spans(
            {position for span in spans for position in range(*span.values())}
        )
        for spans in span_lists
    ]
    assert [list(map(tuple, row[0])) for row in merged_df.collect()] == expected


def test_scratch_table_is_deleted_on_overwrite_or_context_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    with ScratchSpace() as scratch:
        first_df = scratch.store("numbers", spark.range(3))
        replaced_file = get_first_input_file(first_df)
        second_df = scratch.store("numbers", first_df.where("id > 0"))
        latest_file = get_first_input_file(second_df)
        assert (
            collect_sorted_rows(second_df) == [(1,), (2,)]
            and not replaced_file.exists()
        )
        assert latest_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not latest_file.exists()


def test_finds_connected_components_of_path_shuffled_path_and_star_graphs(frame):
    shuffled_nodes = random.Random(0).sample(range(100, 120), 20)
    edges = [
        *zip(range(20), range(1, 21)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((300, node) for node in range(200, 230)),
    ]
    expected = [(node, 0) for node in range(1, 21)] + [
        (node, 100) for node in range(101, 120)
    ]
    expected += [(node, 200) for node in [*range(201, 230), 300]]
    with ScratchSpace() as scratch:
        edges_df = frame(
            "node long, root long", *((max(edge), min(edge)) for edge in edges)
        )
        assert collect_sorted_rows(component_roots(edges_df, scratch)) == expected
