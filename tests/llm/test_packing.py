"""Tests that packed sequences reproduce the tokenizer's token IDs exactly."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.jobs import default_tokenizer
from martwright.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from martwright.llm.tokens import TOKEN_DTYPE, Encoder
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose

FRAGMENTS = [*"ab1.è'à \n\t\r\x1c\x85\xa0 　😀", "  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    actual = [
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_for_all_one_and_two_byte_characters(
    encoder_and_tokenizer,
):
    encoder, tokenizer = encoder_and_tokenizer
    texts = [
        f"a{c}b {c}'s 1{c}1 .{c}. {c}{c}  {c}\n{c} " for c in map(chr, range(0x800))
    ]
    actual = [
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def lengths_by_window(lengths, config):
    pieces = (Piece(None, 0, length, length, bytes(4 * length)) for length in lengths)
    return [
        ([piece.length for piece in window.pieces], window.is_open)
        for window in pack_best_fit(pieces, config)
    ]


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    no_split_config = PackingConfig(length=10, open_windows=2, max_padding=10)
    windows = lengths_by_window([5, 7, 2, 10, 6, 4], no_split_config)
    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5], True)]
    split_config = PackingConfig(length=10, open_windows=1, max_padding=1)
    assert lengths_by_window([6, 6, 7, 5], split_config) == [
        ([6, 4], False),
        ([2, 7], False),
        ([5], True),
    ]


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(64, 3, 2, end_id=50256), PackingConfig(64, 3, 64)],
)
def test_every_token_is_packed_exactly_once_without_gaps(documents_of, packing):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randint(1, 60)) for _ in range(400)),
    ]
    pieces = pack_documents(documents_of(texts), default_tokenizer(), packing)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, packing, padding_id=7).collect()
    }

    rows = pieces.collect()
    sequence_lengths = defaultdict(int)
    reconstructed_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(reconstructed_ids[row.doc_id])
        reconstructed_ids[row.doc_id] += np.frombuffer(
            sequences[row.sequence_id].ids, TOKEN_DTYPE
        )[row.offset :][: row.length].tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert reconstructed_ids == {
        doc_id: [*encoding.ids, packing.end_id]
        for doc_id, encoding in enumerate(encodings)
    }
    assert all(row.doc_tokens == len(reconstructed_ids[row.doc_id]) for row in rows)

    assert max(sequence_lengths.values()) <= packing.length
    assert (
        sum(
            packing.length - num_tokens > packing.max_padding
            for num_tokens in sequence_lengths.values()
        )
        <= 1
    )
    assert packing.max_padding < packing.length or all(
        row.start % packing.length == 0 for row in rows
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else packing.length - row.n_tokens
        assert (
            np.frombuffer(row.ids, TOKEN_DTYPE)[sum(row.piece_lengths) :].tolist()
            == [7] * padding
        )


def test_packs_duplicate_rows_and_null_ids(documents_of):
    pieces = pack_documents(
        documents_of(["a", "a", None], ids=[3, 3, None]), default_tokenizer()
    )
    assert collect_sorted_rows(pieces.select("doc_id", "start", "length")) == [
        (None, 0, 1),
        (3, 0, 2),
        (3, 0, 2),
    ]


def test_empty_input_returns_no_pieces(documents_of):
    assert pack_documents(documents_of([]), default_tokenizer()).collect() == []
