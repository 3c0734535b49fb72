"""Encode texts as token IDs, tokenizing each distinct word only once per batch."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.texts import RaggedArray, binary_column

TOKEN_DTYPE = np.dtype("<u4")
# Words are deduplicated within this much text. Larger batches increase reuse but need more memory per task.
BATCH_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 256

# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Limits for the tiktoken fast path. Rank-based merging is quadratic in word length. For characters longer than
# two bytes, the two libraries may use different Unicode versions and disagree on what counts as a letter.
_LONGEST_RANKED_CALL = 16 * 1024
_FIRST_THREE_BYTE_LEAD = 0xE0


class Encoder:
    """Produces the same IDs as the tokenizer with the given JSON definition, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = _token_bytes(config)
        self._ranked = (
            None
            if self._token_bytes is None
            else _ranked(config["model"], Tokenizer.from_str(definition))
        )
        whitespace = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
        self._ends_a_word = ~np.isin(
            np.arange(256), [character.encode()[-1] for character in whitespace]
        )

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Yield each text's token IDs as little-endian uint32 bytes. Nulls are treated as empty text."""
        for _, texts in RaggedArray.of_texts(column).slices(BATCH_BYTES):
            by_word = self._token_bytes is not None and len(texts.values)
            yield from (
                ids.tobytes()
                for ids in (self._by_word if by_word else self._directly)(texts)
            )
            pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _directly(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        for row in range(len(texts)):
            text = texts[row].tobytes().decode()
            fits_fast_path = (
                len(text) <= _LONGEST_RANKED_CALL
                and texts[row].max(initial=0) < _FIRST_THREE_BYTE_LEAD
            )
            if (
                self._ranked
                and fits_fast_path
                and not any(token in text for token in self._added_tokens)
            ):
                yield np.array(self._ranked.encode_ordinary(text), TOKEN_DTYPE)
            else:
                yield np.array(
                    self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    TOKEN_DTYPE,
                )

    def _by_word(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        words, word_offsets = [], []
        for _, text_chunk in texts.slices():
            is_boundary = self._borders(text_chunk.values)
            is_boundary[text_chunk.bounds] = True
            bounds = np.flatnonzero(is_boundary)
            words.append(binary_column(RaggedArray(text_chunk.values, bounds)))
            word_offsets.append(bounds.searchsorted(text_chunk.bounds))
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        ids_by_word = self._ids_of(
            RaggedArray.of_texts(dict_encoded.chunks[-1].dictionary)
        )
        codes = np.concatenate([chunk.indices for chunk in dict_encoded.chunks])
        for offsets in word_offsets:
            ids = ids_by_word.take(codes[: offsets[-1]])
            codes = codes[offsets[-1] :]
            yield from np.split(ids.values, ids.bounds[offsets[1:-1]])

    def _ids_of(self, words: RaggedArray) -> RaggedArray:
        """Tokenize words, batching those whose boundaries survive concatenation, then split the IDs by token length."""
        is_batch_boundary = ~self._borders(words.values)[words.bounds]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            list(
                self._directly(
                    RaggedArray(words.values, words.bounds[is_batch_boundary])
                )
            )
        )
        return RaggedArray(
            ids,
            np.cumsum(self._token_bytes[ids]).searchsorted(words.bounds, side="right"),
        )

    def _borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries no token spans: where a space or line feed follows non-whitespace."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        ) & self._ends_a_word.take(data[:-1])
        return is_boundary


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None unless this is plain byte-level BPE, which encodes words independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _ranked(model: dict, tokenizer: Tokenizer) -> Encoding | None:
    """Build a tiktoken encoding, whose rank-based merging is several times faster than using a list of merge pairs.

    The two are equivalent if IDs follow merge order and every merged token encodes to itself. Returns None otherwise.
    """
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = tokenizer.model.tokenize
    if model.get("ignore_merges") or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    if any(len(tokenize(token)) > 1 for token in merged_tokens):
        return None
    # In the vocabulary, printable bytes map to themselves and the rest map to consecutive code points from U+0100.
    alphabet = ByteLevel.alphabet()
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in [*alphabet, *merged_tokens]
    }
    return Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
