"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from martwright.llm.chats import ChatTemplate, format_chats
from tests.comparing import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_drops_duplicate_and_prefix_conversations_regardless_of_numbering_and_part_size(
    frame, as_if_large, part_turns
):
    rng = random.Random(0)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "no 😀")
    ]
    chats = {
        conv_id: [("user", "hello"), *rng.choices(messages, k=rng.randint(0, 5))]
        for conv_id in range(150)
    }
    chats |= {150: rng.choices(messages, k=300), 151: [("user", "long " * 100_000)]}
    chats |= {152: chats[150][:299], 153: chats[150]}
    rows = [
        (conv_id, conv_id % 3 + (1 + conv_id % 2) * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rows = rng.sample(rows, len(rows)) + rows[::7]
    turns_df = frame(
        f"{TURNS_SCHEMA}, part string, content string",
        *((*row, "clash", "clash") for row in rows),
    )

    actual = {}
    for row in format_chats(turns_df, part_turns=part_turns).orderBy("part").collect():
        num_copies, turns, text, trained_texts = actual.get(
            row.conv_id, (row.n_copies, 0, "", [])
        )
        trained_texts += [row.text[start:stop] for start, stop in row.trained_spans]
        actual[row.conv_id] = (
            num_copies,
            turns + row.n_turns,
            text + row.text,
            trained_texts,
        )

    expected = {}
    for conv_id, turns in chats.items():
        prefix_matches = {
            other_id: len(other_turns)
            for other_id, other_turns in chats.items()
            if other_turns[: len(turns)] == turns
        }
        if max(prefix_matches.values()) == len(turns) and conv_id == min(
            prefix_matches
        ):
            responses = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            expected[conv_id] = (
                len(prefix_matches),
                len(turns),
                format_chatml(turns),
                responses,
            )
    assert actual == expected


def test_deduplication_respects_turn_order_and_role_text_boundary(frame):
    rows = [(1, 0, "a", "x"), (1, 1, "a", "y"), (2, 0, "a", "y"), (2, 1, "a", "x")]
    rows += [(3, 0, "a:", "b"), (4, 0, "a", ":b")]
    assert format_chats(frame(TURNS_SCHEMA, *rows)).count() == 4


def test_handles_nulls_and_tied_turn_numbers(frame):
    rows = [(None, 0, "user", "lost"), (1, 0, None, None), (1, None, "user", "first")]
    rows += [(2, 5, "a", "x"), (2, 5, "a", "y")]
    template = ChatTemplate(
        opening="[", after_role=":", closing="]", after_turn="", trained_roles=()
    )
    with_nulls, with_ties = collect_sorted_rows(
        format_chats(frame(TURNS_SCHEMA, *rows), template).select(
            "conv_id", "text", "trained_spans"
        )
    )
    assert with_nulls == (1, "[user:first][unknown:]", []) and with_ties[1] in (
        "[a:x][a:y]",
        "[a:y][a:x]",
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(frame):
    turn_numbers = [None, -5000, 1023, 1024, 1_700_000_000_000, 2**63 - 1]
    turns = [("user", str(number)) for number in turn_numbers]
    result_df = format_chats(
        frame(
            TURNS_SCHEMA,
            *((1, number, *turn) for number, turn in zip(turn_numbers, turns)),
        )
    )
    assert collect_sorted_rows(result_df.select("part", "n_turns", "text")) == [
        (0, 6, format_chatml(turns))
    ]


def test_skewed_turn_number_is_split_across_parts_in_order(frame, as_if_large):
    texts = sorted(
        map(str, range(400)),
        key=lambda text: hashlib.sha256(f"4:user:{text}".encode()).digest(),
    )
    turns = [("user", text) for text in texts]
    rows = [(1, None, *turn) for turn in turns] + [(1, 7, "assistant", "done")] * 200
    rows += [(2, number, *turn) for number, turn in enumerate(turns)]
    parts = (
        format_chats(frame(TURNS_SCHEMA, *rows), part_turns=2).orderBy("part").collect()
    )
    assert {row.conv_id for row in parts} == {1} and max(
        row.n_turns for row in parts
    ) < 64
    assert "".join(row.text for row in parts) == format_chatml(
        [*turns, ("assistant", "done")]
    )


def test_empty_input_returns_no_rows(frame):
    assert format_chats(frame(TURNS_SCHEMA)).collect() == []
