"""Synthetic text data for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "?!",
    "é",
    "😀 😀",
    "a\N{NO-BREAK SPACE}b",
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(
    seed: int,
    tokens: list[str],
    separators: list[str],
    num_texts: int = 60,
    max_segment_length: int = 14,
) -> list[str]:
    """Generate texts from shared passage segments and noise, so that repeats of every length overlap and diverge."""
    rng = random.Random(seed)
    passages = [rng.choices(tokens, k=2 * max_segment_length) for _ in range(5)] + [
        tokens[:1] * max_segment_length,
        tokens[:2] * max_segment_length,
    ]

    def generate_segment() -> list[str]:
        if rng.random() < 0.5:
            return rng.choices(tokens, k=rng.randint(1, max_segment_length))
        start = rng.randrange(max_segment_length)
        return rng.choice(passages)[start : start + rng.randint(1, max_segment_length)]

    def generate_text() -> str:
        text_tokens = [
            token for _ in range(rng.randint(1, 5)) for token in generate_segment()
        ]
        return "".join(
            token + rng.choice(separators) for token in text_tokens[:-1]
        ) + "".join(text_tokens[-1:])

    texts = [generate_text() for _ in range(num_texts)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *rng.choices(texts, k=3),
        *[texts[0]] * (num_texts // 2),
        *EDGE_CASE_TEXTS,
    ]


def find_contiguous_spans(positions) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open (start, stop) spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    stops = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, stops))
