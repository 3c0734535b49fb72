"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from martwright.llm import jaccard
from martwright.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join
from martwright.llm.minhash import LshBanding, word_ngrams
from martwright.llm.texts import RaggedArray
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose


def generate_near_duplicates(seed=0):
    """Mutate a few base texts one word at a time, so that many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for num_words, num_variants in [
        (150, 50),
        (100, 12),
        (60, 6),
        (400, 4),
        (40_000, 2),
        (3, 2),
    ]:
        variants = [prose(rng, num_words).split()]
        while len(variants) < num_variants:
            variants.append(words := list(rng.choice(variants)))
            words[rng.randrange(num_words)] = prose(rng, 1)
        texts += map(" ".join, variants)
    threshold_cases = [
        "a b c d e f g h",
        "A  b c d e f g h\ni",
        "a b c d e f g h i j k",
    ]
    texts += [
        *threshold_cases,
        "so short",
        "So short",
        *[texts[3]] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


def expected_classes_and_link_counts(texts):
    def extract_ngrams(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(a, b):
        return a and 5 * (intersection_size := len(a & b)) >= 4 * (
            len(a) + len(b) - intersection_size
        )

    ngram_sets = list(map(extract_ngrams, texts))
    adjacency = [
        [j for j, b in enumerate(ngram_sets) if j != i and is_similar(a, b)]
        for i, a in enumerate(ngram_sets)
    ]
    class_ids = list(range(len(texts)))
    for _ in texts:
        class_ids = [
            min(class_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [(i, class_ids[i], len(adjacency[i])) for i in range(len(texts))]


def test_classes_and_link_counts_match_brute_force(documents_of, as_if_large):
    texts = generate_near_duplicates()
    joined_df = jaccard_join(documents_of(texts), Similarity(block_texts=7))
    assert collect_sorted_rows(
        joined_df.where("`a.b` = 'a.b'").select("doc_id", "class_id", "n_links")
    ) == expected_classes_and_link_counts(texts)


def test_large_near_duplicate_cluster_needs_no_tile_verification(documents_of):
    base_words = prose(random.Random(0), 150).split()
    tile_counts = []
    texts = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(3000)
    ]

    def count_and_verify_tiles(tiles, similarity, verify=jaccard._verified):
        tile_counts.append(tiles.count())
        return verify(tiles, similarity)

    with patch.object(jaccard, "_verified", count_and_verify_tiles):
        joined_df = jaccard_join(documents_of(texts))
    assert collect_sorted_rows(joined_df.groupBy("class_id", "n_links").count()) == [
        (0, 2999, 3000)
    ] and tile_counts == [0]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(documents_of):
    documents_df = documents_of(texts := generate_near_duplicates(seed=1))
    deduplicated_df = drop_near_duplicates(documents_df)
    representative_ids = {
        class_id for _, class_id, _ in expected_classes_and_link_counts(texts)
    }
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df) == [
        row for row in collect_sorted_rows(documents_df) if row[0] in representative_ids
    ]


def test_handles_null_and_duplicate_ids(documents_of):
    documents_df = documents_of(
        ["same", "same", "same", "other", "alone", None],
        ids=[None, 5, 5, 5, None, None],
    )
    assert collect_sorted_rows(
        jaccard_join(documents_df).select("text", "class_id", "n_links")
    ) == [
        (None, None, 0),
        ("alone", None, 0),
        ("other", 5, 0),
        *[("same", 5, 2)] * 3,
    ]
    deduplicated_df = drop_near_duplicates(documents_df).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, None),
        (None, "alone"),
        (5, "other"),
        (5, "same"),
    ]


def test_empty_input_returns_no_rows(documents_of):
    assert jaccard_join(documents_of([])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Similarity().banding == LshBanding(bands=24, rows=5)
    assert LshBanding(23, 5).recall(0.8) < 0.9999 <= LshBanding(24, 5).recall(0.8)
    with pytest.raises(ValueError, match="at least 88 hashes"):
        LshBanding.for_recall(0.1, 0.9999, max_hashes=16)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(0)
    full_texts = [prose(rng, 104, 10**9) for _ in range(1000)]
    truncated_texts = [text.rsplit(" ", 20)[0] for text in full_texts]
    a, b = (
        LshBanding(24, 5).hashes(word_ngrams(RaggedArray.of_texts(pa.array(texts)), 5))
        for texts in (full_texts, truncated_texts)
    )
    assert (a == b).mean() == pytest.approx(0.8**5, abs=0.015) and (a == b).any(
        axis=1
    ).all()
