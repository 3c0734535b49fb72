"""Tests for the recurrent network's gradients and for language ID on synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.language import (
    LanguageModel,
    identify_language,
    language_spans,
    train_language_model,
)
from martwright.llm.recurrent import PADDING_SYMBOL, Network
from martwright.session import create_small_dataframe

# Both languages use the same letters in a different order, so byte frequencies cannot distinguish them.
SYLLABLES = {"up": ["abc", "bcd", "cda", "dab"], "down": ["cba", "dcb", "adc", "bad"]}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(100, 160)
    ]
    return create_small_dataframe(
        spark,
        [*rows, *rows[:1] * 60, (None, "none"), ("123", "digits"), ("abc", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 4, rng))
    )
    segments = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    segments[4:, 0] = PADDING_SYMBOL

    def compute_loss():
        return -np.log(
            network.probabilities(segments)[labels, :, np.arange(5)].T[
                segments != PADDING_SYMBOL
            ]
        ).mean()

    for weights, gradient in zip(network, network.gradients(segments, labels)):
        direction = rng.normal(size=weights.shape)
        weights += 1e-6 * direction
        loss_plus = compute_loss()
        weights -= 2e-6 * direction
        assert (loss_plus - compute_loss()) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.untrained(3, 4, np.random.default_rng(0))
    baseline = network.probabilities(np.array([[1], [2], [3]]))
    assert np.allclose(
        network.probabilities(np.array([[1], [2], [3], [PADDING_SYMBOL]]))[:, :3],
        baseline,
        atol=1e-6,
    )
    for perturbed in ([[9], [2], [3]], [[1], [2], [9]]):
        assert not np.allclose(
            network.probabilities(np.array(perturbed))[:, 1], baseline[:, 1]
        )


def test_classifies_unseen_texts_by_byte_sequence(model, documents_of):
    expected = [language for language in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(language, 10, seed) for seed, language in enumerate(expected)
    ]
    assert model.languages == ("down", "up")
    assert [
        row.lang_pred for row in identify_language(documents_of(texts), model).collect()
    ] == expected


def test_long_text_is_scored_without_truncation(model, documents_of):
    row = identify_language(
        documents_of(
            [f"{generate_text('up', 50_000)} {generate_text('down', 100_000)}"]
        ),
        model,
    ).first()
    assert (row.lang_pred, row.score, row["a.b"]) == (
        "down",
        pytest.approx(2 / 3, abs=0.03),
        "a.b",
    )


def test_spans_cover_text_and_split_at_language_boundaries(model, documents_of):
    mixed_text = f"😀é {generate_text('up', 100)} {generate_text('down', 100_000)} {generate_text('up', 100)}"
    text_with_foreign_word = f"{generate_text('up', 40)} dcb {generate_text('up', 40)}"
    documents = documents_of([None, mixed_text, "", text_with_foreign_word, "123"])
    spans = [
        row[0]
        for row in documents.select(language_spans(F.col("text"), model)).collect()
    ]
    assert spans[::2] == [[], [], []] and spans[3] == [
        (0, len(text_with_foreign_word), "up")
    ]
    starts, stops, languages = zip(*spans[1])
    assert languages == ("up", "down", "up") and (*starts, len(mixed_text)) == (
        0,
        *stops,
    )
    assert starts[1:] == pytest.approx((403, 400_403), abs=8)
    assert (
        documents.select(
            language_spans(F.col("text"), LanguageModel((), None))
        ).collect()
        == [([],)] * 5
    )


def test_texts_without_letters_are_undetermined(model, documents_of):
    texts = [None, "", " \n", "123 ?!", "😀", "123 ?!"]
    result = identify_language(
        documents_of([*texts, "語"], ids=[None] * 7), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in result[:-1]] == [("und", 0.0)] * 6
    assert result[-1].lang_pred in SYLLABLES


def test_training_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        train_language_model(df, sample_documents=20, steps=3)
        for df in (labelled, labelled.repartition(3))
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_predicts_undetermined_without_usable_training_data(frame, model, documents_of):
    for rows in ([], [("abc", None), ("123", "digits")]):
        empty_model = train_language_model(frame(LABELLED_SCHEMA, *rows))
        assert identify_language(documents_of(["abc"]), empty_model).select(
            "lang_pred", "score"
        ).first() == ("und", 0.0)
    assert identify_language(documents_of([]), model).collect() == []
