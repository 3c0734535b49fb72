"""Language identification using a byte-level recurrent neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.frames import spread, with_fields
from martwright.llm.recurrent import PADDING_SYMBOL, Network, train
from martwright.llm.texts import RaggedArray, concat_ranges, run_starts

UNDETERMINED = "und"

# Texts are split into segments for batched inference. Nothing is truncated.
SEGMENT_BYTES = 128
INFERENCE_BATCH_SIZE = 768

# Training uses one excerpt per sampled document and unrolls the network over a segment of it.
EXCERPT_CHARACTERS = 512
UNROLLED_BYTES = 48
TRAIN_BATCH_SIZE = 96
# Fraction of segments spliced with another partway through. Without splicing, the network keeps its initial prediction.
SPLICED_FRACTION = 0.25
LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return a (text, language) matrix of probabilities averaged over each text's bytes. Empty texts get zeros."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, segments in _iter_segment_batches(texts):
            np.add.at(
                totals, text_indices, self.network.probabilities(segments).sum(axis=1).T
            )
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)

    def labels(self, texts: RaggedArray, radius: int) -> np.ndarray:
        """Return each byte's most likely language index, smoothed over `radius` bytes on either side within its text."""
        byte_probs = [np.zeros((1, len(self.languages)))]
        for _, segments in _iter_segment_batches(texts):
            byte_probs.append(
                self.network.probabilities(segments).T[segments.T != PADDING_SYMBOL]
            )
        prefix_sums = np.concatenate(byte_probs).cumsum(axis=0)
        positions = np.arange(len(texts.values))
        text_indices = texts.owners
        starts = np.maximum(positions - radius, texts.bounds[text_indices])
        stops = np.minimum(positions + radius + 1, texts.bounds[text_indices + 1])
        return (prefix_sums[stops] - prefix_sums[starts]).argmax(axis=1)


def train_language_model(
    labelled: DataFrame,
    *,
    sample_documents: int = 20_000,
    units: int = 12,
    steps: int = 240,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train the network on excerpts from at most `sample_documents` documents, with an equal quota per language.

    Only the text and language columns are read, and the model is independent of row order and partitioning.
    Rows with a null language or no letters are ignored, and the sample is deduplicated. If no rows remain,
    the model has no languages. Increase `units` and `steps` for more than a handful of languages.
    Byte values missing from the sample provide no evidence for any language.
    """
    df = labelled.select(
        named(language_column).cast("string").alias("language"),
        named(text_column).alias("text"),
    )
    df = df.where(F.col("language").isNotNull())
    doc_counts = dict(
        df.groupBy("language").count().limit(sample_documents + 1).collect()
    )
    if len(doc_counts) > sample_documents:
        raise ValueError(
            f"a sample of {sample_documents} documents cannot hold every value of {language_column}"
        )
    sample = (
        _sample_excerpts(df, doc_counts, sample_documents // len(doc_counts))
        if doc_counts
        else None
    )
    if not sample:
        return LanguageModel((), None)

    languages, labels, sample_counts = np.unique(
        sample["language"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Sample by square-root frequency so ambiguous text favours common languages, but less than proportionally.
    weights = (
        np.sqrt([doc_counts[language] for language in languages]) / sample_counts
    )[labels]
    rng = np.random.default_rng(seed)
    network = Network.untrained(len(languages), units, rng)
    excerpts = RaggedArray.of_texts(sample["excerpt"])
    network.pass_over(np.flatnonzero(np.bincount(excerpts.values, minlength=256) == 0))
    batches = _iter_training_batches(excerpts, labels, weights / weights.sum(), rng)
    train(network, batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(tuple(languages), network)


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the `predicted_language` fields to each document. The model is sent to executors; large inputs are not shuffled."""
    return with_fields(spread(documents), predicted_language(named(text_column), model))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of `lang_pred`, the most likely language of the full text, and `score`, its mean probability.

    Ties go to the language that sorts first. The result is `und` with a score of 0 if the text is null
    or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        texts = RaggedArray.of_texts(column)
        probs = model.probabilities(texts)
        labels = np.where(texts.lengths > 0, probs.argmax(axis=1), len(model.languages))
        names = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, probs.max(axis=1)], ["lang_pred", "score"]
        )

    return predict(F.when(has_letter(text), text))


def language_spans(
    text: Column, model: LanguageModel, *, reach_bytes: int = 64
) -> Column:
    """Split a text into maximal single-language spans, each with `start` and `stop` in code points and `lang`.

    Predictions are smoothed over `reach_bytes` on either side, so a single foreign word does not start a
    new span. The spans cover the full text. The result is empty when `predicted_language` is `und`.
    """
    spans_type = "array<struct<start: long, stop: long, lang: string>>"
    if reach_bytes < 0:
        raise ValueError("reach_bytes must not be negative")
    if not model.languages:
        return F.array().cast(spans_type)

    def compute_spans(texts: RaggedArray) -> pa.Array:
        char_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
        labels = RaggedArray(
            model.labels(texts, reach_bytes)[char_offsets],
            char_offsets.searchsorted(texts.bounds),
        )
        starts = np.flatnonzero(run_starts(labels.values, labels.owners))
        text_indices = labels.owner_of(starts)
        stops = np.append(starts, len(char_offsets))[1:]
        text_starts = labels.bounds[text_indices]
        names = pa.array(model.languages).take(labels.values[starts])
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts, names],
            ["start", "stop", "lang"],
        )
        return RaggedArray.of_owners(spans, text_indices, len(texts)).to_arrow()

    @F.arrow_udf(spans_type)
    def predict_spans(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_spans(texts) for _, texts in RaggedArray.of_texts(column).slices()]
        )

    return predict_spans(F.when(has_letter(text), F.make_valid_utf8(text)))


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(df: DataFrame, doc_counts: dict[str, int], quota: int) -> pa.Table:
    """Sample up to `quota` excerpts per language by hash, prefiltering on a hash threshold before ranking."""
    text = F.col("text")
    text_hash = F.xxhash64("text")
    fractions = F.map_from_arrays(
        F.lit(list(doc_counts)),
        F.lit([2 * quota / count for count in doc_counts.values()]),
    )
    candidates = df.where(
        has_letter(text) & (text_hash / 2.0**64 + 0.5 <= fractions[F.col("language")])
    )
    start = (
        F.pmod(
            text_hash, F.greatest(F.length(text) - EXCERPT_CHARACTERS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = candidates.withColumns(
        {"draw": text_hash, "excerpt": F.substring(text, start, EXCERPT_CHARACTERS)}
    ).drop("text")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy("draw", "excerpt")
    )
    sample = excerpts.distinct().withColumn("rank", rank).where(F.col("rank") <= quota)
    return sample.toArrow().sort_by([("language", "ascending"), ("rank", "ascending")])


def _iter_training_batches(
    excerpts: RaggedArray,
    labels: np.ndarray,
    sampling_probs: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n_offsets = np.maximum(excerpts.lengths - UNROLLED_BYTES, 0) + 1
    while True:
        rows = rng.choice(len(excerpts), TRAIN_BATCH_SIZE, p=sampling_probs)
        segments = _extract_segments(
            excerpts, rows, rng.integers(n_offsets[rows]), UNROLLED_BYTES
        )
        splice_mask = np.arange(UNROLLED_BYTES)[:, None] >= rng.uniform(
            0, UNROLLED_BYTES / SPLICED_FRACTION, len(rows)
        )
        yield tuple(
            np.where(splice_mask, np.roll(array, 1, axis=-1), array)
            for array in (segments, labels[rows])
        )


def _iter_segment_batches(
    texts: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of segments in order, with the index of each segment's source text."""
    counts = -(-texts.lengths // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    offsets = SEGMENT_BYTES * concat_ranges(np.zeros_like(counts), counts)
    for start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
        batch = slice(start, start + INFERENCE_BATCH_SIZE)
        yield text_indices[batch], _extract_segments(
            texts, text_indices[batch], offsets[batch], SEGMENT_BYTES
        )


def _extract_segments(
    texts: RaggedArray, rows: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Extract `length` bytes at the given offset of each selected text, padding past the end of the text."""
    positions = texts.bounds[rows] + offsets + np.arange(length)[:, None]
    return np.where(
        positions < texts.bounds[rows + 1],
        texts.values.take(positions, mode="clip"),
        np.int16(PADDING_SYMBOL),
    )
