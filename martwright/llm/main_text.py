"""Extract the main text of web pages by finding the highest-scoring contiguous sequence of words and tags."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.frames import spread, with_fields
from martwright.llm.markup import BLOCK_TAGS, CONTAINER_TAGS, Page, PageParser, Token

# (prior content probability, minimum weight, maximum weight) for each feature kind. Words always score
# positive and tags negative. The bounds keep prose in unseen contexts clearly positive and prevent the many
# tags in a single advert or menu from accumulating a penalty large enough to split the article.
TOKEN_KIND_PARAMS = {
    "prose": (0.9, 1.0, 5.0),
    "words": (0.5, 0.005, 5.0),
    "container tag": (0.1, -5.0, -0.001),
    "tag": (0.45, -5.0, -0.001),
    "furniture tag": (0.45, -0.05, -0.001),
}
# The prior counts as this many observations. Features with fewer observations get no learned weight.
PRIOR_PSEUDOCOUNT = 8

Feature = tuple[str, str]


@dataclass(frozen=True)
class ContentWeights:
    """Per-feature bounded log odds that a word or tag belongs to the main content."""

    learned: Mapping[Feature, float] = field(default_factory=dict)

    def score(self, token: Token, page: Page) -> float:
        """Return the weight of the token's most specific known feature, multiplied by its word count (1 for tags)."""
        count = 1 if token.tag else token.words
        for feature in _extract_features(token, page):
            if (weight := self.learned.get(feature)) is not None:
                return count * weight
        return count * _bounded_log_odds(feature[0], 0, 0)


def learn_content_weights(
    pages: DataFrame,
    *,
    sample_pages: int = 20_000,
    max_features: int = 50_000,
    html_column: str = "html",
    label_column: str | None = None,
) -> ContentWeights:
    """Learn weights from word and tag counts inside and outside the content of about `sample_pages` hash-sampled pages.

    `label_column` holds the content's `start` and `stop` offsets in code points. If omitted, labels are
    inferred from each page's article, main or headline element. Unlabelled pages are ignored. The
    `max_features` most frequent features get a weight; the rest fall back to more general features.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser()
        for batch in batches:
            total_counts, content_counts = Counter(), Counter()
            for html, label in zip(batch["html"], batch["label"].to_pylist()):
                page = parser.read(html.as_py())
                if label or page.article:
                    start, stop = (
                        (label["start"], label["stop"])
                        if label
                        else (page.article.start, page.article.stop)
                    )
                    for token in page.tokens:
                        count = 1 if token.tag else token.words
                        for feature in _extract_features(token, page):
                            total_counts[feature] += count
                            content_counts[feature] += count * (
                                start <= token.offset < stop
                            )
            if rows := [
                (*feature, content_counts[feature], count)
                for feature, count in total_counts.items()
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), ["kind", "name", "inside", "seen"]
                )

    label = (
        named(label_column)
        if label_column
        else F.lit(None).cast("struct<start: int, stop: int>")
    )
    labelled = pages.where(label.isNotNull()) if label_column else pages
    fraction = sample_pages / max(labelled.count(), 1)
    sample = labelled.where(F.xxhash64(named(html_column)) / 2.0**64 + 0.5 <= fraction)
    sample = spread(
        sample.select(_clean_html(html_column).alias("html"), label.alias("label"))
    )
    counts = sample.mapInArrow(
        count_features, "kind string, name string, inside long, seen long"
    ).groupBy("kind", "name")
    counts = counts.agg(F.sum("inside"), F.sum("seen").alias("seen")).where(
        F.col("seen") >= PRIOR_PSEUDOCOUNT
    )
    top_features = (
        counts.orderBy(F.desc("seen"), "kind", "name").limit(max_features).collect()
    )
    return ContentWeights(
        {
            (kind, name): _bounded_log_odds(kind, n_content, n_total)
            for kind, name, n_content, n_total in top_features
        }
    )


def extract_main_text(
    pages: DataFrame, weights: ContentWeights, *, html_column: str = "html"
) -> DataFrame:
    """Add `text`, the blocks of each full page's highest-scoring region joined by blank lines, and `n_chars`.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and
    boilerplate such as adverts are excluded even inside the region. Ties go to the first region.
    Pages that are null, empty or have no words produce an empty string. Duplicate rows get identical results.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = PageParser()
        for batch in batches:
            yield pa.array(
                (main_text(parser.read(html.as_py()), weights) for html in batch),
                pa.string(),
            )

    text = extract(_clean_html(html_column))
    return with_fields(
        spread(pages),
        F.struct(text.alias("text"), F.length(text).cast("long").alias("n_chars")),
    )


def main_text(page: Page, weights: ContentWeights) -> str:
    region = page.tokens[
        max_subarray(weights.score(token, page) for token in page.tokens)
    ]
    blocks = (" ".join("".join(parts).split()) for parts in _split_into_blocks(region))
    return "\n\n".join(filter(None, blocks))


def max_subarray(scores: Iterable[float]) -> slice:
    """Return the first slice with the largest positive sum in a single pass (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _clean_html(html_column: str) -> Column:
    return F.coalesce(F.make_valid_utf8(named(html_column)), F.lit(""))


def _extract_features(token: Token, page: Page) -> Iterator[Feature]:
    """Yield the token's features from most specific to most general."""
    parent, article = token.parent, page.article
    location = article and (
        "in an article"
        if article.start <= token.offset < article.stop
        else "beside an article"
    )
    if parent.in_furniture:
        yield "furniture tag" if token.tag else "words", "in furniture"
    elif token.tag:
        kind = "container tag" if token.tag.lstrip("/") in CONTAINER_TAGS else "tag"
        if location:
            yield kind, f"{token.tag[:40]} {location}"
        yield kind, token.tag[:40]
    else:
        block = f"link in {parent.block}" if parent.in_link else parent.block
        if location:
            yield "words", f"{block} {location}"
            yield "words", location
        yield "words", f"{block} in {parent.container}"
        yield "words" if parent.in_link else "prose", block


def _bounded_log_odds(kind: str, n_content: int, n_total: int) -> float:
    prior, min_weight, max_weight = TOKEN_KIND_PARAMS[kind]
    probability = (n_content + prior * PRIOR_PSEUDOCOUNT) / (
        n_total + PRIOR_PSEUDOCOUNT
    )
    return min(max(math.log(probability / (1 - probability)), min_weight), max_weight)


def _split_into_blocks(tokens: Sequence[Token]) -> Iterator[list[str]]:
    """Split text at block-level tags. A single `<br>` counts as whitespace, and two in a row end the block."""
    parts, after_break = [], False
    for token in tokens:
        if token.parent.in_furniture:
            continue
        tag = (token.tag or "").lstrip("/")
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            yield parts
            parts = []
        parts.append(" " if tag == "br" else token.text)
        after_break = tag == "br" or (after_break and not token.words)
    yield parts
