"""Tests for main-text extraction. All pages, well-formed or malformed, are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.main_text import (
    ContentWeights,
    max_subarray,
    extract_main_text,
    learn_content_weights,
    main_text,
)
from martwright.llm.markup import PageParser
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import prose

# Layouts with placeholders for an article, a menu and other text, using semantic elements, class/ID hints, or neither.
SEMANTIC_LAYOUT = (
    "<header><h1>{other}</h1></header><nav>{menu}</nav><main><div><p>{other}</p></div><article>{article}</article>"
    "<section><p>{other}</p></section></main><aside><article>{other}</article></aside><footer>{other}</footer>"
)
CLASS_HINT_LAYOUT = (
    '<body class="sidebar"><form><div id="top-menu">{menu}</div><div class="cookie-bar">{other}</div>'
    '<div class="has-sidebar">{article}</div><div id=comments><div><p>{other}<p>{other}</div></div></form>'
)
NO_HINT_LAYOUT = (
    '<div class="k1"><ul>{menu}</ul></div><div class="t"><p>{other}</p></div>'
    '<div class="m7">{article}</div><div>{other}</div>'
)
UNTITLED_LAYOUT = f"<!-- without a main headline -->{NO_HINT_LAYOUT}"
ARTICLE_TEMPLATE = '<h1>{}</h1><div class="ad"><a href="/buy">buy now</a></div><p><b>{}<p>{}</p><ul><li>{}<li>{}</ul>'


def generate_page(layout, seed):
    """Return a synthetic page's HTML, its content offsets and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        prose(rng, num_words)
        for num_words in (4, rng.randint(80, 200), 1, rng.randint(1, 60), 1)
    ]
    article = ARTICLE_TEMPLATE.format(*blocks).replace(
        "h1", "h2" if layout is UNTITLED_LAYOUT else "h1"
    )
    menu = "".join(f'<li><a href="/{n}">{prose(rng, 2)}</a></li>' for n in range(8))
    html = layout.format(
        article=article, menu=menu, other=prose(rng, rng.randint(5, 20))
    )
    return (
        html,
        {"start": html.index(article), "stop": html.index(article) + len(article)},
        "\n\n".join(blocks),
    )


def extract_text(html):
    return main_text(PageParser().read(html), ContentWeights())


@pytest.fixture
def pages_of(frame):
    schema = "html string, label struct<start: int, stop: int>, expected string"
    return lambda layouts, seeds: frame(
        schema, *(generate_page(layout, seed) for layout in layouts for seed in seeds)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_region_on_tie():
    assert max_subarray([2, -9, 2]) == slice(0, 1)


def test_weights_learned_from_markup_generalize_to_unseen_pages(pages_of):
    weights = learn_content_weights(
        pages_of([SEMANTIC_LAYOUT, CLASS_HINT_LAYOUT, NO_HINT_LAYOUT], range(30))
    )
    assert all(
        (weight < 0) == kind.endswith("tag")
        for (kind, _), weight in weights.learned.items()
    )
    unseen_pages = pages_of(
        [SEMANTIC_LAYOUT, CLASS_HINT_LAYOUT, NO_HINT_LAYOUT], range(30, 60)
    )
    assert (
        extract_main_text(unseen_pages, weights).where("text != expected").collect()
        == []
    )


def test_weights_learned_from_labels_handle_layout_without_markup_hints(pages_of):
    weights = learn_content_weights(
        pages_of([UNTITLED_LAYOUT], range(30)), label_column="label"
    )
    unseen_pages = pages_of([UNTITLED_LAYOUT], range(30, 60))
    assert (
        extract_main_text(unseen_pages, ContentWeights())
        .where("text = expected")
        .count()
        == 0
    )
    assert (
        extract_main_text(unseen_pages, weights).where("text != expected").collect()
        == []
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp; b &lt;p&gt; &#233;&#x1F600; &amp;amp; &am</p>",
            "a & b <p> é😀 &amp; &am",
        ),
        (
            "<P> one\n\ttwo&nbsp;<BR>three</P><p>un<i>broken</i></p>",
            "one two three\n\nunbroken",
        ),
        ("first block<br> <br/>second block", "first block\n\nsecond block"),
        (
            '<p>before<script>x = "</p>";</script><style>p {}</style><!-- <p>no --> after',
            "before after",
        ),
        ("<p title='a > b'>1 < 2 and 3 > 2</i></div>", "1 < 2 and 3 > 2"),
        (
            "<p>shown <span hidden>no</span><span style='display: none'>no</span>here",
            "shown here",
        ),
        (
            "<article><header><h1>own title</h1></header><p>some more words</article>",
            "own title\n\nsome more words",
        ),
        ("<title>no</title><p>cut off<a href='x", "cut off"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_text(html) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<b>x", "<", "<a '", '<a b="', "<!--", "<script ", "<p><li>"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_null_empty_duplicate_and_long_pages(frame):
    paragraphs = [prose(random.Random(seed), 50) for seed in range(5000)]
    html = "<article><p>" + "<p>".join(paragraphs)
    rows = [(None, page_html, 1, 2) for page_html in (None, "", html, html)]
    pages = frame("page_id long, html string, text int, _fields int", *rows)
    result = extract_main_text(pages, learn_content_weights(pages)).select(
        "text", "n_chars", "_fields"
    )
    full_text = "\n\n".join(paragraphs)
    assert collect_sorted_rows(result) == [
        ("", 0, 2),
        ("", 0, 2),
        (full_text, len(full_text), 2),
        (full_text, len(full_text), 2),
    ]


def test_empty_input_returns_no_rows(frame):
    pages = frame("html string")
    assert extract_main_text(pages, learn_content_weights(pages)).collect() == []
