"""Parse HTML into a flat sequence of tag and text tokens, each annotated with its DOM context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Container elements (which group blocks), block-level elements, and void elements (which have no content).
CONTAINER_TAGS = set(
    "article aside body dialog div fieldset footer form header html main menu nav section".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary"
    " table td th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags and class/id/role keywords that mark boilerplate, which never counts as content, even inside an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Names such as "has-sidebar" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


@dataclass(slots=True)
class Element:
    """An HTML element.

    `block` is the tag of the nearest block, and `container` is the tag and name of the nearest container.
    Either may refer to this element itself.
    """

    tag: str
    parent: Element | None
    block: str
    container: str
    in_link: bool = False
    in_article: bool = False
    in_furniture: bool = False
    is_article: bool = False
    has_headline: bool = False
    words: int = 0
    link_words: int = 0
    start: int = 0
    stop: int = 0


class Token(NamedTuple):
    """A span of `text` with its word count in `words`, or a `tag` such as "p" or "/p", directly inside `parent`."""

    offset: int
    parent: Element
    tag: str | None
    text: str = ""
    words: int = 0


@dataclass
class Page:
    """A parsed page. `article` is the main content element, if the markup identifies one."""

    tokens: list[Token] = field(default_factory=list)
    article: Element | None = None


class PageParser:
    """A linear-time HTML parser that accepts any string, including malformed markup."""

    def __init__(self) -> None:
        self._traits = lru_cache(maxsize=4096)(_traits)

    def read(self, html: str) -> Page:
        page = Page()
        root = Element("", None, "body", "body")
        self._current, self._open, elements, position = root, Counter(), [], 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                page.tokens.append(self._run(html[position : match.start()], position))
            position = match.end()
            if not match["tag"]:
                continue
            tag = match["tag"].lower()
            if match["closing"]:
                self._close(tag, match.start())
            elif tag in BLOCK_TAGS:
                self._close("p", match.start())
                if tag == self._current.block and tag in (
                    "dd",
                    "dt",
                    "li",
                    "td",
                    "th",
                    "tr",
                ):
                    self._close(tag, match.start())
            page.tokens.append(
                Token(match.start(), self._current, match["closing"] + tag)
            )
            if not (
                match["closing"]
                or tag in VOID_TAGS
                or match["attributes"][-2:] in ("/", " /", '"/', "'/")
            ):
                elements.append(self._enter(tag, match["attributes"], position))
        page.tokens.append(self._run(html[position:], position))
        while self._current is not root:
            self._close(self._current.tag, len(html))
        _propagate_boilerplate(elements, root)
        page.article = _find_article(
            [elem for elem in elements if elem.words and not elem.in_furniture],
            page.tokens,
            root,
        )
        return page

    def _run(self, raw_text: str, offset: int) -> Token:
        text = unescape(raw_text)
        self._current.words += (word_count := len(text.split()))
        self._current.link_words += word_count * self._current.in_link
        return Token(offset, self._current, None, text, word_count)

    def _enter(self, tag: str, attributes: str, start: int) -> Element:
        parent = self._current
        name, is_article, is_boilerplate = self._traits(
            tag, attributes, parent.in_article
        )
        block = tag if tag in BLOCK_TAGS else parent.block
        container = name if tag in CONTAINER_TAGS else parent.container
        context = (
            parent.in_link or tag == "a",
            parent.in_article or is_article,
            is_boilerplate,
        )
        self._current = Element(
            tag,
            parent,
            block,
            container,
            *context,
            is_article,
            tag in ("h1", "main"),
            start=start,
        )
        self._open[tag] += 1
        return self._current

    def _close(self, tag: str, stop: int) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            closed.stop = stop
            self._current.words += closed.words
            self._current.link_words += closed.link_words
            self._current.has_headline |= closed.has_headline
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break


def _traits(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """Return an element's name, whether it is marked as main content, and whether it looks like boilerplate."""
    attrs = {
        name: "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_heading = tag[1:].isdigit()
    names = f"{attrs.get('class', '')} {'' if is_heading else attrs.get('id', '')} {attrs.get('role', '')}".split()
    keywords = {
        part
        for name in names
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
        for part in re.split("[^a-z]+", name)
    }
    boilerplate_markers = (keywords & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS) - (
        {"header"} if in_article or is_heading else set()
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_article = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    name = re.sub(r"\d+", "", f"{tag}.{names[0][:40]}") if names else tag
    return (
        name,
        is_article,
        bool(boilerplate_markers or is_hidden) and tag not in ("body", "html"),
    )


def _propagate_boilerplate(elements: list[Element], root: Element) -> None:
    """Propagate the boilerplate flag from parents to children.

    An element other than a <header> that contains the headline and most of the words is treated as a page
    wrapper, so its own boilerplate markers are ignored.
    """
    for element in elements:
        is_wrapper = (
            element.has_headline
            and 2 * element.words > root.words
            and element.tag != "header"
        )
        element.in_furniture = element.parent.in_furniture or (
            element.in_furniture and not is_wrapper
        )


def _find_article(
    elements: list[Element], tokens: list[Token], root: Element
) -> Element | None:
    """Find the main content element.

    Prefer the largest <article> with a headline, then the innermost element that is marked as main content
    and contains most of the prose, then the headline's container.
    """
    prose_word_count = sum(
        token.words
        for token in tokens
        if not (token.parent.in_furniture or token.parent.in_link)
    )
    articles = [elem for elem in elements if elem.is_article]
    if articles_with_headline := [
        elem for elem in articles if elem.has_headline and elem.tag == "article"
    ]:
        return max(articles_with_headline, key=lambda elem: elem.words)
    containers = [
        elem
        for elem in elements
        if elem.has_headline
        and elem.tag in ("div", "main", "section", "td")
        and 3 * (elem.words - elem.link_words) > prose_word_count
        and 2 * elem.link_words < root.link_words
    ]
    return next(
        reversed(
            [elem for elem in articles if 2 * elem.words > prose_word_count]
            or containers
        ),
        None,
    )
