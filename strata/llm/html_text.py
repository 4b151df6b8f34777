"""The main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page becomes a flat list of blocks.  Each is described by its word count and link
density, those of its neighbours, and the part of the page it stands in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import read_table

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "part")
ARTICLE, PAGE, FRAME = 1, 0, -1  # values of "part"; FRAME is what surrounds an article

# A small labelled table of blocks, all made up: the features in the order of FEATURES,
# then 1 for main text.
LABELLED_BLOCKS = [
    (9, 0.0, 0, 0.0, 120, 0.0, ARTICLE, 1), (120, 0.0, 9, 0.0, 1, 0.0, ARTICLE, 1), (1, 0.0, 120, 0.0, 2, 0.0, ARTICLE, 1),
    (2, 0.0, 1, 0.0, 60, 0.1, ARTICLE, 1), (60, 0.1, 2, 0.0, 3, 1.0, ARTICLE, 1), (3, 1.0, 60, 0.1, 40, 0.0, ARTICLE, 1),
    (40, 0.0, 3, 1.0, 0, 0.0, ARTICLE, 1), (1, 1.0, 8, 0.0, 1, 0.0, ARTICLE, 1), (15, 0.3, 1, 1.0, 6, 0.5, ARTICLE, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, FRAME, 0), (1, 1.0, 1, 1.0, 1, 1.0, FRAME, 0), (2, 1.0, 1, 1.0, 8, 0.0, FRAME, 0),
    (8, 0.0, 2, 1.0, 9, 0.0, FRAME, 0), (45, 0.0, 80, 0.0, 30, 0.0, FRAME, 0), (70, 0.1, 45, 0.0, 5, 0.4, FRAME, 0),
    (6, 0.2, 90, 0.0, 0, 0.0, FRAME, 0), (150, 0.0, 6, 0.0, 20, 0.0, FRAME, 0), (3, 0.0, 40, 0.0, 2, 0.0, FRAME, 0),
    (90, 0.0, 7, 0.0, 75, 0.0, PAGE, 1), (75, 0.05, 90, 0.0, 4, 0.0, PAGE, 1), (7, 0.0, 2, 1.0, 90, 0.0, PAGE, 1),
    (30, 0.0, 75, 0.05, 55, 0.1, PAGE, 1), (12, 0.0, 60, 0.0, 45, 0.0, PAGE, 1), (25, 0.1, 12, 0.0, 50, 0.0, PAGE, 1),
    (4, 0.0, 75, 0.05, 30, 0.0, PAGE, 1), (55, 0.2, 30, 0.0, 3, 1.0, PAGE, 1), (20, 0.0, 0, 0.0, 0, 0.0, PAGE, 1),
    (2, 1.0, 3, 1.0, 7, 0.0, PAGE, 0), (3, 1.0, 2, 1.0, 2, 1.0, PAGE, 0), (6, 0.8, 55, 0.2, 5, 1.0, PAGE, 0),
    (5, 1.0, 6, 0.8, 4, 0.0, PAGE, 0), (4, 0.0, 5, 1.0, 3, 0.9, PAGE, 0), (30, 0.9, 3, 1.0, 40, 0.8, PAGE, 0),
    (40, 0.8, 30, 0.9, 2, 0.0, PAGE, 0), (2, 0.0, 3, 1.0, 3, 1.0, PAGE, 0), (10, 0.7, 80, 0.0, 6, 1.0, PAGE, 0),
    (6, 0.0, 1, 1.0, 57, 0.0, PAGE, 1), (4, 0.0, 3, 1.0, 80, 0.0, PAGE, 1), (3, 0.0, 1, 1.0, 45, 0.0, PAGE, 1),
]

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SPACE_TAGS = frozenset(("br", "img", "input"))
FRAME_TAGS = frozenset("nav aside footer form menu dialog".split())
# Words in class, id and role attributes that name what surrounds an article.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments comentarios commentaires consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr header kommentare masthead menu modal nav navbar navigation newsletter notice "
    "notices notification popup promo promoted promotion related reply replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget widgets".split()
)
# Before a frame word, these say what a page has ("has-sidebar") or whose header it is ("entry-header").
STATE_WORDS = frozenset("has with no without hide".split())
OWNER_WORDS = frozenset("article content entry post story".split())
# A frame word names the element if it comes last ("page-footer") or only these follow ("cookie-bar").
# Otherwise it tells what a text is about ("search-results-analysis"), and the other features decide.
HOLDER_WORDS = frozenset(
    "area bar block body bottom box button buttons container content count desktop feed form group icons inner item items left link links list "
    "mobile module overlay panel posts row right section slot text thread title top unit wrap wrapper zone".split()
)
ARTICLE_WORDS = frozenset("article articlebody main maincontent postcontent entrycontent articlecontent storybody".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg|select|button|object|canvas)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)(?:>|\Z)"
    r"|</?[a-zA-Z!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Element:
    """A block element: what it says about itself, and the words outside links that it holds."""

    tag: str = ""
    outer: Element | None = None
    own: int | None = None  # None: says nothing
    hidden: bool = False
    own_words: int = 0
    words: int = 0
    titled: bool = False  # holds the main heading
    part: int = PAGE

    def settle(self) -> None:
        """Take the part from the element around it and from what this one says."""
        around = self.outer.part if self.outer else PAGE
        if self.hidden or around == FRAME or (self.own == FRAME and not (self.tag == "header" and around == ARTICLE)):
            self.part = FRAME
        else:
            self.part = around if self.own in (None, FRAME) else self.own


@dataclass
class Block:
    """Text between two block tags, and the element it stands in."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _names_frame(name: str) -> bool:
    """Whether a class, id or role names what surrounds an article."""
    parts = re.split("[_-]+", name)
    while len(parts) > 1 and (parts[-1] in HOLDER_WORDS or parts[-1].isdigit()):
        parts.pop()
    found = FRAME_WORDS.intersection(parts) if parts[-1] in FRAME_WORDS else None
    return bool(found) and STATE_WORDS.isdisjoint(parts[:-1]) and (found != {"header"} or OWNER_WORDS.isdisjoint(parts))


def _element(tag: str, attributes: str, outer: Element) -> Element:
    made = Element(tag, outer, titled=tag == "h1")
    if tag in ("html", "body"):
        return made
    names = []
    if attributes:
        names = " ".join(m.strip("\"'").lower() for m in _NAMES.findall(attributes)).split() if "=" in attributes else []
        made.hidden = bool(_HIDDEN.search(attributes))
    named = tag != "h1" and any(map(_names_frame, names))
    if tag in FRAME_TAGS or tag == "header" or named:
        made.own = FRAME
        if tag == "header" and named:
            made.tag = "named header"  # a frame inside an article too
    elif tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(re.sub("[_-]", "", name) for name in names):
        made.own = ARTICLE
    return made


def _settle_parts(elements: list[Element]) -> None:
    """Give every element its part; ``elements`` are in page order.

    A form or an element with the name of a frame is none if it holds the article: an
    article or main element, if there is none outside frames and no more text stands
    there, or else most words of the page (and its main heading, unless it is a form).
    Navigation, asides, footers and hidden elements stay frames whatever they hold.
    """
    for e in elements:
        e.words += e.own_words
        e.settle()
    for e in reversed(elements[1:]):
        e.outer.words += e.words
        e.outer.titled |= e.titled
    if not any(e.own == FRAME and e.words for e in elements):
        return
    closed: set[int] = set()
    for e in elements:
        if e.hidden or id(e.outer) in closed or (e.own == FRAME and e.tag in FRAME_TAGS | {"header"} and e.tag != "form"):
            closed.add(id(e))
    articles = [e for e in elements if e.tag in ("article", "main") and e.own == ARTICLE and e.words]
    opened = [e for e in elements if e.own == FRAME and id(e) not in closed and 2 * e.words > elements[0].words and (e.tag == "form" or e.titled)]
    if not any(e.part == ARTICLE for e in articles):
        longest = max((e for e in articles if id(e) not in closed), key=lambda e: e.words, default=None)
        if longest and longest.words >= sum(e.own_words for e in elements if e.part != FRAME):
            while longest := longest.outer:
                opened.append(longest)
    for e in opened:
        e.own = None if e.own == FRAME else e.own
    if opened:
        for e in elements:
            e.settle()


def page_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """``(text, words, link density, part)`` of every block that has text."""
    elements = [Element()]
    open_tags: list[tuple[str, Element]] = []
    blocks, links, at = [Block(elements[0])], 0, 0

    def add(text: str) -> None:
        text = unescape(text) if "&" in text else text
        blocks[-1].pieces.append(text)
        if links:
            blocks[-1].linked += len(text.split())

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if m["close"] else 1
        elif tag in SPACE_TAGS:
            blocks[-1].pieces.append(" ")
        elif tag in BLOCK_TAGS:
            outer = open_tags[-1][1] if open_tags else elements[0]
            if not m["close"]:
                outer = _element(tag, m["attributes"], outer)
                elements.append(outer)
                if tag not in ("p", "hr"):  # often left open; they hold no other blocks
                    open_tags.append((tag, outer))
            elif any(name == tag for name, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
                outer = open_tags[-1][1] if open_tags else elements[0]
            links = 0
            blocks.append(Block(outer))
    add(html[at:])
    found = [(text, text.count(" ") + 1, b) for b in blocks if (text := b.text())]
    for _, words, b in found:
        b.element.own_words += max(0, words - b.linked)
    _settle_parts(elements)
    return [(text, words, min(1.0, b.linked / words), b.element.part) for text, words, b in found]


def block_features(blocks: list[tuple[str, int, float, int]]) -> np.ndarray:
    """One row of ``FEATURES`` per block; missing neighbours have no words."""
    own = np.array([(words, density) for _, words, density, _ in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    parts = np.array([[part] for *_, part in blocks], dtype=float).reshape(-1, 1)
    return np.hstack([own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)], parts])


@dataclass
class DecisionTree:
    """A binary classification tree grown by Gini impurity."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    below: DecisionTree | None = None
    above: DecisionTree | None = None

    @classmethod
    def grow(cls, rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> DecisionTree:
        tree = cls(bool(labels.mean() >= 0.5))
        if depth == 0 or labels.min() == labels.max():
            return tree
        gini = lambda y: 2 * len(y) * y.mean() * (1 - y.mean())
        best = gini(labels)
        for feature in reversed(range(rows.shape[1])):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < limit
                impurity = gini(labels[low]) + gini(labels[~low])
                if impurity < best - 1e-9:
                    best, tree.feature, tree.limit = impurity, feature, float(limit)
        if tree.feature >= 0:
            low = rows[:, tree.feature] < tree.limit
            tree.below, tree.above = cls.grow(rows[low], labels[low], depth - 1), cls.grow(rows[~low], labels[~low], depth - 1)
        return tree

    def keeps(self, row: np.ndarray) -> bool:
        node = self
        while node.feature >= 0:
            node = node.below if row[node.feature] < node.limit else node.above
        return node.answer


@lru_cache(maxsize=1)
def trained_tree() -> DecisionTree:
    """The tree grown on the labelled blocks."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return DecisionTree.grow(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: DecisionTree) -> str:
    """The blocks that the tree keeps, in page order, one per line."""
    blocks = page_blocks(html or "")
    return "\n".join(block[0] for block, row in zip(blocks, block_features(blocks), strict=True) if tree.keeps(row))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its HTML column replaced by the main text; null or empty HTML gives an empty text.

    A column that is already called ``text_col`` is replaced too.
    """
    keep = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*keep, F.col(html_col).alias(text_col))

    @F.pandas_udf("string")
    def text_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = trained_tree()
        for part in parts:
            yield pd.Series([main_text(html, tree) for html in part], dtype=object)

    return rows.withColumn(text_col, text_of(text_col))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
