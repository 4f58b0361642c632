"""Extract a web page's main text with a conditional random field over its blocks.

A page is read as a chain of leaf blocks: stretches of text between block-level tags.  Each
block is described by the tags around it and by its own text.  A linear-chain
conditional random field, trained on pages whose text is known, decides by Viterbi
decoding which blocks belong to the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled pages that a model is trained on, and the longest of them, in characters.
TRAINING_PAGES = 400
TRAINING_CHARS = 200_000

#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "title", "template", "noscript", "svg", "iframe", "object", "canvas", "audio", "video", "annotation",
          "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "menclose", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub",
          "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}

#: Tags, and words of class, id and role attributes, that tell of what surrounds an article.
SURROUNDINGS = {"ad", "ads", "advert", "advertisement", "alert", "aside", "banner", "breadcrumb", "breadcrumbs", "button",
                "comment", "comments", "consent", "cookie", "cookies", "copyright", "dialog", "disclaimer", "discussion",
                "fieldset", "footer", "form", "header", "legal", "login", "masthead", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "recommended",
                "related", "reply", "replies", "respond", "search", "select", "share", "sharing", "sidebar", "signup",
                "social", "sponsor", "sponsored", "subscribe", "textarea", "toolbar", "widget"}
ARTICLE = {"article", "content", "entry", "main", "post", "story"}

#: Words that say of an element only what it has beside it, as in ``has-sidebar``.
_BESIDE = re.compile(r"(?<![a-z])(?:has|have|with|without|no|hide|show)[-_][a-z]+")

#: What an element says about the text in it, by its tag or by its name.
MARKS = ("article tag", "article name", "surroundings tag", "surroundings name")
FEATURES = ("always", *[f"nearest mark: {m}" for m in MARKS], *[f"further mark: {m}" for m in MARKS],
            "links over half", "some links", "under 5 words", "over 15 words", "sentence end", "heading", "list item", "paragraph",
            "copyright sign", "first block", "last block")
_PRIOR = np.array([0, 3, 2, -3, -3, 0.5, 0.5, -5, -5, -1, 0, -0.5, 0.5, 0.5, 1, -0.5, 0.5, -1, 0, 0], float)
_CUES = slice(1, 1 + 2 * len(MARKS))
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass
class Block:
    """A leaf block: its text, the tag it stands in, and the marks of the elements around it, nearest first."""

    tag: str
    element: int
    text: str = ""
    linked: int = 0
    marks: tuple[str, ...] = ()


@dataclass
class _Element:
    tag: str
    around: int = 0
    mark: str = ""
    letters: int = 0
    heading: int = len(_HEADINGS)


@dataclass
class _Page(HTMLParser):
    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body")]
        self.open = [0]
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0

    def _break(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = next((i for i in reversed(self.open) if self.elements[i].tag not in INLINE), 0)
            self.blocks.append(Block(self.elements[around].tag, self.open[-1], text, self.linked))
        self.parts, self.linked = [], 0

    def _close(self, tag: str, within: set[str]):
        for i in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[i]].tag == tag:
                for gone in self.open[i:]:
                    self.links -= self.elements[gone].tag == "a"
                    self.unseen -= self.elements[gone].tag in UNSEEN
                del self.open[i:]
                return
            if self.elements[self.open[i]].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._break()
            self._close("p", {"article", "section", "div", "td", "li", "blockquote"})
            if tag == "li":
                self._close("li", {"ul", "ol", "menu"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        self.unseen += tag in UNSEEN
        self.elements.append(_Element(tag, self.open[-1], _mark(tag, attrs)))
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.set_cdata_mode(tag)  # browsers take these as open
        elif tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._break()
        if tag not in VOID:
            self._close(tag, set())

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self):
        super().close()
        self._break()
        self._settle_marks()

    def _settle_marks(self):
        """Give every block the marks around it, without those of elements that hold the article itself.

        Such a wrapper has most of the page's plain text and a heading of the highest level, or nearly all text.
        """
        elements = self.elements
        for b in self.blocks:
            elements[b.element].letters += len(b.text) - b.linked
            if b.tag in _HEADINGS:
                elements[b.element].heading = min(elements[b.element].heading, _HEADINGS.index(b.tag))
        for e in reversed(elements[1:]):
            elements[e.around].letters += e.letters
            elements[e.around].heading = min(elements[e.around].heading, e.heading)
        page = elements[0]
        marks: list[tuple[str, ...]] = [()]
        for e in elements[1:]:
            above = marks[e.around]
            mark = e.mark
            if mark.startswith("surroundings") and (e.letters * 10 > page.letters * 9 or e.letters * 2 > page.letters and e.heading == page.heading < len(_HEADINGS)):
                mark = "article tag" if e.tag in ("article", "main") else ""
            if mark == "surroundings tag" and e.tag == "header" and above and above[0].startswith("article"):
                mark = ""
            if e.tag == "main":
                above = ()
            marks.append(above if not mark or mark in above else (mark, *above))
        for b in self.blocks:
            b.marks = marks[b.element]


def _mark(tag: str, attrs) -> str:
    """What an element's tag, or the words of its class, id and role, say about its text."""
    if tag in ("html", "body"):
        return ""
    named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
    words = set(re.findall(r"[a-z]+", _BESIDE.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named).lower()))) if named else set()
    if tag in SURROUNDINGS:
        return "surroundings tag"
    if words & SURROUNDINGS:
        return "surroundings name"
    return "article tag" if tag in ARTICLE else "article name" if words & ARTICLE else ""


def leaf_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page, in page order, with white space collapsed."""
    page = _Page()
    page.feed(html)
    page.close()
    return page.blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for every block."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for i, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        rows[i] = (1, *[m in b.marks[:1] for m in MARKS], *[m in b.marks[1:] for m in MARKS],
                   b.linked * 2 > len(b.text), b.linked > 0, words < 5, words > 15, b.text[-1] in ".!?…\"”»:;",
                   b.tag in _HEADINGS, b.tag == "li", b.tag == "p", "©" in b.text, i == 0, i == len(blocks) - 1)
    return rows


@dataclass(frozen=True)
class Chain:
    """Weights of the block features, and of passing from label to label (0 around, 1 article)."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not len(rows):
            return np.zeros(0, bool)
        scores = (rows @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        out, article, came = 0.0, scores[0], []
        for score in scores[1:]:
            came.append((s10 + article > s00 + out, s11 + article > s01 + out))
            out, article = max(s00 + out, s10 + article), max(s01 + out, s11 + article) + score
        labels = [article > out]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])


def _pass(scores: np.ndarray, steps: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Forward log sums for all pages at once; positions past a page's end carry the last value on."""
    sums = np.zeros((*scores.shape, 2))
    sums[:, 0, 1] = scores[:, 0]
    for t in range(1, scores.shape[1]):
        after = np.logaddexp(sums[:, t - 1, :1] + steps[0], sums[:, t - 1, 1:] + steps[1])
        after[:, 1] += scores[:, t]
        sums[:, t] = np.where(inside[:, t, None], after, sums[:, t - 1])
    return sums


def train(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 200, rate: float = 0.1, hold: float = 0.01) -> Chain:
    """Fit a chain to pages of block features and labels by gradient ascent on the likelihood.

    Weights are held towards plain expectations (text inside an article element is article
    text), which are also what no pages at all give.
    """
    weights, steps = _PRIOR.copy(), np.array([[0.5, -0.5], [-0.5, 0.5]])
    pages = [p for p in pages if len(p[0])]
    if not pages:
        return Chain(weights, steps)
    longest = max(len(rows) for rows, _ in pages)
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y = np.zeros((len(pages), longest), int)
    inside = np.zeros((len(pages), longest), bool)
    for i, (rows, labels) in enumerate(pages):
        x[i, :len(rows)], y[i, :len(rows)], inside[i, :len(rows)] = rows, labels, True
    pairs = inside[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    start = np.concatenate((weights, steps.ravel()))
    value, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        weights, steps = value[:-4], value[-4:].reshape(2, 2)
        scores = x @ weights
        ahead = _pass(scores, steps, inside)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        back = np.zeros_like(ahead)
        expected = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            follow = back[:, t + 1] + np.stack((np.zeros(len(pages)), scores[:, t + 1]), 1)
            joint = steps + follow[:, None, :]
            back[:, t] = np.where(pairs[:, t, None], np.logaddexp(joint[..., 0], joint[..., 1]), back[:, t + 1])
            odds = np.exp(ahead[:, t, :, None] + joint - total[:, None, None])
            expected += odds[pairs[:, t]].sum(axis=0)
        article = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * inside
        slope = np.concatenate((np.einsum("pt,ptf->f", y * inside - article, x), (seen - expected).ravel())) / len(pages)
        slope -= hold * (value - start)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Chain(value[:-4], value[-4:].reshape(2, 2))


def labelled(html: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """A page's block features, and which blocks the known main text holds, in its order."""
    blocks = leaf_blocks(html)
    known, at, labels = " ".join(text.split()), 0, []
    for block in blocks:
        here = known.startswith(block.text, at)
        labels.append(here or block.tag.startswith("h") and known.startswith(block.text))
        if here and not block.tag.startswith("h"):
            at += len(block.text)
            at += known[at:at + 1] == " "
    return describe(blocks), np.array(labels, int)


def fit_pages(pages: DataFrame, html: str = "html", text: str = "text") -> Chain:
    """Train on pages with their known main text, at most ``TRAINING_PAGES`` of them.

    The pages are chosen by a hash of their content.  Each is learned twice, once with the
    tags around its blocks hidden, so that pages without telling markup are decoded by their
    text.  Pages with a null or empty text, and very long ones, are not used.
    """
    known = pages.select(F.col(html).alias("html"), F.col(text).alias("text")).where(
        (F.length("html") <= TRAINING_CHARS) & (F.length("text") > 0) & (F.length("text") <= TRAINING_CHARS))
    sample = [labelled(r["html"], r["text"]) for r in known.orderBy(F.xxhash64("html"), "html", "text").limit(TRAINING_PAGES).collect()]
    sample = [page for page in sample if page[1].any()]
    hidden = []
    for rows, labels in sample:
        rows = rows.copy()
        rows[:, _CUES] = 0
        hidden.append((rows, labels))
    return train(sample + hidden)


def main_text(html: Column, model: Chain) -> Column:
    """The article's blocks of a page, one per line; an empty text for null, empty and all-menu pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            blocks = leaf_blocks(page)
            keep = model.decode(describe(blocks))
            out.append("\n".join(b.text for b, article in zip(blocks, keep) if article))
        return pd.Series(out, dtype=object)

    return extract(F.coalesce(html, F.lit("")))
