"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines at block-level
tags. Menus, articles and comments differ in how much text they hold per tag,
so the ratios are smoothed along the page with a Gaussian and split into a
sparse and a dense cluster. Dense lines mark the content regions: the part of
their section between the first and the last of them, or the whole section if
it is an ``article`` or ``main`` element. What markup itself declares to be no
content (navigation, forms, adverts, comments and so on) is never a line.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.llm.texts import score_texts

# Elements that never hold text of the page's own, and elements that hold page furniture.
SILENT = frozenset("script style noscript template title iframe object svg math canvas audio video select textarea button datalist".split())
FURNITURE = frozenset("nav aside footer form dialog menu".split())
# Elements without content of their own, and those that flow with the text around them.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An element of these kinds ends one of its own kind that was left open.
REPEATED = frozenset("p li dt dd tr td th option".split())
SECTIONS = frozenset("html body main article section div td".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Words in a class, id or role that tell what an element is for.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "contentinfo disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination paywall popup promo promotion recommended related reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = frozenset("article entry main post story".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG_START = re.compile(r"<[A-Za-z/!?]")
SIGMA = 1.0


@dataclass
class Line:
    """Text between two block boundaries, the tags met on the way and the section it lies in."""

    text: str
    tags: int
    section: int
    whole: bool
    heading: bool


class PageLines(HTMLParser):
    """Collects the lines of one page; tags may be unclosed, closed twice or nested wrongly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Open elements: (tag, number of the section, whether that is an article, whether text here counts).
        self.open: list[tuple[str, int, bool, bool]] = [("html", 0, False, True)]
        self.counts: Counter[str] = Counter()
        self.sections, self.parts, self.tags, self.heading = 1, [], 0, False

    def cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, section, whole, _ = self.open[-1]
            self.lines.append(Line(text, max(self.tags, 1), section, whole, self.heading))
            self.tags = 0
        self.parts, self.heading = [], False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in INLINE or tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.cut()
            return
        self.cut()
        if tag in CONTENT or tag == "body":
            self.leave("nav")
        if tag in REPEATED and self.open[-1][0] == tag:
            self.leave(tag)
        _, section, whole, counts = self.open[-1]
        if tag in SECTIONS:
            self.sections += 1
            section, whole = self.sections, whole or tag in CONTENT
        counts = counts and not (tag in SILENT or self.is_furniture(tag, dict(attrs), whole))
        self.open.append((tag, section, whole, counts))
        self.counts[tag] += 1
        self.heading = self.heading or tag in HEADINGS

    def is_furniture(self, tag: str, attrs: dict, whole: bool) -> bool:
        if tag in FURNITURE or (tag == "header" and not whole) or "hidden" in attrs:
            return True
        if not attrs or tag in CONTENT or tag in ("html", "body"):
            return False
        words = {w.lower() for name in ("class", "id", "role") for w in WORD.findall(attrs.get(name) or "")}
        return not words.isdisjoint(ASIDE_WORDS) and words.isdisjoint(CONTENT_WORDS)

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag``, if there is one, with all that is still open inside it."""
        while self.counts[tag]:
            closed = self.open.pop()[0]
            self.counts[closed] -= 1
            if closed == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.cut()
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][3]:
            self.parts.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """The ratios averaged with their neighbours by a Gaussian; at the ends, the weights of missing lines are left out."""
    reach = np.arange(-3 * int(np.ceil(sigma)), 3 * int(np.ceil(sigma)) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    middle = slice(len(kernel) // 2, len(kernel) // 2 + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters: the threshold moves to the middle of the two means until it rests."""
    threshold = ratios.mean()
    while True:
        high = ratios >= threshold
        if high.all():
            return high
        moved = (ratios[high].mean() + ratios[~high].mean()) / 2
        if moved <= threshold:
            return high
        threshold = moved


def finished(html: str) -> str:
    """The page without a comment or tag that never ends; parsers would search the rest of the page again and again for its end."""
    comment = html.find("<!--", html.rfind("-->") + 1)
    if comment >= 0:
        html = html[:comment]
    tag = TAG_START.search(html, html.rfind(">") + 1)
    return html[: tag.start()] if tag else html


def main_text(html: str) -> str:
    """The text of a page's content regions; its blocks are joined by one space."""
    page = PageLines()
    page.feed(finished(html))
    page.close()
    page.cut()
    lines = page.lines
    if not lines:
        return ""
    # Lengths vary by orders of magnitude, so clusters are sought among logarithms.
    ratios = np.log1p([len(line.text) / line.tags for line in lines])
    core = dense(smoothed(ratios))
    # A region starts and ends with lines that are dense themselves, not only by their neighbours.
    core = np.flatnonzero(core & dense(ratios)) if (core & dense(ratios)).any() else np.flatnonzero(core)
    if any(lines[i].whole for i in core):
        return " ".join(line.text for line in lines if line.whole)
    spans: dict[int, list[int]] = {}
    for i in core.tolist():
        spans.setdefault(lines[i].section, [i, i])[1] = i
    kept = []
    for i, line in enumerate(lines):
        first, last = spans.get(line.section, (len(lines), -1))
        if first <= i <= last or (line.heading and i + 1 == first):
            kept.append(line.text)
    return " ".join(kept)


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of the whole page, and ``n_chars``, its length in characters.

    A null or empty page, or one without any text, has an empty text. Repeated
    rows stay; input columns named like the new ones are replaced.
    """

    def make():
        def run(rows: list) -> list[tuple]:
            found = [main_text((row or b"").decode("utf-8", "replace")) for row in rows]
            return [(t, len(t)) for t in found]

        return run

    return score_texts(df, html, {text: pa.string(), "n_chars": pa.int64()}, make)
