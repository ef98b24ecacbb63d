"""Main text of web pages by text density.

The standard library's parser streams events; each block of text becomes a
line with the number of tags met on the way to it.  The lines' text-to-tag
ratios are smoothed with a Gaussian and split into two clusters.  Lines of
the dense cluster show where the content is.  From the smallest element that
holds nearly all of their text, the content region grows over the elements
around it, until one also holds text marked as no content or adds mostly
links; an article or main element is always taken whole.  The region's blocks
are kept, short paragraphs too, but outside an article no sparse line of links
is.  Elements that say they are no content (menus, footers, forms, adverts,
comments and so on) are left out at any density.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that never hold article text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea "
    "iframe object svg canvas audio video dialog menu".split()
)
#: Elements whose text is never shown.
UNSEEN = frozenset("script style noscript template".split())
#: Words of class, id or role that mark a part of the page as no article text.
NOT_CONTENT = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer gdpr header login masthead menu "
    "menubar modal nav navbar navigation newsletter notice notices notification pagination popup promo "
    "promoted promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words that name a part's look, not its purpose.  In an article, a name such as
#: ``notice-of-motion`` marks no menu or notice, but ``notice-box`` does.
LAYOUT = frozenset(
    "area bar block body box button buttons col column container content form group icons inner item items "
    "label link links list main outer panel row section slot text thread title top bottom unit wrap wrapper".split()
)
#: Blocks that a new block of the same kind ends, as their end tags may be left out.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
#: A region is never a single paragraph or heading: its neighbours belong to it.
NO_REGION = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li ul ol dl dt dd table tr td th tbody".split())
#: Elements that hold an article with all its parts.
WHOLE = frozenset(("article", "main"))
#: Share of the dense lines' text that the content region holds.
REGION_SHARE = 0.9
SMOOTHING = 1.0
#: Share of a line's text in links from which it is a line of links.
LINK_SHARE = 0.8

EXTRACTED = "page_id long, url string, text string, n_chars long"

_words = re.compile(r"[a-z]+|[A-Z][a-z]*").findall


class Element(NamedTuple):
    tag: str
    parent: int
    dropped: bool


class LineParser(HTMLParser):
    """Turns a page into lines of text, each with its element and tag count."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False)]
        self.stack = [0]
        self.lines: list[tuple[str, int, int]] = []  # text, element, tags
        self.link_chars: list[int] = []  # of each line
        self.left_out: list[int] = []  # elements with text that is marked as no content
        self._text: list[str] = []
        self._tags = self._linked = self._links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            block = next(e for e in reversed(self.stack) if self.elements[e].tag not in INLINE)
            self.lines.append((text, block, self._tags))
            self.link_chars.append(self._linked)
            self._tags = 0
        self._text, self._linked = [], 0

    def _pop_to(self, position: int) -> None:
        self._links -= sum(self.elements[e].tag == "a" for e in self.stack[position:])
        del self.stack[position:]

    def _close_open(self, tags: frozenset[str] | set[str], barriers: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.elements[self.stack[i]].tag
            if tag in tags:
                self._pop_to(i)
                return
            if tag in barriers:
                return

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self._close_open({"p"}, frozenset(("table", "td", "th", "button", "object")))
        if tag in ENDS_ITSELF and tag != "p":
            self._close_open({tag}, frozenset(("ul", "ol", "dl", "table")))
        parent = self.stack[-1]
        dropped = self.elements[parent].dropped or tag in SKIPPED or self._marked(tag, attrs)
        self.elements.append(Element(tag, parent, dropped))
        self.stack.append(len(self.elements) - 1)
        self._links += tag == "a"

    def _marked(self, tag: str, attrs) -> bool:
        inside = any(self.elements[e].tag in ("article", "main") for e in self.stack)
        if tag == "header":
            return not inside
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in INLINE:
                for part in value.split():
                    words = {w.lower() for w in _words(part)}
                    found = words & NOT_CONTENT - ({"header"} if inside else set())
                    if found and not (inside and words - NOT_CONTENT - LAYOUT):
                        return True
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.stack) - 1, 0, -1):
            open_tag = self.elements[self.stack[i]].tag
            if open_tag == tag:
                self._pop_to(i)
                return
            if tag in INLINE and open_tag not in INLINE:
                return

    def handle_data(self, data):
        if not self.elements[self.stack[-1]].dropped:
            self._text.append(data)
            if self._links:
                self._linked += len(data)
        elif self.elements[self.stack[-1]].tag not in UNSEEN and not data.isspace():
            self.left_out.append(self.stack[-1])


def smooth(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing; at the ends the kernel covers what there is."""
    reach = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)[reach:-reach]
    return sums / np.convolve(np.ones(len(values)), kernel)[reach:-reach]


def dense(ratios: np.ndarray) -> np.ndarray:
    """Two clusters of the ratios' logarithms; true for the upper one."""
    x = np.log1p(ratios)
    low, high = x.min(), x.max()
    while True:
        upper = x >= (low + high) / 2
        if upper.all():
            return upper
        means = x[~upper].mean(), x[upper].mean()
        if means == (low, high):
            return upper
        low, high = means


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by one space."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines, elements = parser.lines, parser.elements
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines])
    content = dense(smooth(sizes / np.array([max(1, tags) for _, _, tags in lines])))
    links = np.array(parser.link_chars) >= LINK_SHARE * sizes
    block = [element for _, element, _ in lines]
    held, in_links, in_all = (np.bincount(block, weights=w * sizes, minlength=len(elements)) for w in (content, links, 1))
    left_out = np.bincount(parser.left_out, minlength=len(elements))
    for e in range(len(elements) - 1, 0, -1):  # a child comes after its parent
        for sums in (held, in_links, in_all, left_out):
            sums[elements[e].parent] += sums[e]
    region, total = 0, held[0]
    for e in range(1, len(elements)):
        if elements[region].tag in WHOLE:
            break
        if held[e] >= REGION_SHARE * total and elements[e].parent == region and elements[e].tag not in NO_REGION:
            region = e
    while region and elements[region].tag not in WHOLE:
        around = elements[region].parent
        if left_out[around] > left_out[region] or 2 * (in_links[around] - in_links[region]) > in_all[around] - in_all[region]:
            break
        region = around
    inside, article = np.zeros((2, len(elements)), dtype=bool)
    inside[region] = True
    for e in range(1, len(elements)):
        inside[e] |= inside[elements[e].parent]
        article[e] = elements[e].tag in WHOLE or article[elements[e].parent]
    kept = inside[block] & (content | ~links | article[block] | links.all())
    return " ".join(line[0] for line, keep in zip(lines, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A null, empty or textless page gives an empty text.  Repeated rows are
    extracted each by itself.
    """

    def run(part):
        texts = [main_text(h) if h else "" for h in part.column("text").to_pylist()]
        ids = part.column("doc_id")
        return pa.RecordBatch.from_arrays(
            [ids.field("page_id"), ids.field("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )

    keyed = pages.select(F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("doc_id"), F.col("html").alias("text"))
    return map_texts(keyed, run, EXTRACTED)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
