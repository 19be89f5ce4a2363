"""The main text of web pages by text-to-tag ratio."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never read.
SILENT = frozenset("head title script style template noscript svg iframe object select button textarea form nav footer aside menu dialog".split())
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold blocks which belong together.
GROUPS = frozenset("article body div dl header main ol section table ul".split())
#: Groups that belong to the one around them unless they are mostly links.
LISTS = frozenset("dl ol table ul".split())
#: Elements that can stand in a page's head; any other one ends it.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of class and id attributes that mark boilerplate.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header menu"
    " nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
#: Those of them that inside an article mark boilerplate only if the element is mostly links.
DOUBTFUL = frozenset("banner menu notice related share sharing social".split())
#: Elements that a new one of their kind closes: tag -> tags it closes, and the element that holds them all.
SIBLINGS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
    "option": ("option", "select"),
}
#: Decimal character references with more digits than any character has.
LONG_REFERENCE = re.compile("&#0*([0-9]*);?")


def _marks(attrs) -> frozenset[str]:
    named = " ".join(v.lower() for k, v in attrs if k in ("class", "id") and v)
    return MARKS.intersection(named.replace("-", " ").replace("_", " ").split())


class BlockReader(HTMLParser):
    """Streams parser events into blocks: (text, tags since the last block, group, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.words: list[str] = []
        self.tags = self.groups = self.linked = 0
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, silent, group
        self.counts: dict[str, int] = {}
        self.around: dict[int, int] = {}  # group of a list or doubtful element -> the group around it
        self.doubtful: set[int] = set()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((text, self.tags, self.open[-1][2], self.linked))
            self.tags = 0
        self.linked = 0

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # not a section that the standard parser knows: skip it like a comment
            return self.parse_bogus_comment(i, report=0)

    def close_sibling(self, tag: str) -> None:
        """Close an open element that ends where ``tag`` begins."""
        closed, holders = (names.split() for names in SIBLINGS[tag])
        for name, *_ in reversed(self.open):
            if name in closed:
                return self.handle_endtag(name, counted=False)
            if name in holders:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in SIBLINGS:
            self.close_sibling(tag)
        if self.open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self.handle_endtag("head", counted=False)
        if tag in BLOCKS:
            if self.open[-1][0] == "p" or self.counts.get("p"):
                self.handle_endtag("p", counted=False)
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        _, silent, group = self.open[-1]
        in_article = self.counts.get("article") or self.counts.get("main")
        doubtful = False
        if not silent:
            in_code = self.counts.get("pre") or self.counts.get("code")
            marks = frozenset() if in_code or tag in ("html", "body", "article", "main") else _marks(attrs)
            if in_article:
                marks = marks - {"header"}
                doubtful = bool(marks) and marks <= DOUBTFUL
            silent = tag in SILENT or (bool(marks) and not doubtful) or (tag == "header" and not in_article)
        if doubtful or (tag in GROUPS and not in_article):
            self.groups += 1
            if doubtful or tag in LISTS:
                self.around[self.groups] = group
            if doubtful:
                self.doubtful.add(self.groups)
            group = self.groups
        self.open.append((tag, silent, group))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag, counted=True):
        self.tags += counted
        if tag in BLOCKS:
            self.end_block()
        if not self.counts.get(tag):
            return
        while True:
            closed = self.open.pop()[0]
            self.counts[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head", counted=False)
        if not self.open[-1][1]:
            self.words.append(data)
            if self.counts.get("a"):
                self.linked += len(" ".join(data.split()))

    def content_blocks(self) -> list[tuple[str, int, int]]:
        """(text, tags, group): lists join the group around them, and doubtful elements too, unless they are mostly links."""
        chars, linked = Counter(), Counter()
        for text, _, group, links in self.blocks:
            chars[group] += len(text)
            linked[group] += links
        found = []
        for text, tags, group, _ in self.blocks:
            while group in self.around and 2 * linked[group] <= chars[group]:
                group = self.around[group]
            if group not in self.doubtful:
                found.append((text, tags, group))
        return found


def content_regions(lengths: list[int], tags: list[int], groups: list[int], sigma: float = 1.0) -> list[bool]:
    """Which blocks are content: those of every group that reaches the threshold.

    Each block's ratio of characters to tags is smoothed by a Gaussian over its
    neighbours; a group is content if one of its blocks reaches one standard
    deviation of the page's smoothed ratios, so short paragraphs stay with
    their article.
    """
    ratio = np.array(lengths, float) / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    weight = np.convolve(np.ones(len(ratio)), kernel)[3:-3]
    smooth = np.convolve(ratio, kernel)[3:-3] / weight
    threshold = min(smooth.std(), smooth.max())
    chosen = {g for g, s in zip(groups, smooth) if s >= threshold}
    return [g in chosen for g in groups]


def page_text(html: str | None) -> str:
    """The content blocks of one page, joined by blank lines; empty if there are none."""
    reader = BlockReader()
    reader.feed(LONG_REFERENCE.sub(lambda m: "\ufffd" if len(m[1]) > 7 else m[0], html or ""))
    reader.close()
    reader.end_block()
    blocks = reader.content_blocks()
    if not blocks:
        return ""
    texts, tags, groups = zip(*blocks)
    keep = content_regions([len(t) for t in texts], list(tags), list(groups))
    return "\n\n".join(t for t, k in zip(texts, keep) if k)


def extract_main_text(html: Column | str) -> Column:
    """The main text of an HTML column.

    Menus, site headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out by element and class name; what
    remains is judged by text-to-tag ratio.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by a
    blank line.  Null, empty and text-free pages give an empty string.  Broken
    markup never stops a page: unknown declarations are skipped, and references
    beyond the last character become U+FFFD.
    """

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([page_text(p.as_py()) for p in pages], pa.string())

    return of(html)
