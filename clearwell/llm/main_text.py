"""Main text of web pages: text-to-tag ratios over parser events, smoothed and clustered."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.text import batches_of, rows_of
from clearwell.sources.tables import table

#: Elements that end a block of text.
_BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td template tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
_OUTSIDE = set(
    "aside button canvas dialog footer head header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Elements whose content holds together.
_REGIONS = set("article body div main section table td".split())
#: Words in class, id and role that name something other than the article.
_NAMES = set(
    "ad ads advert advertisement advertising alert banner bottombar breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright discussion disqus footer form gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted promotion related replies reply respond search share sharing sidebar sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those that never name a wrapper around the article.
_APART = set("comment comments consent cookie cookies discussion disqus gdpr modal popup replies reply respond".split())
#: Words in a block of running text, which menus and labels do not have.
_RUNNING = 10
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that start and end with their siblings: an open one ends where the next begins.
_SIBLINGS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return main_texts(table(spark, base, "pages"))


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row for each page: ``id_col``, the columns of ``keep``, ``text`` and ``n_chars``.

    ``text`` holds the article: without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts and comments. White space within a block
    is one space, as it is between blocks. A null or blank page, or one without
    an article, has an empty text. Any id may be null or repeated.
    """
    wanted = pages.select(id_col, *keep, F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]):
        schema = None
        for batch in batches:
            schema = schema or pa.schema([*list(batch.schema)[:-1], ("text", pa.string()), ("n_chars", pa.int64())])
            rows = ((*row[:-1], text := main_text(row[-1]), len(text)) for row in rows_of([batch]))
            yield from batches_of(rows, schema)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.drop("html").schema)
    return wanted.mapInArrow(extract, f"{fields}, text string, n_chars long")


def main_text(html: str | None) -> str:
    """The article of one page.

    Each block of text has a ratio of its characters to the tags in it. Ratios
    are smoothed over neighbouring blocks and split at half their length-weighted
    mean. A region of the page is content when at least half of its text is in
    blocks above that, and the region with the most such text always is. All blocks
    of a content region are kept, short ones too, and so is all else in the smallest region around
    the blocks that are above it by themselves. Where a page marks its ``article`` or
    ``main`` element, only such elements are regions.

    A form, or an element named like a menu or sidebar, is left out unless it is a wrapper: it has
    most of the running text of the page, or most of the text of its ``article`` and ``main`` elements.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.shown()
    blocks = [b for b in blocks if b[3]] or blocks
    if not blocks:
        return ""
    texts, tags, regions, marked = zip(*blocks)
    sizes = np.array([len(t) for t in texts], dtype=float)
    ratios = sizes / np.maximum(tags, 1)
    smooth = smoothed(ratios)
    least = 0.5 * np.average(smooth, weights=sizes)
    high = np.bincount(regions, sizes * (smooth >= least))
    content = high >= 0.5 * np.bincount(regions, sizes)
    content[high.argmax()] = True
    if not marked[0]:
        paths = {r: parser.path(r) for r in set(regions)}
        dense = {r for r, own, near in zip(regions, ratios, smooth) if min(own, near) >= least} or {high.argmax()}
        article = [same[0] for same in zip(*(paths[r] for r in dense)) if len(set(same)) == 1][-1]
        content[[r for r in paths if article in paths[r]]] = True
    return " ".join(t for t, r in zip(texts, regions) if content[r])


class _Blocks(HTMLParser):
    """Collects the blocks that can belong to an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Parts of text, number of tags, region and whether that is marked.
        self.blocks: list[tuple[list[tuple[int, int | None, str]], int, int, bool]] = []
        #: Open elements: tag, whether their text is outside the article, region, whether that is marked,
        #: the innermost element left out unless it is a wrapper, and the one that was so where the innermost article began.
        self.open: list[tuple[str, bool, int, bool, int, int | None]] = [("", False, 0, False, 0, None)]
        #: For each region, the one around it.
        self.regions = [0]
        #: For each element left out unless it is a wrapper, the next one around it.
        self.around = [0]
        self.parts: list[tuple[int, int | None, str]] = []
        self.tags = 0

    def shown(self) -> list[tuple[str, int, int, bool]]:
        """``(text, tags, region, marked)`` of every block with text, without what is left out."""
        kept = self._wrappers()
        blocks = []
        for parts, *rest in self.blocks:
            text = " ".join("".join(data for inside, _, data in parts if kept[inside]).split())
            if text:
                blocks.append((text, *rest))
        return blocks

    def _wrappers(self) -> list[bool]:
        """Whether each element of ``around``, and all around it, are wrappers."""
        if len(self.around) == 1:
            return [True]
        running, marked = [0] * len(self.around), [0] * len(self.around)
        for parts, *_ in self.blocks:
            texts: dict[tuple[int, int | None], str] = {}
            for inside, article, data in parts:
                texts[inside, article] = texts.get((inside, article), "") + data
            for (inside, article), text in texts.items():
                words = len(text.split())
                for counts, counted in ((running, words >= _RUNNING), (marked, inside == article)):
                    at = inside
                    while counted and at:
                        counts[at] += words
                        at = self.around[at]
                    counts[0] += words * counted
        kept = [True]
        for at in range(1, len(self.around)):
            kept.append(kept[self.around[at]] and (2 * running[at] > running[0] or 2 * marked[at] > marked[0]))
        return kept

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self.end_block()
            self._close(_SIBLINGS.get(tag, {"p"}))
        self.tags += 1
        if tag in _EMPTY:
            return
        _, outside, region, marked, inside, article = self.open[-1]
        if tag in ("article", "main"):
            article = inside
            if not marked:
                region, marked = self._region(region), True
        elif tag in _REGIONS and not marked:
            region = self._region(region)
        if tag not in ("html", "body", "article", "main"):
            names = _named(attrs) - ({"header"} if marked else set())
            outside = outside or tag in _OUTSIDE and not (tag == "header" and marked) or not names.isdisjoint(_APART)
            if not outside and (names or tag == "form"):
                self.around.append(inside)
                inside = len(self.around) - 1
        self.open.append((tag, outside, region, marked, inside, article))

    def _region(self, around: int) -> int:
        self.regions.append(around)
        return len(self.regions) - 1

    def path(self, region: int) -> list[int]:
        """The regions from the whole page down to ``region``."""
        path = [region]
        while path[-1]:
            path.append(self.regions[path[-1]])
        return path[::-1]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self.end_block()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag not in _BLOCKS and self.open[at][0] in _BLOCKS or tag == "p" and self.open[at][0] in _REGIONS:
                return

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append((*self.open[-1][4:], data))

    def end_block(self):
        """Close the current block; what follows belongs to the next."""
        if self.parts:
            self.blocks.append((self.parts, self.tags, *self.open[-1][2:4]))
        self.parts, self.tags = [], 0

    def _close(self, tags):
        """End an open element of ``tags`` that the next one implies, unless a list, table or region lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                del self.open[at:]
                return
            if tag in _BLOCKS and tag != "p":
                return


def _named(attrs) -> set[str]:
    """Words in class, id and role that name something other than an article."""
    values = [value for key, value in attrs if key in ("class", "id", "role") and value]
    return {name.lower() for value in values for name in _NAME.findall(value)} & _NAMES


def smoothed(values: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """A Gaussian average over neighbours, with weights that sum to one at the ends too."""
    kernel = np.exp(-0.5 * (np.arange(-3, 4) / spread) ** 2)
    padded = np.convolve(np.pad(values, 3), kernel, "valid")
    return padded / np.convolve(np.pad(np.ones(len(values)), 3), kernel, "valid")
