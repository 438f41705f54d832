"""Extract a page's main text from its HTML.

Pages of the same host that are next to each other by path are compared: their
text lines are aligned by longest common subsequence, and lines that both have
belong to the template and go. Articles may quote each other, and adverts may
differ from page to page, so a page that marks its article is then checked
against that: the article's lines stay and no others do.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterator, Sequence
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.url_filter import host_of, path_of
from ludex.operators.common import broadcast_if_small
from ludex.sources.scratch import write_and_reread

ARTICLE = frozenset({"article", "main"})
# Elements that never hold main text.
FRAME = frozenset({
    "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "button", "select",
    "textarea", "svg", "iframe", "object", "canvas", "menu", "dialog"})
# Words in an element's class or id that name a part beside the main text.
FRAME_WORDS = frozenset({
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu",
    "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "cookie", "cookies", "consent", "notice",
    "popup", "modal", "subscribe", "newsletter", "signup", "login", "search", "share", "sharing", "social", "related",
    "comment", "comments", "disqus", "replies", "widget", "toolbar"})
BLOCKS = frozenset({
    "address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "aside", "html", "head"})
VOID = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
WORD = re.compile(r"[a-z0-9]+")
BETWEEN_BLOCKS = "\n\n"


class _Reader(HTMLParser):
    """Collects the text blocks of a page, each with whether it lies inside the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # name, and whether it and all below is frame
        self.in_article = 0
        self.blocks: list[tuple[str, bool]] = []
        self.words: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            self.blocks.append((text, self.in_article > 0))

    def _close(self, index: int) -> None:
        self._end_block()
        self.in_article -= sum(name in ARTICLE for name, _ in self.open[index:])
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name == "p":  # a paragraph ends where the next block begins
                    self._close(i)
                    break
                if name in BLOCKS:
                    break
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        framed = bool(self.open and self.open[-1][1])
        if tag in ARTICLE:
            framed = framed and self.in_article > 0  # an article is no part of a menu left open before it
            self.in_article += 1
        else:
            named = " ".join(value or "" for key, value in attrs if key in ("class", "id")).lower()
            framed = (framed or tag in FRAME or tag == "header" and not self.in_article
                      or tag not in ("html", "body") and not FRAME_WORDS.isdisjoint(WORD.findall(named)))
        self.open.append((tag, framed))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS or self.open[i][1]:
                    self._close(i)
                else:
                    del self.open[i]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def text_blocks(html: str) -> list[tuple[str, bool]]:
    """The page's text blocks, without menus, forms, adverts and the like, and whether each lies inside the article."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks


def _common_lengths(lines: Sequence[Hashable], others: Sequence[Hashable]) -> list[int]:
    """The length of the longest common subsequence of ``lines`` and each beginning of ``others``, the empty one first.

    One whole number holds a row of the alignment table, a bit for each line,
    so a page of very many lines needs no table.
    """
    places: dict[Hashable, int] = {}
    for i, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(others)) - 1
    row = every
    for line in lines:
        matches = row & places.get(line, 0)
        row = ((row + matches) | (row - matches)) & every
    lengths = [0]
    for bit in reversed(f"{row:0{len(others)}b}" if others else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def shared_lines(lines: Sequence[Hashable], others: Sequence[Hashable]) -> set[int]:
    """Positions of ``lines`` in a longest common subsequence with ``others``.

    Halving ``lines`` and cutting ``others`` where both halves align best keeps the memory linear.
    """
    found: set[int] = set()
    parts = [(0, lines, others)]
    while parts:
        start, left, right = parts.pop()
        common = set(left) & set(right)  # no other line can be aligned
        if not common:
            continue
        if len(left) == 1:
            found.add(start)
            continue
        half = len(left) // 2
        before, after = _common_lengths(left[:half], right), _common_lengths(left[:half - 1:-1], right[::-1])
        cut = max(range(len(right) + 1), key=lambda i: before[i] + after[len(right) - i])
        parts += [(start, left[:half], right[:cut]), (start + half, left[half:], right[cut:])]
    return found


def template_lines(lines: Sequence[Hashable], sizes: Sequence[int], neighbours: list[Sequence[Hashable]]) -> set[int]:
    """Positions of the lines, ``sizes`` characters long, that a neighbouring page shares.

    A neighbour that shares more than half of the text is a copy of the page,
    which says nothing about the template, and is passed over.
    """
    template: set[int] = set()
    for others in neighbours:
        shared = shared_lines(lines, others)
        if 2 * sum(sizes[i] for i in shared) <= sum(sizes):
            template |= shared
    return template


def without_template(lines: list[str], neighbours: list[list[str]]) -> list[str]:
    """The lines that no neighbouring page shares, copies of the page aside."""
    template = template_lines(lines, [len(line) for line in lines], neighbours)
    return [line for i, line in enumerate(lines) if i not in template]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's lines as hashes, which are all that a comparison needs, and their lengths."""
    for batch in batches:
        lines, sizes = [], []
        for html in batch.column(3):
            texts = [text for text, _ in text_blocks(html.as_py() or "")]
            lines.append([int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
                          for text in texts])
            sizes.append([len(text) for text in texts])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(lines, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))],
            names=["page", "host", "path", "lines", "sizes"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by range, host and path; three are held at a time. Pages lent by other ranges give no row."""
    def template(page: tuple, near: list[tuple | None]) -> list[int]:
        _, place, _, lines, sizes = page
        return sorted(template_lines(lines, sizes, [other[3] for other in near if other and other[1] == place]))

    before, page = None, None
    for batch in batches:
        keys, templates = [], []
        for key, host, part, lent, lines, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            after = (key, (part, host), lent, lines, sizes)
            if page and not page[2]:
                keys.append(page[0])
                templates.append(template(page, [before, after]))
            before, page = page, after
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(templates, pa.list_(pa.int32()))],
                                         names=["page", "template"])
    if page and not page[2]:
        yield pa.RecordBatch.from_arrays([pa.array([page[0]], pa.int64()), pa.array([template(page, [before])], pa.list_(pa.int32()))],
                                         names=["page", "template"])


def _own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that are no template; where the page marks an article, exactly the article's."""
    for batch in batches:
        texts = []
        for html, template in zip(batch.column(2), batch.column(3).to_pylist()):
            blocks, shared = text_blocks(html.as_py() or ""), set(template or ())
            own = [text for i, (text, _) in enumerate(blocks) if i not in shared]
            texts.append(BETWEEN_BLOCKS.join([text for text, in_article in blocks if in_article] or own))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def _with_lent_pages(pages: DataFrame) -> DataFrame:
    """The pages dealt to ranges by host and path; each range is lent the page before it and the one after it."""
    place = F.struct("host", "path", "page")
    dealt = write_and_reread(pages.repartitionByRange("host", "path", "page").withColumn("part", F.spark_partition_id()))
    # One row for each range.
    in_order = Window.orderBy("part")
    ends = dealt.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last")).select(
        F.col("part").alias("to_part"), F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    wanted = ends.select("to_part", F.explode(F.array("before", "after")).alias("place")).where("place IS NOT NULL")
    lent = (dealt.join(broadcast_if_small(wanted), place.eqNullSafe(F.col("place")))
            .withColumn("part", F.col("to_part")).drop("to_part", "place").withColumn("lent", F.lit(True)))
    return dealt.withColumn("lent", F.lit(False)).unionByName(lent)


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``, the text's blocks with a blank line between them.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Character references are decoded and white space within a block
    becomes one space. A null or empty page has an empty text. Pages are sorted
    by host and path over all partitions, so a host of any size is spread, and
    each is compared with the page before and the one after it, whichever
    partition has them. Lines that it shares with them go, unless the page
    marks an article, which then is the text. Without a neighbour or an article
    a page keeps all its lines.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
               F.col("html").cast("string").alias("html")]
    keyed = pages.select(*columns).withColumn("page", F.xxhash64("page_id", "url", "html"))
    host, path = host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    # Only hashes of lines are sorted; written first, as sorting reads its input twice.
    hashed = write_and_reread(keyed.select("page", host, path, "html").mapInArrow(
        _hash_lines, "page long, host string, path string, lines array<long>, sizes array<int>"))
    templates = (_with_lent_pages(hashed).repartition("part").sortWithinPartitions("part", "host", "path", "page")
                 .select("page", "host", "part", "lent", "lines", "sizes")
                 .mapInArrow(_compare_neighbours, "page long, template array<int>").dropDuplicates(["page"]))
    return (keyed.join(templates.hint("shuffle_hash"), "page", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_own_text, "page_id long, url string, text string"))
