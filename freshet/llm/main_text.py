"""The main text of web pages, told apart from what their hosts repeat.

A page is read as blocks of text.  Blocks inside an element that the page marks as
its article are main text.  Of the others, suffix arrays find long strings that several
different pages of one host repeat: menus, notices and footers.  Blocks that they
cover go.  What a host shows once can't be found so; there the names of the elements
around a block tell whether it is a menu or an advert.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.urls import url_authority
from freshet.llm.shared import stored
from freshet.llm.suffix_array import repeats, suffix_array
from freshet.sources.tables import read_table

#: Bytes that pages must have in common for a repeated string.
LENGTH = 24
#: Different pages of a host that must hold it.
MIN_PAGES = 3
#: A block goes if repeated strings cover this share of it.
COVERED = 0.5
#: A page without a marked article that is repeated beyond this share is a copy of another one, and stays.
COPY = 0.8
#: Bytes of text of one host that a task sorts at once.
GROUP_BYTES = 1_000_000

#: NESTED is an article inside a named element: a teaser, or the article of a page whose wrapper has a misleading name.
ARTICLE, OPEN, NAMED, NESTED = range(4)

_UNSEEN = {"script", "style", "template", "title", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
_FRAMES = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "textarea", "fieldset"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "menu", "menubar", "alert"}
#: Words in a class or id that name something beside the article.
_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "adslot", "sponsor", "sponsored", "promo", "banner", "menu", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "gdpr", "notice", "notices",
    "newsletter", "subscribe", "subscription", "share", "sharing", "social", "related", "recommended", "comment", "comments",
    "disqus", "popup", "modal", "overlay", "login", "signup", "toolbar", "widget", "pagination", "pager",
}
_COMMENTS = {"comment", "comments"}
#: How a class starts that tells what an element has or lacks, not what it is.
_ABOUT = re.compile(r"(?:has|with|no|is)[-_]")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main",
    "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "title", "tr", "ul",
}
_TELLING = _UNSEEN | _FRAMES | {"article", "main", "header"}
#: Elements that end where the next one of their kind starts, and paragraphs where any block starts.
_OWN_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class _Reader(HTMLParser):
    """Blocks of text with their place: in the article, in an element named as something else, or open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.place, self.unseen = OPEN, False
        self.stack: list[tuple[str, int, bool]] = []
        self.open: Counter[str] = Counter()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((self.place, text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if self.stack and self.stack[-1][0] == "p":
                self.leave("p")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in _VOID:
            return
        if tag in _OWN_END and self.stack and self.stack[-1][0] == tag:
            self.leave(tag)
        place, unseen = self._within(tag, dict(attrs))
        if place != self.place and tag not in _BLOCKS:  # a named part of a sentence leaves the sentence whole
            place, unseen = self.place, True
        # Only elements whose end matters are kept: those that change something, and others of the same name inside them.
        if (place, unseen) != (self.place, self.unseen) or self.open[tag]:
            self.stack.append((tag, self.place, self.unseen))
            self.open[tag] += 1
            self.place, self.unseen = place, unseen

    def _within(self, tag: str, attrs: dict[str, str | None]) -> tuple[int, bool]:
        if not attrs and tag not in _TELLING:
            return self.place, self.unseen
        unseen = self.unseen or tag in _UNSEEN or "hidden" in attrs
        role = (attrs.get("role") or "").lower()
        classes = [c for c in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split() if not _ABOUT.match(c)]
        names = {w.lower() for c in classes for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", c)}
        if tag in ("article", "main") or role in ("article", "main") or attrs.get("itemprop") == "articleBody":
            if names & _COMMENTS:
                return NAMED, unseen
            return (ARTICLE if self.place in (OPEN, ARTICLE) else NESTED), unseen
        beside = tag in _FRAMES or role in _ROLES or (tag == "header" and self.place == OPEN)
        if beside or (names & _NAMES and tag not in ("html", "body")):
            return NAMED, unseen
        return self.place, unseen

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if self.open[tag]:
            self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost element of this name, and all that are still open inside it."""
        name = ""
        while name != tag:
            name, place, unseen = self.stack.pop()
            self.open[name] -= 1
            if place != self.place:
                self.end_block()
            self.place, self.unseen = place, unseen

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)


def read_blocks(html: str | None) -> list[tuple[int, str]]:
    """The page's visible blocks in order: their place and their text with single spaces."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    nested = NAMED if any(place == ARTICLE for place, _ in reader.blocks) else ARTICLE
    return [(nested if place == NESTED else place, text) for place, text in reader.blocks]


def _key(blocks: list[str]) -> bytes:
    return hashlib.blake2b("\n".join(blocks).encode(), digest_size=16).digest()


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pages show outside their article, once for each host; ``open`` tells whether a page leaves the place of some of it open."""
    for batch in batches:
        found = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            page = [(place, text) for place, text in read_blocks(html.as_py()) if place != ARTICLE]
            if page:
                blocks = [text for _, text in page]
                key, open_ = _key(blocks), any(place == OPEN for place, _ in page)
                found[host, key, open_] = {"host": host, "key": key, "open": open_, "size": sum(len(b.encode()) + 1 for b in blocks), "blocks": blocks}
        yield from pa.Table.from_pylist(list(found.values()), _BESIDE).to_batches()


_BESIDE = pa.schema([("host", pa.string()), ("key", pa.binary()), ("open", pa.bool_()), ("size", pa.int64()), ("blocks", pa.list_(pa.string()))])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks, and the key of what it shows outside its article; neighbours inside the article travel as one."""
    kind = pa.list_(pa.struct([("place", pa.int8()), ("text", pa.string())]))
    for batch in batches:
        pages, keys = [], []
        for cell in batch["html"]:
            blocks: list[dict] = []
            for place, text in read_blocks(cell.as_py()):
                if place == ARTICLE and blocks and blocks[-1]["place"] == ARTICLE:
                    blocks[-1]["parts"].append(text)
                else:
                    blocks.append({"place": place, "parts": [text]})
            page = [{"place": b["place"], "text": "\n\n".join(b["parts"])} for b in blocks]
            pages.append(page)
            # A page that leaves nothing open needs no shares; a key of its own spreads such pages over the tasks.
            asks = any(b["place"] == OPEN for b in page)
            keys.append(_key([b["text"] for b in page if not asks or b["place"] != ARTICLE]))
        columns = [*(batch[c] for c in ("page_id", "url", "host")), pa.array(keys, pa.binary()), pa.array(pages, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "key", "blocks"])


def _strings(pages: list[tuple[str, ...]], length: int) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes inside one of the different ``pages``, by a suffix array of their joined text.

    Returns the text, the strings' starts in sorted order, each start's string number (from 1, in the order
    of the different strings) and how many pages hold each number.
    """
    streams = ["".join(f"{block}\n" for block in page).encode() for page in pages]
    text = np.frombuffer(b"".join(streams), np.uint8)
    ends = np.cumsum([len(s) for s in streams])
    order = suffix_array(text, length)
    page = np.searchsorted(ends, order, "right")
    inside = order + length <= ends[page]  # strings that run on into the next page are none
    order, page = order[inside], page[inside]
    if not len(order):
        return text, order, order, np.zeros(1, np.int64)
    string = np.cumsum(~repeats(text, order, length))
    pairs = np.unique(string * (len(pages) + 1) + page)
    return text, order, string, np.bincount(pairs // (len(pages) + 1))


def covered(pages: list[list[str]], length: int = LENGTH, least: int = MIN_PAGES, known: np.ndarray | None = None) -> list[list[float]]:
    """For each block of each page, the share of it covered by strings that ``least`` different pages repeat.

    Pages with equal blocks count as one.  ``known`` are the numbers of strings that count whatever these pages hold.
    """
    different = list(dict.fromkeys(map(tuple, pages)))
    known = np.zeros(0, np.int64) if known is None else known
    if len(different) < least and not len(known):
        return [[0.0] * len(page) for page in pages]
    text, order, string, spread = _strings(different, length)
    common = spread >= least
    common[known] = True
    starts = order[common[string]]
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    found, at = {}, 0
    for blocks in different:
        shares = []
        for block in blocks:
            size = len(block.encode())
            shares.append(float(total[at + size] - total[at]) / max(1, size))
            at += size + 1
        found[blocks] = shares
    return [found[tuple(blocks)] for blocks in pages]


def _held(group: pa.Table) -> pa.Table:
    """Each different string of a group with its number there and how many of the group's pages hold it."""
    text, order, string, spread = _strings(list(dict.fromkeys(map(tuple, group["blocks"].to_pylist()))), LENGTH)
    first = order[np.flatnonzero(np.diff(string, prepend=0))]
    data = text[first[:, None] + np.arange(LENGTH)].tobytes()
    n = len(first)
    strings = pa.Array.from_buffers(pa.binary(LENGTH), n, [None, pa.py_buffer(data)]).cast(pa.binary())
    host, part = (pa.repeat(group[c][0], n) for c in ("host", "part"))
    return pa.table([host, part, strings, pa.array(np.arange(1, n + 1)), pa.array(spread[1:])], ["host", "part", "string", "number", "held"])


def _shares(group: pa.Table, known: pa.Table) -> pa.Table:
    """The covered shares of a group's blocks, for pages that leave a place open."""
    shares = covered(group["blocks"].to_pylist(), known=known["number"].to_numpy())
    return pa.table([group["host"], group["key"], pa.array(shares, pa.list_(pa.float64()))], ["host", "key", "shares"]).filter(group["open"])


def repeated_shares(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(host, key, shares)``: how much of each block outside an article its host repeats.

    What a host shows beside its articles is sorted in groups of about ``group_bytes``.  The pages that hold
    a string are then added up over all groups of the host, so a string counts wherever its pages were sorted.
    """
    beside = stored(pages.select("host", "html").mapInArrow(_beside, "host string, key binary, open boolean, size long, blocks array<string>").distinct(), "beside-articles")
    large = beside.groupBy("host").agg(F.ceil(F.sum("size") / group_bytes).cast("int").alias("parts")).where("parts > 1")
    dealt = beside.join(stored(large, "large-hosts"), "host", "left").withColumn("part", F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).cast("int"))
    by = ["host", "part"]
    held = dealt.where("parts > 1").select(*by, "blocks").groupBy(*by).applyInArrow(_held, "host string, part int, string binary, number long, held long")
    over_host = held.withColumn("pages", F.sum("held").over(Window.partitionBy("host", "string")))
    known = over_host.where((F.col("pages") >= MIN_PAGES) & (F.col("held") < MIN_PAGES)).select(*by, "number")
    groups = dealt.select(*by, "key", "open", "blocks").groupBy(*by)
    return groups.cogroup(known.groupBy(*by)).applyInArrow(_shares, "host string, key binary, shares array<double>")


def choose(page: list[tuple[int, str]], shares: list[float]) -> str:
    """The main text of a page, given the covered share of each block outside its article."""
    rest = iter(shares)
    judged = [(place, text, 0.0 if place == ARTICLE else next(rest, 0.0)) for place, text in page]
    marked = any(place == ARTICLE for place, _ in page)
    open_ = [(len(text), part) for place, text, part in judged if place == OPEN]
    copy = not marked and sum(n * part for n, part in open_) > COPY * sum(n for n, _ in open_)
    return "\n\n".join(text for place, text, part in judged if place == ARTICLE or (place == OPEN and (copy or part < COVERED)))


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["blocks"], batch["shares"], strict=True)
        texts = [choose([(b["place"], b["text"]) for b in page.as_py()], shares.as_py() or []) for page, shares in pages]
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  White space inside a block is
    one space and blocks are joined by an empty line.  Null or empty HTML gives an
    empty text; pages without a URL are compared with each other.  Repeated rows
    each give a row.  ``group_bytes`` bounds what a task sorts at once and does not
    change the texts.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(url_authority(F.col("url")), F.lit("")).alias("host"))
    shares = stored(repeated_shares(rows, group_bytes), "repeated-shares")
    own = f"page_id {dict(pages.dtypes)['page_id']}, url string"
    parsed = rows.mapInArrow(_parsed, f"{own}, host string, key binary, blocks array<struct<place:tinyint,text:string>>")
    return parsed.join(shares, ["host", "key"], "left").select("page_id", "url", "blocks", "shares").mapInArrow(_chosen, f"{own}, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return main_texts(read_table(spark, folder, "pages"))
