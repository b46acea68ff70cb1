"""A lenient single-pass HTML splitter built on the standard library.

It turns one page into the four things the date extractors read: visible
text, JSON-LD blocks, meta tags and links.  It is the only per-row Python in
page extraction and is run through ``mapInArrow`` on Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Python workers receive this module's code by value, so executors need no
# installed copy of the package to parse pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TEXT_CHARS = 500_000
#: Bytes of pages that are held parsed at once; parsed links take many times their text.
SLICE_BYTES = 1 << 20
_HIDDEN = {"script", "style", "noscript"}


class _Splitter(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.jsonld: list[str] = []
        self.metas: list[tuple[str, str | None]] = []
        self.links: list[tuple[str, list[str]]] = []
        self._hidden: list[str] = []
        self._ld: list[str] | None = None
        self._open_links: list[list[str]] = []
        self._node: list[str] = []

    def handle_starttag(self, tag, attrs):
        self.end_node()
        tag = tag.lower()
        a = {}
        for k, v in attrs:
            a.setdefault(k.lower(), v)
        if tag == "meta" and "name" in a and a["name"] is not None:
            self.metas.append((a["name"], a.get("content")))
        if tag == "a" and a.get("href") is not None:
            parts: list[str] = []
            self.links.append((a["href"], parts))
            self._open_links.append(parts)
        if tag in _HIDDEN:
            self._hidden.append(tag)
            if tag == "script" and (a.get("type") or "").strip().lower() == "application/ld+json":
                self._ld = []

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        tag = tag.lower()
        if tag in _HIDDEN:
            self.handle_endtag(tag)
        elif tag == "a" and self._open_links:
            self._open_links.pop()

    def handle_endtag(self, tag):
        self.end_node()
        tag = tag.lower()
        if tag == "a" and self._open_links:
            self._open_links.pop()
        if tag in _HIDDEN and tag in self._hidden:
            while self._hidden:
                if self._hidden.pop() == tag:
                    break
            if tag == "script" and self._ld is not None:
                self.jsonld.append("".join(self._ld))
                self._ld = None

    def handle_data(self, data):
        if self._ld is not None:
            self._ld.append(data)
        else:
            self._node.append(data)

    def handle_comment(self, data):
        self.end_node()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def end_node(self) -> None:
        """Close the current text node; the parser may hand one over in several parts."""
        s = "".join(self._node).strip()
        self._node = []
        if not s:
            return
        if not any(t in ("script", "style") for t in self._hidden):
            for parts in self._open_links:
                parts.append(s)
        if not self._hidden:
            self.texts.append(s)


def split_page(html: str | None, page_url: str | None) -> dict:
    """Visible text, JSON-LD blocks, meta tags and links of one page."""
    p = _Splitter()
    if html:
        try:
            p.feed(html)
            p.close()
            p.end_node()
        except Exception:
            pass
    if p._ld is not None:
        p.jsonld.append("".join(p._ld))
    links = []
    for href, parts in p.links:
        try:
            resolved = urljoin(page_url or "", href.strip())
        except Exception:
            resolved = None
        links.append({"href": href, "text": " ".join(parts), "resolved": resolved})
    return {
        "text": " ".join(p.texts)[:MAX_TEXT_CHARS],
        "jsonld": p.jsonld,
        "metas": [{"name": n, "content": c} for n, c in p.metas],
        "links": links,
    }


def page_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, cut wherever their ``body`` passes another ``SLICE_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(batch["body"]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)
