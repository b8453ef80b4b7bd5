"""HTML extraction from landed board pages.

HTML is not XML (unclosed tags are common), so Spark's ``xpath`` cannot read
it.  Extraction runs on the executors with the standard library's
``html.parser`` inside ``mapInPandas``: Arrow batches in, Arrow batches out,
map-only, with the body column dropped right after parsing.  Only the columns
named here cross into Python.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.sources.captures import once

#: Pages whose text and cells a worker holds as Python objects at once.
PAGES = 256

# A tag written in the usual form, without its brackets, and its name; none for a doctype or comment.
_TAG = re.compile(r'''(?ai)(?:(/?[a-z][a-z0-9]*)(?:[ \t\r\n]+[a-z][a-z0-9:_-]*(?:="[^"<>]*")?)*[ \t\r\n]*/?'''
                  r'''|!doctype[^<>]*|!--[^<>]*--)''')
# What takes a parser: elements whose text may look like tags, and table tags that end themselves.
_UNUSUAL = re.compile(r"(?ai)(?:textarea|iframe|noembed|noframes|xmp|plaintext)\b|(?:script|style|t[a-z]+)\b.*/$", re.DOTALL)
_RAW_TEXT = {"script", "style", "title"}
_ENDS_ROW = {"tr", "/tr", "/table", "/tbody", "/thead", "/tfoot"}
_ENDS_CELL = _ENDS_ROW | {"th", "/td"}


class _TextNodes(HTMLParser):
    """Delivers each text node whole and stripped, if anything is left of it.

    The base class hands out a node in pieces around a stray ``<`` or ``&``; a node ends
    at the next tag or comment.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._pieces: list[str] = []

    def handle_data(self, data):
        self._pieces.append(data)

    def end_text(self, *_):
        text = "".join(self._pieces).strip()
        self._pieces.clear()
        if text:
            self.handle_text(text)

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text

    def close(self):
        super().close()
        self.end_text()


class _TableRows(_TextNodes):
    """Collects ``<tr>`` rows as lists of ``<td>`` texts.

    A cell's text is every text node inside it, stripped of surrounding white
    space, joined with no separator.  Rows without ``<td>`` cells (header rows
    of ``<th>``) are dropped.
    """

    def __init__(self):
        super().__init__()
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        self.end_text()
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag == "td" and self._row is not None:
            self._close_cell()
            self._cell = []
        elif tag == "th" and self._row is not None:
            self._close_cell()

    def handle_endtag(self, tag):
        self.end_text()
        if tag == "td":
            self._close_cell()
        elif tag in ("tr", "table", "tbody", "thead", "tfoot"):
            self._close_row()

    def handle_text(self, text):
        if self._cell is not None:
            self._cell.append(text)

    def close(self):
        super().close()
        self._close_row()


class _PagerLabels(_TextNodes):
    """Texts of ``<span class="page-text">`` elements inside an ``<li>``.

    A label is each text node of the span stripped and joined with no separator.
    """

    def __init__(self):
        super().__init__()
        self.labels: list[str] = []
        self._li_depth = 0
        self._span_stack: list[bool] = []
        self._text: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        self.end_text()
        if tag == "li":
            self._li_depth += 1
        elif tag == "span":
            classes = (dict(attrs).get("class") or "").split()
            is_label = self._li_depth > 0 and "page-text" in classes and self._text is None
            self._span_stack.append(is_label)
            if is_label:
                self._text = []

    def handle_endtag(self, tag):
        self.end_text()
        if tag == "li":
            self._li_depth = max(0, self._li_depth - 1)
        elif tag == "span" and self._span_stack:
            if self._span_stack.pop() and self._text is not None:
                self.labels.append("".join(self._text))
                self._text = None

    def handle_text(self, text):
        if self._text is not None:
            self._text.append(text)

    def close(self):
        super().close()
        if self._text is not None:
            self.labels.append("".join(self._text))
            self._text = None


@lru_cache(maxsize=4096)
def _tag_name(tag: str) -> str | None:
    """Name of a tag in the usual form, "" for a doctype or comment, None for what takes a parser."""
    usual = _TAG.fullmatch(tag)
    if usual is None or _UNUSUAL.match(tag):
        return None
    return (usual[1] or "").lower()


def _usual_table_rows(html: str) -> list[list[str]] | None:
    """What :class:`_TableRows` finds, from a page split at its tags: several times as fast.

    None for a page that takes a parser to tell text from tags.
    """
    rows: list[list[str]] = []
    row = cell = raw = None
    text, *parts = html.split("<")
    for part in parts:
        tag, end, text = part.partition(">")
        name = _tag_name(tag) if end else None
        if name is None or raw and tag.lower() != raw:
            return None
        raw = None
        if name == "td":
            if row is not None:
                if cell is not None:
                    row.append(cell)
                cell = ""
        elif name in _ENDS_CELL:
            if cell is not None:
                row.append(cell)
                cell = None
            if name in _ENDS_ROW:
                if row:
                    rows.append(row)
                row = [] if name == "tr" else None
        elif name in _RAW_TEXT:
            if cell is not None and name != "title":
                return None
            raw = f"/{name}"
        if text and cell is not None:
            cell += (unescape(text) if "&" in text else text).strip()
    if cell is not None:
        row.append(cell)
    if row:
        rows.append(row)
    return rows


def parse_table_rows(html: str | None) -> list[list[str]]:
    """Rows of ``<td>`` cell texts of one HTML document, in document order."""
    if not html:
        return []
    rows = _usual_table_rows(html)
    if rows is not None:
        return rows
    parser = _TableRows()
    parser.feed(html)
    parser.close()
    return parser.rows


def parse_pager_labels(html: str | None) -> list[str]:
    """Stripped pager labels (``li span.page-text``) of one HTML document."""
    if not html:
        return []
    parser = _PagerLabels()
    parser.feed(html)
    parser.close()
    return parser.labels


def _label_page(label: str):
    try:
        page = int(label) - 1
    except ValueError:
        return None
    return page if -(2 ** 31) <= page < 2 ** 31 else None


def read_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with ``cells`` in place of their last column, the body.

    They leave in pieces of at most ``PAGES`` pages, so memory does not follow the size of
    the batches that come in.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            piece = batch.slice(start, PAGES)
            cells = [None if b is None else parse_table_rows(b) for b in piece.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(cells, pa.list_(pa.list_(pa.string())))],
                                             names=[*piece.schema.names[:-1], "cells"])


def with_cells(pages: DataFrame) -> DataFrame:
    """``pages`` with ``cells`` in place of their body: the cell texts of each table row, in page order.

    Only status-200 pages after a poll's first are read; the others have null.
    """
    keep = [c for c in pages.columns if c not in ("body", "url")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name in keep)
    body = F.when((F.col("status") == 200) & (F.col("seq") >= 1), F.col("body"))

    return pages.select(*keep, body.alias("body")).mapInArrow(read_cells, f"{fields}, cells array<array<string>>")


def pager_labels(pages: DataFrame) -> DataFrame:
    """One row per pager label of each page: key columns, ``pos``, ``label``, ``page``.

    ``pages`` needs ``watch_id, poll_ts, url, body``.
    """
    out_schema = ("watch_id bigint, poll_ts timestamp_ntz, url string, pos int, "
                  "label string, page int")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            recs = []
            for w, ts, url, body in zip(b.watch_id, b.poll_ts, b.url, b.body):
                for i, label in enumerate(parse_pager_labels(body)):
                    recs.append((w, ts, url, i, label, _label_page(label)))
            frame = pd.DataFrame.from_records(
                recs, columns=["watch_id", "poll_ts", "url", "pos", "label", "page"])
            frame["page"] = frame["page"].astype("Int32")
            yield frame

    return once(pages.select("watch_id", "poll_ts", "url", "body").mapInPandas(run, out_schema), "pos")


def meta_content(body, name: str):
    """Content of the first ``<meta name=...>`` tag called ``name`` (any case, either quote).

    The name attribute must come before content; an empty content gives null.
    """
    pattern = (r"(?i)<meta\s[^>]*?name\s*=\s*[\"']" + _regex_quote(name)
               + r"[\"'][^>]*?content\s*=\s*[\"']([^\"']*)[\"']")
    return F.nullif(F.regexp_extract(body, pattern, 1), F.lit(""))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
