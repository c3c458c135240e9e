"""Listing rows out of landed HTML pages.

A listing is any element whose class tokens include ``content``; each of its
direct children whose class tokens include ``clear`` is a row.  A row's
cells are the texts of all its descendant ``div`` elements in document
order, nested ones included, so a wrapping ``div`` repeats the text of the
``div`` elements inside it.  Text keeps its white space and has entities
decoded; comments and whatever ``script``, ``style``, ``template``, ``rt``
and ``rp`` elements hold are not part of it.

The page is read leniently, the way a forgiving HTML tree builder reads it:
void elements such as ``br`` hold nothing, an end tag closes the most
recent open element of that name together with everything opened after
it, an end tag with no open element of that name is ignored, an element
left open ends with its parent or at the end of the text, and a tag cut
off at the end of the text is ignored.

Parsing needs Python on the executors, so :func:`extract_rows` runs it
inside ``mapInArrow``: one pass over each partition of pages, no shuffle,
Arrow batches in and out.  Only the columns the caller asks to keep travel
with the rows.  Pages written in the plain markup a listing site serves
(tags, double-quoted attributes, a doctype, scripts and styles) go through
one compiled regular expression; a page with anything else (comments,
other quoting, a stray ``<``) is read by the standard-library tokenizer.
Both feed the same tree rules and give the same rows.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# HTML void elements: they never hold content and need no end tag.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "source", "track", "wbr", "basefont", "bgsound", "frame",
    "keygen", "param",
])

# Elements whose text, at any depth, is not part of a cell's text: scripts,
# style sheets, templates and ruby annotations.
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style", "template", "rt", "rp"])

ROW_CLASS = "clear"
LISTING_CLASS = "content"


def _drop_cut_off_tag(text: str) -> str:
    """Remove a tag that the end of the text cuts off before its ``>``."""
    lt = text.rfind("<")
    if lt < 0 or text.find(">", lt) >= 0:
        return text
    nxt = text[lt + 1: lt + 2]
    if nxt and (nxt.isalpha() or nxt in "/!?"):
        return text[:lt]
    return text


class _Element:
    __slots__ = ("tag", "classes", "row", "cell")

    def __init__(self, tag, classes, row, cell):
        self.tag = tag
        self.classes = classes
        self.row = row
        self.cell = cell


class ListingParser(HTMLParser):
    """Collects the listing rows of one page as ``(esd, [cell texts])``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows = []
        self._stack = []
        self._open_rows = []
        self._open_cells = []
        self._hidden = 0

    def _push(self, element):
        self._stack.append(element)
        if element.row is not None:
            self._open_rows.append(element.row)
        if element.cell is not None:
            self._open_cells.append(element.cell)
        if element.tag in HIDDEN_TEXT_ELEMENTS:
            self._hidden += 1

    def _pop_to(self, index):
        for element in self._stack[index:]:
            if element.row is not None:
                self._open_rows.pop()
            if element.cell is not None:
                self._open_cells.pop()
            if element.tag in HIDDEN_TEXT_ELEMENTS:
                self._hidden -= 1
        del self._stack[index:]

    def _start(self, tag, attrs, push):
        classes = ()
        esd = None
        for name, value in attrs:
            if name == "class":
                classes = (value or "").split()
            elif name == "data-esd":
                esd = "" if value is None else value
        row = None
        if ROW_CLASS in classes and self._stack and LISTING_CLASS in self._stack[-1].classes:
            row = [esd, []]
            self.rows.append(row)
        cell = None
        if tag == "div" and self._open_rows:
            cell = []
            for open_row in self._open_rows:
                open_row[1].append(cell)
        if push:
            self._push(_Element(tag, classes, row, cell))

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, push=tag not in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, push=False)

    def handle_endtag(self, tag):
        stack = self._stack
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if not self._open_cells or self._hidden:
            return
        for cell in self._open_cells:
            cell.append(data)


# The plain markup, one token per match: the text up to the next tag, then an
# end tag, a start tag whose attributes are bare or double-quoted, a doctype,
# or the end of the page.
_ATTRS = r"(?:\s+[A-Za-z_][-A-Za-z0-9_:.]*(?:=\"[^\"<>]*\")?)*"
_PLAIN_TOKEN = re.compile(
    r"([^<]*)"
    r"(?:</([A-Za-z][A-Za-z0-9]*)\s*>"
    rf"|<([A-Za-z][A-Za-z0-9]*)({_ATTRS})\s*(/?)>"
    r"|<!DOCTYPE[^<>]*>"
    r"|\Z)")
# Neighbouring elements that hold nothing but text, such as the cells of a game
# or the links of a menu, and the text of those that are cells.  A match takes
# a kilobyte for each element, hence the upper bound.
_TEXT_ELEMENTS = re.compile(rf"(?:[^<]*<([a-z][a-z0-9]*){_ATTRS}\s*>[^<]*</\1\s*>){{1,100}}")
_CELL_TEXT = re.compile(r">([^<]*)</div\s*>")
_PLAIN_ATTR = re.compile(r"([A-Za-z_][-A-Za-z0-9_:.]*)(=\"[^\"]*\")?")
_RAW_END = {tag: re.compile(r"</\s*%s\s*>" % tag, re.I) for tag in ("script", "style")}


class _NotPlain(Exception):
    """The page uses markup outside the plain grammar."""


def _attr_value(raw: str):
    """An attribute's value as the standard tokenizer gives it (None if bare)."""
    if not raw:
        return None
    value = raw[2:-1]
    return unescape(value) if value else value


def _rows_plain(text: str) -> list:
    """The same rows as :class:`ListingParser`, for pages in the plain markup.

    A cell is its text, or a list of texts if it holds other elements.

    The tree rules are inlined in one loop over the token matches; a page
    that the grammar does not cover raises :class:`_NotPlain`.  Elements that
    hold only text are most of a page, and are taken together wherever they
    can be neither rows nor part of an open cell: inside a row each ``div``
    among them is a cell, anywhere else they mean nothing.
    """
    rows = []
    stack = []            # (tag, is a listing, row or None, cell or None)
    in_listing = False    # whether the innermost open element is a listing
    open_rows = []
    open_cells = []
    hidden = 0
    pos = 0
    n = len(text)
    while pos < n:
        if not (in_listing or open_cells or hidden):
            m = _TEXT_ELEMENTS.match(text, pos)
            if m is not None:
                if open_rows:
                    texts = [unescape(cell) if "&" in cell else cell
                             for cell in _CELL_TEXT.findall(text, pos, m.end())]
                    for open_row in open_rows:
                        open_row[1].extend(texts)
                pos = m.end()
        m = _PLAIN_TOKEN.match(text, pos)
        if m is None:
            raise _NotPlain
        pos = m.end()
        chunk, end_tag, tag, attrs, slash = m.groups()
        if chunk and open_cells and not hidden:
            if "&" in chunk:
                chunk = unescape(chunk)
            for cell in open_cells:
                cell.append(chunk)
        if end_tag is not None:
            end_tag = end_tag.lower()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == end_tag:
                    for e_tag, _, e_row, e_cell in stack[i:]:
                        if e_row is not None:
                            open_rows.pop()
                        if e_cell is not None:
                            open_cells.pop()
                        if e_tag in HIDDEN_TEXT_ELEMENTS:
                            hidden -= 1
                    del stack[i:]
                    in_listing = bool(stack) and stack[-1][1]
                    break
            continue
        if tag is None:
            continue
        tag = tag.lower()
        classes = ()
        esd = None
        if attrs:
            for name, raw in _PLAIN_ATTR.findall(attrs):
                name = name.lower()
                if name == "class":
                    classes = (_attr_value(raw) or "").split()
                elif name == "data-esd":
                    value = _attr_value(raw)
                    esd = "" if value is None else value
        row = None
        if in_listing and ROW_CLASS in classes:
            row = [esd, []]
            rows.append(row)
        cell = None
        if tag == "div" and open_rows:
            cell = []
            for open_row in open_rows:
                open_row[1].append(cell)
        if slash or tag in VOID_ELEMENTS:
            continue
        if tag in _RAW_END:
            close = _RAW_END[tag].search(text, pos)
            if close is None:
                raise _NotPlain
            # the raw body is never cell text; the element closes at once
            pos = close.end()
            continue
        in_listing = LISTING_CLASS in classes
        stack.append((tag, in_listing, row, cell))
        if row is not None:
            open_rows.append(row)
        if cell is not None:
            open_cells.append(cell)
        if tag in HIDDEN_TEXT_ELEMENTS:
            hidden += 1
    return rows


def parse_listing(html: str | None) -> list[tuple[str | None, list[str]]]:
    """The listing rows of one page: ``(data-esd or None, cell texts)``."""
    if html is None:
        return []
    text = _drop_cut_off_tag(html)
    try:
        found = _rows_plain(text)
    except _NotPlain:
        parser = ListingParser()
        parser.feed(text)
        parser.close()
        found = parser.rows
    return [(esd, [cell if isinstance(cell, str) else "".join(cell) for cell in cells])
            for esd, cells in found]


def parse_listing_stdlib(html: str | None) -> list[tuple[str | None, list[str]]]:
    """:func:`parse_listing` through the standard-library tokenizer only."""
    if html is None:
        return []
    parser = ListingParser()
    parser.feed(_drop_cut_off_tag(html))
    parser.close()
    return [(esd, ["".join(parts) for parts in cells])
            for esd, cells in parser.rows]


TEXT_PER_BATCH = 1_000_000
"""Cells and characters of cell text after which the rows found so far are handed on."""


def _row_batches(batches, keep):
    """The listing rows of each batch of pages, in batches of a bounded size.

    Pages become Python text one at a time and rows are handed on as they
    are found, so a task holds a small part of its pages' rows however many
    pages it parses.
    """
    for batch in batches:
        html = batch.column("html")
        found, held = [], 0
        for i in range(batch.num_rows):
            for row_no, (esd, texts) in enumerate(parse_listing(html[i].as_py())):
                found.append((i, row_no, esd, texts))
                held += len(texts) + sum(map(len, texts))
                if held >= TEXT_PER_BATCH:
                    yield _as_batch(batch, keep, found)
                    found, held = [], 0
        if found:
            yield _as_batch(batch, keep, found)


def _as_batch(pages, keep, found):
    """``found`` (page's position, row_no, esd, cells) with the ``keep`` columns of its pages."""
    take, row_nos, esds, cells = zip(*found)
    index = pa.array(take, type=pa.int64())
    arrays = [pages.column(name).take(index) for name in keep]
    arrays += [pa.array(row_nos, type=pa.int32()),
               pa.array(esds, type=pa.string()),
               pa.array(cells, type=pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["row_no", "esd", "cells"])


def extract_rows(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per listing row of each page: ``keep`` columns, row_no, esd, cells.

    ``row_no`` numbers a page's rows from 0 in document order.  A page with
    null html or no listing rows gives nothing.
    """
    keep = list(keep)
    fields = [pages.schema[name] for name in keep]
    schema = T.StructType(fields + [
        T.StructField("row_no", T.IntegerType()),
        T.StructField("esd", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ])
    source = _spread(pages.select(*dict.fromkeys(keep + ["html"])))
    return source.mapInArrow(lambda it: _row_batches(it, keep), schema)


def _spread(pages: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A large landing area scans as many splits, and is parsed where it is
    read.  A small one (a few files, a few row groups) would leave most
    cores idle, so only then are its pages hashed out by ``page_id``.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    if "page_id" in pages.columns:
        return pages.repartition(cores, "page_id")
    return pages.repartition(cores)


# Executors may not have this package installed, so its functions travel
# with the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
