"""Stat tables and player links from stored HTML pages.

Pages are rows ``(page_id, ..., html)``.  Parsing runs inside ``mapInPandas`` with the standard
library's HTML parser (real pages are not XML: ``<br>``, entities, unclosed cells), one page at a
time per Arrow batch row, in parallel across partitions.  Comments are skipped, so
commented-out tables are never read.  Everything after parsing (row selection, id extraction,
typing, latest-fetch rules) is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.functions.columns import id_from_link


class _RepeatedTags(HTMLParser):
    """Reads each different start tag of a page once; pages of tables repeat few tags very often."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.known: dict[str, tuple[str, list]] = {}
        self.latest: tuple[str, list] | None = None

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def parse_starttag(self, i):
        text = self.rawdata[i:self.rawdata.find(">", i) + 1]
        if text in self.known:
            self.handle_starttag(*self.known[text])
            return i + len(text)
        self.latest = None
        end = super().parse_starttag(i)
        # Not the tags that change how the text after them is read, or that end themselves.
        if text and end == i + len(text) and self.latest and self.cdata_elem is None and not text.endswith("/>"):
            self.known[text] = self.latest
        return end

    def handle_starttag(self, tag, attrs):
        self.latest = tag, attrs


class _TableScanner(_RepeatedTags):
    """Collects the rows of the first table with a given id.

    For each ``tr``: its section (thead/tbody/tfoot), class tokens, the texts of its ``td`` and
    ``th`` cells (entities decoded, tags dropped) and the first link of each cell.
    """

    def __init__(self, table_id: str):
        super().__init__()
        self.table_id = table_id
        self.depth = 0
        self.finished = False
        self.section = None
        self.rows: list[dict] = []
        self.row: dict | None = None
        self.cell: dict | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row["cells"].append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if self.finished:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif dict(attrs).get("id") == self.table_id:
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            cls = dict(attrs).get("class") or ""
            self.row = {"section": self.section, "classes": cls.split(), "cells": []}
        elif tag in ("td", "th"):
            if self.row is None:
                return
            self._close_cell()
            self.cell = {"kind": tag, "text": [], "href": None}
        elif tag == "a" and self.cell is not None and self.cell["href"] is None:
            self.cell["href"] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if self.finished or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.finished = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.cell is not None and self.depth == 1:
            self.cell["text"].append(data)


class _LinkScanner(HTMLParser):
    """Collects every ``href`` of ``a`` elements outside comments."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)


def _scan(html: str | None, table_id: str) -> tuple[list[str], list[dict]]:
    """Header names (first thead row) and body rows of the table ``table_id``."""
    if not html:
        return [], []
    p = _TableScanner(table_id)
    p.feed(html)
    p.close()
    p._close_row()
    header: list[str] = []
    for r in p.rows:
        if r["section"] == "thead":
            header = ["".join(c["text"]) for c in r["cells"] if c["kind"] == "th"]
            break
    body = [r for r in p.rows if r["section"] != "thead"]
    return header, body


def table_rows(pages: DataFrame, table_id: str, row_class: str = "full_table",
               key_columns: tuple[str, ...] = ("page_id",), with_header: bool = True) -> DataFrame:
    """One row per body row of ``table_id`` whose class list holds ``row_class``, in page order.

    Output: ``key_columns``, ``row_pos`` (1-based among the kept rows), ``header``
    (``array<string>``, the th texts of the first thead row; null unless ``with_header``),
    ``cells`` (the td texts) and ``cell_links`` (the first href of each td, null when none).
    """
    keys = list(key_columns)
    src = pages.select(*keys, "html")
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        + ["row_pos int", "header array<string>", "cells array<string>", "cell_links array<string>"]
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                out = {k: [] for k in keys}
                out.update(row_pos=[], header=[], cells=[], cell_links=[])
                rec = rec._asdict()
                header, body = _scan(rec["html"], table_id)
                pos = 0
                for r in body:
                    if row_class not in r["classes"]:
                        continue
                    tds = [c for c in r["cells"] if c["kind"] == "td"]
                    pos += 1
                    for k in keys:
                        out[k].append(rec[k])
                    out["row_pos"].append(pos)
                    out["header"].append(header if with_header else None)
                    out["cells"].append(["".join(c["text"]) for c in tds])
                    out["cell_links"].append([c["href"] for c in tds])
                yield pd.DataFrame(out, columns=keys + ["row_pos", "header", "cells", "cell_links"])

    return src.mapInPandas(parse, schema)


def page_links(pages: DataFrame, key_columns: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per ``a`` element with an ``href`` (outside comments): ``key_columns, href``."""
    keys = list(key_columns)
    src = pages.select(*keys, "html")
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + ["href string"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {k: [] for k in keys}
            out["href"] = []
            for rec in pdf.itertuples(index=False):
                rec = rec._asdict()
                p = _LinkScanner()
                if rec["html"]:
                    p.feed(rec["html"])
                    p.close()
                for h in p.hrefs:
                    for k in keys:
                        out[k].append(rec[k])
                    out["href"].append(h)
            yield pd.DataFrame(out, columns=keys + ["href"])

    return src.mapInPandas(parse, schema)


def latest_fetches(pages: DataFrame, rows: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                   page_id: str = "page_id") -> DataFrame:
    """The ``rows`` parsed from the latest fetch of each url in ``pages`` (ties: the higher page id).

    The winner is found on ``(url, fetched_at, page_id)`` alone, and only parsed rows are joined to
    it, so no page body is ever shuffled; the few pages fetched again are parsed in vain.  Give ``rows``
    only the columns that are wanted: an inner join moves just these, while Spark would do a semi join
    before the cells are picked and move all cells and links of each row.
    """
    winners = pages.groupBy(url).agg(
        F.max_by(F.col(page_id), F.struct(F.col(fetched_at), F.col(page_id))).alias(page_id)
    ).select(page_id).distinct()
    return rows.join(winners, page_id)


def header_map(header: str = "header", cells: str = "cells"):
    """Map of column name to cell text; a header that repeats a name keeps its first column,
    and cells beyond the header (or names beyond the cells) are left out."""
    n = F.least(F.size(header), F.size(cells))
    names = F.slice(F.col(header), 1, n)
    values = F.slice(F.col(cells), 1, n)
    pairs = F.arrays_zip(names.alias("k"), values.alias("v"))
    first = F.filter(pairs, lambda p, i: F.array_position(names, p["k"]) == i + 1)
    return F.map_from_entries(first)


def cell(i: int):
    """Text of td cell ``i`` (0-based), null when the row is shorter."""
    return F.get(F.col("cells"), i)


def link_id(i: int = 1):
    """Player id from the link of td cell ``i``."""
    return id_from_link(F.get(F.col("cell_links"), i))


ship_with_tasks(__name__)
