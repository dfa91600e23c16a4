"""Reading many XLSX workbooks in parallel into text rows with lineage.

Each workbook is one task's unit of work: Spark lists the files
(``binaryFile``) and every task parses its workbooks with the standard
library (``zipfile`` and ``xml.etree``), streaming the sheet XML.  Cell text
is kept as written; shared strings, inline strings, numbers and skipped
cells are handled.  A workbook cannot be split, so very large single
workbooks are the limit of this reader, not the number of workbooks.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based index of a column given by letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{_M}sheet"):
        if s.get("name") == sheet:
            rid = s.get("{%s}id" % _NS["r"])
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % _NS["rel"]):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def workbook_rows(data: bytes, sheet: str):
    """Yield (row number, {column index: text}) for every row of ``sheet``."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    path = _sheet_path(zf, sheet)
    if path is None:
        return
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml"))
                  .iter(f"{_M}si")]
    with zf.open(path) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != f"{_M}row":
                continue
            cells = {}
            for pos, c in enumerate(elem.iter(f"{_M}c")):
                m = _CELL_REF.match(c.get("r") or "")
                idx = column_index(m.group(1)) if m else pos
                kind = c.get("t")
                if kind == "inlineStr":
                    node = c.find(f"{_M}is")
                    value = _text(node) if node is not None else None
                else:
                    v = c.find(f"{_M}v")
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                if value is not None and value != "":
                    cells[idx] = value
            yield int(elem.get("r")), cells
            elem.clear()


#: Parsed rows that a task holds before it hands them on.
ROWS_AT_ONCE = 10_000


def read_workbooks(spark: SparkSession, folder: str, columns: list[str],
                   sheet: str = "Bookings", pattern: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``folder`` into text rows.

    The first row of the sheet holds the headers; ``columns`` lists the
    headers to keep, in output order (a missing one comes out null).  Output:
    ``source_file`` (the path below ``folder``), ``source_row`` (the sheet row
    number) and the columns as text, empty cells as null; rows with no value
    in any kept column are skipped.
    """
    base = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", folder).rstrip("/") + "/"
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("source_row", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder).select("path", "content"))

    names = ["source_file", "source_row", *columns]

    def parse(batches):
        out = []
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rel = path.split(base, 1)[-1]
                header: dict[int, str] = {}
                for rownum, cells in workbook_rows(bytes(content), sheet):
                    if not header:
                        header = {i: v.strip() for i, v in cells.items()}
                        where = {name: i for i, name in header.items()}
                        continue
                    values = [cells.get(where[c]) if c in where else None for c in columns]
                    if any(v is not None for v in values):
                        out.append([rel, rownum, *values])
                    if len(out) == ROWS_AT_ONCE:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        yield pd.DataFrame(out, columns=names)

    return files.mapInPandas(parse, schema)
