"""Bulk ingest of spreadsheet workbooks (the first sheet of each ``.xlsx``).

There is no workbook reader on the cluster, so each workbook is read as one
binary row (``binaryFile``) and its first sheet is decoded on the executors
with ``zipfile`` and ``xml.etree``: shared strings, inline strings, numbers,
booleans and sparse cells.  The first sheet row is the header; every later row
becomes one output row keyed by workbook name and sheet row number, with the
cells as text under their header names.  A sheet is parsed as a stream: in memory
are the compressed file, its shared strings and some rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ROWS_AT_ONCE = 10_000
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _cell_text(c, shared: list[str]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        node = c.find("m:is", NS)
        return "".join(x.text or "" for x in node.iter(f"{{{NS['m']}}}t")) if node is not None else ""
    v = c.find("m:v", NS)
    if v is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    text = v.text or ""
    if t in (None, "n") and re.fullmatch(r"-?[0-9]+\.0+", text):
        text = text.split(".")[0]
    return text


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one name in a part of the workbook, each dropped after its use."""
    parents = []
    with z.open(part) as file:
        for event, element in ET.iterparse(file, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{NS['m']}}}{tag}":
                yield element
                parents[-1].remove(element)


def decode_first_sheet(content: bytes) -> Iterator[tuple[int, dict]]:
    """``(sheet_row, {header: text})`` of every row below the header of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in _elements(z, "xl/sharedStrings.xml", "si"):
                shared.append("".join(x.text or "" for x in si.iter(f"{{{NS['m']}}}t")))
        header: dict[int, str] = {}
        for r in _elements(z, _first_sheet_path(z), "row"):
            cells = {}
            for c in r.findall("m:c", NS):
                m = _CELL_REF.fullmatch(c.get("r", ""))
                if not m:
                    continue
                cells[_column_number(m.group(1))] = _cell_text(c, shared)
            if not header:
                header = {k: (v or "") for k, v in cells.items()}
                continue
            yield int(r.get("r")), {header[k]: v for k, v in cells.items() if k in header}


def read_workbooks(spark: SparkSession, paths, columns: Sequence[str]) -> DataFrame:
    """First-sheet rows of every workbook: ``workbook, row_no`` and ``columns`` as text."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(paths)
    cols = list(columns)
    schema = "workbook string, row_no bigint, " + ", ".join(f"`{c}` string" for c in cols)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rstrip("/").split("/")[-1]
                rows = ([name, number, *map(cells.get, cols)] for number, cells in decode_first_sheet(content))
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(some, columns=["workbook", "row_no", *cols], dtype=object)

    return files.select("path", "content").mapInPandas(decode, schema).withColumn(
        "workbook", F.url_decode(F.regexp_replace("workbook", "[+]", "%2B")))


# Column names of the release-site workbooks, mapped to the row table.
RELEASE_SITE_HEADERS = {
    "Postal": "postal",
    "PremiseType": "premise_type",
    "Sector_ID": "sector_id",
    "FirstSustainedReleaseDate_Postal": "release_date_text",
    "TotalDwelling": "total_dwelling",
}


def release_site_rows(sheet_rows: DataFrame) -> DataFrame:
    """Workbook rows typed as the release-site row table."""
    h = RELEASE_SITE_HEADERS
    return sheet_rows.select(
        "workbook", "row_no",
        F.col("Postal").try_cast("double").try_cast("bigint").alias(h["Postal"]),
        F.col("PremiseType").alias(h["PremiseType"]),
        F.col("Sector_ID").alias(h["Sector_ID"]),
        F.col("FirstSustainedReleaseDate_Postal").alias(h["FirstSustainedReleaseDate_Postal"]),
        F.col("TotalDwelling").try_cast("double").try_cast("int").alias(h["TotalDwelling"]))
