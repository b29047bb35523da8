"""File readers on small files the tests write: drifting headers, workbooks, attribute tables."""

from __future__ import annotations

import io
import os
import struct
import tempfile
import tracemalloc
import zipfile

import pytest

from vectorwatch.sources import shapefiles, workbooks


def _tiny_workbook(path, more_rows=""):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Postal</t></si>'
                   '<si><t>PremiseType</t></si><si><t>HDB_RESIDENTIAL</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>316411</v></c><c r="B2" t="s"><v>2</v></c></row>'
                   '<row r="4"><c r="B4" t="inlineStr"><is><t>LANDED</t></is></c></row>'
                   f'{more_rows}</sheetData></worksheet>')


def test_workbook_first_sheet(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _tiny_workbook(os.path.join(root, "hdb.xlsx"))
    out = workbooks.read_workbooks(spark, os.path.join(root, "*.xlsx"), ["Postal", "PremiseType"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("hdb.xlsx", 2, "316411", "HDB_RESIDENTIAL"), ("hdb.xlsx", 4, None, "LANDED")]


def test_a_long_sheet_is_never_whole_in_memory():
    # A made-up sheet of 20,000 rows, whose element tree would take over 10 MB.
    content = io.BytesIO()
    _tiny_workbook(content, "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="B{n}" t="s"><v>2</v></c></row>'
                                    for n in range(5, 20_005)))
    tracemalloc.start()
    try:
        numbers = sum(1 for _ in workbooks.decode_first_sheet(content.getvalue()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert numbers == 20_002
    assert peak < 5_000_000


def test_dbf_attribute_records(spark):
    # A made-up two-record attribute table with a 300-byte text field.
    fields = [(b"CASE_ID", b"C", 12, 0), (b"RESIDENTIA", b"C", 300 % 256, 300 // 256),
              (b"NEA_ONSET_", b"D", 8, 0), (b"POSTAL", b"N", 6, 0)]
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + 12 + 300 + 8 + 6
    data = bytearray(struct.pack("<BBBBIHH20x", 3, 124, 1, 1, 3, header_len, record_len))
    for name, kind, lo, hi in fields:
        data += struct.pack("<11sc4xBB14x", name, kind, lo, hi)
    data += b"\x0D"
    note = "x" * 290
    for cid, res, day, postal, flag in [("E1", note, "20230102", "316411", b" "),
                                        ("E2", "", "", "", b" "), ("E3", "HDB", "", "1", b"*")]:
        data += flag + cid.encode().ljust(12) + res.encode().ljust(300) + day.encode().ljust(8) \
            + postal.encode().rjust(6)
    root = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(root, "cases.dbf"), "wb") as fh:
        fh.write(bytes(data) + b"\x1A")
    out = shapefiles.read_dbf_files(spark, os.path.join(root, "*.dbf"),
                                    ["CASE_ID", "RESIDENTIA", "NEA_ONSET_", "POSTAL"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("cases.dbf", 1, "E1", note, "2023-01-02", "316411"),
                   ("cases.dbf", 2, "E2", None, None, None)]
