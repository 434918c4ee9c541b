"""Decoding the ``Data`` sheet of one xlsx export workbook, inside a Spark task.

An xlsx file is a zip of XML parts, so the standard library is enough for the
one sheet needed: ``xl/workbook.xml`` names the sheets and the date system,
``xl/_rels/workbook.xml.rels`` maps a sheet to its part, and
``xl/sharedStrings.xml`` holds shared strings. A workbook cannot be split,
so Spark parallelises over workbooks; this module turns one workbook's bytes
into header and row records.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Day zero of the two spreadsheet date systems: serial 1 is 1899-12-31 in the
# 1900 system and 1904-01-02 in the 1904 system.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

# The business columns of an export, matched exactly against the header row.
REQUIRED_COLUMNS = ("Actor_label", "Country_label", "Kpi_label_corporate", "Fact_date", "Kpi_value")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(element) -> str:
    # A string item holds plain text or rich-text runs; the <t> of phonetic hints is no part of it.
    parts = [*element.findall("m:t", _NS), *element.findall("m:r/m:t", _NS)]
    return "".join(part.text or "" for part in parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _data_sheet(zf: zipfile.ZipFile, sheet: str) -> tuple[str | None, bool]:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    rel_id = None
    for s in book.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rel_id = s.get("{%s}id" % _NS["r"])
    if rel_id is None:
        return None, date1904
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/"), date1904
            return "xl/" + target, date1904
    return None, date1904


def _rows(zf: zipfile.ZipFile, part: str):
    """Yield the rows of a sheet one at a time. Parsed XML takes many times its text, so none of it is kept."""
    above: list = []
    with zf.open(part) as text:
        for event, element in ElementTree.iterparse(text, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == f"{_M}row" and len(above) == 2 and above[1].tag == f"{_M}sheetData":
                yield element
                above[1].clear()


def _cells(row, strings):
    """Yield ``(column index, kind, value)`` for the cells of one sheet row."""
    next_col = 0
    for c in row.findall("m:c", _NS):
        ref = c.get("r")
        col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
        next_col = col + 1
        t = c.get("t", "n")
        v = c.find("m:v", _NS)
        if t == "inlineStr":
            is_ = c.find("m:is", _NS)
            yield col, "text", _text(is_) if is_ is not None else ""
        elif v is None or v.text is None:
            yield col, "blank", None
        elif t == "s":
            yield col, "text", strings[int(v.text)]
        elif t in ("str", "e"):
            yield col, "text", v.text
        elif t == "b":
            yield col, "text", "TRUE" if v.text == "1" else "FALSE"
        else:
            yield col, "number", float(v.text)


def _as_text(kind, value):
    if kind == "number":
        return str(int(value)) if float(value).is_integer() else repr(value)
    return value


def _as_date(kind, value, epoch):
    if kind != "number":
        return None
    micros = round(value * 86_400_000_000)
    return epoch + timedelta(microseconds=micros)


def decode_workbook(path: str, content: bytes, sheet: str = "Data") -> list[dict]:
    """Header record (``sheet_row`` 1) and one record per later row of ``sheet``.

    The header record carries the header names (empty when the sheet is
    missing). A row record carries the required columns found in the header,
    with ``value_kind`` telling a numeric ``Kpi_value`` from a blank cell, a
    text cell or an absent column.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    part, date1904 = _data_sheet(zf, sheet)
    if part is None:
        return [{"path": path, "sheet_row": 1, "has_sheet": False, "header": []}]
    strings = _shared_strings(zf)
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    header: dict[int, str] = {}
    records = []
    position = {}
    for i, row in enumerate(_rows(zf, part)):
        number = int(row.get("r", i + 1))
        cells = {col: (kind, value) for col, kind, value in _cells(row, strings)}
        if number == 1:
            header = {col: _as_text(k, v) for col, (k, v) in cells.items() if v is not None}
            for col in sorted(header):
                position.setdefault(header[col], col)
            continue
        rec = {"path": path, "sheet_row": number}
        for name in REQUIRED_COLUMNS:
            col = position.get(name)
            kind, value = cells.get(col, ("blank", None)) if col is not None else ("absent", None)
            if name == "Fact_date":
                rec[name] = _as_date(kind, value, epoch)
            elif name == "Kpi_value":
                rec[name] = value if kind == "number" else None
                rec["value_kind"] = kind
            else:
                rec[name] = _as_text(kind, value)
        records.append(rec)
    head = {
        "path": path,
        "sheet_row": 1,
        "has_sheet": True,
        "header": [header[c] for c in sorted(header)],
    }
    return [head, *records]


RECORD_COLUMNS = (
    "path",
    "sheet_row",
    "is_header",
    "has_sheet",
    "header",
    *REQUIRED_COLUMNS,
    "value_kind",
    "error",
)

#: What damaged files raise: no archive, a cut-off or encrypted part, broken XML, a missing part, a malformed cell.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ElementTree.ParseError, LookupError, ValueError, TypeError)


def decode_or_report(path: str, content: bytes | None, sheet: str = "Data") -> list[dict]:
    """``decode_workbook``, or for a file that cannot be read a single header record with its ``error``."""
    try:
        return decode_workbook(path, bytes(content), sheet)
    except UNREADABLE as fault:
        return [{"path": path, "sheet_row": 1, "has_sheet": False, "header": [], "error": f"{type(fault).__name__}: {fault}"}]


#: Records that are handed over at once.
FRAME_ROWS = 10_000


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=list(RECORD_COLUMNS)).astype({"header": object})
    frame["header"] = [h if isinstance(h, list) else None for h in frame["header"]]
    frame["Fact_date"] = pd.to_datetime(frame["Fact_date"])
    return frame


def decode_batches(batches, sheet: str = "Data"):
    """``mapInPandas`` body: decode every workbook of each batch of ``(path, content)`` rows.

    Records leave in frames of ``FRAME_ROWS``, so a task holds those of one workbook, however many it decodes.
    """
    out = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for rec in decode_or_report(path, content, sheet):
                rec["is_header"] = "header" in rec
                out.append({c: rec.get(c) for c in RECORD_COLUMNS})
                if len(out) == FRAME_ROWS:
                    yield _frame(out)
                    out = []
    if out:
        yield _frame(out)
