"""Workbook decoding on small workbooks built in the test (all content is made up)."""

from __future__ import annotations

import io
import weakref
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pandas as pd
import pytest

from sharelens.functions import xlsx
from sharelens.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
     'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, tuple):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value[0])}</t></is></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_workbook(rows, date1904=False, data_first=True, with_data=True) -> bytes:
    """An xlsx with sheets Data and Notes; strings are shared, tuples inline."""
    shared: list[str] = []
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v, shared) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    data = f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    notes = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row></sheetData></worksheet>'
    names = ["Data", "Notes"] if with_data else ["Summary", "Notes"]
    if not data_first:
        names = names[::-1]
    sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = f'<workbook {NS}>{pr}<sheets>{sheets}</sheets></workbook>'
    parts = {n: (data if n in ("Data", "Summary") else notes) for n in names}
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(2)
    )
    sst = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", parts[n])
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
    return buf.getvalue()


HEADER = ["Kpi_value", "Actor_label", "Fact_date", "Country_label", "Kpi_label_corporate", "Source"]


@pytest.fixture(scope="module")
def records(spark):
    good = make_workbook([
        HEADER,
        [1500.7, "Nimbus Media ", 44561, "USA", "Paid subs", "x"],
        [None, ("Ünïcode & Co",), 44651.5, "USA", "Paid subs", "y"],
    ])
    text_value = make_workbook([HEADER, ["n/a", "A", 44561, "USA", "Paid subs", "z"]], date1904=True, data_first=False)
    missing = make_workbook([["Actor_label", "Fact_date", "Kpi_value"], ["A", 44561, 1.0]])
    no_sheet = make_workbook([HEADER], with_data=False)
    files = spark.createDataFrame(
        [("file:/in/good.xlsx", good), ("file:/in/text.xlsx", text_value),
         ("file:/in/missing.xlsx", missing), ("file:/in/nosheet.xlsx", no_sheet)],
        "path string, content binary",
    )
    return workbooks.decode_workbooks(files).cache()


def test_rows_and_values(records):
    rows = {(r.path, r.sheet_row): r for r in workbooks.read_workbooks(records).collect()}
    a = rows[("file:/in/good.xlsx", 2)]
    assert a.Actor_label == "Nimbus Media " and a.Kpi_value == 1500.7
    assert a.Fact_date == datetime(2021, 12, 31)
    b = rows[("file:/in/good.xlsx", 3)]
    assert b.Actor_label == "Ünïcode & Co" and b.Kpi_value is None
    assert b.Fact_date == datetime(2022, 3, 31, 12, 0)
    c = rows[("file:/in/text.xlsx", 2)]
    assert c.Kpi_value is None and c.Fact_date == datetime(2026, 1, 1)
    m = rows[("file:/in/missing.xlsx", 2)]
    assert m.Country_label is None and m.Kpi_label_corporate is None


def test_required_columns(records):
    missing = {r.path: r.missing_columns for r in workbooks.require_columns(records).collect()}
    assert missing["file:/in/good.xlsx"] == []
    assert missing["file:/in/missing.xlsx"] == ["Country_label", "Kpi_label_corporate"]
    assert missing["file:/in/nosheet.xlsx"] == sorted(workbooks.REQUIRED_COLUMNS)


def test_validation_and_quarantine(records):
    status = {r.path: r for r in workbooks.workbook_validation(records).collect()}
    assert status["file:/in/good.xlsx"].status == "null_values"
    assert status["file:/in/good.xlsx"].data_rows == 2
    assert status["file:/in/text.xlsx"].status == "bad_values"
    assert status["file:/in/missing.xlsx"].status == "missing_columns"
    assert status["file:/in/nosheet.xlsx"].data_rows == 0
    panel, rejected = workbooks.load_workbooks_panel(records)
    message = {r.path: r.message for r in rejected.collect()}
    assert panel.count() == 0 and message == {
        "file:/in/good.xlsx": "1 rows with missing Kpi_value",
        "file:/in/text.xlsx": "1 rows with text in Kpi_value",
        "file:/in/missing.xlsx": "Missing required columns: Country_label, Kpi_label_corporate",
        "file:/in/nosheet.xlsx": "Missing required columns: " + ", ".join(sorted(workbooks.REQUIRED_COLUMNS)),
    }


def test_phonetic_hints_are_no_part_of_a_label(spark):
    hinted = make_workbook([HEADER, [1.0, "@@", 44561, "JP", "Paid subs", "x"]])
    source, target = zipfile.ZipFile(io.BytesIO(hinted)), io.BytesIO()
    with zipfile.ZipFile(target, "w") as z:
        for name in source.namelist():
            plain = b'<t xml:space="preserve">@@</t>'
            reading = "<r><t>東</t></r><r><t>京</t></r><rPh sb=\"0\" eb=\"2\"><t>トウキョウ</t></rPh>".encode()
            z.writestr(name, source.read(name).replace(plain, reading))
    files = spark.createDataFrame([("file:/in/jp.xlsx", target.getvalue())], "path string, content binary")
    row = workbooks.read_workbooks(workbooks.decode_workbooks(files)).first()
    assert row.Actor_label == "東京"


def test_damaged_workbooks_are_quarantined_and_the_stream_goes_on(spark, tmp_path):
    from sharelens.streaming import workbooks as stream

    # Made-up workbook; the damaged files are made so on purpose.
    whole = make_workbook([list(workbooks.REQUIRED_COLUMNS), ["Nova", "Italy", "Subscribers", 44926, 7]])
    inbox, out, done = (str(tmp_path / name) for name in ("inbox", "table", "progress"))
    (tmp_path / "inbox").mkdir()

    def deliver(name: str, content: bytes) -> None:
        (tmp_path / "inbox" / f"{name}.xlsx").write_bytes(content)

    deliver("good", whole)
    deliver("cut", whole[: len(whole) // 2])
    deliver("text", b"no workbook at all")
    stream.start_workbook_ingest(spark, inbox, out, done).awaitTermination()
    deliver("later", whole)
    stream.start_workbook_ingest(spark, inbox, out, done).awaitTermination()
    loaded = [r.path.rpartition("/")[2] for r in stream.read_panel_table(spark, out).collect()]
    rejected = {r.path.rpartition("/")[2]: (r.status, r.data_rows, r.message) for r in stream.read_quarantine(spark, out).collect()}
    assert sorted(loaded) == ["good.xlsx", "later.xlsx"]
    assert rejected == {f"{n}.xlsx": ("unreadable", 0, "The file is damaged or no workbook") for n in ("cut", "text")}
    # Spark itself passes over files without bytes in a folder; a table may hold them.
    odd = spark.createDataFrame([("a", b""), ("b", None)], "path string, content binary")
    assert {r.status for r in workbooks.workbook_validation(workbooks.decode_workbooks(odd)).collect()} == {"unreadable"}


def test_records_of_many_workbooks_leave_in_bounded_frames(monkeypatch):
    monkeypatch.setattr(xlsx, "FRAME_ROWS", 4)
    book = make_workbook([HEADER, *[[i, "A", 44561, "USA", "Paid subs", "x"] for i in range(2)]])
    files = pd.DataFrame({"path": [f"in/{i}.xlsx" for i in range(5)], "content": [book] * 5})
    frames = list(xlsx.decode_batches([files]))
    assert [len(f) for f in frames] == [4, 4, 4, 3]
    assert pd.concat(frames).groupby("path").sheet_row.apply(list).tolist() == [[1, 2, 3]] * 5


def test_no_row_of_a_sheet_is_kept_after_it_was_read():
    book = make_workbook([HEADER, *[[i, "A", 44561, "USA", "Paid subs", "x"] for i in range(50)]])
    archive = zipfile.ZipFile(io.BytesIO(book))
    read = []
    for row in xlsx._rows(archive, xlsx._data_sheet(archive, "Data")[0]):
        assert len(row) and not any(earlier() for earlier in read)
        read.append(weakref.ref(row))
    assert len(read) == 51


def test_a_task_gets_a_bounded_number_of_bytes(spark, monkeypatch):
    book = make_workbook([HEADER, [1.0, "A", 44561, "USA", "Paid subs", "x"]])
    files = spark.createDataFrame([(f"in/{i}.xlsx", book) for i in range(12)], "path string, content binary")
    monkeypatch.setattr(workbooks, "TASK_BYTES", 2 * len(book))
    records = workbooks.decode_workbooks(files, partitions=2)
    assert records.rdd.getNumPartitions() == 6 and workbooks.read_workbooks(records).count() == 12
