"""Workbook ingest: sheets written by the test as .xlsx archives, read back through Spark."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import types as T

from kairos.sources.workbooks import read_workbooks, sheet_rows

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value[7:]}</t></is></c>'
    if value not in shared:
        shared.append(value)
    return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'


def _sheet(rows, shared):
    body = []
    for i, row in enumerate(rows, start=1):
        if row is None:
            continue
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v, shared) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    return f'<?xml version="1.0"?><worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'


def write_workbook(path, first, second=None):
    """A minimal workbook whose first sheet is stored as sheet2.xml, to exercise the relationship lookup."""
    shared: list[str] = []
    first_xml = _sheet(first, shared)
    second_xml = _sheet(second or [["other"], ["ignored"]], shared)
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook {_NS} {_R}><sheets><sheet name="Data" sheetId="1" r:id="rId2"/>'
                   f'<sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", second_xml)
        z.writestr("xl/worksheets/sheet2.xml", first_xml)


SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.IntegerType()),
                       T.StructField("price", T.DoubleType()), T.StructField("day", T.DateType()),
                       T.StructField("active", T.BooleanType())])


def test_sheet_rows_reads_first_sheet_with_gaps(tmp_path):
    path = tmp_path / "a.xlsx"
    write_workbook(path, [["name", "qty"], ["bolt", 3], None, [None, 7]])
    assert sheet_rows(path.read_bytes()) == [["name", "qty"], ["bolt", "3"], [None, None], [None, "7"]]


def test_read_workbooks_types_and_sources(spark, tmp_path):
    folder = tmp_path / "books"
    (folder / "nested").mkdir(parents=True)
    # Made-up inventory rows; the second book has its columns in another order and one extra column.
    write_workbook(folder / "one.xlsx", [
        ["name", "qty", "price", "day", "active"],
        ["bolt", 3, 0.25, 45292, True],
        ["inline:nut", "x", 1.5, "2024-02-01", False],
        None,
        ["washer", None, None, None, None]])
    write_workbook(folder / "nested" / "two.xlsx", [
        ["price", "extra", "name"],
        [9.0, "drop me", "gear"]])
    (folder / "notes.xlsx").write_bytes(b"not a zip archive")
    (folder / "readme.txt").write_text("skipped by the file filter")

    got = sorted((r["source_file"].rsplit("/", 1)[-1], r["source_row"], r["name"], r["qty"], r["price"],
                  r["day"], r["active"]) for r in read_workbooks(spark, str(folder), SCHEMA).collect())
    assert got == [
        ("one.xlsx", 2, "bolt", 3, 0.25, dt.date(2024, 1, 1), True),
        ("one.xlsx", 3, "nut", None, 1.5, dt.date(2024, 2, 1), False),
        ("one.xlsx", 5, "washer", None, None, None, None),
        ("two.xlsx", 2, "gear", None, 9.0, None, None),
    ]


def test_workbook_table_reports_unreadable_files(spark, tmp_path):
    from kairos.sources.workbooks import parse_workbooks
    write_workbook(tmp_path / "a.xlsx", [["品名", "qty", "name"], [" bolt ", 3, "x"], [None, None, "only other"], ["nut", "n/a"]])
    # the second and third file are broken on purpose
    files = spark.createDataFrame([(1, bytearray((tmp_path / "a.xlsx").read_bytes())), (2, bytearray(b"PK broken")), (3, None)],
                                  "id long, content binary")
    rows = parse_workbooks(files, T.StructType(SCHEMA.fields[:2]), {"name": "品名"}, ("id",)).collect()
    good = [(r.id, r.source_row, r.name, r.qty) for r in rows if r.error is None]
    assert good == [(1, 2, " bolt ", 3), (1, 4, "nut", None)]
    assert {r.id for r in rows if r.error} == {2, 3}


def test_rows_are_handed_on_in_bounded_tables():
    from kairos.sources.workbooks import ROWS_AT_ONCE, tables
    read = []
    records = ({"a": read.append(i) or i} for i in range(2 * ROWS_AT_ONCE + 5))
    out = tables(records, ["a", "b"])
    assert len(next(out)) == ROWS_AT_ONCE == len(read)
    assert [len(t) for t in out] == [ROWS_AT_ONCE, 5]
