"""Spreadsheet ingest: the first sheet of every workbook in a folder as one table.

Workbooks (.xlsx) are zip archives of XML parts. Spark's ``binaryFile``
source lists and reads the files, so a folder of thousands of workbooks is
spread over all tasks, one file per row; ``mapInPandas`` opens each archive
with the standard library and emits its data rows as text. Typing happens
afterwards on the JVM by casting to the declared schema, so a cell that does
not parse becomes null instead of failing the file.

The first row of the sheet is the header. Columns are matched to the schema
by header name; a schema column missing from a sheet is null, a sheet column
outside the schema is dropped. Date and timestamp columns accept the sheet's
day serial numbers (days since 1899-12-30) as well as ISO text.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Rows a task collects before it hands them on, whatever the number and length of the workbooks.
ROWS_AT_ONCE = 10_000


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_part(book: zipfile.ZipFile) -> str:
    """Archive path of the workbook's first sheet, through the workbook relationships."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = next(wb.iter(f"{_MAIN}sheet"))
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet has no relationship target")


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, row by row, with gaps for empty cells."""
    book = zipfile.ZipFile(io.BytesIO(content))
    names = set(book.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
    sheet = ElementTree.fromstring(book.read(_first_sheet_part(book)))
    rows: dict[int, dict[int, str | None]] = {}
    for r_pos, row in enumerate(sheet.iter(f"{_MAIN}row")):
        r_idx = int(row.get("r")) - 1 if row.get("r") else r_pos
        cells = rows.setdefault(r_idx, {})
        for c_pos, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = _CELL_REF.match(cell.get("r") or "")
            c_idx = _column_number(ref.group(1)) if ref else c_pos
            kind = cell.get("t")
            v = cell.find(f"{_MAIN}v")
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "true" if v.text.strip() == "1" else "false"
            else:
                value = v.text
            cells[c_idx] = value
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(max(rows) + 1)]


def _serial_to_iso(value: str | None, with_time: bool) -> str | None:
    """A day serial number as ISO text; other text is passed through for Spark to parse."""
    if value is None:
        return None
    try:
        days = float(value)
    except ValueError:
        return value
    stamp = _EPOCH + dt.timedelta(days=days)
    return stamp.isoformat(sep=" ") if with_time else stamp.date().isoformat()


def tables(records: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Records as tables of ``ROWS_AT_ONCE`` rows, each handed on before the next record is read."""
    while rows := list(islice(records, ROWS_AT_ONCE)):
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def parse_workbooks(files: DataFrame, schema: T.StructType, headings: dict[str, str] | None = None,
                    keep: tuple[str, ...] = (), row_col: str = "source_row", error_col: str = "error") -> DataFrame:
    """The first sheet of every workbook in ``content`` as rows of ``schema``.

    ``headings`` names the sheet's heading of a column where it differs from the column's own name; ``keep``
    lists columns of ``files`` to carry along. Rows without a value in any column are left out. A null or
    unreadable workbook gives one row that holds only the reason in ``error_col``.
    """
    headings = {f.name: (headings or {}).get(f.name, f.name) for f in schema.fields}
    kinds = {f.name: ("date" if isinstance(f.dataType, T.DateType) else
                      "time" if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else None)
             for f in schema.fields}
    text_schema = T.StructType([*[files.schema[c] for c in keep], T.StructField(row_col, T.LongType()),
                                T.StructField(error_col, T.StringType()),
                                *[T.StructField(f.name, T.StringType()) for f in schema.fields]])

    def records(batches):
        for batch in batches:
            for record in batch.to_dict("records"):
                kept = {c: record[c] for c in keep}
                try:
                    if record["content"] is None:
                        raise ValueError("no content")
                    rows = sheet_rows(bytes(record["content"]))
                except Exception as problem:  # any damage to one file is reported, not raised
                    yield {**kept, error_col: f"{type(problem).__name__}: {problem}"}
                    continue
                where = {name: rows[0].index(h) for name, h in headings.items() if rows and h in rows[0]}
                for number, row in enumerate(rows[1:], start=2):
                    values = {name: row[j] for name, j in where.items() if j < len(row) and row[j] is not None}
                    if values:
                        dated = {n: _serial_to_iso(v, kinds[n] == "time") if kinds[n] else v for n, v in values.items()}
                        yield {**kept, row_col: number, **dated}

    def parse(batches):
        return tables(records(batches), text_schema.fieldNames())

    text = files.select("content", *keep).mapInPandas(parse, text_schema)
    return text.select(*keep, row_col, error_col, *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   file_col: str = "source_file", row_col: str = "source_row") -> DataFrame:
    """The first sheet of each workbook under ``path`` (a folder or glob) as rows of ``schema``.

    Adds the workbook's path and the 1-based sheet row of each data row. A file that is not a readable
    workbook yields no rows; ``parse_workbooks`` tells why.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    rows = parse_workbooks(files.select("content", F.col("path").alias(file_col)), schema, None, (file_col,), row_col, "_error")
    return rows.where("_error is null").drop("_error")
