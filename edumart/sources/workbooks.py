"""Spreadsheet deliveries: typed rows from ``.xlsx`` workbooks, with every bad cell and file on record.

Registry exports and quality editions are delivered as workbooks.  Each file is one binary record, so
many are read in parallel.  A sheet is read row by row and handed on in small batches.  A value
that doesn't fit its column marks its row, and a file that can't be read leaves one record saying why.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Number formats that the file format reserves for dates and times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_LETTERS = re.compile(r"[A-Z]+")
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_ROWS_AT_ONCE = 1000

#: What a record says besides the declared columns.
RECORD_FIELDS = "file_name string, exported_at timestamp, file_digest string, sheet_row long, bad_column string, bad_value string, file_error string"

_ARROW = {
    T.StringType(): pa.string(), T.LongType(): pa.int64(), T.DoubleType(): pa.float64(), T.DateType(): pa.date32(),
    T.TimestampType(): pa.timestamp("us", "UTC"), T.BooleanType(): pa.bool_(),
}


class Cell(NamedTuple):
    """A cell's content: ``kind`` is text, number, date, flag or error."""

    kind: str
    text: str


def _text(node: ElementTree.Element) -> str:
    """All text of a string item but its phonetic hints."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    plain = "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), plain)


class _Workbook:
    """The first sheet of a workbook, read row by row."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        settings = book.find(f"{_MAIN}workbookPr")
        self.first_day = dt.datetime(1904, 1, 1) if settings is not None and settings.get("date1904") in ("1", "true") else dt.datetime(1899, 12, 30)
        sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_RELATION)
        links = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        self.sheet = posixpath.normpath(posixpath.join("/xl", next(link.get("Target") for link in links if link.get("Id") == sheet)))[1:]
        self.shared = [_text(item) for item in self._items("xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else set()

    def _items(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self.zip.open(part) as stream:
            parents: list[ElementTree.Element] = []
            for event, node in ElementTree.iterparse(stream, ("start", "end")):
                if event == "start":
                    parents.append(node)
                    continue
                parents.pop()
                if node.tag == _MAIN + tag:
                    yield node
                    parents[-1].remove(node)

    def _date_styles(self) -> set[int]:
        styles = ElementTree.fromstring(self.zip.read("xl/styles.xml"))
        dates = set(_DATE_FORMATS)
        for own in styles.iter(f"{_MAIN}numFmt"):
            if re.search("[ymdhs]", _QUOTED.sub("", own.get("formatCode", "")), re.IGNORECASE):
                dates.add(int(own.get("numFmtId")))
        formats = styles.find(f"{_MAIN}cellXfs")
        return {i for i, xf in enumerate(formats if formats is not None else ()) if int(xf.get("numFmtId", 0)) in dates}

    def _cell(self, node: ElementTree.Element) -> Cell | None:
        kind, value = node.get("t", "n"), node.findtext(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = node.find(f"{_MAIN}is")
            return None if inline is None else Cell("text", _text(inline))
        if value is None or (value == "" and kind != "str"):
            return None
        if kind == "s":
            return Cell("text", self.shared[int(value)])
        if kind == "n" and int(node.get("s", 0)) in self.date_styles:
            try:
                return Cell("date", (self.first_day + dt.timedelta(days=float(value))).isoformat())
            except (ValueError, OverflowError):
                return Cell("error", value)
        return Cell({"str": "text", "n": "number", "d": "date", "b": "flag"}.get(kind, "error"), value)

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """(number as shown in the sheet, cells by column) of every row that has a cell with content."""
        last = 0
        for row in self._items(self.sheet, "row"):
            last = int(row.get("r", last + 1))
            cells, column = {}, -1
            for node in row.findall(f"{_MAIN}c"):
                place = _LETTERS.match(node.get("r", ""))
                column = _column(place[0]) if place else column + 1
                cell = self._cell(node)
                if cell is not None:
                    cells[column] = cell
            if cells:
                yield last, cells


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number - 1


def typed_value(cell: Cell, target: T.DataType):
    """The cell as a value of the column's type; ValueError if it isn't one.

    Text columns take text as it is, and whole numbers as their digits.  Number columns take numbers, or text that
    spells one with a decimal point, if the type can hold it.  Date columns take dates, or text as YYYY-MM-DD.
    """
    kind, text = cell
    if isinstance(target, T.StringType):
        if kind == "text":
            return text
        if kind == "number" and (number := Decimal(text)) == number.to_integral_value():
            return f"{number:.0f}"
    elif isinstance(target, T.LongType) and kind in ("number", "text") and _NUMBER.fullmatch(text):
        number = Decimal(text)
        if abs(number.adjusted()) < 19 and number == number.to_integral_value() and -(2**63) <= number < 2**63:
            return int(number)
    elif isinstance(target, T.DoubleType) and kind in ("number", "text") and _NUMBER.fullmatch(text):
        if abs(number := float(text)) != float("inf"):
            return number
    elif isinstance(target, T.DateType) and (kind == "date" or (kind == "text" and _ISO_DATE.fullmatch(text))):
        return dt.date.fromisoformat(text[:10])
    elif isinstance(target, T.TimestampType) and kind in ("date", "text"):
        moment = dt.datetime.fromisoformat(text)
        return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    elif isinstance(target, T.BooleanType) and kind == "flag":
        return text == "1"
    raise ValueError(text)


def _records(content: bytes, schema: T.StructType, key: str) -> Iterator[dict]:
    """A record for every row of a workbook's sheet below its header; raises where the file can't be read."""
    rows = _Workbook(content).rows()
    _, header = next(rows, (0, {}))
    places: dict[str, int] = {}
    for column, cell in sorted(header.items()):
        places.setdefault(cell.text.strip().lower(), column)
    if key not in places:
        raise ValueError(f"no column {key}")
    for number, cells in rows:
        record = {"sheet_row": number}
        for field in schema.fields:
            cell = cells.get(places.get(field.name.lower(), -1))
            try:
                record[field.name] = None if cell is None else typed_value(cell, field.dataType)
            except (ValueError, ArithmeticError):
                record |= {"bad_column": field.name, "bad_value": cell.text}
                break
        if "bad_column" not in record and record[key] is None:
            record["bad_column"] = key
        yield record


def read_workbooks(files: DataFrame, schema: T.StructType, key: str = "cod_ies") -> DataFrame:
    """One record per row of the first sheet of every workbook in ``files`` (file_name, exported_at, content).

    Columns are found by the names in the first row, whatever their order, case and outer spaces; of two with one
    name the first counts.  Others are ignored, and absent ones are NULL.  Besides the columns of ``schema``, a record has
    ``RECORD_FIELDS``: its file and ``sheet_row``, the row's number in the sheet.  ``bad_column`` names the first
    column whose value doesn't fit, or ``key`` where that is empty.  Blank rows are skipped.  A file that can't be read
    to its end, or has no column ``key``, leaves a record with ``file_error``; rows before the fault may be there too.
    """
    fields = T.StructType.fromDDL(RECORD_FIELDS)
    fields = T.StructType([*fields.fields, *schema.fields])
    layout = pa.schema([(f.name, _ARROW[f.dataType]) for f in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, exported, content = (batch.column(c)[i].as_py() for c in range(3))
                file = {"file_name": name, "exported_at": exported, "file_digest": hashlib.md5(content or b"").hexdigest()}
                held = []
                try:
                    for record in _records(content or b"", schema, key):
                        held.append(file | record)
                        if len(held) == _ROWS_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(held, layout)
                            held = []
                # A damaged file can fail in any of its layers: archive, compression, markup or structure.
                except Exception as fault:
                    held.append(file | {"file_error": f"{type(fault).__name__}: {fault}"})
                if held:
                    yield pa.RecordBatch.from_pylist(held, layout)

    return files.select("file_name", "exported_at", "content").mapInArrow(read, fields)


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean rows, rejected rows, rejected files) of ``read_workbooks``; a rejected file keeps no row at all."""
    errors = records.where("file_error IS NOT NULL")
    whole = records.where("file_error IS NULL").join(errors.select("file_digest").distinct(), "file_digest", "left_anti")
    clean = whole.where("bad_column IS NULL").drop("file_digest", "bad_column", "bad_value", "file_error")
    rejected = whole.where("bad_column IS NOT NULL").select("file_name", "exported_at", "sheet_row", "bad_column", "bad_value")
    return clean, rejected, errors.select("file_name", "exported_at", "file_error")


def workbook_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Workbooks in storage as (file_name, exported_at, content); ``exported_at`` is the time of the last change."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("exported_at"), "content")
