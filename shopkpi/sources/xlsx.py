"""Decoding of ``.xlsx`` workbooks inside Spark tasks.

A workbook is a zip archive of XML parts. Only the first sheet in workbook order is read:
``xl/workbook.xml`` lists the sheets, and its relationships part maps the first sheet's id
to its XML part. Cell text is a shared string (``t="s"``), an inline string
(``t="inlineStr"``), a formula's cached text (``t="str"``), a boolean or a number. Dates
are numbers counted in days from the workbook's epoch (1900 system unless the workbook
says ``date1904``); the declared column type says which numbers are dates.

The sheet is streamed with ``iterparse`` and rows are yielded in batches, so memory holds
one batch and the shared-string table, never the whole sheet. A workbook cannot be split,
so parallelism comes from decoding many files at once, one file per task at a time; the
format itself caps a sheet at 1,048,576 rows, which bounds the work of one task.

This module only imports the standard library, pandas and PySpark's pickler, and registers
itself to be pickled by value, so executors can run the decoder from any working directory
without the package installed.
"""

from __future__ import annotations

import datetime as _dt
import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import fromstring, iterparse

import pandas as pd

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

BATCH_ROWS = 10_000
# Numbers written by some exporters wrap the value, as in ``np.float64(44900.5)``.
_WRAPPED_NUMBER = re.compile(r"^[A-Za-z_][\w.]*\(\s*([^()]*?)\s*\)$")
_CELL_REF = re.compile(r"^([A-Z]+)")
_EPOCH_1900 = _dt.datetime(1899, 12, 30)
_EPOCH_1900_EARLY = _dt.datetime(1899, 12, 31)
_EPOCH_1904 = _dt.datetime(1904, 1, 1)


class WorkbookError(ValueError):
    """A workbook that cannot be decoded into the declared columns."""


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference: ``A1`` is 0, ``AA7`` is 26."""
    match = _CELL_REF.match(ref or "")
    if not match:
        raise WorkbookError(f"bad cell reference {ref!r}")
    index = 0
    for letter in match.group(1):
        index = index * 26 + (ord(letter) - 64)
    return index - 1


def to_number(text: str) -> float:
    try:
        return float(text)
    except ValueError:
        match = _WRAPPED_NUMBER.match(text.strip())
        if match:
            return float(match.group(1))
        raise WorkbookError(f"not a number: {text!r}") from None


def _text_of(element) -> str:
    """Text of a string item: its own ``<t>`` or the ``<t>`` of each rich-text run;
    phonetic guides (``<rPh>``) are not part of the value."""
    parts = []
    for child in element:
        if child.tag == MAIN_NS + "t":
            parts.append(child.text or "")
        elif child.tag == MAIN_NS + "r":
            parts.extend(t.text or "" for t in child.iter(MAIN_NS + "t"))
    return "".join(parts)


class Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        self.date1904 = False
        self.sheet_part = self._first_sheet_part()
        self.shared = self._shared_strings()

    def _first_sheet_part(self) -> str:
        root = fromstring(self.zip.read("xl/workbook.xml"))
        pr = root.find(MAIN_NS + "workbookPr")
        if pr is not None and pr.get("date1904") in ("1", "true"):
            self.date1904 = True
        sheets = root.find(MAIN_NS + "sheets")
        first = None if sheets is None else sheets.find(MAIN_NS + "sheet")
        if first is None:
            raise WorkbookError("workbook has no sheet")
        rel_id = first.get(REL_NS + "id")
        rels = fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(PKG_REL_NS + "Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                if target.startswith("/"):
                    return target.lstrip("/")
                return posixpath.normpath(posixpath.join("xl", target))
        raise WorkbookError(f"first sheet's relationship {rel_id!r} not found")

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.names:
            return []
        strings = []
        with self.zip.open("xl/sharedStrings.xml") as part:
            for _, element in iterparse(part):
                if element.tag == MAIN_NS + "si":
                    strings.append(_text_of(element))
                    element.clear()
        return strings

    def rows(self) -> Iterator[dict[int, tuple[str, str]]]:
        """The first sheet's rows in order, each ``{column: (kind, text)}`` of its
        non-empty cells; kind is ``s`` (text), ``n`` (number) or ``b`` (boolean)."""
        with self.zip.open(self.sheet_part) as part:
            for _, element in iterparse(part):
                if element.tag != MAIN_NS + "row":
                    continue
                cells = {}
                for position, cell in enumerate(element.iter(MAIN_NS + "c")):
                    ref = cell.get("r")
                    col = column_index(ref) if ref else position
                    value = self._cell(cell)
                    if value is not None:
                        cells[col] = value
                element.clear()
                yield cells

    def _cell(self, cell) -> tuple[str, str] | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(MAIN_NS + "is")
            return None if inline is None else ("s", _text_of(inline))
        v = cell.find(MAIN_NS + "v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return "s", self.shared[int(v.text)]
        if kind in ("str", "e"):
            return "s", v.text
        if kind == "b":
            return "b", v.text
        return "n", v.text

    def serial_to_datetime(self, serial: float) -> _dt.datetime:
        """Date-time of a day count, rounded to the nearest second, without zone."""
        if self.date1904:
            epoch = _EPOCH_1904
        else:
            # The 1900 system counts a 29 February 1900 that never was, at serial 60.
            epoch = _EPOCH_1900 if serial >= 61 else _EPOCH_1900_EARLY
        seconds = math.floor(serial * 86400.0 + 0.5)
        return epoch + _dt.timedelta(seconds=seconds)


# Converters from a cell to a declared Spark type name.
def _as_long(book: Workbook, value):
    kind, text = value
    number = to_number(text) if kind != "b" else float(text)
    if not float(number).is_integer():
        raise WorkbookError(f"not an integer: {text!r}")
    return int(number)


def _as_double(book: Workbook, value):
    kind, text = value
    return to_number(text)


def _as_string(book: Workbook, value):
    return value[1]


def _as_timestamp(book: Workbook, value):
    kind, text = value
    if kind == "s":
        return _dt.datetime.fromisoformat(text.strip())
    return book.serial_to_datetime(to_number(text))


def _as_date(book: Workbook, value):
    kind, text = value
    if kind == "s":
        return _dt.date.fromisoformat(text.strip()[:10])
    return book.serial_to_datetime(math.floor(to_number(text))).date()


CONVERTERS = {
    "bigint": _as_long, "int": _as_long, "double": _as_double, "string": _as_string,
    "timestamp_ntz": _as_timestamp, "date": _as_date,
}
PANDAS_TYPES = {"bigint": "Int64", "int": "Int32", "double": "float64", "string": object,
                "timestamp_ntz": "datetime64[us]", "date": object}


def _frame(columns: list[tuple[str, str]], records: list[list]) -> pd.DataFrame:
    data = {}
    for i, (name, kind) in enumerate(columns):
        values = [r[i] for r in records]
        if kind == "timestamp_ntz":
            data[name] = pd.Series(pd.to_datetime(values), dtype="datetime64[us]")
        else:
            data[name] = pd.Series(values, dtype=PANDAS_TYPES[kind])
    return pd.DataFrame(data)


def decode_by_header(file_name: str, content: bytes, columns: list[tuple[str, str]],
                     headers: dict[str, str]) -> Iterator[pd.DataFrame]:
    """Rows of the first sheet with columns bound by header text.

    ``columns`` lists ``(output name, type)`` after ``file_name``; ``headers`` maps an
    output name to its header text when the two differ. Rows with no non-empty cell are
    skipped; a missing header fails, an empty cell is null.
    """
    book = Workbook(content)
    rows = book.rows()
    header = next(rows, None)
    if header is None:
        return
    position = {text: col for col, (_, text) in header.items()}
    binding = []
    for name, kind in columns:
        text = headers.get(name, name)
        if text not in position:
            raise WorkbookError(f"{file_name}: no column headed {text!r}")
        binding.append((position[text], CONVERTERS[kind]))
    out_columns = [("file_name", "string"), *columns]
    yield from _batches(book, file_name, rows, binding, out_columns, width=None)


def decode_by_position(file_name: str, content: bytes,
                       columns: list[tuple[str, str]]) -> Iterator[pd.DataFrame]:
    """Rows of the first sheet after its header, columns bound by position; a value in
    any column beyond the declared ones fails the job."""
    book = Workbook(content)
    rows = book.rows()
    header = next(rows, None)
    if header is None:
        return
    width = len(columns)
    if header and max(header) >= width:
        raise WorkbookError(f"{file_name}: sheet has {max(header) + 1} columns, not {width}")
    binding = [(i, CONVERTERS[kind]) for i, (_, kind) in enumerate(columns)]
    out_columns = [("file_name", "string"), *columns]
    yield from _batches(book, file_name, rows, binding, out_columns, width=width)


def _batches(book, file_name, rows, binding, out_columns, width):
    records = []
    for cells in rows:
        if not cells:
            continue
        if width is not None and max(cells) >= width:
            raise WorkbookError(f"{file_name}: a row has {max(cells) + 1} columns, not {width}")
        record = [file_name]
        for col, convert in binding:
            value = cells.get(col)
            record.append(None if value is None else convert(book, value))
        records.append(record)
        if len(records) >= BATCH_ROWS:
            yield _frame(out_columns, records)
            records = []
    if records:
        yield _frame(out_columns, records)


def header_decoder(columns: list[tuple[str, str]], headers: dict[str, str]):
    """A ``mapInPandas`` function over batches of ``file_name, content`` rows."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield from decode_by_header(name, bytes(content), columns, headers)
    return decode


def position_decoder(columns: list[tuple[str, str]]):
    """A ``mapInPandas`` function over batches of ``file_name, content`` rows."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield from decode_by_position(name, bytes(content), columns)
    return decode


def _pickle_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
