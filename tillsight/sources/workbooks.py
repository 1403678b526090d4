"""Excel workbooks (Office Open XML) as rows of cell texts.

A workbook is a zip archive of XML files. Its rows are streamed out of the
first sheet inside the task that holds the file; everything after that, from
column names to types, is done on the resulting DataFrame.
"""

from __future__ import annotations

import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# What a cell holds; error cells and cells that are not stored are absent.
NUMBER, TEXT = "number", "text"
ROWS_AT_ONCE = 5_000

# Errors that a damaged archive or damaged XML leads to.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    NotImplementedError,
    RuntimeError,
    ValueError,
)

SHEET_SCHEMA = (
    "workbook_id long, problem string, row int, header array<string>, "
    "kinds array<string>, texts array<string>"
)


def _name(element: ElementTree.Element) -> str:
    """An element's name without its namespace, of which there are two editions."""
    return element.tag.rpartition("}")[2]


def _link(archive: zipfile.ZipFile, part: str, wanted: str) -> str | None:
    """The part that ``part`` refers to with the id or kind ``wanted``."""
    folder, file = posixpath.split(part)
    for link in ElementTree.fromstring(archive.read(f"{folder}/_rels/{file}.rels".lstrip("/"))):
        if link.get("Id") == wanted or link.get("Type", "").endswith(f"/{wanted}"):
            return posixpath.normpath(posixpath.join("/", folder, link.get("Target"))).lstrip("/")
    return None


def _text(element: ElementTree.Element) -> str:
    """All text of a string item, without its reading aids."""
    parts = [e for e in element if _name(e) != "rPh"]
    runs = (t for part in parts for t in part.iter() if _name(t) == "t")
    return "".join(t.text or "" for t in runs)


def _column(reference: str) -> int:
    """Number of a cell's column, from 0; 'C7' is in column 2."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _cell(cell: ElementTree.Element, shared: list[str]) -> tuple[str, str] | None:
    kind = cell.get("t", "n")
    held = {_name(e): e for e in cell}
    if kind == "inlineStr":
        return (TEXT, _text(held["is"])) if "is" in held else None
    value = held["v"].text if "v" in held else None
    if value is None or kind == "e":
        return None
    if kind == "s":
        return TEXT, shared[int(value)]
    return (NUMBER if kind == "n" else TEXT), value


def sheet_rows(body: bytes) -> Iterator[list[tuple[str, str] | None]]:
    """Cells of each stored row of a workbook's first sheet in tab order."""
    archive = zipfile.ZipFile(BytesIO(body))
    book = _link(archive, "", "officeDocument")
    sheets = (e for e in ElementTree.fromstring(archive.read(book)).iter() if _name(e) == "sheet")
    ids = {key.rpartition("}")[2]: value for key, value in next(sheets).items()}
    sheet, texts = _link(archive, book, ids["id"]), _link(archive, book, "sharedStrings")
    shared = []
    if texts:
        for _, element in ElementTree.iterparse(archive.open(texts)):
            if _name(element) == "si":
                shared.append(_text(element))
                element.clear()
    for _, element in ElementTree.iterparse(archive.open(sheet)):
        if _name(element) != "row":
            continue
        cells = []
        for cell in element:
            place = _column(cell.get("r")) if cell.get("r") else len(cells)
            cells += [None] * (place + 1 - len(cells))
            cells[place] = _cell(cell, shared)
        yield cells
        element.clear()


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    types = [pa.int64(), pa.string(), pa.int32(), texts, texts, texts]
    names = [field.split()[0] for field in SHEET_SCHEMA.split(", ")]
    for batch in batches:
        for number, body in zip(batch["workbook_id"].to_pylist(), batch["body"]):
            # All rows of a file are read before any is passed on: a file that is
            # damaged further down gives none.
            try:
                rows = list(sheet_rows(body.as_py())) if len(body.as_py()) else []
                problem = None if rows else "empty"
            except (StopIteration, *_DAMAGE):
                rows, problem = [], "damaged"
            header = [c and c[1] for c in rows[0]] if rows else []
            found = ((number, problem, k, header, *_split(cells)) for k, cells in enumerate(rows))
            if problem:
                found = iter([(number, problem, 0, [], [], [])])
            while some := list(islice(found, ROWS_AT_ONCE)):
                yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*some), types)], names)


def _split(cells: list[tuple[str, str] | None]) -> tuple[list, list]:
    return [c and c[0] for c in cells], [c and c[1] for c in cells]


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """One row per stored row of each workbook's first sheet.

    Row 0 names the columns, and every row carries those names in ``header``.
    ``kinds`` and ``texts`` say for each column what the cell holds, null if
    nothing. An empty or damaged file has a single row with its ``problem``.
    """
    return workbooks.select("workbook_id", "body").mapInArrow(_decode, SHEET_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks as (workbook_id, file_name, body)."""
    return spark.read.parquet(path).select("workbook_id", "file_name", "body")
