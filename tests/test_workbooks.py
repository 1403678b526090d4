"""Excel workbooks written by hand, read and cleaned within each workbook.

The workbooks and their sales lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from io import BytesIO
from xml.sax.saxutils import escape

import pytest

from tillsight.config import RAW_COLUMNS
from tillsight.plans import workbook_jobs

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/package/2006/relationships"
KINDS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class Error(str):
    """Text of an error cell."""


def _cell(place: str, value, shared: list[str] | None) -> str:
    if value is None:
        return ""
    if isinstance(value, Error):
        return f'<c r="{place}" t="e"><v>{value}</v></c>'
    if not isinstance(value, str):
        return f'<c r="{place}"><v>{value}</v></c>'
    if shared is None:
        return f'<c r="{place}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    shared.append(value)
    return f'<c r="{place}" t="s"><v>{len(shared) - 1}</v></c>'


def workbook(rows: list[list], inline: bool = False, lines_file: int = 1) -> bytes:
    """A workbook with the rows on its first sheet and a second sheet of notes."""
    shared = None if inline else []
    sheet = "".join(
        f'<row r="{k + 1}">'
        + "".join(_cell(f"{chr(65 + c)}{k + 1}", v, shared) for c, v in enumerate(row))
        + "</row>"
        for k, row in enumerate(rows)
    )
    notes = '<row r="1"><c r="A1" t="inlineStr"><is><t>StockCode</t></is></c></row>'
    links = [("a", "worksheet", f"/xl/worksheets/sheet{lines_file}.xml")]
    links += [("b", "worksheet", f"worksheets/sheet{3 - lines_file}.xml")]
    links += [] if inline else [("c", "sharedStrings", "sharedStrings.xml")]

    def relations(entries):
        parts = (f'<Relationship Id="{i}" Type="{KINDS}/{k}" Target="{t}"/>' for i, k, t in entries)
        return f'<Relationships xmlns="{LINKS}">{"".join(parts)}</Relationships>'

    parts = {
        "_rels/.rels": relations([("x", "officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{KINDS}"><sheets>'
        '<sheet name="Lines" sheetId="9" r:id="a"/><sheet name="Notes" sheetId="1" r:id="b"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": relations(links),
        f"xl/worksheets/sheet{lines_file}.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}'
        "</sheetData></worksheet>",
        f"xl/worksheets/sheet{3 - lines_file}.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{notes}'
        "</sheetData></worksheet>",
    }
    if shared is not None:
        # Formatted text is stored in several runs.
        items = "".join(
            f"<si><r><t>{escape(t[:2])}</t></r><r><t>{escape(t[2:])}</t></r></si>" for t in shared
        )
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{items}</sst>'
    file = BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return file.getvalue()


LINES = [
    [f" {name} " for name in RAW_COLUMNS],
    [1001, 22423, "Mug & cup", 2, 45292.395833333336, 3.5, 17001, "UK"],
    [1001, " 22423", "Mug & cup ", 2, "1/1/2024 9:30", 3.5, "17001.0", "UK"],
    [1002, "84A", None, 1, 45292.5, 0.5, None, "NA"],
    [1003, "84A", "Pen", Error("#N/A"), 45292.5, 0.5, None, "FR"],
    ["C1004", "84A", "Pen", 1, 45292.5, 0.5, 5, "FR"],
    [None, "84A", "Pen", 1, 3e9, 0.5, 5, "FR"],
]
CLEAN = {
    ("1001", "22423", "Mug & cup", 2.0, dt.datetime(2024, 1, 1, 9, 30), 3.5, 17001, "UK"),
    ("1002", "84A", "Unknown", 1.0, dt.datetime(2024, 1, 1, 12), 0.5, -1, "Unknown"),
}
FEW = [["UnitPrice", "InvoiceDate", "Quantity", "StockCode"], [2, "2024-02-01 08:00:00", 4, 7.0]]


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    whole = workbook(LINES)
    books = [
        whole,
        workbook(LINES, inline=True, lines_file=2),
        whole,
        workbook(FEW),
        workbook([row[1:] for row in FEW]),
        whole[: len(whole) // 2],
        b"",
        workbook([]),
        whole.replace(b"\x50\x4b\x01\x02", b"\x50\x4b\x01\x03"),
    ]
    folder = str(tmp_path_factory.mktemp("books"))
    rows = [(k, f"shop_{k}.xlsx", body) for k, body in enumerate(books)]
    table = spark.createDataFrame(rows, "workbook_id long, file_name string, body binary")
    table.write.parquet(f"{folder}/workbooks.parquet")
    return workbook_jobs.clean_workbooks(spark, folder)


def test_lines_are_cleaned_within_each_workbook(cleaned):
    rows = cleaned[0].collect()
    for number in range(3):
        assert {tuple(r)[1:9] for r in rows if r.workbook_id == number} == CLEAN
    (plain,) = [r for r in rows if r.workbook_id == 3]
    assert (plain.stock_code, plain.quantity, plain.unit_price, plain.revenue) == ("7", 4.0, 2.0, 8.0)
    assert plain.invoice_no is plain.description is plain.customer_id is plain.country is None
    assert len(rows) == 7


def test_other_workbooks_are_listed_with_the_reason(cleaned):
    found = {r.workbook_id: (r.file_name, r.reason, r.missing) for r in cleaned[1].collect()}
    assert found == {
        4: ("shop_4.xlsx", "missing_columns", ["UnitPrice"]),
        5: ("shop_5.xlsx", "damaged", []),
        6: ("shop_6.xlsx", "empty", []),
        7: ("shop_7.xlsx", "empty", []),
        8: ("shop_8.xlsx", "damaged", []),
    }


def test_given_workbooks_give_lines_or_a_reason(spark, odd_dir):
    lines, problems = workbook_jobs.clean_workbooks(spark, odd_dir)
    read = {r.workbook_id for r in lines.select("workbook_id").distinct().collect()}
    listed = {r.workbook_id for r in problems.collect()}
    books = spark.read.parquet(f"{odd_dir}/workbooks.parquet").select("workbook_id").collect()
    assert read.isdisjoint(listed) and read | listed == {r.workbook_id for r in books}
