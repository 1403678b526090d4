"""Sales lines of decoded workbooks, cleaned within each workbook.

Columns are found by their name in the sheet's first row. Numbers and dates
are first written as the texts that a CSV export would hold, so the export's
rules for types, dates and cleaning apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import OPTIONAL_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from tillsight.functions import strip_unicode
from tillsight.operators import cleaning
from tillsight.operators.uploads import UPLOAD_NULL_TOKENS
from tillsight.sources.export import ORDER_COLUMN, line_order, text_number
from tillsight.sources.workbooks import NUMBER

# Dates are days since this one; numbers beyond it lie after the year 9999.
FIRST_DAY = "1899-12-30 00:00:00"
LAST_NUMBER = 2_958_466
CODES = ("InvoiceNo", "StockCode")


def _date_text(days: Column) -> Column:
    """Date text of a number of days, to the second."""
    valid = F.when((days > -LAST_NUMBER) & (days < LAST_NUMBER), days)
    seconds = F.round(valid * 86_400).cast("bigint")
    start = F.to_timestamp_ntz(F.lit(FIRST_DAY))
    return F.timestamp_add("SECOND", seconds, start).cast("string")


def workbook_lines(rows: DataFrame) -> DataFrame:
    """One row per data line of every workbook: its place, the text of each raw
    column, and which optional columns the workbook has (``has_<column>``)."""
    names = F.transform("header", lambda h: strip_unicode(h))
    lines = rows.where("problem is null and row > 0").withColumn("_names", names)

    def text(name: str) -> Column:
        at = F.array_position("_names", name).cast("int")
        value = F.try_element_at("texts", F.nullif(at, F.lit(0)))
        is_number = F.try_element_at("kinds", F.nullif(at, F.lit(0))) == NUMBER
        value = F.when((value != "") & ~value.isin(*UPLOAD_NULL_TOKENS), value)
        if name in CODES:
            digits = F.when(value.try_cast("double") % 1 == 0, text_number(value, "bigint"))
            return F.when(is_number, F.coalesce(digits.cast("string"), value)).otherwise(value)
        if name == "InvoiceDate":
            return F.when(is_number, _date_text(value.try_cast("double"))).otherwise(value)
        return value

    return lines.select(
        "workbook_id",
        "row",
        *[text(name).alias(name) for name in RAW_COLUMNS],
        *[F.array_contains("_names", name).alias(f"has_{name}") for name in RAW_COLUMNS],
    )


def workbook_problems(rows: DataFrame) -> DataFrame:
    """Workbooks that give no lines: workbook_id, the reason (``empty``,
    ``damaged`` or ``missing_columns``) and the missing required columns."""
    names = F.transform("header", lambda h: strip_unicode(h))
    missing = F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), names)
    missing = F.when(F.col("problem").isNull(), missing).otherwise(F.array().cast("array<string>"))
    first = rows.where("row = 0").select("workbook_id", "problem", missing.alias("missing"))
    return first.where("problem is not null or size(missing) > 0").select(
        "workbook_id", F.coalesce("problem", F.lit("missing_columns")).alias("reason"), "missing"
    )


def workbook_transactions(lines: DataFrame) -> DataFrame:
    """Cleaned lines of each workbook, repeats removed within it. A workbook
    without a required column gives none; a column that it lacks is null."""
    whole = lines.where(" and ".join(f"has_{name}" for name in REQUIRED_COLUMNS))
    typed = whole.withColumns(
        {
            "Quantity": text_number(F.col("Quantity"), "double"),
            "UnitPrice": text_number(F.col("UnitPrice"), "double"),
            "CustomerID": text_number(F.col("CustomerID"), "bigint"),
            ORDER_COLUMN: line_order(0, "", F.col("row")),
        }
    )
    present = {name: F.col(f"has_{name}") for name in OPTIONAL_COLUMNS}
    normalized = cleaning.normalize_lines(typed, present, keep=["workbook_id", ORDER_COLUMN])
    return cleaning.clean_lines(normalized, keys=["workbook_id"])
