"""Uploaded files: validation, CSV parsing and per-upload cleaning.

Each body is decoded as Latin-1, split into non-empty lines and parsed with
Spark's CSV expression parser, all inside one row's expressions: nothing is
collected, and one bad file only changes its own status. The header is
parsed once per upload and turned into a position per wanted column, so
data lines map fields by header name in any column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import RAW_COLUMNS, REQUIRED_COLUMNS
from tillsight.functions import strip_unicode
from tillsight.operators import cleaning
from tillsight.sources.export import ORDER_COLUMN, line_order, text_number

# Field text that an uploaded file uses for a missing value.
UPLOAD_NULL_TOKENS = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A")
# Stands for a comma that separates fields while a line is split. Text decoded as
# Latin-1 can't hold this character.
_SEPARATOR = "\ue000"

STATUS_OK = "ok"
STATUS_MISSING = "missing_columns"
STATUS_UNREADABLE = "unreadable"


def _unquote(field: Column) -> Column:
    """Field text with surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, '^"([\\s\\S]*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _fields(line: Column) -> Column:
    """Raw fields of a CSV line: cut at the commas with an even number of
    double quotes after them. The work is linear in the length of the line."""

    def marked(pieces: Column) -> Column:
        return F.transform(
            pieces,
            lambda piece, i: F.when(
                (F.size(pieces) - i) % 2 == 1, F.replace(piece, F.lit(","), F.lit(_SEPARATOR))
            ).otherwise(piece),
        )

    # The one-element array lets every piece refer to the split line without splitting it again.
    pieces = F.transform(F.array(F.split(line, '"', -1)), marked)[0]
    return F.split(F.array_join(pieces, '"'), _SEPARATOR, -1)


def _header_names(line: Column) -> Column:
    """Column names of a header line, without surrounding white space."""
    return F.transform(_fields(line), lambda h: strip_unicode(_unquote(h)))


def _field_values(line: Column) -> Column:
    """Field texts of a data line; empty fields and missing-value tokens are null."""

    def value(x: Column) -> Column:
        text = _unquote(x)
        return F.when((text == "") | text.isin(*UPLOAD_NULL_TOKENS), F.lit(None)).otherwise(text)

    return F.transform(_fields(line), value)


def _lines(body: Column) -> Column:
    text = F.decode(body, "ISO-8859-1")
    return F.filter(F.split(text, "\r?\n"), lambda x: x != "")


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: status, missing required columns, data lines, header
    positions (``pos_<column>``, 0 when absent) and the non-empty lines."""
    is_workbook = F.lower(F.col("file_name")).endswith(".xlsx")
    readable = ~is_workbook & (F.length("body") > 0)
    step = uploads.select(
        "upload_id",
        "file_name",
        readable.alias("_readable"),
        F.when(readable, _lines(F.col("body"))).alias("_lines"),
    )
    step = step.withColumn("_header", _header_names(F.try_element_at("_lines", F.lit(1))))
    header = F.coalesce("_header", F.array().cast("array<string>"))
    missing = F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), header)
    step = step.withColumn("_missing", F.when(F.col("_readable"), missing))
    status = (
        F.when(~F.col("_readable"), STATUS_UNREADABLE)
        .when(F.size("_missing") > 0, STATUS_MISSING)
        .otherwise(STATUS_OK)
    )
    step = step.withColumn("status", status)
    positions = {
        f"pos_{c}": F.coalesce(F.array_position(F.col("_header"), c), F.lit(0)).cast("int")
        for c in RAW_COLUMNS
    }
    return step.select(
        "upload_id",
        "file_name",
        "status",
        F.when(F.col("status") == STATUS_MISSING, F.col("_missing"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
        F.when(F.col("_readable"), F.greatest(F.size("_lines") - 1, F.lit(0)))
        .cast("bigint")
        .alias("raw_rows"),
        F.col("_lines").alias("lines"),
        *[c.alias(n) for n, c in positions.items()],
    )


def upload_lines(inspected: DataFrame) -> DataFrame:
    """One row per data line of each readable upload, fields by header name.

    Field text is kept as written; missing-value tokens and empty fields are
    null; a column the file lacks is null.
    """
    # Unreadable uploads have no array of lines, so they give no rows.
    exploded = inspected.select(
        "upload_id",
        *[f"pos_{c}" for c in RAW_COLUMNS],
        F.posexplode("lines").alias("line_no", "_line"),
    ).filter(F.col("line_no") >= 1)
    # Filters on fields can't pass a generator. Without it, every condition of the
    # cleaning rules would split the line again.
    with_fields = exploded.select("*", F.explode(F.array(_field_values(F.col("_line")))).alias("_f"))

    def field(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when((pos > 0) & (pos <= F.size("_f")), F.element_at(F.col("_f"), pos))

    return with_fields.select(
        "upload_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[field(c).alias(c) for c in RAW_COLUMNS],
    )


def _present_flags(inspected: DataFrame) -> DataFrame:
    return inspected.select(
        "upload_id",
        *[
            (F.col(f"pos_{c}") > 0).alias(f"has_{c}")
            for c in ("Description", "CustomerID", "Country")
        ],
    )


def upload_normalized(inspected: DataFrame, lines: DataFrame) -> DataFrame:
    """Normalised lines of valid uploads, with defaults only for present columns."""
    ok = inspected.filter(F.col("status") == STATUS_OK)
    typed = lines.join(_present_flags(ok), on="upload_id", how="inner").select(
        "upload_id",
        "line_no",
        "has_Description",
        "has_CustomerID",
        "has_Country",
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        text_number(F.col("Quantity"), "double").alias("Quantity"),
        F.col("InvoiceDate"),
        text_number(F.col("UnitPrice"), "double").alias("UnitPrice"),
        text_number(F.col("CustomerID"), "bigint").alias("CustomerID"),
        F.col("Country"),
        line_order(0, F.lit(""), F.col("line_no")).alias(ORDER_COLUMN),
    )
    present = {c: F.col(f"has_{c}") for c in ("Description", "CustomerID", "Country")}
    return cleaning.normalize_lines(typed, present=present, keep=["upload_id", ORDER_COLUMN])


def upload_transactions(inspected: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned lines of each valid upload, repeats removed within the upload,
    with ``line_order`` (file position) kept for first-line choices."""
    return cleaning.clean_lines(upload_normalized(inspected, lines), keys=["upload_id"])
