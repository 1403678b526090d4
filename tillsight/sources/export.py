"""The raw invoice-line export: Parquet tables and Latin-1 CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import RAW_COLUMNS, REQUIRED_COLUMNS

# Raw column types after conforming; text fields stay unstripped.
RAW_TYPES = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "double",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "bigint",
    "Country": "string",
}

# Text that an exported CSV file uses for a missing value, besides an empty field.
EXPORT_NULL_TOKEN = "NA"
# Stands for an unquoted empty field while parsing, so that a quoted empty
# string stays an empty string.
_EMPTY_FIELD = "\u0000"

ORDER_COLUMN = "line_order"

# Metadata key of a column that the source does not have.
ABSENT = "absent"


# Decimal text with an optional exponent; casts alone also accept '5d' or '5f'.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def text_number(col: Column, to: str) -> Column:
    """Text to ``to``; text that is not a number becomes null.

    Whole numbers go through decimal, so '17001.0' reads as 17001 and long ids
    keep every digit.
    """
    number = F.when(col.rlike(_NUMBER_TEXT), F.trim(col))
    if to == "bigint":
        return F.coalesce(
            number.try_cast("bigint"), number.try_cast("decimal(38,9)").try_cast("bigint")
        )
    return number.try_cast(to)


def conform_raw(df: DataFrame) -> DataFrame:
    """Strip header names, check required columns, cast to the raw schema.

    Raises ``ValueError`` naming every missing required column. Absent optional
    columns are added as nulls and marked ``ABSENT`` in their metadata; other
    extra columns pass through untouched.
    """
    renamed = df.toDF(*[c.strip() for c in df.columns])
    missing = [c for c in REQUIRED_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"the export lacks these columns: {missing}")
    out = {}
    for name in RAW_COLUMNS:
        kind = RAW_TYPES[name]
        if name not in renamed.columns:
            out[name] = F.lit(None).cast(kind).alias(name, metadata={ABSENT: True})
        elif kind == "string":
            out[name] = F.col(name).cast("string")
        else:
            is_text = renamed.schema[name].dataType.typeName() == "string"
            out[name] = text_number(F.col(name), kind) if is_text else F.col(name).try_cast(kind)
    return renamed.withColumns(out)


def line_order(source: Column | int, file: Column | str, position: Column) -> Column:
    """Order key of a raw line: source rank, then file, then position in it.

    Exports rank 0 and come before feed lines (rank 1); within a source,
    files are taken by name and lines by their position.
    """
    return F.struct(
        (F.lit(source) if isinstance(source, int) else source).cast("int").alias("source"),
        (F.lit(file) if isinstance(file, str) else file).alias("file"),
        position.cast("bigint").alias("position"),
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``line_order`` from the file path and row index, the stored order."""
    return df.withColumn(
        ORDER_COLUMN,
        line_order(0, F.col("_metadata.file_path"), F.col("_metadata.row_index")),
    )


def read_invoice_lines(
    spark: SparkSession, path: str, without: Sequence[str] = ()
) -> DataFrame:
    """Raw export lines from Parquet, conformed, with their stored order.

    Columns named in ``without`` are treated as absent.
    """
    raw = spark.read.parquet(path)
    kept = raw.drop(*[c for c in raw.columns if c.strip() in without])
    return with_stored_order(conform_raw(kept)).select(*RAW_COLUMNS, ORDER_COLUMN)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines from Latin-1 CSV files with a header row.

    Quoted fields may hold commas and doubled quotes. Empty fields and the
    token ``NA`` become null; a quoted empty string stays empty. Numbers are
    parsed leniently: text that is not a number, and NaN, become null instead
    of failing the job.
    """
    text = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .csv(path)
    )
    text = text.toDF(*[c.strip() for c in text.columns])
    nulled = text.select(
        *[
            F.when(F.col(c) == EXPORT_NULL_TOKEN, F.lit(None)).otherwise(F.col(c)).alias(c)
            for c in text.columns
        ]
    )
    conformed = conform_raw(nulled)
    return conformed.withColumns(
        {
            c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c))
            for c in ("Quantity", "UnitPrice")
        }
    ).select(*RAW_COLUMNS)
