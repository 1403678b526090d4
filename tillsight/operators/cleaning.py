"""Cleaning of raw invoice lines into sales transactions.

Rules, applied in this order (the first that matches removes the line):

1. ``missing``: the invoice time does not parse, or the stock code, quantity
   or unit price is null or NaN;
2. ``not_positive``: quantity or unit price is zero or negative;
3. ``cancellation``: the invoice number, as stored, starts with upper-case C;
4. ``duplicate``: the line equals, in all eight normalised columns, a line
   that is kept; of n equal lines the first in stored order is kept.

Normalisation strips Unicode white space from stock code, description and
country, fills a missing description or country with ``Unknown`` and a
missing customer with -1 (only for columns the source has), and parses the
invoice time. All of it is column expressions, so a scan, the filters and
the projection fuse into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS, LINE_KEY, TRANSACTION_COLUMNS
from tillsight.functions import parse_invoice_ts, strip_unicode
from tillsight.sources.export import ABSENT, ORDER_COLUMN

REASON_MISSING = "missing"
REASON_NOT_POSITIVE = "not_positive"
REASON_CANCELLATION = "cancellation"
REASON_DUPLICATE = "duplicate"
# Copies of one line that are written out together.
COPIES_AT_ONCE = 10_000


def _has(raw: DataFrame, present: Mapping[str, Column] | None, name: str) -> Column:
    if present and name in present:
        return present[name]
    return F.lit(ABSENT not in raw.schema[name].metadata)


def normalize_lines(
    raw: DataFrame,
    present: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalised line columns, the raw date text and the removal ``reason``.

    ``present`` maps an optional raw column to a boolean column that says
    whether the row's source file has it; defaults are filled only then.
    Without it, the column's own metadata says so.
    ``keep`` names extra columns to carry along (keys, order).
    """
    unknown = F.lit(DEFAULTS.unknown_text)
    description = F.when(
        _has(raw, present, "Description"), strip_unicode(F.coalesce(F.col("Description"), unknown))
    )
    country = F.when(
        _has(raw, present, "Country"), strip_unicode(F.coalesce(F.col("Country"), unknown))
    )
    customer = F.when(
        _has(raw, present, "CustomerID"),
        F.coalesce(F.col("CustomerID"), F.lit(DEFAULTS.unknown_customer).cast("bigint")),
    )
    out = raw.select(
        *keep,
        F.col("InvoiceNo").alias("invoice_no"),
        strip_unicode("StockCode").alias("stock_code"),
        description.alias("description"),
        F.col("Quantity").alias("quantity"),
        parse_invoice_ts("InvoiceDate").alias("invoice_ts"),
        F.col("UnitPrice").alias("unit_price"),
        customer.alias("customer_id"),
        country.alias("country"),
        F.col("InvoiceDate").alias("invoice_date_text"),
    )
    q, p = F.col("quantity"), F.col("unit_price")
    missing = (
        F.col("invoice_ts").isNull()
        | F.col("stock_code").isNull()
        | q.isNull()
        | F.isnan(q)
        | p.isNull()
        | F.isnan(p)
    )
    not_positive = (q <= 0) | (p <= 0)
    cancellation = F.coalesce(
        F.col("invoice_no").startswith(DEFAULTS.cancellation_prefix), F.lit(False)
    )
    reason = (
        F.when(missing, REASON_MISSING)
        .when(not_positive, REASON_NOT_POSITIVE)
        .when(cancellation, REASON_CANCELLATION)
    )
    return out.withColumn("reason", reason)


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "revenue": F.col("quantity") * F.col("unit_price"),
            "date": F.to_date(F.col("invoice_ts")),
        }
    )


def clean_lines(
    normalized: DataFrame,
    keys: Sequence[str] = (),
    order: str | None = ORDER_COLUMN,
) -> DataFrame:
    """Distinct valid lines with revenue and day, within each ``keys`` group.

    Equal lines collapse to one; the survivor carries the earliest ``order``
    of its copies, which later picks a product-day's first description. The
    aggregate combines copies map-side before the shuffle, so a hot group of
    repeated lines never reaches one task whole.
    """
    valid = normalized.filter(F.col("reason").isNull())
    group = [*keys, *LINE_KEY]
    if order is None:
        deduped = valid.select(*group).dropDuplicates(group)
        return _finish(deduped).select(*keys, *TRANSACTION_COLUMNS)
    deduped = valid.groupBy(*group).agg(F.min(order).alias(order))
    return _finish(deduped).select(*keys, *TRANSACTION_COLUMNS, order)


def transactions_from_raw(raw: DataFrame) -> DataFrame:
    """Cleaned transactions of a conformed raw export, with ``line_order``."""
    return clean_lines(normalize_lines(raw, keep=[ORDER_COLUMN]))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The cleaned transactions table: one row per distinct valid line."""
    return transactions_from_raw(raw).select(*TRANSACTION_COLUMNS)


def rejected_lines(
    normalized: DataFrame,
    keys: Sequence[str] = (),
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """Every raw line cleaning removes, with the first rule that removed it.

    Rule rejects come straight from the normalised rows. Valid lines are
    counted per line and raw date text; one copy comes off the text that was
    stored first, and the others are written out again as duplicates. Copies
    are thus counted before the shuffle and never meet in one task. A large
    count is cut into pieces that are dealt out before they are expanded.
    """
    group = [*keys, *LINE_KEY]
    columns = [*group, "invoice_date_text", "reason"]
    by_rule = normalized.filter(F.col("reason").isNotNull()).select(*columns)
    # A line has as many raw date texts as there are ways to write its time.
    texts = (
        normalized.filter(F.col("reason").isNull())
        .groupBy(*group, "invoice_date_text")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    )
    earliest = F.row_number().over(Window.partitionBy(*group).orderBy("_first")) == 1
    surplus = texts.withColumn("_copies", F.col("_copies") - earliest.cast("int"))
    last = F.floor((F.col("_copies") - 1) / COPIES_AT_ONCE)
    pieces = (
        surplus.filter(F.col("_copies") > 0)
        .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .repartition(*group, "_piece")
    )
    in_piece = F.least(
        F.lit(COPIES_AT_ONCE).cast("bigint"), F.col("_copies") - F.col("_piece") * COPIES_AT_ONCE
    )
    copies = pieces.select(
        *group,
        "invoice_date_text",
        F.lit(REASON_DUPLICATE).alias("reason"),
        F.explode(F.array_repeat(F.lit(0), in_piece.cast("int"))).alias("_copy"),
    )
    return by_rule.unionByName(copies.drop("_copy"))


def cleaning_counts(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows and columns of the raw export and of the cleaned lines.

    The two counts are partial aggregates unioned into one final aggregate,
    which needs no join.
    """
    raw_columns = len([c for c in raw.columns if c != ORDER_COLUMN])
    clean_columns = len([c for c in transactions.columns if c != ORDER_COLUMN])
    counts = raw.select(F.lit(1).alias("_raw"), F.lit(0).alias("_clean")).unionByName(
        transactions.select(F.lit(0).alias("_raw"), F.lit(1).alias("_clean"))
    )
    totals = counts.agg(
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_clean"), F.lit(0)).cast("bigint").alias("clean_rows"),
    )
    return totals.select(
        "raw_rows",
        F.lit(raw_columns).cast("int").alias("raw_columns"),
        "clean_rows",
        F.lit(clean_columns).cast("int").alias("clean_columns"),
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
    )


def parse_invoice_dates(raw: DataFrame) -> DataFrame:
    """Each distinct raw invoice date text, the time it denotes, and its lines.

    Texts are counted first, so each distinct text is parsed once.
    """
    counted = (
        raw.filter(F.col("InvoiceDate").isNotNull())
        .groupBy(F.col("InvoiceDate").alias("invoice_date_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted.select(
        "invoice_date_text",
        parse_invoice_ts("invoice_date_text").alias("invoice_ts"),
        "lines",
    )


def normalize_stock_codes(raw: DataFrame) -> DataFrame:
    """Each distinct raw stock code text, its product code and its lines."""
    counted = (
        raw.filter(F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("raw_stock_code"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    code = strip_unicode("raw_stock_code")
    return counted.select(
        "raw_stock_code",
        code.alias("stock_code"),
        "lines",
        (code != F.col("raw_stock_code")).alias("padded"),
    )
