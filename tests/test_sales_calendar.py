"""Filled sales calendar, exports with few columns, and hot repeated lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_operators import raw_frame
from tillsight.config import OPTIONAL_COLUMNS
from tillsight.operators import cleaning, features
from tillsight.plans import export_jobs
from tillsight.sources.export import ORDER_COLUMN


def test_sales_calendar_matches_plain_python(spark, small_dir):
    daily = export_jobs.product_daily_table(spark, small_dir).select("stock_code", "date", "quantity")
    sold: dict[str, dict[dt.date, float]] = {}
    for row in daily.collect():
        sold.setdefault(row.stock_code, {})[row.date] = row.quantity
    last = max(day for days in sold.values() for day in days)
    expected = set()
    for code, days in sold.items():
        first, past = min(days), []
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            back = [days.get(day - dt.timedelta(days=k), 0.0) if n >= k else None for k in (1, 7)]
            sales = [past[-k] if len(past) >= k else None for k in (1, 7)]
            expected.add((code, day, day in days, days.get(day, 0.0), *back, *sales))
            if day in days:
                past.append(days[day])
    got = export_jobs.product_daily_sales_calendar(spark, small_dir).collect()
    assert len(got) == len(expected)
    assert {tuple(row) for row in got} == expected


def test_export_with_required_columns_only(spark, tmp_path):
    # Invented lines: a cancellation, and one line under two invoices.
    days = [f"2024-01-{d:02d} 09:00:00" for d in range(1, 10)]
    rows = [("1", "A", "Mug", 2.0, day, 3.0, 7, "UK") for day in days]
    rows += [("2", "A", "Cup", 2.0, days[-1], 3.0, 8, "FR"), ("C3", "A", "Mug", 5.0, days[-1], 1.0, 7, "UK")]
    raw_frame(spark, rows).drop(ORDER_COLUMN).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = export_jobs.minimal_export_dataset(spark, str(tmp_path)).orderBy("date").collect()
    assert [(r.date.day, r.quantity, r.description, r.country) for r in got] == [
        (8, 2.0, "A", "A"),
        (9, 7.0, "A", "A"),
    ]
    assert set(OPTIONAL_COLUMNS) == {"InvoiceNo", "Description", "CustomerID", "Country"}


def test_many_copies_of_one_line_are_all_quarantined(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_AT_ONCE", 7)
    line = ("1", "A", "Mug", 2.0, "2024-01-02 09:00:00", 3.0, 7, "UK")
    other = (*line[:4], "1/2/2024 9:00", *line[5:])
    raw = raw_frame(spark, [other, *[line] * 50, other])
    rejected = cleaning.rejected_lines(cleaning.normalize_lines(raw, keep=[ORDER_COLUMN]))
    counts = {r.invoice_date_text: r["count"] for r in rejected.groupBy("invoice_date_text").count().collect()}
    assert counts == {line[4]: 50, other[4]: 1}
    assert rejected.where(F.col("reason") != "duplicate").count() == 0


def test_calendar_of_no_sales_is_empty(spark):
    daily = spark.createDataFrame([], "stock_code string, date date, quantity double")
    assert features.sales_calendar(daily).count() == 0
