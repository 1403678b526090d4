"""Incremental and restartable jobs give the same tables as one full run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.config import RAW_COLUMNS
from tillsight.operators import cleaning
from tillsight.plans import analysis_jobs
from tillsight.session import resumable_run_dir
from tillsight.sources.export import ORDER_COLUMN, line_order

from tests.conftest import assert_same_rows

RAW = (
    "InvoiceNo string, StockCode string, Description string, Quantity double, "
    "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"
)
FEED = f"feed_seq bigint, arrived_at timestamp, {RAW}"

# Made-up export lines: two products over two days.
EXPORT = [
    ("1", "A", "Mug", 2.0, "1/1/2024 9:00", 3.0, 7, "UK"),
    ("2", "A", "Mug", 1.0, "1/2/2024 9:00", 3.5, 7, "UK"),
    ("3", "B", "Pen", 5.0, "1/2/2024 10:00", 1.0, 8, "FR"),
]


def _feed_rows():
    day = dt.datetime(2024, 1, 10, 12, 0)
    # Made-up feed lines: new lines, a repeat, a copy of an export line, a
    # late line for an old day, a rejected line, over three arrival days.
    lines = [
        (1, day, "4", "A", "Mug new", 1.0, "1/9/2024 9:00", 3.0, 7, "UK"),
        (2, day, "4", "A", "Mug new", 1.0, "1/9/2024 9:00", 3.0, 7, "UK"),
        (3, day + dt.timedelta(days=1), "1", " A ", "Mug", 2.0, "1/1/2024 9:00", 3.0, 7, "UK"),
        (4, day + dt.timedelta(days=1), "5", "B", "Pen", 2.0, "1/1/2024 8:00", 1.0, 8, "FR"),
        (5, day + dt.timedelta(days=2), "C6", "B", "Pen", 2.0, "1/10/2024 8:00", 1.0, 8, "FR"),
        (6, day + dt.timedelta(days=2), "7", "C", "Cup", 3.0, "1/10/2024 8:00", 2.0, None, None),
        (7, day + dt.timedelta(days=2), "4", "A", "Mug new", 1.0, "1/9/2024 9:00", 3.0, 7, "UK"),
    ]
    return lines


def _export(spark):
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(EXPORT)], RAW + ", pos bigint")
    return df.select(*RAW_COLUMNS, line_order(0, F.lit("f"), F.col("pos")).alias(ORDER_COLUMN))


def _expected_transactions(spark, export, feed):
    union = export.unionByName(feed.select(*RAW_COLUMNS, ORDER_COLUMN))
    return cleaning.transactions_from_raw(union)


def test_resumable_folder_follows_the_input(spark):
    path = tempfile.mkdtemp(prefix="input-") + "/t.parquet"
    spark.range(3).write.parquet(path)
    first = resumable_run_dir(spark, "job", path)
    assert resumable_run_dir(spark, "job", path) == first
    spark.range(1).write.mode("append").parquet(path)
    assert resumable_run_dir(spark, "job", path) != first


def test_pricing_run_skips_finished_buckets(spark, small_dir):
    from tillsight.plans import export_jobs

    panel = export_jobs.panel(spark, small_dir)
    out = tempfile.mkdtemp(prefix="pricing-") + "/run"
    first = analysis_jobs.price_all_products(spark, panel, out, buckets=4)
    stamps = {
        b: os.path.getmtime(f"{out}/recommendations/bucket={b}/_SUCCESS") for b in range(4)
    }
    again = analysis_jobs.price_all_products(spark, panel, out, buckets=4)
    assert stamps == {
        b: os.path.getmtime(f"{out}/recommendations/bucket={b}/_SUCCESS") for b in range(4)
    }
    assert_same_rows(again.collect(), first.collect())
    direct = export_jobs.recommended_prices_table(spark, small_dir)
    cols = ["stock_code", "step", "unit_price", "predicted_demand", "revenue", "elasticity"]
    assert_same_rows(again.select(*cols).collect(), direct.select(*cols).collect())
