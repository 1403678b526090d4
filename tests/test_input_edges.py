"""Inputs at the edge of what the readers and fits accept, made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.config import NUMERIC_FEATURES
from tillsight.functions.dates import parse_invoice_ts
from tillsight.operators import cleaning, features, forecast, pricing, profile, uploads
from tillsight.plans import export_jobs
from tillsight.sources.export import conform_raw, text_number


def test_text_that_only_looks_like_a_number_is_null(spark):
    texts = ["5", " 5.50 ", "-1e3", "5d", "5f", "0x1", "", None, "17001.0", "9007199254740993"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(text_number(F.col("t"), "double"), text_number(F.col("t"), "bigint")).collect()
    assert [r[0] for r in rows][:8] == [5.0, 5.5, -1000.0, None, None, None, None, None]
    assert [r[1] for r in rows][8:] == [17001, 9007199254740993]


def test_long_customer_ids_keep_every_digit(spark):
    df = spark.createDataFrame(
        [("1", "A", 1.0, "1/1/2024 9:00", 2.0, 9007199254740993)],
        "InvoiceNo string, StockCode string, Quantity double, InvoiceDate string, "
        "UnitPrice double, CustomerID bigint",
    )
    assert conform_raw(df).first()["CustomerID"] == 9007199254740993


def test_date_text_with_a_trailing_newline_is_rejected(spark):
    df = spark.createDataFrame([("1/1/2024 9:00",), ("1/1/2024 9:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_invoice_ts("t")).collect()] == [
        dt.datetime(2024, 1, 1, 9),
        None,
    ]


def test_density_of_one_line_has_no_rows(spark):
    one = spark.createDataFrame([(2.5,)], "unit_price double")
    assert profile.price_density(one).count() == 0


def test_odd_upload_files_do_not_stop_the_others(spark):
    header = b"StockCode,Quantity,InvoiceDate,UnitPrice\n"
    bodies = {
        1: b"\n",
        2: header + b",".join([b'"a,b"'] * 20_000) + b"\n",
        3: header + b'"A,1",2,1/1/2024 9:00,3.5\n',
    }
    files = spark.createDataFrame(
        [(k, f"{k}.csv", bytearray(b)) for k, b in bodies.items()],
        "upload_id bigint, file_name string, body binary",
    )
    inspected = uploads.inspect_uploads(files)
    status = {r["upload_id"]: r["status"] for r in inspected.collect()}
    assert status == {1: uploads.STATUS_MISSING, 2: uploads.STATUS_OK, 3: uploads.STATUS_OK}
    lines = uploads.upload_lines(inspected).where("upload_id = 3").collect()
    assert [(r["StockCode"], r["Quantity"]) for r in lines] == [("A,1", "2")]


def test_slopes_survive_one_very_large_value():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, len(NUMERIC_FEATURES)))
    x[0, 0] = 1e8
    x -= x.mean(axis=0)
    slopes = np.arange(1.0, len(NUMERIC_FEATURES) + 1)
    found = forecast._solve_moments(x.T @ x, x.T @ (x @ slopes))
    assert np.allclose(found[1:], slopes[1:], rtol=1e-3)


def test_focal_jobs_fail_when_nothing_is_eligible(spark, monkeypatch, small_dir):
    choose = pricing.eligible_products
    monkeypatch.setattr(pricing, "eligible_products", lambda stats: choose(stats).where("false"))
    for job in (export_jobs.focal_curve_preview, export_jobs.focal_optimal_price):
        with pytest.raises(Exception, match="nothing to price"):
            job(spark, small_dir)


def test_product_code_stands_in_for_texts_an_export_lacks(spark):
    columns = "InvoiceNo string, StockCode string, Quantity double, InvoiceDate string, UnitPrice double"
    line = ("1", "A", 1.0, "1/1/2024 9:00", 2.0)
    lacking = conform_raw(spark.createDataFrame([line], columns))
    empty = conform_raw(
        spark.createDataFrame([(*line, None, None)], columns + ", Description string, Country string")
    )
    for raw, text in ((lacking, "A"), (empty, "Unknown")):
        ordered = raw.withColumn("line_order", F.lit(1))
        day = features.product_daily(cleaning.transactions_from_raw(ordered)).first()
        assert (day.description, day.country) == (text, text)
