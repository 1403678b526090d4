"""The live monitor gives one result however the feed is cut or stopped."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillsight.config import LINE_KEY
from tillsight.operators import cleaning, features, forecast
from tillsight.plans import export_jobs, feed_jobs, forecast_jobs
from tillsight.streaming import monitor_stream


def _expected(spark, data_dir):
    """The monitor by its definition: one full computation over export and feed."""
    model = forecast.fit_linear_demand(forecast_jobs.split_panel(spark, data_dir).train)
    export = export_jobs.export_lines(spark, data_dir)
    feed = feed_jobs.feed_lines(spark, data_dir)
    raw = export.unionByName(feed.select(*export.columns))
    daily = features.product_daily(cleaning.transactions_from_raw(raw))
    new = feed_jobs.delivery_report(export, feed).where("outcome = 'new'").select("feed_seq")
    lines = cleaning.normalize_lines(feed, keep=["feed_seq"]).join(new, "feed_seq")
    fed = lines.select("stock_code", F.to_date("invoice_ts").alias("date")).distinct()
    panel = features.daily_product_dataset(daily).join(fed, ["stock_code", "date"], "left_semi")
    scored = forecast.linear_forecast(panel, model)
    demand = F.col(f"pred_{forecast.LINEAR}")
    return scored.select(
        "stock_code", "date", "quantity", "unit_price", "revenue", demand, F.col("unit_price") * demand
    ).collect()


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    return _expected(spark, small_dir)


def test_monitor_of_one_file(spark, small_dir, expected):
    found = feed_jobs.live_demand_monitor(spark, small_dir)
    assert found.columns == list(monitor_stream.MONITOR_COLUMNS)
    assert len(expected) > 50
    assert_same_rows(found.collect(), [tuple(r) for r in expected], digits=5)


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The small tables, with the feed as a folder of three files."""
    root = tempfile.mkdtemp(prefix="feed-folder-")
    os.symlink(f"{small_dir}/invoice_lines.parquet", f"{root}/invoice_lines.parquet")
    feed = spark.read.parquet(f"{small_dir}/line_feed.parquet")
    feed.repartition(3).write.parquet(f"{root}/line_feed.parquet")
    return root


def test_clean_lines_of_a_feed_folder(spark, small_dir, folder_dir):
    whole = feed_jobs.stream_clean_lines(spark, small_dir).collect()
    assert len(whole) > 10
    assert_same_rows(feed_jobs.stream_clean_lines(spark, folder_dir).collect(), whole)


def test_monitor_of_a_feed_folder(spark, folder_dir, expected):
    found = feed_jobs.live_demand_monitor(spark, folder_dir).collect()
    assert_same_rows(found, [tuple(r) for r in expected], digits=5)


def test_daily_demand_of_a_feed_folder(spark, small_dir, folder_dir):
    whole = feed_jobs.stream_daily_demand(spark, small_dir).collect()
    assert len(whole) > 10
    assert_same_rows(feed_jobs.stream_daily_demand(spark, folder_dir).collect(), whole)


def test_monitor_tells_lines_apart_by_every_column_but_keeps_few(spark):
    # Made-up lines for the test: one line twice, and one change to it at a time.
    line = {
        "InvoiceNo": "1",
        "StockCode": "A",
        "Description": "Mug",
        "Quantity": 2.0,
        "InvoiceDate": "1/5/2024 9:30",
        "UnitPrice": 3.5,
        "CustomerID": 7,
        "Country": "UK",
    }
    changes = [{}, {}, {"InvoiceNo": None}, {"InvoiceNo": "null"}, {"InvoiceNo": ""}]
    changes += [{"StockCode": "a"}, {"Description": None}, {"Description": "UK"}, {"Quantity": 3.0}]
    changes += [{"InvoiceDate": "1/5/2024 9:31"}, {"UnitPrice": 3.0}, {"CustomerID": None}]
    changes += [{"CustomerID": 8}, {"Country": None}, {"Country": "Mug"}]
    schema = (
        "InvoiceNo string, StockCode string, Description string, Quantity double, "
        "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"
    )
    raw = spark.createDataFrame([tuple((line | c).values()) for c in changes], schema)
    lines = cleaning.normalize_lines(raw).select(*LINE_KEY)
    tables = monitor_stream.MonitorTables(tempfile.mkdtemp(prefix="monitor-"))
    monitor_stream.start_monitor(lines, tables)
    kept = spark.read.parquet(tables.lines)
    assert kept.count() == lines.distinct().count() == len(changes) - 1
    assert not {"description", "country", "invoice_no"} & set(kept.columns)
