"""Upload validation, CSV parsing by header name, and per-upload cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillsight.operators import features, uploads
from tillsight.plans import upload_jobs

# Made-up uploaded files for the test: a CRLF file with padded headers in
# another order, an extra column, quoted commas and quotes, a missing-value
# token and a decimal customer id; a file without Description and Country;
# a file missing UnitPrice; an empty file and a fake workbook.
GOOD = (
    ' StockCode ,Quantity,InvoiceDate, UnitPrice ,Description,CustomerID,Country,Notes,InvoiceNo\r\n'
    'A1,2,1/5/2024 9:30,3.50,"Mug, ""big""",17001.0,UK,x,1001\r\n'
    'A1,1,1/5/2024 10:00,2.50,Mug,NA,UK,,1002\r\n'
    'A1,1,1/5/2024 10:00,2.50,Mug,NA,UK,,1002\r\n'
    'B2,NA,1/5/2024 10:00,1.00,Pen,5,FR,,1003\r\n'
    'C3,1,1/5/2024 10:00,1.00,Cup,5,FR,,C1004\r\n'
)
NO_TEXT = "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n1,Z9,4,2024-02-01 08:00:00,2.0\n"
NO_PRICE = "InvoiceNo,StockCode,Quantity,InvoiceDate\n1,Z9,4,2024-02-01 08:00:00\n"


def _uploads(spark):
    rows = [
        (1, "good.csv", GOOD.encode("latin-1")),
        (2, "plain.csv", NO_TEXT.encode("latin-1")),
        (3, "noprice.csv", NO_PRICE.encode("latin-1")),
        (4, "empty.csv", b""),
        (5, "book.XLSX", b"\x00\x01not a workbook"),
    ]
    df = spark.createDataFrame(rows, "upload_id bigint, file_name string, body binary")
    return df.withColumn("uploaded_at", F.current_timestamp())


def test_intake_statuses(spark):
    inspected = uploads.inspect_uploads(_uploads(spark))
    got = {r.upload_id: r for r in inspected.collect()}
    assert got[1].status == "ok" and got[1].raw_rows == 5
    assert got[2].status == "ok" and got[2].raw_rows == 1
    assert got[3].status == "missing_columns" and got[3].missing == ["UnitPrice"]
    assert got[4].status == "unreadable" and got[4].raw_rows is None
    assert got[5].status == "unreadable"


def test_lines_map_fields_by_header(spark):
    inspected = uploads.inspect_uploads(_uploads(spark))
    lines = {(r.upload_id, r.line_no): r for r in uploads.upload_lines(inspected).collect()}
    first = lines[(1, 1)]
    assert first.Description == 'Mug, "big"'
    assert (first.StockCode, first.UnitPrice, first.CustomerID) == ("A1", "3.50", "17001.0")
    assert lines[(1, 2)].CustomerID is None
    assert lines[(2, 1)].Description is None and lines[(2, 1)].Country is None
    assert (3, 1) in lines and (4, 1) not in lines


def test_per_upload_cleaning_and_daily_fallback(spark):
    inspected = uploads.inspect_uploads(_uploads(spark))
    tx = uploads.upload_transactions(inspected, uploads.upload_lines(inspected))
    rows = tx.collect()
    good = [r for r in rows if r.upload_id == 1]
    assert len(good) == 2
    big = next(r for r in good if r.invoice_no == "1001")
    assert big.customer_id == 17001 and big.description == 'Mug, "big"'
    assert big.invoice_ts == dt.datetime(2024, 1, 5, 9, 30)
    assert next(r for r in good if r.invoice_no == "1002").customer_id == -1
    plain = [r for r in rows if r.upload_id == 2]
    assert len(plain) == 1 and plain[0].description is None and plain[0].customer_id is None
    daily = features.product_daily(tx, keys=["upload_id"]).filter("upload_id = 2").first()
    assert daily.description == "Z9" and daily.country == "Z9"


def test_upload_jobs_run_on_the_tables(spark, small_dir):
    intake = upload_jobs.upload_intake(spark, small_dir).collect()
    assert intake and all(r.status in ("ok", "missing_columns", "unreadable") for r in intake)
    ok = {r.upload_id for r in intake if r.status == "ok"}
    pricing = upload_jobs.upload_pricing(spark, small_dir).collect()
    assert {r.upload_id for r in pricing} == ok
    assert all(r.status in ("priced", "no_eligible_product") for r in pricing)


def test_cleaning_rules_do_not_split_lines_again(spark):
    inspected = uploads.inspect_uploads(_uploads(spark))
    tx = uploads.upload_transactions(inspected, uploads.upload_lines(inspected))
    plan = tx._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(_line#") == 1


def test_pricing_computes_the_panel_once(spark, small_dir):
    plan = upload_jobs.upload_pricing(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    assert "posexplode(" not in plan.toString()


def test_files_without_lines_or_with_repeated_and_blank_headers(spark):
    # Made-up files for the test.
    bodies = [b"\n\r\n", b",Quantity,Quantity,,StockCode\n1,2,3,4,A\n", None]
    rows = [(k, "made-up.csv", body) for k, body in enumerate(bodies)]
    files = spark.createDataFrame(rows, "upload_id bigint, file_name string, body binary")
    inspected = uploads.inspect_uploads(files)
    got = {r.upload_id: (r.status, r.missing, r.raw_rows) for r in inspected.collect()}
    assert got == {
        0: ("missing_columns", ["StockCode", "Quantity", "InvoiceDate", "UnitPrice"], 0),
        1: ("missing_columns", ["InvoiceDate", "UnitPrice"], 1),
        2: ("ok", [], None),
    }
    lines = uploads.upload_lines(inspected).collect()
    assert [(r.upload_id, r.StockCode, r.Quantity) for r in lines] == [(1, "A", "2")]
