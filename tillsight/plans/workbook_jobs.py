"""Jobs over shops' Excel workbooks, each cleaned on its own in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import TRANSACTION_COLUMNS
from tillsight.operators import pricing, workbooks
from tillsight.plans.export_jobs import transactions, write_table
from tillsight.session import materialize, new_run_dir
from tillsight.sources.workbooks import decode_workbooks, read_workbooks


def clean_workbooks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned lines of every readable workbook, the other workbooks with the
    reason, written as the workbook problems table)."""
    books = read_workbooks(spark, f"{data_dir}/workbooks.parquet")
    rows = materialize(decode_workbooks(books), "workbook-rows")
    named = workbooks.workbook_problems(rows).join(
        books.select("workbook_id", "file_name"), "workbook_id"
    )
    problems = write_table(named, new_run_dir(spark, "workbook_problems"))
    return workbooks.workbook_transactions(workbooks.workbook_lines(rows)), problems


def workbook_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of each valid workbook."""
    return clean_workbooks(spark, data_dir)[0].select("workbook_id", *TRANSACTION_COLUMNS)


def shop_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our weekly price of each product against other shops' workbooks. A workbook
    that was delivered again counts once."""
    lines, _ = clean_workbooks(spark, data_dir)
    books = read_workbooks(spark, f"{data_dir}/workbooks.parquet")
    shops = books.groupBy(F.sha2("body", 256)).agg(F.min("workbook_id").alias("workbook_id"))
    others = lines.join(shops.select("workbook_id"), "workbook_id").withColumnRenamed(
        "workbook_id", "shop"
    )
    return pricing.shop_price_comparison(transactions(spark, data_dir), others)
