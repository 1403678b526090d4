"""Actual against expected demand, kept current while feed lines stream in.

The expectation comes from a demand model that is fitted to the export once and
kept; feed lines never change it. Three tables grow by one version for each
micro-batch:

* ``lines``: the lines that were not known before, by invoice day. Only the days
  that a batch touches are read to tell new lines from known ones. Of each line,
  the columns that are added up are kept, and one digest of all others.
* ``sums``: what the new lines add to each product-day. A product-day is the sum
  over all versions, so lines already counted are not read again.
* ``monitor``: all monitored days of the products that the batch touches. A late
  line also changes the expectation for the product's later days. A reader takes
  each product from its newest version, so untouched products are not rewritten.

A version is a function of the earlier ones and the batch, so a batch that is
repeated after a stop replaces its own version and doubles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import LINE_KEY, NUMERIC_FEATURES
from tillsight.operators import cleaning, features
from tillsight.operators.forecast import (
    LinearDemandModel,
    fit_linear_demand,
    linear_fit_table,
    time_split,
)
from tillsight.session import materialize, path_exists
from tillsight.sources.feed import conform_feed
from tillsight.streaming.feed_stream import newest_versions, write_days

MONITOR_COLUMNS = (
    "stock_code",
    "date",
    "quantity",
    "unit_price",
    "revenue",
    "expected_quantity",
    "expected_revenue",
)
# Layouts of the stored tables, so that a table without rows can be read.
LINES_SCHEMA = (
    "stock_code string, quantity double, unit_price double, others binary, "
    "batch bigint, date date"
)
SUMS_SCHEMA = (
    "stock_code string, date date, quantity double, prices double, revenue double, "
    "lines bigint, batch bigint"
)
EXPORT_BATCH = -1
SUMMED_COLUMNS = ("stock_code", "quantity", "unit_price")
SHORT_LINE = (*SUMMED_COLUMNS, "others", "date")


@dataclass
class MonitorTables:
    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def sums(self) -> str:
        return f"{self.root}/sums"

    @property
    def monitor(self) -> str:
        return f"{self.root}/monitor"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _short_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines, with a digest in place of the columns that are only compared.

    Removing repeats, sorting by day and finding known lines all hold many lines in
    a task, so they should be short. JSON names its fields, so lines that differ in
    any column have different texts, nulls included.
    """
    compared = F.struct(*[c for c in LINE_KEY if c not in SUMMED_COLUMNS])
    others = F.to_json(compared, {"ignoreNullFields": "true"})
    return lines.select(
        *SUMMED_COLUMNS,
        F.unhex(F.md5(others)).alias("others"),
        F.to_date("invoice_ts").alias("date"),
    ).distinct()


def _add_lines(lines: DataFrame, tables: MonitorTables, batch: int) -> DataFrame:
    """Write new lines and what they add to their product-days; return the latter."""
    spark = lines.sparkSession
    write_days(lines, tables.lines, batch)
    written = spark.read.schema(LINES_SCHEMA).parquet(tables.lines).where(F.col("batch") == batch)
    sums = written.groupBy("stock_code", "date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("prices"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count("*").alias("lines"),
    )
    sums.write.mode("overwrite").parquet(f"{tables.sums}/batch={batch}")
    return _sums(spark, tables).where(F.col("batch") == batch)


def _sums(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    return spark.read.schema(SUMS_SCHEMA).parquet(tables.sums)


def _product_days(sums: DataFrame) -> DataFrame:
    """Product-days from what all versions add to them, with ``fed``: whether the
    feed had a line for them."""
    return sums.groupBy("stock_code", "date").agg(
        F.sum("quantity").alias("quantity"),
        (F.sum("prices") / F.sum("lines")).alias("unit_price"),
        F.sum("revenue").alias("revenue"),
        (F.max("batch") > EXPORT_BATCH).alias("fed"),
    )


def start_monitor(lines: DataFrame, tables: MonitorTables) -> None:
    """Take in the export's normalised valid lines and fit the model, unless done."""
    if path_exists(lines.sparkSession, f"{tables.model}/_SUCCESS"):
        return
    sums = _add_lines(_short_lines(lines), tables, EXPORT_BATCH)
    panel = materialize(features.feature_panel(_product_days(sums)), "monitor-panel")
    train = time_split(panel).where("is_train")
    linear_fit_table(fit_linear_demand(train)).write.mode("overwrite").parquet(tables.model)


def _model(spark: SparkSession, tables: MonitorTables) -> LinearDemandModel:
    terms = spark.read.parquet(tables.model)
    # One row for each feature, and one for products without an intercept.
    fixed = {r["term"]: r["value"] for r in terms.where("term != 'intercept'").collect()}
    intercepts = terms.where("term = 'intercept'").select(
        "stock_code", F.col("value").alias("intercept")
    )
    unseen = fixed["unseen_intercept"]
    return LinearDemandModel({f: fixed[f] for f in NUMERIC_FEATURES}, intercepts, unseen)


def process_batch(batch: DataFrame, number: int, tables: MonitorTables) -> None:
    """Take in one micro-batch and write the monitor rows of the products it touches."""
    spark = batch.sparkSession
    valid = cleaning.normalize_lines(conform_feed(batch)).where("reason is null")
    arrived = materialize(_short_lines(valid), "arrived-lines")
    days = [r[0] for r in arrived.select("date").distinct().collect()]
    known = (
        spark.read.schema(LINES_SCHEMA)
        .parquet(tables.lines)
        .where((F.col("batch") < number) & F.col("date").isin(days))
        .select(*[F.col(c).alias(f"_{c}") for c in SHORT_LINE])
    )
    same = [arrived[c].eqNullSafe(known[f"_{c}"]) for c in SHORT_LINE]
    added = _add_lines(arrived.join(known, same, "left_anti"), tables, number)

    sums = _sums(spark, tables).where(F.col("batch") <= number)
    touched = added.select("stock_code").distinct()
    panel = features.feature_panel(_product_days(sums.join(touched, "stock_code", "left_semi")))
    model = _model(spark, tables)
    scored = panel.where("fed").join(model.intercepts, "stock_code", "left")
    intercept = F.coalesce("intercept", F.lit(model.unseen_intercept), F.lit(0.0))
    expected = F.greatest(model.prediction(intercept), F.lit(0.0))
    monitored = scored.withColumn("expected_quantity", expected).withColumn(
        "expected_revenue", F.col("unit_price") * F.col("expected_quantity")
    )
    monitored.select(*MONITOR_COLUMNS).write.mode("overwrite").parquet(
        f"{tables.monitor}/batch={number}"
    )


def monitor_table(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """The monitor as of the last finished micro-batch."""
    rows = spark.read.parquet(tables.monitor)
    return newest_versions(rows, rows, "stock_code").select(*MONITOR_COLUMNS)
