"""Incremental maintenance of the sales tables as feed lines arrive.

The transactions and product-day tables hold whole sales days, in versions:
a batch of feed lines writes a new version of each day it touches and leaves
the others alone. Its commit record then names those days and the last
applied ``feed_seq``, which makes the new versions count. A run stopped at any
moment therefore still has every day's last committed version, and a restart
resumes after that ``feed_seq``.

The panel and recommendations hold whole products, in versions of their own: a
batch writes new versions of the products that it touches, with their own
commit record, and readers take each product from its newest version.

Late lines count on their own invoice day, so a batch may touch old days;
the product's later panel rows are then recomputed, since lags count sales
days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import LINE_KEY, TRANSACTION_COLUMNS
from tillsight.operators import cleaning, features, pricing, profile
from tillsight.plans import export_jobs
from tillsight.session import input_version, path_exists, resumable_run_dir, scratch_dir
from tillsight.sources.export import ORDER_COLUMN
from tillsight.sources.feed import read_line_feed
from tillsight.streaming import monitor_stream
from tillsight.streaming.feed_stream import (
    StreamTables,
    clean_lines_table,
    daily_demand_table,
    newest_versions,
    run_feed_stream,
    write_days,
)
from tillsight.streaming.monitor_stream import MonitorTables

OUTCOME_REJECTED = "rejected"
OUTCOME_IN_EXPORT = "in_export"
OUTCOME_REPEAT = "repeat"
OUTCOME_NEW = "new"
PANEL_REFRESH_COLUMNS = (
    "stock_code",
    "date",
    "quantity",
    "unit_price",
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_std_7",
)
RECOMMENDATION_COLUMNS = (
    "stock_code",
    "step",
    "unit_price",
    "predicted_demand",
    "revenue",
    "elasticity",
)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines from the data folder, conformed and ordered by feed_seq."""
    return read_line_feed(spark, f"{data_dir}/line_feed.parquet")


def _same_line(left: DataFrame, right: DataFrame, prefix: str) -> list:
    return [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in LINE_KEY]


def delivery_report(export_raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Outcome of every feed row: rejected, in_export, repeat or new.

    The export is first cut down to the lines that the feed holds too.
    """
    normalized = cleaning.normalize_lines(feed, keep=["feed_seq", "arrived_at"])
    valid = normalized.filter(F.col("reason").isNull())
    first = valid.groupBy(*LINE_KEY).agg(F.min("feed_seq").alias("_first"))
    first = first.select(*[F.col(c).alias(f"_f_{c}") for c in LINE_KEY], "_first")
    sold = cleaning.normalize_lines(export_raw).filter(F.col("reason").isNull()).select(*LINE_KEY)
    exported = (
        sold.join(first, on=_same_line(sold, first, "_f_"), how="left_semi")
        .distinct()
        .select(*[F.col(c).alias(f"_e_{c}") for c in LINE_KEY], F.lit(True).alias("_in_export"))
    )
    flagged = (
        valid.join(exported, on=_same_line(valid, exported, "_e_"), how="left")
        .join(first, on=_same_line(valid, first, "_f_"), how="inner")
    )
    outcome = (
        F.when(F.col("_in_export"), OUTCOME_IN_EXPORT)
        .when(F.col("feed_seq") > F.col("_first"), OUTCOME_REPEAT)
        .otherwise(OUTCOME_NEW)
    )
    kept = flagged.select("feed_seq", "arrived_at", outcome.alias("outcome"))
    rejected = normalized.filter(F.col("reason").isNotNull()).select(
        "feed_seq", "arrived_at", F.lit(OUTCOME_REJECTED).alias("outcome")
    )
    return kept.unionByName(rejected)


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every feed row: new, repeat, in export or rejected."""
    return delivery_report(export_jobs.export_lines(spark, data_dir), feed_lines(spark, data_dir))


@dataclass
class FeedTables:
    """Folders of the incrementally maintained tables."""

    root: str

    @property
    def transactions(self) -> str:
        return f"{self.root}/transactions"

    @property
    def product_daily(self) -> str:
        return f"{self.root}/product_daily"

    @property
    def panel(self) -> str:
        return f"{self.root}/panel"

    @property
    def recommendations(self) -> str:
        return f"{self.root}/recommendations"

    @property
    def products(self) -> str:
        return f"{self.root}/products"

    @property
    def day_sums(self) -> str:
        return f"{self.root}/day_sums"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"


COMMIT_SCHEMA = "batch bigint, last_feed_seq bigint, stage string, days array<date>"


LINES_STAGE = "lines"
PANEL_STAGE = "panel"


def _commits(spark: SparkSession, tables: FeedTables, stage: str) -> DataFrame:
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(tables.commits)
    return commits.filter(F.col("stage") == stage)


def _last_applied(spark: SparkSession, tables: FeedTables, stage: str) -> int | None:
    if not path_exists(spark, tables.commits):
        return None
    return _commits(spark, tables, stage).agg(F.max("last_feed_seq")).first()[0]


def _record_commit(
    spark: SparkSession, tables: FeedTables, last_seq: int, stage: str, days: list | None = None
) -> None:
    record = spark.createDataFrame([(last_seq, last_seq, stage, days or [])], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(tables.commits)


def current_table(spark: SparkSession, tables: FeedTables, path: str) -> DataFrame:
    """The transactions or product-day table at ``path`` as of the last commit."""
    versions = _commits(spark, tables, LINES_STAGE).select(
        "batch", F.explode("days").alias("date")
    )
    return newest_versions(spark.read.parquet(path), versions).drop("batch")


def _current_products(spark: SparkSession, tables: FeedTables, table: DataFrame) -> DataFrame:
    """Of each product in ``table``, the rows of its last committed version."""
    committed = _commits(spark, tables, PANEL_STAGE).select(F.col("last_feed_seq").alias("batch"))
    versions = spark.read.schema(PRODUCTS_SCHEMA).parquet(tables.products)
    versions = versions.join(committed, "batch", "left_semi")
    return newest_versions(table, versions, "stock_code").drop("batch")


def _write_products(
    spark: SparkSession, tables: FeedTables, touched: DataFrame, last_seq: int
) -> None:
    """Write new versions of the panel and recommendations of the given products.

    A product that is no longer eligible has a version without a recommendation.
    """
    version = f"batch={last_seq}"
    touched.select("stock_code").distinct().write.mode("overwrite").parquet(
        f"{tables.products}/{version}"
    )
    products = spark.read.schema("stock_code string").parquet(f"{tables.products}/{version}")
    daily = current_table(spark, tables, tables.product_daily)
    panel = features.daily_product_dataset(daily.join(products, "stock_code", "left_semi"))
    panel.write.mode("overwrite").parquet(f"{tables.panel}/{version}")
    fresh = spark.read.schema(panel.schema).parquet(f"{tables.panel}/{version}")
    eligible = pricing.eligible_products(pricing.product_stats(fresh))
    ds = pricing.elasticity_dataset(fresh, eligible)
    coefficients = pricing.elasticity_coefficients(ds)
    grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
    best = pricing.recommended_prices(pricing.revenue_curves(grid, coefficients))
    best.write.mode("overwrite").parquet(f"{tables.recommendations}/{version}")


def _write_version(
    spark: SparkSession, transactions: DataFrame, tables: FeedTables, last_seq: int
) -> None:
    """Write and commit a new version of all days in ``transactions``."""
    write_days(transactions, tables.transactions, last_seq)
    written = spark.read.schema(transactions.schema).parquet(
        f"{tables.transactions}/batch={last_seq}"
    )
    write_days(features.product_daily(written), tables.product_daily, last_seq)
    profile.day_sums(written).write.mode("overwrite").parquet(f"{tables.day_sums}/batch={last_seq}")
    days = [r["date"] for r in written.select("date").distinct().collect()]
    _record_commit(spark, tables, last_seq, LINES_STAGE, days)


def apply_feed(
    spark: SparkSession, export_raw: DataFrame, feed: DataFrame, tables: FeedTables
) -> int:
    """Apply all feed lines after the last commit, then refresh the panel and
    prices of the products they touched. Returns the last applied ``feed_seq``.

    The first call builds the tables from the export and commits -1. Lines and
    panel commit separately, so a stop between the two is caught up on the
    next call.
    """
    scratch_dir(spark)
    last = _last_applied(spark, tables, LINES_STAGE)
    if last is None:
        last = -1
        _write_version(spark, cleaning.transactions_from_raw(export_raw), tables, last)
    pending = feed.filter(F.col("feed_seq") > F.lit(last))
    newest = pending.agg(F.max("feed_seq")).first()[0]
    if newest is not None:
        last = newest
        _apply_batch(spark, pending.filter(F.col("feed_seq") <= F.lit(last)), tables, last)
    _refresh_panel(spark, feed, tables)
    return last


def _refresh_panel(spark: SparkSession, feed: DataFrame, tables: FeedTables) -> None:
    """Bring the panel and prices up to the last applied feed line."""
    lines_seq = _last_applied(spark, tables, LINES_STAGE)
    panel_seq = _last_applied(spark, tables, PANEL_STAGE)
    if panel_seq is not None and panel_seq >= lines_seq:
        return
    if panel_seq is None:
        touched = current_table(spark, tables, tables.product_daily)
    else:
        since = feed.filter(
            (F.col("feed_seq") > F.lit(panel_seq)) & (F.col("feed_seq") <= F.lit(lines_seq))
        )
        touched = cleaning.normalize_lines(since).filter(F.col("reason").isNull())
    _write_products(spark, tables, touched, lines_seq)
    _record_commit(spark, tables, lines_seq, PANEL_STAGE)


def _apply_batch(spark: SparkSession, batch: DataFrame, tables: FeedTables, last_seq: int) -> None:
    normalized = cleaning.normalize_lines(batch, keep=["feed_seq", ORDER_COLUMN]).checkpoint()
    rejected = normalized.filter(F.col("reason").isNotNull()).select(
        "feed_seq", *LINE_KEY, "invoice_date_text", "reason"
    )
    rejected.write.mode("overwrite").parquet(f"{tables.quarantine}/batch={last_seq}")
    new_lines = cleaning.clean_lines(normalized.drop("feed_seq"))
    days = [r["date"] for r in new_lines.select("date").distinct().collect()]
    old = current_table(spark, tables, tables.transactions).filter(F.col("date").isin(days))
    merged = (
        old.select(*LINE_KEY, ORDER_COLUMN)
        .unionByName(new_lines.select(*LINE_KEY, ORDER_COLUMN))
        .groupBy(*LINE_KEY)
        .agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN))
    )
    merged = merged.withColumns(
        {"revenue": F.col("quantity") * F.col("unit_price"), "date": F.to_date("invoice_ts")}
    )
    _write_version(spark, merged, tables, last_seq)


def _tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """The maintained tables of this export, with every feed line applied.

    The folder belongs to the export's present content. A call finds the
    tables of earlier ones, in this application or a stopped one, and applies
    what has arrived since.
    """
    root = resumable_run_dir(spark, "feed_tables", f"{data_dir}/invoice_lines.parquet")
    tables = FeedTables(root)
    export = export_jobs.export_lines(spark, data_dir)
    apply_feed(spark, export, feed_lines(spark, data_dir), tables)
    return tables


def feed_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions of export plus feed, maintained incrementally."""
    tables = _tables(spark, data_dir)
    return current_table(spark, tables, tables.transactions).select(*TRANSACTION_COLUMNS)


def feed_product_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days of export plus feed, upserted per touched day."""
    tables = _tables(spark, data_dir)
    return current_table(spark, tables, tables.product_daily).select(
        *features.PRODUCT_DAILY_COLUMNS
    )


# Stored layouts of the product tables, so that a table with no rows reads.
PRODUCTS_SCHEMA = "stock_code string, batch bigint"
PANEL_TABLE_SCHEMA = (
    "date date, stock_code string, quantity double, unit_price double, revenue double, "
    "description string, country string, day_of_week int, month int, week_of_year int, "
    "is_weekend int, lag_1 double, lag_7 double, rolling_mean_7 double, "
    "rolling_std_7 double, batch bigint"
)
RECOMMENDATION_TABLE_SCHEMA = (
    "stock_code string, step int, unit_price double, predicted_demand double, "
    "revenue double, elasticity double, batch bigint"
)


def panel_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The panel as of the last commit."""
    table = spark.read.schema(PANEL_TABLE_SCHEMA).parquet(tables.panel)
    return _current_products(spark, tables, table)


def recommendation_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The recommended prices as of the last commit."""
    table = spark.read.schema(RECOMMENDATION_TABLE_SCHEMA).parquet(tables.recommendations)
    return _current_products(spark, tables, table)


def feed_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel after the feed, refreshed for changed products."""
    return panel_table(spark, _tables(spark, data_dir)).select(*PANEL_REFRESH_COLUMNS)


def feed_recommended_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended prices after the feed, refreshed for changed products."""
    return recommendation_table(spark, _tables(spark, data_dir)).select(*RECOMMENDATION_COLUMNS)


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales summary of export plus feed, from sums kept for each sales day.

    A batch of the feed renews the sums of the days that it touches; the products
    come from the small table of product versions.
    """
    tables = _tables(spark, data_dir)
    sums = current_table(spark, tables, tables.day_sums)
    products = spark.read.schema(PRODUCTS_SCHEMA).parquet(tables.products)
    return profile.summary_of_days(sums, products)


def _run_stream(spark: SparkSession, data_dir: str, tables, **options) -> None:
    """Bring the tables of a feed stream up to all files of the line feed.

    The table is one file or a folder of them. A stream takes a single file only
    from a pattern, so its path is given as one.
    """
    schema = spark.read.parquet(f"{data_dir}/line_feed.parquet").schema
    path = f"{data_dir}/line_feed.parque[t]"
    run_feed_stream(spark, path, schema, tables, files_per_batch=None, **options)


def _stream_tables(spark: SparkSession, data_dir: str) -> StreamTables:
    """Tables of the feed stream; a stopped stream goes on from its checkpoint."""
    scratch_dir(spark)
    path = f"{data_dir}/line_feed.parquet"
    tables = StreamTables(resumable_run_dir(spark, "feed_stream", path))
    _run_stream(spark, data_dir, tables)
    return tables


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid feed lines with the first feed_seq that delivered them."""
    return clean_lines_table(spark, _stream_tables(spark, data_dir))


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and clean lines per invoice day, maintained by the feed stream."""
    return daily_demand_table(spark, _stream_tables(spark, data_dir))


def live_demand_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and expected demand and revenue of every product-day that the feed
    touched, kept current as feed lines stream in.

    The tables belong to the present export and feed; a stopped stream goes on.
    """
    scratch_dir(spark)
    feed = f"{data_dir}/line_feed.parquet"
    # The name belongs to the layout of the tables: others are not continued.
    name = f"monitor_short_lines-{input_version(spark, feed)}"
    tables = MonitorTables(resumable_run_dir(spark, name, f"{data_dir}/invoice_lines.parquet"))
    export = cleaning.normalize_lines(export_jobs.export_lines(spark, data_dir))
    monitor_stream.start_monitor(export.where("reason is null"), tables)
    _run_stream(spark, data_dir, tables, process=monitor_stream.process_batch)
    return monitor_stream.monitor_table(spark, tables)
