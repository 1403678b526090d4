"""Jobs over uploaded files: each upload is analysed on its own, in one plan.

Every per-upload result is keyed by ``upload_id``, so thousands of uploads run
as one distributed job: the same operators as the export jobs, with the
upload as an outer grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import TRANSACTION_COLUMNS
from tillsight.operators import features, forecast, pricing, profile, uploads
from tillsight.session import materialize
from tillsight.sources.uploads import read_uploads

KEYS = ("upload_id",)
PRICED = "priced"
NO_ELIGIBLE = "no_eligible_product"
# What the pricing branch reads of the panel.
PRICING_COLUMNS = (
    "stock_code",
    "date",
    "quantity",
    "unit_price",
    "day_of_week",
    "month",
    "is_weekend",
)


def inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload with its status, header positions and lines."""
    return uploads.inspect_uploads(read_uploads(spark, f"{data_dir}/uploads.parquet"))


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    ins = inspected(spark, data_dir)
    return uploads.upload_transactions(ins, uploads.upload_lines(ins))


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, missing columns and line counts before and after cleaning."""
    ins = inspected(spark, data_dir)
    clean = uploads.upload_transactions(ins, uploads.upload_lines(ins))
    counts = clean.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_clean"))
    joined = ins.join(counts, on="upload_id", how="left")
    return joined.select(
        "upload_id",
        "file_name",
        "status",
        "missing",
        "raw_rows",
        F.when(F.col("status") == uploads.STATUS_OK, F.coalesce(F.col("_clean"), F.lit(0)))
        .cast("bigint")
        .alias("clean_rows"),
    )


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of each readable upload, fields by header name."""
    return uploads.upload_lines(inspected(spark, data_dir))


def upload_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of each valid upload."""
    return _transactions(spark, data_dir).select(*KEYS, *TRANSACTION_COLUMNS)


def upload_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary tiles of every valid upload."""
    return profile.sales_summary(_transactions(spark, data_dir), keys=KEYS)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_daily(_transactions(spark, data_dir), keys=KEYS)


def upload_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days within each valid upload."""
    return _daily(spark, data_dir)


def pricing_per_upload(ok: DataFrame, daily: DataFrame) -> DataFrame:
    """The pricing branch inside each upload: focal product, its elasticity
    and revenue-maximising price; uploads without an eligible product get a
    status and nulls."""
    # Statistics, fit, price range and scenario all read the panel. Writing it saves
    # parsing and cleaning every file again for each of them.
    panel = materialize(
        features.daily_product_dataset(daily, keys=KEYS).select(*KEYS, *PRICING_COLUMNS),
        "upload-panel",
    )
    eligible = pricing.eligible_products(pricing.product_stats(panel, keys=KEYS))
    focal = pricing.focal_per_key(eligible, KEYS)
    ds = pricing.elasticity_dataset(panel, focal, keys=KEYS)
    coefficients = pricing.elasticity_coefficients(ds, keys=KEYS)
    grid = pricing.price_grid(
        pricing.price_bounds(ds, keys=KEYS), pricing.modal_scenario(ds, keys=KEYS), keys=KEYS
    )
    best = pricing.recommended_prices(
        pricing.revenue_curves(grid, coefficients, keys=KEYS), keys=KEYS
    )
    joined = ok.select("upload_id").join(best, on="upload_id", how="left")
    return joined.select(
        "upload_id",
        F.when(F.col("stock_code").isNotNull(), F.lit(PRICED))
        .otherwise(F.lit(NO_ELIGIBLE))
        .alias("status"),
        F.col("stock_code").alias("focal_product"),
        "elasticity",
        "step",
        F.col("unit_price").alias("optimal_price"),
        F.col("predicted_demand").alias("optimal_demand"),
        F.col("revenue").alias("optimal_revenue"),
    )


def upload_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal product, elasticity and best price within each valid upload."""
    ins = inspected(spark, data_dir)
    ok = ins.filter(F.col("status") == uploads.STATUS_OK)
    return pricing_per_upload(ok, _daily(spark, data_dir))


def upload_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE, R-squared and rank per upload for the linear demand
    model and the last-value baseline, each upload split and fitted on its
    own. Uploads whose panel is empty have no rows."""
    panel = features.daily_product_dataset(_daily(spark, data_dir), keys=KEYS)
    split = forecast.time_split_within(panel, KEYS)
    train = split.filter(F.col("is_train"))
    test = split.filter(~F.col("is_train"))
    scored = forecast.linear_forecast_within(train, test, KEYS).withColumn(
        "pred_last_value", F.greatest(F.col("lag_1"), F.lit(0.0))
    )
    return forecast.forecast_metrics_within(
        scored,
        {forecast.LINEAR: f"pred_{forecast.LINEAR}", forecast.LAST_VALUE: "pred_last_value"},
        KEYS,
    )


def upload_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload page's result for every file: validation, summary tiles
    and the priced focal product, each upload's figures kept apart."""
    intake = upload_intake(spark, data_dir)
    summaries = upload_summaries(spark, data_dir)
    priced = upload_pricing(spark, data_dir).withColumnRenamed("status", "pricing_status")
    return intake.join(summaries, on="upload_id", how="left").join(
        priced, on="upload_id", how="left"
    )
