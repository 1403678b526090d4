"""Jobs over an invoice-line export: cleaning, profile, panel and pricing.

Each job takes a session and the folder that holds the tables
(``invoice_lines.parquet`` and friends) and returns a DataFrame. Jobs that
the analysis writes out write to a fresh folder under the output root (see
:mod:`tillsight.session`) and return the table read back, so their result is
what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import OPTIONAL_COLUMNS, TRANSACTION_COLUMNS
from tillsight.operators import (
    cleaning,
    demand_review,
    features,
    price_tests,
    pricing,
    profile,
)
from tillsight.session import materialize, new_run_dir
from tillsight.sources.export import ORDER_COLUMN, read_invoice_lines

log = logging.getLogger(__name__)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines with their stored order."""
    return read_invoice_lines(spark, f"{data_dir}/invoice_lines.parquet")


def ordered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions carrying ``line_order`` for first-line choices."""
    return cleaning.transactions_from_raw(export_lines(spark, data_dir))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, lazily (not written)."""
    return ordered_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS)


def product_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days of the cleaned export, carrying line order."""
    return features.product_daily(ordered_transactions(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel (daily product dataset), lazily."""
    return features.daily_product_dataset(product_daily_table(spark, data_dir))


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with enough history and price movement, with their score."""
    return pricing.eligible_products(pricing.product_stats(panel(spark, data_dir)))


def write_table(df: DataFrame, path: str, sort: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    out = df.orderBy(*sort) if sort else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Cleaning


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write the cleaned lines, report sizes, return them."""
    raw = export_lines(spark, data_dir)
    written = write_table(
        cleaning.clean_transactions(raw), new_run_dir(spark, "transactions")
    )
    counts = cleaning.cleaning_counts(raw, written).first()
    log.info(
        "cleaned export: %s rows x %s columns -> %s rows x %s columns",
        counts.raw_rows,
        counts.raw_columns,
        counts.clean_rows,
        counts.clean_columns,
    )
    return written


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw export and of its cleaned lines."""
    raw = export_lines(spark, data_dir)
    return cleaning.cleaning_counts(raw, cleaning.clean_transactions(raw))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed lines with their reason, written to a quarantine table."""
    normalized = cleaning.normalize_lines(export_lines(spark, data_dir), keep=[ORDER_COLUMN])
    return write_table(cleaning.rejected_lines(normalized), new_run_dir(spark, "quarantine"))


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw invoice date text with the time it denotes."""
    return cleaning.parse_invoice_dates(export_lines(spark, data_dir))


def normalize_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw stock code text with its product code."""
    return cleaning.normalize_stock_codes(export_lines(spark, data_dir))


# Profile


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary row, written as the summary table."""
    return write_table(
        profile.sales_summary(transactions(spark, data_dir)), new_run_dir(spark, "summary")
    )


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per sales day."""
    return profile.daily_demand(transactions(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines counted in 50 equal-width price bins."""
    return profile.price_histogram(spark, transactions(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of line prices at 200 evenly spaced prices."""
    return profile.price_density(transactions(spark, data_dir))


def approx_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and exact lines per day."""
    return profile.approx_products_per_day(transactions(spark, data_dir))


# Panel


def product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and sales day with units, price, revenue and first texts."""
    return product_daily_table(spark, data_dir).select(*features.PRODUCT_DAILY_COLUMNS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, ISO week and weekend flag of every sales day."""
    return features.calendar_features(transactions(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand one and seven sales days earlier for every product-day."""
    return features.lag_features(product_daily_table(spark, data_dir))


def rolling_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of demand over the previous seven sales days."""
    return features.rolling_demand_stats(product_daily_table(spark, data_dir))


def daily_product_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel, written sorted by stock code then date, and read back."""
    return write_table(
        panel(spark, data_dir).select(*features.PANEL_COLUMNS),
        new_run_dir(spark, "daily_product_dataset"),
        sort=["stock_code", "date"],
    )


def minimal_export_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel from the four required columns alone, as if the export had no
    others: nothing counts as a cancellation, and codes stand in for texts."""
    path = f"{data_dir}/invoice_lines.parquet"
    lines = cleaning.transactions_from_raw(read_invoice_lines(spark, path, OPTIONAL_COLUMNS))
    dataset = features.daily_product_dataset(features.product_daily(lines))
    return dataset.select(*features.PANEL_COLUMNS)


def product_daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days with the days without sales filled in, and lags of both kinds."""
    return features.sales_calendar(product_daily_table(spark, data_dir))


def product_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales days per product before and after the warm-up drop."""
    return features.product_sales_days(product_daily_table(spark, data_dir))


# Pricing


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows, price std and mean demand per product."""
    return pricing.product_stats(panel(spark, data_dir))


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products eligible for elasticity modelling, with their score."""
    return eligible(spark, data_dir)


def focal_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring eligible product; fails when none is eligible."""
    return pricing.focal_product(eligible(spark, data_dir))


def elasticity_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of eligible products with log demand and log price."""
    p = panel(spark, data_dir)
    return pricing.elasticity_dataset(p, pricing.eligible_products(pricing.product_stats(p)))


def elasticity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product log-log demand fit; the price slope is the elasticity."""
    return pricing.elasticity_coefficients(elasticity_dataset(spark, data_dir)).drop("std_error")


def elasticity_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fitted log demand and demand of every elasticity row."""
    ds = elasticity_dataset(spark, data_dir)
    return pricing.elasticity_fitted(ds, pricing.elasticity_coefficients(ds))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated 5th and 95th percentile of each product's daily price."""
    return pricing.price_bounds(elasticity_dataset(spark, data_dir))


def approx_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 5th and 95th percentile of each product's daily price."""
    return pricing.approx_price_bounds(elasticity_dataset(spark, data_dir))


def modal_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent weekday, month and weekend flag per product."""
    return pricing.modal_scenario(elasticity_dataset(spark, data_dir))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty candidate prices per product between its price bounds."""
    ds = elasticity_dataset(spark, data_dir)
    return pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))


def revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted demand and revenue at every candidate price."""
    ds = elasticity_dataset(spark, data_dir)
    coefficients = pricing.elasticity_coefficients(ds)
    grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
    return pricing.revenue_curves(grid, coefficients).drop("elasticity")


def recommended_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended price per eligible product, lazily."""
    ds = elasticity_dataset(spark, data_dir)
    coefficients = pricing.elasticity_coefficients(ds)
    grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
    return pricing.recommended_prices(pricing.revenue_curves(grid, coefficients))


def recommended_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended prices, written as the recommendations table."""
    return write_table(
        recommended_prices_table(spark, data_dir), new_run_dir(spark, "recommendations")
    )


def price_update_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which eligible products to reprice, and their expected revenue gain,
    written as the price update table."""
    return _price_updates(materialize(product_daily(spark, data_dir), "product-daily"))


def _price_updates(daily: DataFrame) -> DataFrame:
    """The price update table of written product-days."""
    spark = daily.sparkSession
    dataset = features.daily_product_dataset(daily)
    ds = pricing.elasticity_dataset(
        dataset, pricing.eligible_products(pricing.product_stats(dataset))
    )
    coefficients = materialize(pricing.elasticity_coefficients(ds), "coefficients")
    scenario = pricing.modal_scenario(ds)
    grid = pricing.price_grid(pricing.price_bounds(ds), scenario)
    best = pricing.recommended_prices(pricing.revenue_curves(grid, coefficients))
    updates = pricing.price_updates(best, coefficients, scenario, daily)
    return write_table(updates, new_run_dir(spark, "price_updates"))


def price_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to test every proposed price, written as the test plan table."""
    daily = materialize(product_daily(spark, data_dir), "product-daily")
    plan = price_tests.price_test_plan(_price_updates(daily), daily)
    return write_table(plan, new_run_dir(spark, "price_test_plan"))


def elasticity_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products calling for lower or higher prices, and singular fits."""
    return pricing.elasticity_direction_counts(elasticity_coefficients(spark, data_dir))


def focal_dataset(panel: DataFrame) -> DataFrame:
    """Elasticity rows of the focal product of a panel.

    Its code is looked up first, so the job fails here when nothing is
    eligible, and the rows are found by a plain filter.
    """
    products = pricing.eligible_products(pricing.product_stats(panel))
    focal = pricing.focal_product(products).select("stock_code").first()
    is_focal = F.col("stock_code") == focal["stock_code"]
    return pricing.elasticity_dataset(panel.where(is_focal), products.where(is_focal))


def focal_fitted(ds: DataFrame) -> DataFrame:
    """The focal product's elasticity rows with fitted demand and its elasticity."""
    coefficients = pricing.elasticity_coefficients(ds)
    return pricing.elasticity_fitted(ds, coefficients).join(
        coefficients.select("stock_code", "elasticity"), on="stock_code"
    )


def focal_curve(ds: DataFrame) -> DataFrame:
    """The focal product's revenue curve and its elasticity."""
    coefficients = pricing.elasticity_coefficients(ds)
    grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
    return pricing.revenue_curves(grid, coefficients)


def focal_elasticity_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal product's elasticity rows with its elasticity, written."""
    fitted = focal_fitted(focal_dataset(panel(spark, data_dir)))
    return write_table(fitted, new_run_dir(spark, "elasticity_product_data"))


def focal_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal product's 60-point revenue curve, written."""
    curve = focal_curve(focal_dataset(panel(spark, data_dir))).drop("elasticity")
    return write_table(curve, new_run_dir(spark, "revenue_optimization_table"), sort=["step"])


def focal_optimal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal product's revenue-maximising candidate price."""
    return pricing.recommended_prices(focal_curve(focal_dataset(panel(spark, data_dir))))


def focal_curve_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifteen candidate prices of the focal product."""
    curve = focal_curve(focal_dataset(panel(spark, data_dir)))
    return curve.filter(F.col("step") < 15).select(
        "stock_code", "step", "unit_price", "predicted_demand", "revenue"
    )


# Reviews of past demand


def demand_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product-day without those that came back, written as the net
    demand table."""
    normalized = materialize(cleaning.normalize_lines(export_lines(spark, data_dir)), "lines")
    sold = cleaning.clean_lines(normalized, order=None)
    net = demand_review.demand_after_returns(sold, demand_review.returned_lines(normalized))
    return write_table(net, new_run_dir(spark, "net_demand"))


def promotion_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past promotions of every product with their effect on demand and revenue."""
    return demand_review.promotion_effects(product_daily(spark, data_dir))


def stockout_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells without sales that planners should check for stock-outs."""
    daily = materialize(product_daily(spark, data_dir), "product-daily")
    return demand_review.stockout_suspects(daily)
