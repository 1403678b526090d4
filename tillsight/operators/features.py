"""Per-product daily panel: aggregates, calendar, lag and rolling features.

A product-day has at most one row, so once lines are aggregated to product
days a product's history is bounded by the number of calendar days, however
many lines its busiest days carry. All windows partition by product (and any
outer keys, such as an upload) and order by day; they share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.functions import calendar_columns
from tillsight.sources.export import ORDER_COLUMN

PRODUCT_DAILY_COLUMNS = (
    "date",
    "stock_code",
    "quantity",
    "unit_price",
    "revenue",
    "description",
    "country",
)
CALENDAR_COLUMNS = ("day_of_week", "month", "week_of_year", "is_weekend")
LAG_COLUMNS = ("lag_1", "lag_7")
ROLLING_COLUMNS = ("rolling_mean_7", "rolling_std_7")
PANEL_COLUMNS = PRODUCT_DAILY_COLUMNS + CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS


def product_daily(
    transactions: DataFrame,
    keys: Sequence[str] = (),
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """One row per product and sales day: units, mean price, revenue, first
    description and country.

    The price is the unweighted mean of the day's line prices. Description and
    country come from the day's first line by ``order``; when the source has
    no such column the product code stands in. The aggregate runs partially
    before the shuffle, so a product that dominates the lines sends at most one
    row per day from each map task.
    """
    first = F.min_by(F.struct("description", "country"), F.col(order))
    daily = transactions.groupBy(*keys, "stock_code", "date").agg(
        F.sum("quantity").alias("quantity"),
        F.avg("unit_price").alias("unit_price"),
        F.sum("revenue").alias("revenue"),
        first.alias("_first"),
    )
    return daily.select(
        *keys,
        "date",
        "stock_code",
        "quantity",
        "unit_price",
        "revenue",
        F.coalesce(F.col("_first.description"), F.col("stock_code")).alias("description"),
        F.coalesce(F.col("_first.country"), F.col("stock_code")).alias("country"),
    )


def calendar_features(transactions: DataFrame) -> DataFrame:
    """Calendar fields of every distinct sales day."""
    days = transactions.select("date").distinct()
    return days.select("date", *[c.alias(n) for n, c in calendar_columns("date").items()])


def _product_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "stock_code").orderBy("date")


def lag_columns(keys: Sequence[str] = ()) -> dict[str, Column]:
    """Quantity one and seven sales days earlier, in the product's own days."""
    w = _product_window(keys)
    return {f"lag_{k}": F.lag("quantity", k).over(w) for k in DEFAULTS.lags}


def rolling_columns(keys: Sequence[str] = ()) -> dict[str, Column]:
    """Mean and sample std of the previous seven sales days, current excluded.

    Null while fewer than two earlier days exist. A row frame counts sales
    days, not calendar days.
    """
    size = DEFAULTS.rolling_window
    frame = _product_window(keys).rowsBetween(-size, -1)
    enough = F.count("quantity").over(frame) >= DEFAULTS.rolling_min_periods
    return {
        f"rolling_mean_{size}": F.when(enough, F.avg("quantity").over(frame)),
        f"rolling_std_{size}": F.when(enough, F.stddev_samp("quantity").over(frame)),
    }


def lag_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each product-day with its lagged demand; warm-up rows kept."""
    return daily.select(*keys, "stock_code", "date", "quantity", *[
        c.alias(n) for n, c in lag_columns(keys).items()
    ])


def rolling_demand_stats(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each product-day with its rolling demand mean and std; warm-up kept."""
    return daily.select(*keys, "stock_code", "date", "quantity", *[
        c.alias(n) for n, c in rolling_columns(keys).items()
    ])


def feature_panel(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Product-days with calendar, lag and rolling features, without each
    product's first seven sales days. All columns of ``daily`` are kept.

    Calendar fields are computed from the day in place, which gives the same
    values as joining the calendar table without a join.
    """
    cal = calendar_columns("date")
    feats = {**lag_columns(keys), **rolling_columns(keys)}
    panel = daily.select(
        "*",
        *[cal[n].alias(n) for n in CALENDAR_COLUMNS],
        *[c.alias(n) for n, c in feats.items()],
    )
    return panel.filter(
        F.col("lag_1").isNotNull()
        & F.col("lag_7").isNotNull()
        & F.col("rolling_mean_7").isNotNull()
    )


def daily_product_dataset(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The modelling panel: ``feature_panel`` of whole product-days."""
    return feature_panel(daily.select(*keys, *PRODUCT_DAILY_COLUMNS), keys)


def calendar_days(daily: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every calendar day of each product from its first sales day to the last
    day of any product: quantity (0 without sales), demand one and seven sales days
    earlier, and the columns in ``carry`` as on that day or else the last sales day.

    Each sales day is repeated for the days without sales that follow it, so
    no calendar is joined.
    """
    w = _product_window(())
    last_day = daily.agg(F.max("date")).scalar()
    lags = [F.lag("quantity", k).over(w).alias(f"_back_{k}") for k in (1, 6, 7)]
    until = F.coalesce(F.date_sub(F.lead("date").over(w), 1), last_day)
    sold = daily.select(
        "stock_code",
        F.col("date").alias("_sold_on"),
        "quantity",
        *carry,
        until.alias("_until"),
        *lags,
    )
    days = sold.withColumn("date", F.explode(F.sequence("_sold_on", "_until")))
    on_day = F.col("date") == F.col("_sold_on")
    return days.select(
        "stock_code",
        "date",
        on_day.alias("is_sales_day"),
        F.when(on_day, F.col("quantity")).otherwise(0.0).alias("quantity"),
        *carry,
        F.when(on_day, F.col("_back_1")).otherwise(F.col("quantity")).alias("sales_lag_1"),
        F.when(on_day, F.col("_back_7")).otherwise(F.col("_back_6")).alias("sales_lag_7"),
    )


def sales_calendar(daily: DataFrame) -> DataFrame:
    """Every calendar day of each product, with demand lags in calendar days and
    in sales days."""
    w = _product_window(())
    return calendar_days(daily).select(
        "stock_code",
        "date",
        "is_sales_day",
        "quantity",
        F.lag("quantity", 1).over(w).alias("calendar_lag_1"),
        F.lag("quantity", 7).over(w).alias("calendar_lag_7"),
        "sales_lag_1",
        "sales_lag_7",
    )


def product_sales_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per product: sales days, first and last day, and rows left in the panel.

    Panel rows follow from the warm-up rule: every sales day after the
    seventh stays, so the count needs no second pass over the panel.
    """
    warmup = max(DEFAULTS.lags)
    stats = daily.groupBy(*keys, "stock_code").agg(
        F.count(F.lit(1)).alias("sales_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return stats.withColumn(
        "panel_rows", F.greatest(F.col("sales_days") - warmup, F.lit(0)).cast("bigint")
    )
