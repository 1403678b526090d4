"""Profile of cleaned sales: summary figures, daily demand, price distribution.

Price distributions are computed from counts per distinct price, so the work
after the first aggregate scales with the number of distinct prices, not with
the number of lines. Scalars such as the price range enter as scalar
subqueries, which keeps each query one lazy plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS

SUMMARY_COLUMNS = (
    "transactions",
    "unique_products",
    "date_start",
    "date_end",
    "total_units",
    "total_revenue",
    "average_price",
)


def sales_summary(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Line count, distinct products, date range, units, revenue and the
    unweighted mean price, per ``keys`` group (one row without keys)."""
    return transactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("date_start"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("date_end"),
        F.sum("quantity").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("unit_price").alias("average_price"),
    )


def day_sums(transactions: DataFrame) -> DataFrame:
    """What each sales day adds to the summary. Sums of different days can be
    kept apart and added up by ``summary_of_days``."""
    return transactions.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("unit_price").alias("prices"),
    )


def summary_of_days(sums: DataFrame, products: DataFrame) -> DataFrame:
    """The ``sales_summary`` of lines with these ``day_sums`` and stock codes."""
    return sums.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("transactions"),
        products.agg(F.count_distinct("stock_code")).scalar().alias("unique_products"),
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("date_start"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("date_end"),
        F.sum("units").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("prices"), F.sum("lines")).alias("average_price"),
    )


def daily_demand(transactions: DataFrame) -> DataFrame:
    """Total units sold per sales day."""
    return transactions.groupBy("date").agg(F.sum("quantity").alias("quantity"))


def approx_products_per_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per day (HyperLogLog++) and exact lines.

    The sketch keeps memory per day fixed however large the day is.
    """
    return transactions.groupBy("date").agg(
        F.approx_count_distinct("stock_code", rsd).alias("products"),
        F.count(F.lit(1)).alias("lines"),
    )


def _price_counts(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("unit_price").agg(F.count(F.lit(1)).alias("_n"))


def _price_range(counts: DataFrame):
    """Lowest and highest price, from one scalar subquery."""
    bounds = counts.agg(
        F.struct(F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi"))
    ).scalar()
    return bounds["lo"], bounds["hi"]


def price_histogram(
    spark: SparkSession, transactions: DataFrame, bins: int = DEFAULTS.histogram_bins
) -> DataFrame:
    """Line counts in equal-width price bins between the lowest and highest
    price; the last bin is closed on the right; empty bins are listed.

    With a single distinct price there is one bin holding every line.
    """
    counts = _price_counts(transactions)
    lo, hi = _price_range(counts)
    width = (hi - lo) / F.lit(float(bins))
    index = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("unit_price") - lo) / width) + 1, F.lit(bins))
    )
    per_bin = counts.groupBy(index.cast("int").alias("bin")).agg(F.sum("_n").alias("lines"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    all_bins = all_bins.filter(F.when(hi == lo, F.col("bin") == 1).otherwise(hi.isNotNull()))
    b = F.col("bin")
    return all_bins.join(per_bin, on="bin", how="left").select(
        "bin",
        F.when(hi == lo, lo).otherwise(lo + (b - 1) * width).alias("lower"),
        F.when((hi == lo) | (b == bins), hi).otherwise(lo + b * width).alias("upper"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def price_density(
    transactions: DataFrame, points: int = DEFAULTS.density_points
) -> DataFrame:
    """Gaussian kernel density of line prices at evenly spaced prices.

    Bandwidth is the sample std times n^(-1/5). Each distinct price adds its
    weighted kernel to every grid point, so the work is distinct prices times
    grid points. No rows when all prices are equal.
    """
    counts = _price_counts(transactions)
    stats = counts.agg(
        F.struct(
            F.min("unit_price").alias("lo"),
            F.max("unit_price").alias("hi"),
            F.sum("_n").alias("n"),
            (F.sum(F.col("_n") * F.col("unit_price")) / F.sum("_n")).alias("mean"),
        )
    ).scalar()
    lo, hi, n, mean = stats["lo"], stats["hi"], stats["n"], stats["mean"]
    var = counts.agg(
        F.try_divide(
            F.sum(F.col("_n") * (F.col("unit_price") - mean) * (F.col("unit_price") - mean)),
            F.sum("_n") - 1,
        )
    ).scalar()
    h = F.sqrt(var) * F.pow(n.cast("double"), F.lit(-0.2))
    last = points - 1
    grid = counts.filter(hi > lo).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(last)))
    )
    x = lo + F.col("step") * (hi - lo) / F.lit(float(last))
    z = F.try_divide(x - F.col("unit_price"), h)
    kernel = F.col("_n") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    per_step = grid.groupBy("step").agg(F.sum(kernel).alias("_k"))
    return per_step.select(
        F.col("step").cast("int").alias("step"),
        (lo + F.col("step") * (hi - lo) / F.lit(float(last))).alias("unit_price"),
        F.try_divide("_k", n * h).alias("density"),
    )
