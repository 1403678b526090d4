"""Daily demand plans for the days after the data end.

The plan counts calendar days: days without sales are days of zero demand, so
a forecast is the expected number of units per calendar day. Each planned day
enters the lags and rolling figures of the days after it. A product's plan
depends on its last seven days only and is a fold over them, one row per
product, so the plan needs no Python and no further exchange.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.functions import calendar_columns
from tillsight.operators import features
from tillsight.operators.forecast import LinearDemandModel, fit_linear_demand

PLAN_FIGURES = ("forecast", "actual", "last_week")


def calendar_panel(daily: DataFrame) -> DataFrame:
    """Every calendar day of each product with the forecast features, in which
    lags and rolling figures count calendar days. They are null where they would
    reach back beyond a product's first sales day."""
    size = DEFAULTS.rolling_window
    w = Window.partitionBy("stock_code").orderBy("date")
    frame = w.rowsBetween(-size, -1)
    lags = {f"lag_{k}": F.lag("quantity", k).over(w) for k in DEFAULTS.lags}
    whole = F.count("quantity").over(frame) == size
    rolling = {
        f"rolling_mean_{size}": F.when(whole, F.avg("quantity").over(frame)),
        f"rolling_std_{size}": F.when(whole, F.stddev_samp("quantity").over(frame)),
    }
    return features.calendar_days(daily, carry=["unit_price"]).select(
        "stock_code",
        "date",
        "quantity",
        "unit_price",
        *[c.alias(n) for n, c in {**calendar_columns(), **lags, **rolling}.items()],
    )


def warmed_up(panel: DataFrame) -> DataFrame:
    """The days of ``calendar_panel`` that have all features."""
    return panel.where(F.col(f"rolling_mean_{DEFAULTS.rolling_window}").isNotNull())


def _rolling(recent: Column) -> tuple[Column, Column]:
    """Mean and sample standard deviation of an array of numbers."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    size = DEFAULTS.rolling_window
    mean = total(recent) / size
    return mean, F.sqrt(total(F.transform(recent, lambda x: (x - mean) * (x - mean))) / (size - 1))


def demand_plan(
    panel: DataFrame, model: LinearDemandModel, days: int = DEFAULTS.plan_days
) -> DataFrame:
    """Expected demand of every product on each of the ``days`` after the latest
    date of ``panel``, at the product's last price.

    ``panel`` comes from ``calendar_panel``, and ``model`` was fitted to its days
    with all features; products without such days are not planned. Forecasts
    below zero count as zero, also in the figures of later days.
    """
    size = DEFAULTS.rolling_window
    last_day = panel.agg(F.max("date")).scalar()
    # One row per product and day, so at most ``size`` rows are collected.
    recent = (
        panel.where(F.col("date") > F.date_sub(last_day, size))
        .groupBy("stock_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "quantity"))).alias("_recent"),
            F.max_by("unit_price", "date").alias("unit_price"),
            F.max("date").alias("_last_day"),
        )
        .join(model.intercepts, "stock_code")
    )

    def with_forecast(known: Column, day: Column) -> Column:
        mean, deviation = _rolling(F.slice(known, -size, size))
        values = {
            "unit_price": F.col("unit_price"),
            **calendar_columns(day),
            **{f"lag_{k}": F.element_at(known, -k) for k in DEFAULTS.lags},
            f"rolling_mean_{size}": mean,
            f"rolling_std_{size}": deviation,
        }
        forecast = F.greatest(model.prediction(F.col("intercept"), values), F.lit(0.0))
        return F.concat(known, F.array(forecast))

    ahead = F.sequence(F.date_add("_last_day", 1), F.date_add("_last_day", days))
    quantities = F.aggregate(ahead, F.col("_recent.quantity"), with_forecast)
    planned = F.arrays_zip(ahead.alias("date"), F.slice(quantities, size + 1, days).alias("forecast"))
    return recent.select("stock_code", "unit_price", F.inline(planned)).select(
        "stock_code", "date", "unit_price", "forecast"
    )


def plan_backtest(
    panel: DataFrame, plans: int = DEFAULTS.tested_plans, days: int = DEFAULTS.plan_days
) -> DataFrame:
    """Past demand plans against what then sold: one row per product and plan.

    Each plan is made as if the data ended on its ``origin``, and the origins lie a
    plan's length apart before the latest date. The figures of a day look back
    only, so the days up to an origin are those of a panel that ends there.
    ``last_week`` has the units sold in as many days before the plan.
    """
    last_day = panel.agg(F.max("date")).first()[0]
    compared = []
    for number in range(1, plans + 1 if last_day else 1):
        origin = last_day - timedelta(days=number * days)
        known = panel.where(F.col("date") <= F.lit(origin))
        plan = demand_plan(known, fit_linear_demand(warmed_up(known)), days)
        ahead = F.datediff("date", F.lit(origin))
        near = panel.where((ahead > -days) & (ahead <= days))
        sold = near.groupBy("stock_code").agg(
            F.sum(F.when(ahead > 0, F.col("quantity")).otherwise(0.0)).alias("actual"),
            F.sum(F.when(ahead <= 0, F.col("quantity")).otherwise(0.0)).alias("last_week"),
        )
        planned = plan.groupBy("stock_code").agg(F.sum("forecast").alias("forecast"))
        compared.append(planned.join(sold, "stock_code").withColumn("origin", F.lit(origin)))
    if not compared:
        return panel.select(
            F.col("date").alias("origin"), "stock_code", *[F.lit(0.0).alias(c) for c in PLAN_FIGURES]
        )
    return reduce(DataFrame.unionByName, compared).select("origin", "stock_code", *PLAN_FIGURES)
