"""Product selection, price elasticity and revenue-maximising prices.

Every operator works per product (and per outer key, such as an upload), so
the whole branch is one plan keyed on ``stock_code``: the panel arrives
partitioned by product from its windows, and the aggregates, joins and the
grouped fit below reuse that partitioning instead of shuffling again.

The demand model per product is ``ln q = a + e ln p + b1 dow + b2 month +
b3 weekend``. Revenue at a price is ``p * exp(...)``, proportional to
``p ** (1 + e)``, so it is monotone in price: the best price on a grid is its
upper end when ``e > -1`` and its lower end when ``e < -1``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS, ELASTICITY_REGRESSORS

NO_ELIGIBLE_MESSAGE = (
    "nothing to price: every product lacks sales days, price changes or demand"
)
KEEP_PRICE, RAISE_PRICE, LOWER_PRICE = "keep", "raise", "lower"
STAT_COLUMNS = ("stock_code", "observations", "price_std", "quantity_mean")
COEFFICIENT_COLUMNS = (
    "intercept",
    "elasticity",
    "b_day_of_week",
    "b_month",
    "b_is_weekend",
)
BACKTEST_SCHEMA = (
    "stock_code string, elasticity double, train_rows bigint, test_rows bigint, rmse double, "
    "rmse_without_price double, price_helps boolean"
)


def product_stats(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per product: panel rows, sample std of price (0 for one row), mean demand."""
    return panel.groupBy(*keys, "stock_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.coalesce(F.stddev_samp("unit_price"), F.lit(0.0)).alias("price_std"),
        F.avg("quantity").alias("quantity_mean"),
    )


def eligible_products(
    stats: DataFrame,
    min_observations: int = DEFAULTS.min_observations,
    min_price_std: float = DEFAULTS.min_price_std,
) -> DataFrame:
    """Products with enough history and price movement, with their score."""
    kept = stats.filter(
        (F.col("observations") >= min_observations)
        & (F.col("price_std") > min_price_std)
        & (F.col("quantity_mean") > 0)
    )
    return kept.withColumn("score", F.col("observations") * F.col("price_std"))


def _best_first(eligible: DataFrame) -> Column:
    """The eligible row with the highest score, ties to the lowest code."""
    cols = [c for c in eligible.columns]
    return F.min_by(F.struct(*cols), F.struct(-F.col("score"), F.col("stock_code")))


def focal_product(eligible: DataFrame) -> DataFrame:
    """The one product to price: highest score, ties to the lowest code.

    A single global aggregate finds it. When nothing is eligible the query
    fails at run time with an error, since there is no product to price.
    """
    cols = list(eligible.columns)
    best = eligible.agg(_best_first(eligible).alias("_best"))
    checked = best.select(
        F.when(F.col("_best").isNull(), F.raise_error(F.lit(NO_ELIGIBLE_MESSAGE)))
        .otherwise(F.col("_best"))
        .alias("_best")
    )
    return checked.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def focal_per_key(eligible: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The focal product within each outer key; keys with none get no row."""
    cols = [c for c in eligible.columns if c not in keys]
    best = eligible.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.struct(-F.col("score"), F.col("stock_code"))).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def elasticity_dataset(
    panel: DataFrame, products: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Panel rows of the given products with positive demand and price, and
    natural logs of both.

    A left-semi join restricts the panel; both sides are partitioned by
    product already, so it runs without another shuffle.
    """
    picked = panel.join(
        products.select(*keys, "stock_code"), on=[*keys, "stock_code"], how="left_semi"
    )
    positive = picked.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    return positive.select(
        *keys,
        "stock_code",
        "date",
        "quantity",
        "unit_price",
        "day_of_week",
        "month",
        "is_weekend",
        F.ln("quantity").alias("log_quantity"),
        F.ln("unit_price").alias("log_price"),
    )


def _fit_group(tolerance: float, key_names: Sequence[str]):
    regressors = list(ELASTICITY_REGRESSORS)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[regressors].to_numpy(dtype=float)
        y = pdf["log_quantity"].to_numpy(dtype=float)
        x_mean = x.mean(axis=0)
        y_mean = y.mean()
        centred, demand = x - x_mean, y - y_mean
        slopes, _, rank, _ = np.linalg.lstsq(centred, demand, rcond=tolerance)
        free_rows = len(pdf) - len(regressors) - 1
        std_error = None
        if rank == len(regressors) and free_rows > 0:
            variance = np.sum((demand - centred @ slopes) ** 2) / free_rows
            std_error = float(np.sqrt(variance * np.sum(np.linalg.pinv(centred)[0] ** 2)))
        row = {k: [pdf[k].iloc[0]] for k in key_names}
        row["intercept"] = [float(y_mean - x_mean @ slopes)]
        row["elasticity"] = [float(slopes[0])]
        row["b_day_of_week"] = [float(slopes[1])]
        row["b_month"] = [float(slopes[2])]
        row["b_is_weekend"] = [float(slopes[3])]
        row["rows"] = [len(pdf)]
        row["singular"] = [bool(rank < len(regressors))]
        row["std_error"] = [std_error]
        return pd.DataFrame(row)

    return fit


def elasticity_coefficients(
    dataset: DataFrame,
    keys: Sequence[str] = (),
    tolerance: float = DEFAULTS.singular_tolerance,
) -> DataFrame:
    """Least-squares log-log demand fit per product.

    Regressors are centred on the product means and solved by SVD; singular
    values under ``tolerance`` times the largest count as zero, which gives
    the minimum-norm slopes when a control is constant. The intercept makes
    the fit pass through the means. ``std_error`` is the standard error of the
    elasticity, null for singular fits. A product's rows are bounded by its
    sales days, and the panel is already clustered by product, so the grouped
    pandas function needs no extra shuffle.
    """
    key_names = [*keys, "stock_code"]
    key_types = dict(dataset.dtypes)
    schema = ", ".join(
        [f"{k} {key_types[k]}" for k in key_names]
        + [f"{c} double" for c in COEFFICIENT_COLUMNS]
        + ["rows bigint", "singular boolean", "std_error double"]
    )
    cols = [*key_names, "log_quantity", *ELASTICITY_REGRESSORS]
    return (
        dataset.select(*cols)
        .groupBy(*key_names)
        .applyInPandas(_fit_group(tolerance, key_names), schema=schema)
    )


def _linear_prediction(prefix: str = "") -> Column:
    return (
        F.col("intercept")
        + F.col("elasticity") * F.col(f"{prefix}log_price")
        + F.col("b_day_of_week") * F.col(f"{prefix}day_of_week")
        + F.col("b_month") * F.col(f"{prefix}month")
        + F.col("b_is_weekend") * F.col(f"{prefix}is_weekend")
    )


def elasticity_fitted(
    dataset: DataFrame, coefficients: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """In-sample fitted log demand and demand (no bias correction)."""
    joined = dataset.join(coefficients, on=[*keys, "stock_code"], how="inner")
    fitted = joined.withColumn("predicted_log_quantity", _linear_prediction())
    return fitted.select(
        *keys,
        "stock_code",
        "date",
        "quantity",
        "unit_price",
        "log_quantity",
        "log_price",
        "predicted_log_quantity",
        F.exp("predicted_log_quantity").alias("predicted_quantity"),
    )


def price_bounds(dataset: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Interpolated 5th and 95th percentile of each product's daily price."""
    q = F.percentile(
        "unit_price",
        F.array(F.lit(DEFAULTS.price_low_quantile), F.lit(DEFAULTS.price_high_quantile)),
    )
    bounds = dataset.groupBy(*keys, "stock_code").agg(q.alias("_q"))
    return bounds.select(
        *keys,
        "stock_code",
        F.col("_q")[0].alias("min_price"),
        F.col("_q")[1].alias("max_price"),
    )


def approx_price_bounds(
    dataset: DataFrame, keys: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate 5th and 95th percentile of daily price, from a sketch.

    Each value is one of the product's prices whose rank is within
    ``n / accuracy`` of the exact rank; memory per product is bounded by the
    sketch, not by the product's history.
    """
    q = F.percentile_approx(
        "unit_price",
        [DEFAULTS.price_low_quantile, DEFAULTS.price_high_quantile],
        accuracy,
    )
    bounds = dataset.groupBy(*keys, "stock_code").agg(q.alias("_q"))
    return bounds.select(
        *keys,
        "stock_code",
        F.col("_q")[0].alias("min_price"),
        F.col("_q")[1].alias("max_price"),
    )


def modal_scenario(dataset: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent weekday, month and weekend flag, each on its own; ties to
    the smallest value."""
    return dataset.groupBy(*keys, "stock_code").agg(
        F.mode("day_of_week", deterministic=True).alias("day_of_week"),
        F.mode("month", deterministic=True).alias("month"),
        F.mode("is_weekend", deterministic=True).alias("is_weekend"),
    )


def price_grid(
    bounds: DataFrame,
    scenario: DataFrame,
    keys: Sequence[str] = (),
    points: int = DEFAULTS.grid_points,
) -> DataFrame:
    """Evenly spaced candidate prices between the bounds, ends included, with
    the product's modal calendar scenario. The last step is the upper bound
    exactly."""
    last = points - 1
    joined = bounds.join(scenario, on=[*keys, "stock_code"], how="inner")
    steps = joined.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(last))))
    lo, hi = F.col("min_price"), F.col("max_price")
    price = F.when(F.col("step") == last, hi).otherwise(
        lo + F.col("step") * (hi - lo) / F.lit(float(last))
    )
    return steps.select(
        *keys,
        "stock_code",
        F.col("step").cast("int").alias("step"),
        price.alias("unit_price"),
        F.ln(price).alias("log_price"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("month").cast("int").alias("month"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
    )


def revenue_curves(
    grid: DataFrame, coefficients: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Predicted demand and revenue at every candidate price, with the
    product's elasticity."""
    joined = grid.join(coefficients, on=[*keys, "stock_code"], how="inner")
    demand = F.exp(_linear_prediction())
    return joined.select(
        *keys,
        "stock_code",
        "step",
        "unit_price",
        "log_price",
        "day_of_week",
        "month",
        "is_weekend",
        demand.alias("predicted_demand"),
        (F.col("unit_price") * demand).alias("revenue"),
        "elasticity",
    )


def recommended_prices(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per product, the candidate with the highest revenue (lowest step on
    ties), with its elasticity.

    A per-product row-number filter over the 60 candidates; Spark limits each
    window group to its first row before sorting the rest.
    """
    w = Window.partitionBy(*keys, "stock_code").orderBy(F.desc("revenue"), F.asc("step"))
    best = curves.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select(
        *keys,
        "stock_code",
        "step",
        "unit_price",
        "predicted_demand",
        "revenue",
        "elasticity",
    )


def _test_group(tolerance: float):
    """Fit a product's training rows with and without the price, and score the rest."""

    def errors(train: pd.DataFrame, test: pd.DataFrame, regressors: list[str]):
        x, y = train[regressors].to_numpy(float), train["log_quantity"].to_numpy(float)
        centre = x.mean(axis=0)
        slopes = np.linalg.lstsq(x - centre, y - y.mean(), rcond=tolerance)[0]
        if not len(test):
            return slopes[0], None
        expected = y.mean() + (test[regressors].to_numpy(float) - centre) @ slopes
        squares = (test["log_quantity"].to_numpy(float) - expected) ** 2
        return slopes[0], float(np.sqrt(squares.mean()))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        train, test = rows[rows["is_train"]], rows[~rows["is_train"]]
        elasticity = rmse = without = None
        if len(train):
            elasticity, rmse = errors(train, test, list(ELASTICITY_REGRESSORS))
            _, without = errors(train, test, list(ELASTICITY_REGRESSORS[1:]))
        helps = rmse is not None and rmse < without * (1 - 1e-9)
        result = [rows["stock_code"].iloc[0], elasticity, len(train), len(test), rmse, without, helps]
        return pd.DataFrame([result], columns=[f.split()[0] for f in BACKTEST_SCHEMA.split(", ")])

    return run


def pricing_backtest(
    dataset: DataFrame, tolerance: float = DEFAULTS.singular_tolerance
) -> DataFrame:
    """How well each product's demand model does on later days, with and without
    the price. ``dataset`` has ``is_train`` besides the elasticity rows.

    Both models are those of ``elasticity_coefficients``; a product's rows are
    bounded by its sales days.
    """
    cols = ["stock_code", "is_train", "log_quantity", *ELASTICITY_REGRESSORS]
    groups = dataset.select(*cols).groupBy("stock_code")
    return groups.applyInPandas(_test_group(tolerance), BACKTEST_SCHEMA)


def shop_price_comparison(own: DataFrame, others: DataFrame) -> DataFrame:
    """Our price of each product against the median of other shops in the same week.

    ``others`` has the shops' lines with a ``shop`` column. A seller's price in a
    week is the mean price of its lines, so each shop counts once.
    """
    week = F.date_sub("date", F.weekday("date")).alias("week_start")
    mine = own.groupBy("stock_code", week).agg(
        F.avg("unit_price").alias("own_price"), F.sum("quantity").alias("own_quantity")
    )
    shops = others.groupBy("shop", "stock_code", week).agg(F.avg("unit_price").alias("price"))
    market = shops.groupBy("stock_code", "week_start").agg(
        F.count("*").alias("shops"), F.percentile("price", F.lit(0.5)).alias("market_price")
    )
    return mine.join(market, ["stock_code", "week_start"]).withColumn(
        "price_ratio", F.col("own_price") / F.col("market_price")
    )


def price_updates(
    best: DataFrame, coefficients: DataFrame, scenario: DataFrame, daily: DataFrame
) -> DataFrame:
    """Per eligible product: whether to reprice it, and the revenue it should gain.

    ``best`` has the recommended prices. An elasticity is measurable if it lies
    further from zero than chance explains. Products without a measurable one,
    or without a gain, keep the price of their latest sales day. That price is
    compared under the same calendar scenario and may lie outside the simulated
    range, so the gain can be negative.
    """
    current = daily.groupBy("stock_code").agg(F.max_by("unit_price", "date").alias("current_price"))
    joined = (
        best.select(
            "stock_code", F.col("unit_price").alias("new_price"), F.col("revenue").alias("new_revenue")
        )
        .join(coefficients, "stock_code")
        .join(scenario, "stock_code")
        .join(current, "stock_code")
        .withColumn("log_price", F.ln("current_price"))
    )
    measurable = F.abs("elasticity") > DEFAULTS.measurable_errors * F.col("std_error")
    compared = joined.select(
        "stock_code",
        "elasticity",
        "std_error",
        F.coalesce(measurable, F.lit(False)).alias("measurable"),
        "current_price",
        "new_price",
        (F.col("current_price") * F.exp(_linear_prediction())).alias("current_revenue"),
        "new_revenue",
    ).withColumn("gain", F.try_divide("new_revenue", "current_revenue") - 1)
    keep = ~F.col("measurable") | F.coalesce(F.col("gain") <= DEFAULTS.least_gain, F.lit(True))
    raised = F.col("new_price") > F.col("current_price")
    return compared.withColumn(
        "action", F.when(keep, KEEP_PRICE).when(raised, RAISE_PRICE).otherwise(LOWER_PRICE)
    )


def elasticity_direction_counts(coefficients: DataFrame) -> DataFrame:
    """How many products call for lowering (elastic) or raising (inelastic)
    price, how many sit at unit elasticity, and how many fits were singular."""
    e = F.col("elasticity")
    eps = 1e-9
    return coefficients.agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(e < -1 - eps, 1)).alias("elastic"),
        F.count(F.when(e > -1 + eps, 1)).alias("inelastic"),
        F.count(F.when((e >= -1 - eps) & (e <= -1 + eps), 1)).alias("unit"),
        F.count(F.when(F.col("singular"), 1)).alias("singular_fits"),
    )
