"""Demand-forecast backtest: time split, preprocessing, linear and forest models.

The panel is split by time: the earliest share of rows, ordered by day and
then stock code, trains; the rest is the holdout. Forecasts are one step
ahead: test rows use their true lags and realised price.

The linear model has one intercept per training product and one slope per
numeric feature. It is fitted as a fixed-effects regression: features and
demand are centred on their product means (a window over the panel, which is
already partitioned by product), one aggregate forms the 9x9 cross-product
system, and only that system reaches the driver. Intercepts follow from the
product means. This equals least squares on one-hot product columns without
ever materialising them.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS, NUMERIC_FEATURES
from tillsight.operators.forest import Trees, forest_mean, grow_forest
from tillsight.operators.ordering import with_sorted_position
from tillsight.session import materialize

LINEAR = "linear_regression"
FOREST = "random_forest"
LAST_VALUE = "last_value"


def time_split(panel: DataFrame, train_ratio: float = DEFAULTS.train_ratio) -> DataFrame:
    """The panel with ``is_train``: the first floor(n * ratio) rows by (date,
    stock_code) train.

    Rows per day are counted, and a running total over the (small) day table
    finds the day on which the cut falls. Only that day's rows need a rank:
    they are ordered by code with exact distributed positions, and the last
    training code becomes a threshold. No window ever spans the fact rows.
    """
    days = panel.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy())
    )
    k = F.floor(F.col("_total") * F.lit(train_ratio))
    cut = days.filter((F.col("_cum") >= k) & (F.col("_cum") - F.col("_n") < k)).select(
        "date", (k - (F.col("_cum") - F.col("_n"))).alias("_m")
    ).first()
    if cut is None:
        return panel.withColumn("is_train", F.lit(False))
    boundary, take = cut["date"], int(cut["_m"])
    codes = panel.filter(F.col("date") == F.lit(boundary)).select("stock_code")
    ranked, _ = with_sorted_position(codes, ["stock_code"])
    last = ranked.filter(F.col("position") == take - 1).first()["stock_code"]
    is_train = (F.col("date") < F.lit(boundary)) | (
        (F.col("date") == F.lit(boundary)) & (F.col("stock_code") <= F.lit(last))
    )
    return panel.withColumn("is_train", is_train)


def _feature_values(df: DataFrame) -> DataFrame:
    """(feature, value) rows for the numeric features."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
          for f in NUMERIC_FEATURES]
    )
    return df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.value")


def feature_fill_values(train: DataFrame) -> DataFrame:
    """Exact medians of the numeric features and the most frequent code.

    Values are counted per (feature, value) first, then the median is taken
    over the counts, so memory follows the distinct values, not the rows.
    """
    counted = (
        _feature_values(train)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    medians = counted.groupBy("feature").agg(
        F.percentile("value", F.lit(0.5), F.col("_n")).alias("fill_number")
    )
    numbers = medians.select(
        "feature", "fill_number", F.lit(None).cast("string").alias("fill_code")
    )
    codes = train.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    mode = codes.agg(
        F.min_by("stock_code", F.struct(-F.col("_n"), F.col("stock_code"))).alias("fill_code")
    )
    code = mode.select(
        F.lit("stock_code").alias("feature"),
        F.lit(None).cast("double").alias("fill_number"),
        "fill_code",
    )
    return numbers.unionByName(code)


def feature_scaling(train: DataFrame) -> DataFrame:
    """Mean and population std (1.0 when zero) of each numeric feature."""
    stats = train.agg(
        *[F.avg(f).alias(f"m_{f}") for f in NUMERIC_FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in NUMERIC_FEATURES],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m_{f}").alias("mean"),
                F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("scale"),
            )
            for f in NUMERIC_FEATURES
        ]
    )
    return stats.select(F.explode(rows).alias("_r")).select("_r.*")


def product_encoding(train: DataFrame) -> DataFrame:
    """A one-hot slot per training code, by binary code order, and the width."""
    codes = train.select("stock_code").filter(F.col("stock_code").isNotNull()).distinct()
    ranked, width = with_sorted_position(codes, ["stock_code"], name="slot")
    return ranked.select(
        "stock_code",
        F.col("slot").cast("int").alias("slot"),
        F.lit(width).cast("int").alias("width"),
    )


@dataclass
class LinearDemandModel:
    """Slopes per numeric feature, intercepts per training product, and the
    intercept used for products absent from training."""

    slopes: dict[str, float]
    intercepts: DataFrame
    unseen_intercept: float | None

    def prediction(
        self, intercept: Column, values: Mapping[str, Column] | None = None
    ) -> Column:
        """Expected demand; the features are the columns of their names, or ``values``."""
        total = intercept
        for f in NUMERIC_FEATURES:
            total = total + F.lit(self.slopes[f]) * (values[f] if values else F.col(f))
        return total


def _solve_moments(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Slopes from centred moments, the shortest ones if several fit equally well.

    Each feature is scaled to unit length first, so that one very large value
    does not hide the other features. The directions that the data leave open
    are then taken out of the slopes in the features' own units.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    fixed = values > 1e-12 * max(values.max(), 0.0)
    along = vectors[:, fixed]
    slopes = along @ ((along.T @ (rhs / scale)) / values[fixed]) / scale
    open_directions, _ = np.linalg.qr(vectors[:, ~fixed] / scale[:, None])
    return slopes - open_directions @ (open_directions.T @ slopes)


def fit_linear_demand(train: DataFrame, keys: Sequence[str] = ()) -> LinearDemandModel:
    """Least squares with product intercepts, by centring on product means.

    Slopes solve the centred normal equations with a pseudo-inverse, so they
    are the minimum-norm solution when a feature is not identified.
    """
    product = Window.partitionBy(*keys, "stock_code")
    cols = [*NUMERIC_FEATURES, "quantity"]
    centred = train.select(
        *[(F.col(c) - F.avg(c).over(product)).alias(c) for c in cols]
    )
    names = list(NUMERIC_FEATURES)
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    row = centred.agg(
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"g{i}_{j}") for i, j in pairs],
        *[F.sum(F.col(names[i]) * F.col("quantity")).alias(f"r{i}") for i in range(len(names))],
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not row or not row["n"]:
        slopes = np.zeros(len(names))
    else:
        gram = np.zeros((len(names), len(names)))
        for i, j in pairs:
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
        rhs = np.array([row[f"r{i}"] or 0.0 for i in range(len(names))])
        slopes = _solve_moments(gram, rhs)
    slope_map = {f: float(b) for f, b in zip(names, slopes)}
    means = train.groupBy(*keys, "stock_code").agg(*[F.avg(c).alias(c) for c in cols])
    intercept = F.col("quantity")
    for f in names:
        intercept = intercept - F.lit(slope_map[f]) * F.col(f)
    intercepts = means.select(*keys, "stock_code", intercept.alias("intercept"))
    unseen = intercepts.agg(F.avg("intercept")).first()[0]
    return LinearDemandModel(slope_map, intercepts, unseen)


def linear_fit_table(model: LinearDemandModel) -> DataFrame:
    """The fitted model as (term, stock_code, value) rows."""
    spark = model.intercepts.sparkSession
    fixed = spark.createDataFrame(
        [(f, None, model.slopes[f]) for f in NUMERIC_FEATURES]
        + [("unseen_intercept", None, model.unseen_intercept)],
        "term string, stock_code string, value double",
    )
    per_product = model.intercepts.select(
        F.lit("intercept").alias("term"), "stock_code", F.col("intercept").alias("value")
    )
    return fixed.unionByName(per_product)


def linear_forecast(test: DataFrame, model: LinearDemandModel) -> DataFrame:
    """Test rows with the clipped linear forecast ``pred_linear_regression``.

    Products without a training intercept use the unseen intercept.
    """
    joined = test.join(model.intercepts, on="stock_code", how="left")
    fallback = F.lit(model.unseen_intercept if model.unseen_intercept is not None else 0.0)
    raw = model.prediction(F.coalesce(F.col("intercept"), fallback))
    return joined.withColumn(f"pred_{LINEAR}", F.greatest(raw, F.lit(0.0))).drop("intercept")


def forecast_metrics(predictions: DataFrame, models: dict[str, str]) -> DataFrame:
    """Holdout RMSE and R-squared per model (model name -> prediction column).

    One aggregate computes every model's error sums; R-squared is 1 for a
    perfect fit of constant demand and 0 otherwise; metrics are null without
    test rows.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("quantity").alias("var")]
    for i, col in enumerate(models.values()):
        err = F.col("quantity") - F.col(col)
        aggs.append(F.sum(err * err).alias(f"sse{i}"))
    totals = predictions.agg(*aggs)
    rows = []
    n, sst = F.col("n"), F.col("var") * F.col("n")
    for i, name in enumerate(models):
        sse = F.col(f"sse{i}")
        rmse = F.when(n > 0, F.sqrt(sse / n))
        r2 = F.when(n == 0, F.lit(None)).when(
            sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        ).otherwise(1 - sse / sst)
        rows.append(F.struct(F.lit(name).alias("model"), rmse.alias("rmse"), r2.alias("r2")))
    return totals.select(F.explode(F.array(*rows)).alias("_m")).select("_m.*")


def rank_models(metrics: DataFrame) -> DataFrame:
    """Metrics with ``rank``: 1 for the lowest RMSE, ties by model name."""
    w = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("model"))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def standardized_features(scaling_rows, fill_rows) -> list[Column]:
    """Expressions for the nine filled, standardised numeric features."""
    scale = {r["feature"]: (r["mean"], r["scale"]) for r in scaling_rows}
    fill = {r["feature"]: r["fill_number"] for r in fill_rows}
    out = []
    for f in NUMERIC_FEATURES:
        mean, sc = scale[f]
        value = F.coalesce(F.col(f).cast("double"), F.lit(fill.get(f)))
        out.append(((value - F.lit(mean)) / F.lit(sc)).alias(f"z_{f}"))
    return out


def forecast_feature_vectors(
    split: DataFrame, fills: DataFrame, scaling: DataFrame, encoding: DataFrame
) -> DataFrame:
    """Each panel row's model input: standardised numbers and product slot.

    Fill values and scales are nine rows each and enter as literals; the
    product slots join on stock code.
    """
    z = standardized_features(scaling.collect(), fills.collect())
    width = encoding.agg(F.max("width")).first()[0] or 0
    joined = split.join(encoding.select("stock_code", "slot"), on="stock_code", how="left")
    return joined.select(
        "stock_code",
        "date",
        "is_train",
        F.array(*z).alias("numeric"),
        F.col("slot").alias("product_slot"),
        F.lit(width).cast("int").alias("width"),
    )


@dataclass
class DemandForest:
    """A fitted forest and what turns panel rows into its inputs."""

    parts: list[Trees]
    edges: list[np.ndarray]
    gains: np.ndarray
    inputs: list[Column]
    levels: DataFrame
    overall: float

    def forecast(self, test: DataFrame) -> DataFrame:
        """``test`` with the mean forecast of all trees, clipped at zero."""
        joined, inputs = _with_forest_inputs(test, self.inputs, self.levels, self.overall)
        mean = forest_mean(test.sparkSession, self.parts[0], self.edges, inputs)
        return joined.select(*test.columns, F.greatest(mean, F.lit(0.0)).alias(f"pred_{FOREST}"))

    def importances(self) -> dict[str, float]:
        """Each input's share of the error that the trees' splits take away. The
        product's demand level counts as ``stock_code``."""
        whole = self.gains.sum(axis=1, keepdims=True)
        totals = np.divide(self.gains, whole, np.zeros_like(self.gains), where=whole > 0).sum(axis=0)
        shares = totals / totals.sum() if totals.sum() else totals
        return dict(zip([*NUMERIC_FEATURES, "stock_code"], shares.tolist()))


def _with_forest_inputs(
    df: DataFrame, inputs: list[Column], levels: DataFrame, overall: float
) -> tuple[DataFrame, list[Column]]:
    joined = df.join(levels, on="stock_code", how="left")
    return joined, [*inputs, F.coalesce(F.col("_level"), F.lit(overall))]


def fit_forest_demand(
    train: DataFrame,
    trees: int = DEFAULTS.forest_trees,
    depth: int = DEFAULTS.forest_depth,
    min_leaf: int = DEFAULTS.forest_min_leaf,
    seed: int = DEFAULTS.forest_seed,
    rows_at_once: int = DEFAULTS.forest_node_rows,
) -> DemandForest:
    """Random forest for demand, fitted to all training rows.

    Inputs are the nine numeric features (median-filled and standardised on
    training rows) and the product, encoded as one number: its mean demand
    on training rows, or the overall training mean for a product absent from
    training. A one-hot block would make every tree scan one column per
    product; this encoding keeps the rows ten wide at any catalogue size,
    and the trees can still separate any products whose demand levels
    differ. It is therefore a different model from a one-hot forest. Every
    split considers all features, cut into bins.

    Nodes with at most ``rows_at_once`` rows are grown to the end in one task.
    """
    scaling = feature_scaling(train).collect()
    fills = feature_fill_values(train).collect()
    inputs = standardized_features(scaling, fills)
    levels = train.groupBy("stock_code").agg(F.avg("quantity").alias("_level"))
    levels = materialize(levels, "demand-levels")
    n_rows, overall = train.agg(F.count("*"), F.avg("quantity")).first()
    joined, values = _with_forest_inputs(train, inputs, levels, float(overall or 0.0))
    names = [f"x{i}" for i in range(len(values))]
    # A row's key decides which trees draw it, so the same rows give the same forest.
    known = joined.select(
        F.xxhash64("stock_code", "date", F.lit(seed)).alias("key"),
        F.col("quantity").cast("double").alias("demand"),
        *[value.alias(name) for name, value in zip(names, values)],
    )
    tasks = min(-(-n_rows // DEFAULTS.forest_task_rows) or 1, DEFAULTS.forest_tasks)
    rows = materialize(known, "forest-inputs").repartition(tasks, "key")
    grown, edges, gains = grow_forest(rows, names, trees, depth, min_leaf, n_rows, rows_at_once)
    return DemandForest([grown], edges, gains, inputs, levels, float(overall or 0.0))


def feature_importance(forest: DemandForest) -> DataFrame:
    """Importance and rank of every input of the forest, ties by name."""
    ordered = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(name, share, rank + 1) for rank, (name, share) in enumerate(ordered)]
    return forest.levels.sparkSession.createDataFrame(
        rows, "feature string, importance double, rank int"
    )


def time_split_within(
    panel: DataFrame, keys: Sequence[str], train_ratio: float = DEFAULTS.train_ratio
) -> DataFrame:
    """``is_train`` within each outer key group (such as one uploaded file):
    the group's first floor(n * ratio) rows by (date, stock_code) train.

    A window per group ranks its rows; use it only where a group is bounded,
    as an uploaded file is.
    """
    order = Window.partitionBy(*keys).orderBy("date", "stock_code")
    whole = Window.partitionBy(*keys)
    cut = F.floor(F.count(F.lit(1)).over(whole) * F.lit(train_ratio))
    return panel.withColumn("is_train", F.row_number().over(order) <= cut)


def _solve_group(key_names: Sequence[str]):
    names = list(NUMERIC_FEATURES)
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))

    def solve(pdf):
        import pandas as pd

        gram = np.zeros((len(names), len(names)))
        for i, j in pairs:
            gram[i, j] = gram[j, i] = float(pdf[f"g{i}_{j}"].iloc[0] or 0.0)
        rhs = np.array([float(pdf[f"r{i}"].iloc[0] or 0.0) for i in range(len(names))])
        slopes = _solve_moments(gram, rhs)
        row = {k: [pdf[k].iloc[0]] for k in key_names}
        row.update({f"b_{f}": [float(b)] for f, b in zip(names, slopes)})
        return pd.DataFrame(row)

    return solve


def linear_forecast_within(train: DataFrame, test: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The linear demand model fitted and scored separately in each outer key
    group: one 9x9 system per group, solved in a grouped pandas function over
    one row of moments per group; intercepts per (group, product)."""
    names = list(NUMERIC_FEATURES)
    cols = [*names, "quantity"]
    product = Window.partitionBy(*keys, "stock_code")
    centred = train.select(*keys, *[(F.col(c) - F.avg(c).over(product)).alias(c) for c in cols])
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    moments = centred.groupBy(*keys).agg(
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"g{i}_{j}") for i, j in pairs],
        *[F.sum(F.col(names[i]) * F.col("quantity")).alias(f"r{i}") for i in range(len(names))],
    )
    key_types = dict(train.dtypes)
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + [f"b_{f} double" for f in names])
    slopes = moments.groupBy(*keys).applyInPandas(_solve_group(list(keys)), schema=schema)
    means = train.groupBy(*keys, "stock_code").agg(*[F.avg(c).alias(c) for c in cols])
    intercept = F.col("quantity")
    for f in names:
        intercept = intercept - F.col(f"b_{f}") * F.col(f)
    intercepts = means.join(slopes, on=list(keys)).select(
        *keys, "stock_code", intercept.alias("intercept")
    )
    unseen = intercepts.groupBy(*keys).agg(F.avg("intercept").alias("unseen_intercept"))
    scored = (
        test.join(intercepts, on=[*keys, "stock_code"], how="left")
        .join(slopes, on=list(keys), how="left")
        .join(unseen, on=list(keys), how="left")
    )
    prediction = F.coalesce(F.col("intercept"), F.col("unseen_intercept"), F.lit(0.0))
    for f in names:
        prediction = prediction + F.coalesce(F.col(f"b_{f}"), F.lit(0.0)) * F.col(f)
    return scored.withColumn(f"pred_{LINEAR}", F.greatest(prediction, F.lit(0.0))).drop(
        "intercept", "unseen_intercept", *[f"b_{f}" for f in names]
    )


def forecast_metrics_within(
    predictions: DataFrame, models: dict[str, str], keys: Sequence[str]
) -> DataFrame:
    """RMSE and R-squared per outer key group and model, ranked by RMSE."""
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("quantity").alias("var")]
    for i, col in enumerate(models.values()):
        err = F.col("quantity") - F.col(col)
        aggs.append(F.sum(err * err).alias(f"sse{i}"))
    totals = predictions.groupBy(*keys).agg(*aggs)
    n, sst = F.col("n"), F.col("var") * F.col("n")
    rows = []
    for i, name in enumerate(models):
        sse = F.col(f"sse{i}")
        rmse = F.when(n > 0, F.sqrt(sse / n))
        r2 = F.when(n == 0, F.lit(None)).when(
            sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        ).otherwise(1 - sse / sst)
        rows.append(F.struct(F.lit(name).alias("model"), rmse.alias("rmse"), r2.alias("r2")))
    long = totals.select(*keys, F.explode(F.array(*rows)).alias("_m")).select(*keys, "_m.*")
    rank = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("rmse"), F.asc("model"))
    return long.withColumn("rank", F.row_number().over(rank).cast("int"))
