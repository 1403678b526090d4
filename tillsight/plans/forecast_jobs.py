"""Jobs of the forecasting backtest over an invoice-line export.

The panel is written once as a table in the session's shared checkpoint
folder: the split, the fits and the scoring all read it, and the written
table cuts the lineage back to the raw export so a lost executor recomputes
nothing before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import forecast, planning, pricing
from tillsight.plans import export_jobs
from tillsight.session import materialize, new_run_dir

PREDICTION_COLUMNS = ("date", "stock_code", "quantity", "unit_price")


@dataclass
class Split:
    panel: DataFrame
    train: DataFrame
    test: DataFrame


def split_panel(spark: SparkSession, data_dir: str) -> Split:
    """The panel, written once, with its training and test rows."""
    return split_rows(materialize(export_jobs.panel(spark, data_dir), "panel"))


def split_rows(panel: DataFrame) -> Split:
    """Training and test rows of a panel that is already written."""
    split = forecast.time_split(panel)
    return Split(
        split,
        split.filter(F.col("is_train")).drop("is_train"),
        split.filter(~F.col("is_train")).drop("is_train"),
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which panel rows train: the earliest 80% by (date, stock code)."""
    return split_panel(spark, data_dir).panel.select("stock_code", "date", "is_train")


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of the numeric features and the most frequent code."""
    return forecast.feature_fill_values(split_panel(spark, data_dir).train)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population std of each numeric feature."""
    return forecast.feature_scaling(split_panel(spark, data_dir).train)


def product_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of every training product and the slot count."""
    return forecast.product_encoding(split_panel(spark, data_dir).train)


def linear_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slopes and per-product intercepts of the linear demand model."""
    return forecast.linear_fit_table(forecast.fit_linear_demand(split_panel(spark, data_dir).train))


def _linear_scored(split: Split) -> DataFrame:
    model = forecast.fit_linear_demand(split.train)
    return forecast.linear_forecast(split.test, model)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped linear forecasts of the test rows."""
    scored = _linear_scored(split_panel(spark, data_dir))
    return scored.select(*PREDICTION_COLUMNS, f"pred_{forecast.LINEAR}")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model and last-value baseline on the holdout."""
    scored = _linear_scored(split_panel(spark, data_dir)).withColumn(
        "pred_last_value", F.greatest(F.col("lag_1"), F.lit(0.0))
    )
    return forecast.forecast_metrics(
        scored,
        {forecast.LINEAR: f"pred_{forecast.LINEAR}", forecast.LAST_VALUE: "pred_last_value"},
    )


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped random-forest forecasts of the test rows."""
    split = split_panel(spark, data_dir)
    scored = forecast.fit_forest_demand(split.train).forecast(split.test)
    return scored.select(*PREDICTION_COLUMNS, f"pred_{forecast.FOREST}")


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input carries the forest's forecasts."""
    forest = forecast.fit_forest_demand(split_panel(spark, data_dir).train)
    return forecast.feature_importance(forest)


def backtest(split: Split, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ranked model results, test predictions of both models), both written to
    folders in ``out_dir``."""
    forest = forecast.fit_forest_demand(split.train)
    predictions = export_jobs.write_table(
        forest.forecast(_linear_scored(split)).select(
            *PREDICTION_COLUMNS, f"pred_{forecast.LINEAR}", f"pred_{forecast.FOREST}"
        ),
        f"{out_dir}/forecast_predictions",
    )
    metrics = forecast.forecast_metrics(
        predictions,
        {forecast.LINEAR: f"pred_{forecast.LINEAR}", forecast.FOREST: f"pred_{forecast.FOREST}"},
    )
    ranked = forecast.rank_models(metrics)
    return (
        export_jobs.write_table(ranked, f"{out_dir}/forecast_backtest", sort=["rank"]),
        predictions,
    )


def _backtest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return backtest(split_panel(spark, data_dir), new_run_dir(spark, "backtest"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R-squared and rank of the linear and forest models."""
    return _backtest(spark, data_dir)[0]


def forecast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with both models' clipped forecasts."""
    return _backtest(spark, data_dir)[1]


def forecast_predictions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifteen test rows with both models' forecasts, by day and code."""
    return forecast_predictions(spark, data_dir).orderBy("date", "stock_code").limit(15)


def actual_vs_predicted_table(results: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actual and predicted test demand of the rank-1 model, with the common
    axis limit (largest actual or predicted value)."""
    best = results.filter(F.col("rank") == 1).first()["model"]
    pairs = predictions.select(
        "date",
        "stock_code",
        F.col("quantity").alias("actual"),
        F.col(f"pred_{best}").alias("predicted"),
    )
    top = pairs.agg(F.greatest(F.max("actual"), F.max("predicted"))).scalar()
    return pairs.withColumn("max_value", top)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted test demand of the best model, with the axis limit."""
    results, predictions = _backtest(spark, data_dir)
    return actual_vs_predicted_table(results, predictions)


def forecast_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's standardised numeric features and product slot."""
    split = split_panel(spark, data_dir)
    return forecast.forecast_feature_vectors(
        split.panel,
        forecast.feature_fill_values(split.train),
        forecast.feature_scaling(split.train),
        forecast.product_encoding(split.train),
    )


def weekly_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily demand of every product in the week after the data end,
    written as the demand plan table."""
    daily = export_jobs.product_daily_table(spark, data_dir)
    panel = materialize(planning.calendar_panel(daily), "calendar-panel")
    model = forecast.fit_linear_demand(planning.warmed_up(panel))
    return export_jobs.write_table(
        planning.demand_plan(panel, model), new_run_dir(spark, "weekly_demand_plan")
    )


def weekly_plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly plans of eight past weeks against what then sold, written as a
    table, with the errors of each week's plan in a second one."""
    daily = export_jobs.product_daily_table(spark, data_dir)
    panel = materialize(planning.calendar_panel(daily), "calendar-panel")
    root = new_run_dir(spark, "plan_backtest")
    compared = export_jobs.write_table(planning.plan_backtest(panel), f"{root}/plans")
    errors = forecast.forecast_metrics_within(
        compared.withColumnRenamed("actual", "quantity"),
        {"forecast": "forecast", "last_week": "last_week"},
        ["origin"],
    )
    export_jobs.write_table(errors, f"{root}/errors")
    return compared


def pricing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible product's elasticity model, tested on the later days of the split."""
    panel = split_panel(spark, data_dir).panel
    products = pricing.eligible_products(pricing.product_stats(panel))
    dataset = pricing.elasticity_dataset(panel, products)
    is_train = panel.select("stock_code", "date", "is_train")
    return pricing.pricing_backtest(dataset.join(is_train, ["stock_code", "date"]))
