"""One run of the analysis: its tables agree with one another and with their jobs."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows
from tillsight.operators import forecast
from tillsight.plans import analysis_jobs, export_jobs, forecast_jobs

SAME_AS_JOB = (
    "clean_transactions",
    "sales_summary",
    "daily_product_dataset",
    "focal_elasticity_data",
    "focal_revenue_curve",
    "focal_optimal_price",
)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {r.result: r for r in analysis_jobs.analysis_run_tables(spark, small_dir).collect()}


def test_tables_equal_the_results_of_their_jobs(spark, small_dir, tables):
    assert set(tables) == {
        *SAME_AS_JOB, "forecast_backtest", "forecast_predictions", "headline_metrics"
    }
    for name, row in tables.items():
        assert spark.read.parquet(row.path).count() == row.rows
    for name in SAME_AS_JOB:
        job, written = getattr(export_jobs, name)(spark, small_dir), spark.read.parquet(tables[name].path)
        assert written.dtypes == job.dtypes
        assert_same_rows(written.collect(), [tuple(r) for r in job.collect()])


def test_tables_agree(spark, small_dir, tables):
    results = {r.model: r for r in spark.read.parquet(tables["forecast_backtest"].path).collect()}
    predictions = spark.read.parquet(tables["forecast_predictions"].path)
    rows = predictions.collect()
    for name, result in results.items():
        squares = [(r.quantity - r[f"pred_{name}"]) ** 2 for r in rows]
        assert result.rmse == pytest.approx(math.sqrt(sum(squares) / len(rows)))
        assert min(r[f"pred_{name}"] for r in rows) >= 0
    best = min(results.values(), key=lambda r: (r.rmse, r.model))
    headline = spark.read.parquet(tables["headline_metrics"].path).first()
    assert (headline.best_model, headline.best_rmse, headline.best_r2) == (best.model, best.rmse, best.r2)
    optimal = spark.read.parquet(tables["focal_optimal_price"].path).first()
    assert (headline.focal_product, headline.optimal_price) == (optimal.stock_code, optimal.unit_price)
    linear = {(r.date, r.stock_code): r[f"pred_{forecast.LINEAR}"] for r in rows}
    for r in forecast_jobs.linear_forecast(spark, small_dir).collect():
        assert linear[r.date, r.stock_code] == pytest.approx(r[f"pred_{forecast.LINEAR}"])
    shown = forecast_jobs.actual_vs_predicted_table(
        spark.read.parquet(tables["forecast_backtest"].path), predictions
    ).collect()
    assert {r.max_value for r in shown} == {max(max(r.actual, r.predicted) for r in shown)}


def test_csv_folders_replace_earlier_ones(spark, tables, tmp_path):
    paths = {name: row.path for name, row in tables.items()}
    for _ in range(2):
        written = analysis_jobs.write_csv_tables(spark, paths, str(tmp_path)).collect()
        assert {r.table: r.rows for r in written} == {
            folder: tables[result].rows for folder, result in analysis_jobs.CSV_FOLDERS.items()
        }
    folder, result = "daily_product_dataset", paths["daily_product_dataset"]
    source = spark.read.parquet(result)
    read = spark.read.option("header", True).option("escape", '"').schema(source.schema)
    assert_same_rows(read.csv(f"{tmp_path}/{folder}").collect(), [tuple(r) for r in source.collect()])


def test_a_missing_column_is_named(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").drop("UnitPrice").limit(5)
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(ValueError, match="UnitPrice"):
        analysis_jobs.run_analysis(spark, str(tmp_path))
