"""Whole-run jobs: result export, the full analysis, and the restartable
pricing run over every eligible product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.config import TRANSACTION_COLUMNS
from tillsight.operators import features, pricing, profile
from tillsight.plans import export_jobs, forecast_jobs
from tillsight.session import (
    materialize,
    new_run_dir,
    path_exists,
    resumable_run_dir,
    scratch_dir,
)

# Folders of the CSV export, and the result of a run that each one holds.
CSV_FOLDERS = {
    "eda_summary": "sales_summary",
    "daily_product_dataset": "daily_product_dataset",
    "forecast_model_results": "forecast_backtest",
    "forecast_predictions": "forecast_predictions",
    "elasticity_product_data": "focal_elasticity_data",
    "revenue_optimization_table": "focal_revenue_curve",
}
CSV_ORDER = {
    "daily_product_dataset": ("stock_code", "date"),
    "forecast_model_results": ("rmse", "model"),
    "revenue_optimization_table": ("step",),
}


def write_csv_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header row, replacing earlier content.

    Values holding commas or quotes are quoted, with quotes doubled. Returns
    the number of rows written, counted from the written files.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.sparkSession.read.option("header", True).csv(path).count()


def _headline(summary: DataFrame, results: DataFrame, optimal: DataFrame) -> DataFrame:
    """One row: sales profile, best forecast model, focal product and its price."""
    best = results.where("rank = 1").select(
        F.col("model").alias("best_model"),
        F.col("rmse").alias("best_rmse"),
        F.col("r2").alias("best_r2"),
    )
    price = optimal.select(
        F.col("stock_code").alias("focal_product"),
        "elasticity",
        F.col("unit_price").alias("optimal_price"),
        F.col("predicted_demand").alias("optimal_demand"),
        F.col("revenue").alias("optimal_revenue"),
    )
    # Each table has one row.
    row = summary.first().asDict() | best.first().asDict() | price.first().asDict()
    schema = [field for df in (summary, best, price) for field in df.schema.fields]
    return summary.sparkSession.createDataFrame([tuple(row.values())], StructType(schema))


def run_analysis(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Analyse an export once and write every result table: name -> path.

    The lines are cleaned once, and each model is fitted once, so all tables
    agree. Every run writes to a folder of its own. Products are chosen before
    the forecast models are fitted, so a run that has nothing to price ends early.
    """
    root = new_run_dir(spark, "analysis")
    lines = materialize(export_jobs.ordered_transactions(spark, data_dir), "ordered-lines")
    tables = {}

    def write(name: str, df: DataFrame, *sort: str) -> DataFrame:
        tables[name] = f"{root}/{name}"
        return export_jobs.write_table(df, tables[name], list(sort))

    write("clean_transactions", lines.select(*TRANSACTION_COLUMNS))
    summary = write("sales_summary", profile.sales_summary(lines))
    dataset = features.daily_product_dataset(features.product_daily(lines))
    panel = write(
        "daily_product_dataset", dataset.select(*features.PANEL_COLUMNS), "stock_code", "date"
    )
    focal = export_jobs.focal_dataset(panel)
    write("focal_elasticity_data", export_jobs.focal_fitted(focal))
    curve = materialize(export_jobs.focal_curve(focal), "focal-curve")
    write("focal_revenue_curve", curve.drop("elasticity"), "step")
    optimal = write("focal_optimal_price", pricing.recommended_prices(curve))
    results, _ = forecast_jobs.backtest(forecast_jobs.split_rows(panel), root)
    tables |= {name: f"{root}/{name}" for name in ("forecast_backtest", "forecast_predictions")}
    write("headline_metrics", _headline(summary, results, optimal))
    return tables


def analysis_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result table of one run, with its rows and where it is.

    The list is written last, beside the tables: a folder without it is that of
    a run that was stopped.
    """
    tables = run_analysis(spark, data_dir)
    rows = [(name, spark.read.parquet(path).count(), path) for name, path in tables.items()]
    listed = spark.createDataFrame(rows, "result string, rows bigint, path string")
    root = tables["headline_metrics"].rpartition("/")[0]
    return export_jobs.write_table(listed.coalesce(1), f"{root}/tables")


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of a run over the export."""
    return spark.read.parquet(run_analysis(spark, data_dir)["headline_metrics"])


def write_csv_tables(spark: SparkSession, tables: dict[str, str], out_dir: str) -> DataFrame:
    """Write six tables of a run as CSV folders in ``out_dir``, replacing earlier
    content; one row per folder with the rows written."""
    written = []
    for folder, result in CSV_FOLDERS.items():
        df = spark.read.parquet(tables[result])
        if folder in CSV_ORDER:
            df = df.orderBy(*CSV_ORDER[folder])
        written.append((folder, write_csv_table(df, f"{out_dir}/{folder}")))
    return spark.createDataFrame(written, "table string, rows bigint")


def export_result_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Analyse the export and write its result tables as CSV folders."""
    tables = run_analysis(spark, data_dir)
    return write_csv_tables(spark, tables, out_dir or new_run_dir(spark, "results"))


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, profile, build the panel, backtest, price, write every table,
    and return the headline figures."""
    tables = run_analysis(spark, data_dir)
    write_csv_tables(spark, tables, new_run_dir(spark, "results"))
    return spark.read.parquet(tables["headline_metrics"])


def price_all_products(
    spark: SparkSession, panel: DataFrame, out_dir: str, buckets: int = 8
) -> DataFrame:
    """Coefficients, revenue curves and recommendations for every eligible
    product, written per product bucket; restartable.

    Products are split into buckets by a hash of the code. Each bucket's
    three tables are written in turn and the recommendations last, so a
    bucket whose recommendations carry a success marker is complete; a
    restart skips those and produces the same tables. The elasticity rows
    are checkpointed once, so each bucket reads them instead of the export.
    """
    done = f"{out_dir}/recommendations/bucket={{}}/_SUCCESS"
    open_buckets = [b for b in range(buckets) if not path_exists(spark, done.format(b))]
    if not open_buckets:
        return spark.read.parquet(f"{out_dir}/recommendations").drop("bucket")
    scratch_dir(spark)
    eligible = pricing.eligible_products(pricing.product_stats(panel))
    rows = pricing.elasticity_dataset(panel, eligible).withColumn(
        "bucket", F.pmod(F.xxhash64("stock_code"), F.lit(buckets)).cast("int")
    ).checkpoint()
    for b in open_buckets:
        ds = rows.filter(F.col("bucket") == b).drop("bucket")
        coefficients = pricing.elasticity_coefficients(ds)
        coefficients.write.mode("overwrite").parquet(f"{out_dir}/coefficients/bucket={b}")
        coefficients = spark.read.parquet(f"{out_dir}/coefficients/bucket={b}")
        grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
        curves = pricing.revenue_curves(grid, coefficients)
        curves.write.mode("overwrite").parquet(f"{out_dir}/curves/bucket={b}")
        curves = spark.read.parquet(f"{out_dir}/curves/bucket={b}")
        best = pricing.recommended_prices(curves)
        best.write.mode("overwrite").parquet(f"{out_dir}/recommendations/bucket={b}")
    return spark.read.parquet(f"{out_dir}/recommendations").drop("bucket")


def elasticity_all_products_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended prices of every eligible product from a restartable run.

    A run that was stopped goes on with the buckets it lacks; after a finished run,
    a new one starts.
    """
    runs = resumable_run_dir(spark, "pricing_runs", f"{data_dir}/invoice_lines.parquet")
    number = 0
    while path_exists(spark, f"{runs}/{number}/finished"):
        number += 1
    out = f"{runs}/{number}"
    result = price_all_products(spark, export_jobs.panel(spark, data_dir), out)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{out}/finished")
    return result.select(
        "stock_code", "step", "unit_price", "predicted_demand", "revenue", "elasticity"
    )
