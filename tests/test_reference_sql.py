"""Each query against its reference SQL, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tillsight.operators import cleaning_sql, features_sql
from tillsight.plans import export_jobs, feed_jobs, feed_sql, forecast_jobs

CASES = {
    "clean_transactions": cleaning_sql.CLEAN_TRANSACTIONS_SQL,
    "cleaning_counts": cleaning_sql.CLEANING_COUNTS_SQL,
    "rejected_lines": cleaning_sql.REJECTED_LINES_SQL,
    "parse_invoice_dates": cleaning_sql.PARSE_INVOICE_DATES_SQL,
    "normalize_stock_codes": cleaning_sql.NORMALIZE_STOCK_CODES_SQL,
    "sales_summary": cleaning_sql.SALES_SUMMARY_SQL,
    "daily_demand": cleaning_sql.DAILY_DEMAND_SQL,
    "price_histogram": cleaning_sql.PRICE_HISTOGRAM_SQL,
    "price_density": cleaning_sql.PRICE_DENSITY_SQL,
    "product_daily": features_sql.PRODUCT_DAILY_SQL,
    "calendar_features": features_sql.CALENDAR_FEATURES_SQL,
    "lag_features": features_sql.LAG_FEATURES_SQL,
    "rolling_demand_stats": features_sql.ROLLING_DEMAND_STATS_SQL,
    "daily_product_dataset": features_sql.DAILY_PRODUCT_DATASET_SQL,
    "product_sales_days": features_sql.PRODUCT_SALES_DAYS_SQL,
    "product_stats": features_sql.PRODUCT_STATS_SQL,
    "eligible_products": features_sql.ELIGIBLE_PRODUCTS_SQL,
    "focal_product": features_sql.FOCAL_PRODUCT_SQL,
    "elasticity_dataset": features_sql.ELASTICITY_DATASET_SQL,
    "price_bounds": features_sql.PRICE_BOUNDS_SQL,
    "modal_scenario": features_sql.MODAL_SCENARIO_SQL,
    "price_grid": features_sql.PRICE_GRID_SQL,
}

JOB_CASES = {
    "time_split": (forecast_jobs, features_sql.TIME_SPLIT_SQL),
    "feature_scaling": (forecast_jobs, features_sql.FEATURE_SCALING_SQL),
    "feature_fill_values": (forecast_jobs, features_sql.FEATURE_FILL_VALUES_SQL),
    "product_encoding": (forecast_jobs, features_sql.PRODUCT_ENCODING_SQL),
    "feed_delivery_report": (feed_jobs, feed_sql.FEED_DELIVERY_REPORT_SQL),
    "feed_merge_transactions": (feed_jobs, feed_sql.FEED_MERGE_TRANSACTIONS_SQL),
    "feed_product_daily_upsert": (feed_jobs, feed_sql.FEED_PRODUCT_DAILY_UPSERT_SQL),
    "feed_panel_refresh": (feed_jobs, feed_sql.FEED_PANEL_REFRESH_SQL),
    "stream_sales_summary": (feed_jobs, feed_sql.STREAM_SALES_SUMMARY_SQL),
    "stream_clean_lines": (feed_jobs, feed_sql.STREAM_CLEAN_LINES_SQL),
    "stream_daily_demand": (feed_jobs, feed_sql.STREAM_DAILY_DEMAND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    result = getattr(export_jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(CASES[name]).fetchall()
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("name", sorted(JOB_CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    module, sql = JOB_CASES[name]
    result = getattr(module, name)(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(result.collect(), expected)
