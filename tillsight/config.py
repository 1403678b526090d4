"""Default parameters of the analytics jobs, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Columns every raw export must carry, in the order errors list them.
REQUIRED_COLUMNS = ("StockCode", "Quantity", "InvoiceDate", "UnitPrice")
# Optional raw columns; absent ones are tolerated.
OPTIONAL_COLUMNS = ("InvoiceNo", "Description", "CustomerID", "Country")
# The raw export's columns in export order.
RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
# The eight normalised line columns; two lines equal in all of them are one line.
LINE_KEY = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)
TRANSACTION_COLUMNS = LINE_KEY + ("revenue", "date")

# Numeric inputs of the demand-forecast models, in model order.
NUMERIC_FEATURES = (
    "unit_price",
    "day_of_week",
    "month",
    "week_of_year",
    "is_weekend",
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_std_7",
)
# Regressors of the per-product log-log elasticity model, slope order.
ELASTICITY_REGRESSORS = ("log_price", "day_of_week", "month", "is_weekend")


@dataclass(frozen=True)
class AnalysisConfig:
    """Tunable constants of the analysis, with their default values."""

    train_ratio: float = 0.8
    min_observations: int = 20
    min_price_std: float = 0.05
    lags: tuple[int, ...] = (1, 7)
    rolling_window: int = 7
    rolling_min_periods: int = 2
    plan_days: int = 7
    tested_plans: int = 8
    price_low_quantile: float = 0.05
    price_high_quantile: float = 0.95
    grid_points: int = 60
    # Days before a sales day that set its usual price, and the share of it that a
    # promotion costs at most.
    usual_price_days: int = 90
    promotion_share: float = 0.9
    # Spells without sales are reported below this chance.
    stockout_chance: float = 0.001
    histogram_bins: int = 50
    density_points: int = 200
    singular_tolerance: float = 1e-9
    # Standard errors that a measurable elasticity is away from zero at least.
    measurable_errors: float = 1.96
    least_gain: float = 1e-9
    forest_trees: int = 250
    forest_depth: int = 14
    forest_min_leaf: int = 3
    forest_seed: int = 42
    # Training rows for each task that deals them out to the trees, the most such
    # tasks, and rows of a node that one task grows to the end.
    forest_task_rows: int = 50_000
    forest_tasks: int = 64
    forest_node_rows: int = 4_000_000
    cancellation_prefix: str = "C"
    unknown_text: str = "Unknown"
    unknown_customer: int = -1


DEFAULTS = AnalysisConfig()
