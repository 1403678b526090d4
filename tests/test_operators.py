"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.config import RAW_COLUMNS
from tillsight.operators import cleaning, features, forecast, pricing, profile
from tillsight.operators.ordering import with_sorted_position
from tillsight.sources.export import ORDER_COLUMN, line_order

RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity double, "
    "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string, pos bigint"
)


def raw_frame(spark, rows):
    df = spark.createDataFrame(
        [(*r, i) for i, r in enumerate(rows)], RAW_SCHEMA
    )
    return df.select(*RAW_COLUMNS, line_order(0, F.lit(""), F.col("pos")).alias(ORDER_COLUMN))


# Invented invoice lines with one dirty value each.
DIRTY_ROWS = [
    ("1001", "A1", "Mug", 2.0, "2024-01-01 09:00:00", 3.0, 7, "UK"),
    ("1001", " A1 ", "Mug ", 2.0, "2024-01-01 09:00:00", 3.0, 7, "UK"),
    ("1002", "A1", None, 6.0, "2024-01-01 15:30:00", 2.0, None, None),
    ("C1003", "A1", "Mug", 1.0, "2024-01-02 10:00:00", 3.0, 7, "UK"),
    ("c1004", "B2", "Pen", 1.0, "1/2/2024 10:00", 5.0, 8, "FR"),
    (None, "B2", "Pen", 3.0, "2024-01-03 11:00:00", 4.0, 8, "FR"),
    ("1005", "B2", "Pen", -3.0, "2024-01-03 12:00:00", 4.0, 8, "FR"),
    ("1006", "B2", "Pen", 1.0, "2024-01-03 13:00:00", 0.0, 8, "FR"),
    ("1007", "B2", "Pen", 1.0, "junk", 4.0, 8, "FR"),
    ("1008", "B2", "Pen", 1.0, "2024-01-03 14:00:00", float("nan"), 8, "FR"),
    ("1009", None, "Pen", 1.0, "2024-01-03 15:00:00", 4.0, 8, "FR"),
    ("1010", "B2", "Pen", None, "2024-01-03 16:00:00", 4.0, 8, "FR"),
    ("1011", "　B2\t", "Pen", 1.0, "2024-02-30 10:00:00", 4.0, 8, "FR"),
]


def test_cleaning_rules_and_summary(spark):
    raw = raw_frame(spark, DIRTY_ROWS)
    tx = cleaning.transactions_from_raw(raw)
    assert tx.count() == 4
    summary = profile.sales_summary(tx).first()
    assert summary.transactions == 4
    assert summary.unique_products == 2
    assert (summary.date_start, summary.date_end) == ("2024-01-01", "2024-01-03")
    assert summary.total_units == 12
    assert summary.total_revenue == pytest.approx(35.0)
    assert summary.average_price == pytest.approx(3.5)
    filled = tx.filter(F.col("invoice_no") == "1002").first()
    assert (filled.description, filled.country, filled.customer_id) == ("Unknown", "Unknown", -1)
    day = features.product_daily(tx).filter(F.col("stock_code") == "A1").first()
    assert day.quantity == 8 and day.unit_price == pytest.approx(2.5)
    assert day.revenue == pytest.approx(18.0)
    assert (day.description, day.country) == ("Mug", "UK")


def test_rejected_lines_account_for_every_raw_line(spark):
    raw = raw_frame(spark, DIRTY_ROWS)
    normalized = cleaning.normalize_lines(raw, keep=[ORDER_COLUMN])
    reasons = {
        r.invoice_no: r.reason for r in cleaning.rejected_lines(normalized).collect()
    }
    assert reasons["C1003"] == "cancellation"
    assert reasons["1005"] == "not_positive" and reasons["1006"] == "not_positive"
    for missing in ("1007", "1008", "1009", "1010", "1011"):
        assert reasons[missing] == "missing"
    assert reasons["1001"] == "duplicate"
    assert cleaning.rejected_lines(normalized).count() + 4 == len(DIRTY_ROWS)


def test_dates_parse_strictly(spark):
    from tillsight.functions import parse_invoice_ts

    texts = ["12/1/2010 8:26", "01/02/2023 07:11", "2024-02-29 10:00:00", "2024-02-30 10:00:00",
             "13/1/2024 1:00", "1/1/2024 25:00", "2024-01-01 10:00:60", "N/A", "", " 1/2/2023 7:11"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_invoice_ts("t").alias("ts")).collect())
    assert got["12/1/2010 8:26"] == dt.datetime(2010, 12, 1, 8, 26)
    assert got["01/02/2023 07:11"] == dt.datetime(2023, 1, 2, 7, 11)
    assert got["2024-02-29 10:00:00"] == dt.datetime(2024, 2, 29, 10, 0)
    for bad in texts[3:]:
        assert got[bad] is None, bad


def _panel_input(spark, rows):
    return spark.createDataFrame(rows, "stock_code string, date date, quantity double, unit_price double")


def test_lags_count_sales_days_across_gaps(spark):
    start = dt.date(2024, 1, 1)
    rows = [("P", start + dt.timedelta(days=3 * i), float(i + 1), 1.0) for i in range(10)]
    rows += [("Q", start + dt.timedelta(days=i), 1.0, 1.0) for i in range(7)]
    daily = _panel_input(spark, rows).withColumns(
        {"revenue": F.col("quantity"), "description": F.lit("d"), "country": F.lit("c")}
    )
    rolling = features.rolling_demand_stats(daily).filter(F.col("stock_code") == "P").orderBy("date")
    means = [r.rolling_mean_7 for r in rolling.collect()]
    assert means[:3] == [None, None, 1.5]
    panel = features.daily_product_dataset(daily).orderBy("date").collect()
    assert [r.stock_code for r in panel] == ["P", "P", "P"]
    assert [(r.quantity, r.lag_1, r.lag_7) for r in panel] == [(8, 7, 1), (9, 8, 2), (10, 9, 3)]
    assert [r.rolling_mean_7 for r in panel] == [4.0, 5.0, 6.0]
    assert all(abs(r.rolling_std_7 - 2.160247) < 1e-6 for r in panel)


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "date date")
    got = {r.date: r for r in features.calendar_features(df).collect()}
    a, b = got[dt.date(2021, 1, 3)], got[dt.date(2024, 12, 30)]
    assert (a.day_of_week, a.month, a.week_of_year, a.is_weekend) == (6, 1, 53, 1)
    assert (b.day_of_week, b.month, b.week_of_year, b.is_weekend) == (0, 12, 1, 0)


def test_split_inside_a_day(spark):
    rows = [(code, dt.date(2024, 1, d), 1.0, 1.0) for d in range(1, 5) for code in "ABC"]
    panel = _panel_input(spark, rows)
    split8 = forecast.time_split(panel, 0.8)
    assert split8.filter("is_train").count() == 9
    split7 = {(r.stock_code, r.date.day): r.is_train for r in forecast.time_split(panel, 0.7).collect()}
    assert sum(split7.values()) == 8
    assert split7[("A", 3)] and split7[("B", 3)] and not split7[("C", 3)]


def test_sorted_positions_match_python_sort(spark):
    codes = [f"{i * 7919 % 1000:04d}{'ab'[i % 2]}" for i in range(500)]
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(7)
    ranked, total = with_sorted_position(df, ["code"])
    assert total == 500
    expected = {c: i for i, c in enumerate(sorted(codes))}
    assert {r.code: r.position for r in ranked.collect()} == expected


def test_small_statistics(spark):
    values = spark.createDataFrame(
        [(float(v), "a") for v in (1, 2, 3, 10)], "unit_price double, stock_code string"
    )
    train = values.select(*[F.col("unit_price").alias(f) for f in forecast.NUMERIC_FEATURES], "stock_code")
    scale = {r.feature: r for r in forecast.feature_scaling(train).collect()}
    assert scale["unit_price"].mean == pytest.approx(4.0)
    assert scale["unit_price"].scale == pytest.approx(3.535534, abs=1e-6)
    with_null = train.unionByName(
        spark.createDataFrame([(None, "a")], "unit_price double, stock_code string").select(
            *[F.col("unit_price").alias(f) for f in forecast.NUMERIC_FEATURES], "stock_code"
        )
    )
    fills = {r.feature: r for r in forecast.feature_fill_values(with_null).collect()}
    assert fills["unit_price"].fill_number == pytest.approx(2.5)
    assert fills["stock_code"].fill_code == "a"
    bounds = pricing.price_bounds(values).first()
    assert (bounds.min_price, bounds.max_price) == (pytest.approx(1.15), pytest.approx(8.95))
    modes = spark.createDataFrame(
        [("a", v, v, v % 2) for v in (5, 5, 2, 2, 9, 9)],
        "stock_code string, day_of_week int, month int, is_weekend int",
    )
    assert pricing.modal_scenario(modes).first().day_of_week == 2
    preds = spark.createDataFrame(
        [(1.0, -1.0), (2.0, 2.0), (3.0, 5.0)], "quantity double, raw double"
    ).withColumn("p", F.greatest("raw", F.lit(0.0)))
    m = forecast.forecast_metrics(preds, {"m": "p"}).first()
    assert m.rmse == pytest.approx(1.290994, abs=1e-6) and m.r2 == pytest.approx(-1.5)
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "quantity double, p double")
    assert forecast.forecast_metrics(flat, {"m": "p"}).first().r2 == 1.0


def test_histogram_bins_and_density(spark):
    tx = spark.createDataFrame([(1.0,), (2.5,), (51.0,)], "unit_price double")
    bins = {r.bin: r for r in profile.price_histogram(spark, tx).collect()}
    assert len(bins) == 50
    assert [b for b, r in bins.items() if r.lines] == [1, 2, 50]
    assert bins[50].upper == 51.0 and bins[1].lower == 1.0
    dens = profile.price_density(tx).orderBy("step").collect()
    prices = np.array([1.0, 2.5, 51.0])
    h = prices.std(ddof=1) * len(prices) ** -0.2
    x = dens[37].unit_price
    expected = np.exp(-0.5 * ((x - prices) / h) ** 2).sum() / math.sqrt(2 * math.pi) / (3 * h)
    assert len(dens) == 200 and dens[37].density == pytest.approx(expected)
    same = spark.createDataFrame([(4.0,), (4.0,)], "unit_price double")
    one = profile.price_histogram(spark, same).collect()
    assert [(r.bin, r.lower, r.upper, r.lines) for r in one] == [(1, 4.0, 4.0, 2)]
    assert profile.price_density(same).count() == 0


def test_eligibility_and_focal_product(spark):
    rows = []
    for code, n, prices in (("P", 20, (1, 3)), ("Q", 19, (1, 9)), ("R", 30, (2, 2)), ("S", 20, (1, 3))):
        rows += [(code, float(prices[i % 2]), 1.0) for i in range(n)]
    panel = spark.createDataFrame(rows, "stock_code string, unit_price double, quantity double")
    eligible = pricing.eligible_products(pricing.product_stats(panel))
    got = {r.stock_code: r for r in eligible.collect()}
    assert set(got) == {"P", "S"}
    assert got["P"].price_std == pytest.approx(1.025978, abs=1e-6)
    assert got["P"].score == pytest.approx(20.519567, abs=1e-6)
    assert pricing.focal_product(eligible).first().stock_code == "P"
    none = pricing.eligible_products(pricing.product_stats(panel.filter("stock_code in ('Q', 'R')")))
    with pytest.raises(Exception, match="nothing to price"):
        pricing.focal_product(none).collect()


def _elasticity_rows(spark, beta, start):
    rows = []
    for i in range(21):
        day = start + dt.timedelta(days=i)
        price = 1.0 + (8 * i) % 21
        rows.append(("E", day, 1000.0 * price**beta, price))
    panel = _panel_input(spark, rows)
    cal = features.calendar_columns("date")
    return panel.select("*", *[cal[c].alias(c) for c in ("day_of_week", "month", "is_weekend")])


@pytest.mark.parametrize("start", [dt.date(2024, 1, 22), dt.date(2024, 1, 1)])
@pytest.mark.parametrize(
    "beta,step,price,demand,revenue",
    [(-2.0, 0, 2.0, 250.0, 500.0), (-0.5, 59, 20.0, 223.606798, 4472.135955)],
)
def test_exact_elasticity_and_best_price(spark, start, beta, step, price, demand, revenue):
    panel = _elasticity_rows(spark, beta, start)
    ds = pricing.elasticity_dataset(panel, panel.select("stock_code").distinct())
    coefficients = pricing.elasticity_coefficients(ds)
    fit = coefficients.first()
    assert fit.elasticity == pytest.approx(beta, abs=1e-9)
    for b in (fit.b_day_of_week, fit.b_month, fit.b_is_weekend):
        assert b == pytest.approx(0.0, abs=1e-9)
    assert fit.singular == (start.day == 1)
    scenario = pricing.modal_scenario(ds).first()
    bounds = pricing.price_bounds(ds).first()
    assert (bounds.min_price, bounds.max_price) == (pytest.approx(2.0), pytest.approx(20.0))
    grid = pricing.price_grid(pricing.price_bounds(ds), pricing.modal_scenario(ds))
    assert grid.count() == 60 and scenario.day_of_week is not None
    best = pricing.recommended_prices(pricing.revenue_curves(grid, coefficients)).first()
    assert best.step == step
    assert best.unit_price == pytest.approx(price)
    assert best.predicted_demand == pytest.approx(demand, abs=1e-6)
    assert best.revenue == pytest.approx(revenue, abs=1e-6)


def test_linear_fit_recovers_planted_demand(spark):
    rng = np.random.default_rng(7)
    rows = []
    bases = {"A": 50.0, "B": 80.0, "C": 140.0}
    start = dt.date(2024, 1, 1)
    for code, base in bases.items():
        for d in range(200):
            day = start + dt.timedelta(days=d)
            weekend = 1 if day.weekday() >= 5 else 0
            price = float(rng.uniform(1, 10))
            lags = rng.uniform(0, 100, size=4)
            q = base - 2 * price + 5 * weekend
            rows.append((code, day, q, price, day.weekday(), day.month,
                         int(day.isocalendar()[1]), weekend, *map(float, lags)))
    schema = ("stock_code string, date date, quantity double, unit_price double, "
              "day_of_week int, month int, week_of_year int, is_weekend int, "
              "lag_1 double, lag_7 double, rolling_mean_7 double, rolling_std_7 double")
    train = spark.createDataFrame(rows, schema)
    model = forecast.fit_linear_demand(train)
    assert model.slopes["unit_price"] == pytest.approx(-2.0, abs=1e-6)
    assert model.slopes["is_weekend"] == pytest.approx(5.0, abs=1e-6)
    for f in ("day_of_week", "month", "week_of_year", "lag_1", "lag_7",
              "rolling_mean_7", "rolling_std_7"):
        assert model.slopes[f] == pytest.approx(0.0, abs=1e-6)
    intercepts = {r.stock_code: r.intercept for r in model.intercepts.collect()}
    for code, base in bases.items():
        assert intercepts[code] == pytest.approx(base, abs=1e-6)
    assert model.unseen_intercept == pytest.approx(90.0, abs=1e-6)
    test = train.withColumn(
        "stock_code", F.when(F.col("stock_code") == "A", "Z").otherwise(F.col("stock_code"))
    )
    scored = {(r.stock_code, r.date): r for r in forecast.linear_forecast(test, model).collect()}
    for (code, _), r in scored.items():
        expected = r.quantity if code != "Z" else r.quantity + 40.0
        assert r.pred_linear_regression == pytest.approx(max(expected, 0.0), abs=1e-6)
    assert set(intercepts) == set(bases)


def test_linear_fit_matches_dense_least_squares(spark, small_dir):
    from tillsight.plans import export_jobs

    panel = export_jobs.panel(spark, small_dir)
    model = forecast.fit_linear_demand(panel)
    pdf = panel.select("stock_code", "quantity", *forecast.NUMERIC_FEATURES).toPandas()
    codes = sorted(pdf.stock_code.unique())
    dummies = (pdf.stock_code.values[:, None] == np.array(codes)[None, :]).astype(float)
    x = np.hstack([pdf[list(forecast.NUMERIC_FEATURES)].to_numpy(float), dummies])
    coef, *_ = np.linalg.lstsq(x, pdf.quantity.to_numpy(float), rcond=None)
    for i, f in enumerate(forecast.NUMERIC_FEATURES):
        assert model.slopes[f] == pytest.approx(coef[i], rel=1e-6, abs=1e-6)
    got = {r.stock_code: r.intercept for r in model.intercepts.collect()}
    for j, code in enumerate(codes):
        assert got[code] == pytest.approx(coef[len(forecast.NUMERIC_FEATURES) + j], rel=1e-6, abs=1e-5)


def test_linear_fit_within_groups_matches_separate_fits(spark):
    rng = np.random.default_rng(11)
    rows = []
    start = dt.date(2024, 1, 1)
    for group, bases in ((1, {"A": 50.0, "B": 80.0}), (2, {"A": 10.0, "C": 30.0})):
        for code, base in bases.items():
            for d in range(60):
                day = start + dt.timedelta(days=d)
                weekend = 1 if day.weekday() >= 5 else 0
                price = float(rng.uniform(1, 10))
                lags = rng.uniform(0, 100, size=4)
                q = base - group * price + 5 * weekend
                rows.append((group, code, day, q, price, day.weekday(), day.month,
                             int(day.isocalendar()[1]), weekend, *map(float, lags)))
    schema = ("upload_id bigint, stock_code string, date date, quantity double, "
              "unit_price double, day_of_week int, month int, week_of_year int, "
              "is_weekend int, lag_1 double, lag_7 double, rolling_mean_7 double, "
              "rolling_std_7 double")
    panel = spark.createDataFrame(rows, schema)
    split = forecast.time_split_within(panel, ["upload_id"], 0.8)
    counts = {r.upload_id: r.n for r in split.filter("is_train").groupBy("upload_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 96, 2: 96}
    train, test = split.filter("is_train"), split.filter("not is_train")
    scored = forecast.linear_forecast_within(train, test, ["upload_id"]).collect()
    assert len(scored) == 48
    for r in scored:
        assert r.pred_linear_regression == pytest.approx(max(r.quantity, 0.0), abs=1e-6)
    metrics = forecast.forecast_metrics_within(
        forecast.linear_forecast_within(train, test, ["upload_id"]),
        {"linear_regression": "pred_linear_regression"},
        ["upload_id"],
    ).collect()
    assert {(m.upload_id, m.rank) for m in metrics} == {(1, 1), (2, 1)}
    for m in metrics:
        errors = [r.quantity - max(r.quantity, 0.0) for r in scored if r.upload_id == m.upload_id]
        assert m.rmse == pytest.approx(math.sqrt(np.mean(np.square(errors))), abs=1e-6)
