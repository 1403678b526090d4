"""Demand plans, price updates and fits against plain Python on small tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.config import NUMERIC_FEATURES
from tillsight.operators import forecast, planning, pricing
from tillsight.plans import export_jobs

PANEL_SCHEMA = "stock_code string, date date, quantity double, " + ", ".join(
    f"{name} double" for name in NUMERIC_FEATURES
)


def _features(day: dt.date, price: float, past: list[float]) -> list[float]:
    last = past[-7:]
    calendar = [day.weekday(), day.month, day.isocalendar()[1], day.weekday() >= 5]
    return [price, *map(float, calendar), past[-1], past[-7], np.mean(last), np.std(last, ddof=1)]


def test_demand_plan_matches_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    start, days = dt.date(2024, 2, 20), 60
    sold = {
        (code, start + dt.timedelta(days=k)): (float(rng.integers(1, 30)), float(rng.integers(1, 9)))
        for code, first in (("A", 0), ("B", 25), ("late", 53), ("C", 0))
        for k in range(first, days)
        if k in (first, days - 1) or rng.random() < 0.6
    }
    last = max(day for _, day in sold)
    rows, known = [], {}
    for code in ("A", "B", "C", "late"):
        day, past = min(d for c, d in sold if c == code), []
        while day <= last:
            quantity, price = sold.get((code, day), (0.0, known[code][1] if past else 0.0))
            if len(past) >= 7:
                rows.append((code, quantity, _features(day, price, past)))
            past.append(quantity)
            known[code] = past, price
            day += dt.timedelta(days=1)
    x = np.array([f for _, _, f in rows])
    codes = sorted({code for code, _, _ in rows})
    shares = np.array([[float(code == c) for c in codes] for code, _, _ in rows])
    fit = np.linalg.lstsq(np.hstack([x, shares]), [q for _, q, _ in rows], rcond=None)[0]
    expected = {}
    for code, intercept in zip(codes, fit[len(NUMERIC_FEATURES) :]):
        past, price = known[code]
        for k in range(1, 8):
            day = last + dt.timedelta(days=k)
            slopes = fit[: len(NUMERIC_FEATURES)]
            past.append(max(0.0, intercept + slopes @ _features(day, price, past)))
            expected[code, day] = (price, past[-1])
    assert "late" not in codes
    table = [(code, day, *figures) for (code, day), figures in sold.items()]
    daily = spark.createDataFrame(table, "stock_code string, date date, quantity double, unit_price double")
    panel = planning.calendar_panel(daily).cache()
    model = forecast.fit_linear_demand(planning.warmed_up(panel))
    found = {(r.stock_code, r.date): r for r in planning.demand_plan(panel, model).collect()}
    assert found.keys() == expected.keys()
    for key, (price, demand) in expected.items():
        assert found[key].unit_price == price
        assert found[key].forecast == pytest.approx(demand, abs=1e-6)


def test_past_plans_are_those_of_a_panel_that_ends_there(spark, small_dir):
    daily = export_jobs.product_daily(spark, small_dir).cache()
    panel = planning.calendar_panel(daily).cache()
    found = planning.plan_backtest(panel, plans=2).collect()
    last = max(r.origin for r in found) + dt.timedelta(days=7)
    assert {(last - r.origin).days for r in found} == {7, 14}
    origin = last - dt.timedelta(days=14)
    # A made-up product without demand keeps the calendar open until the origin.
    still = [("still", origin - dt.timedelta(days=1), 0.0, 1.0), ("still", origin, 0.0, 1.0)]
    short = daily.where(F.col("date") <= F.lit(origin)).select("stock_code", "date", "quantity", "unit_price")
    past = planning.calendar_panel(short.union(spark.createDataFrame(still, short.schema)))
    plan = planning.demand_plan(past, forecast.fit_linear_demand(planning.warmed_up(past)))
    expected = {r[0]: r[1] for r in plan.groupBy("stock_code").agg(F.sum("forecast")).collect()}
    sold = {(r.stock_code, (r.date - origin).days): r.quantity for r in daily.collect()}
    rows = {r.stock_code: r for r in found if r.origin == origin}
    assert rows.keys() == expected.keys()
    for code, row in rows.items():
        assert row.forecast == pytest.approx(expected[code], abs=1e-5)
        assert row.actual == sum(sold.get((code, k), 0) for k in range(1, 8))
        assert row.last_week == sum(sold.get((code, k), 0) for k in range(-6, 1))


def test_slopes_are_the_shortest_that_fit(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(60):
        lag, price = rng.random(2).tolist()
        # lag_7 is always 100 times lag_1; the other features are constant.
        values = dict.fromkeys(NUMERIC_FEATURES, 1.0) | {
            "unit_price": price, "lag_1": lag, "lag_7": 100 * lag
        }
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        rows.append(("A", day, 5 * lag - price, *values.values()))
    model = forecast.fit_linear_demand(spark.createDataFrame(rows, PANEL_SCHEMA))
    assert model.slopes["lag_1"] == pytest.approx(5 / 10_001)
    assert model.slopes["lag_7"] == pytest.approx(500 / 10_001)
    assert model.slopes["unit_price"] == pytest.approx(-1)
    assert model.slopes["month"] == pytest.approx(0, abs=1e-9)


def test_forest_follows_a_planted_signal(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(600):
        values = dict.fromkeys(NUMERIC_FEATURES, 1.0) | {
            "unit_price": float(rng.random()), "lag_1": float(rng.integers(0, 2))
        }
        quantity = 10 * values["lag_1"] + float(rng.random()) + (5 if k % 2 else 0)
        day = dt.date(2022, 1, 1) + dt.timedelta(days=k)
        rows.append(("AB"[k % 2], day, quantity, *values.values()))
    table = spark.createDataFrame(rows, PANEL_SCHEMA)
    train, test = table.where("date < '2023-06-01'"), table.where("date >= '2023-06-01'")
    forest = forecast.fit_forest_demand(train, trees=12, depth=5)
    assert sum(p.getNumTrees for p in forest.parts) == 12
    found = forest.forecast(test).toPandas()
    error = found["quantity"] - found[f"pred_{forecast.FOREST}"]
    assert (error**2).mean() < 0.05 * found["quantity"].var()
    shares = {r.feature: r for r in forecast.feature_importance(forest).collect()}
    assert set(shares) == {*NUMERIC_FEATURES, "stock_code"}
    assert sum(r.importance for r in shares.values()) == pytest.approx(1)
    assert (shares["lag_1"]["rank"], shares["stock_code"]["rank"]) == (1, 2)
    assert all(shares[f].importance == 0 for f in NUMERIC_FEATURES if f not in ("unit_price", "lag_1"))


def test_forest_is_the_same_whether_nodes_are_split_in_parts_or_in_one_task(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(900):
        values = dict.fromkeys(NUMERIC_FEATURES, 1.0) | {
            "unit_price": float(rng.integers(1, 90)), "lag_1": float(rng.integers(0, 9))
        }
        quantity = 7 * values["lag_1"] + values["unit_price"] // 10 + float(rng.integers(0, 3))
        day = dt.date(2022, 1, 1) + dt.timedelta(days=k)
        rows.append(("ABC"[k % 3], day, quantity, *values.values()))
    train = spark.createDataFrame(rows, PANEL_SCHEMA)
    whole, parts = (
        forecast.fit_forest_demand(train, trees=4, depth=6, rows_at_once=n) for n in (10_000, 100)
    )
    (a,), (b,) = whole.parts, parts.parts
    assert (a.feature == b.feature).all() and (a.cut == b.cut).all()
    assert np.allclose(a.value[:, 2:], b.value[:, 2:]) and np.allclose(whole.gains, parts.gains)
    assert (a.feature[:, 1] >= 0).all() and (a.feature[:, 64:] == -1).all()


def test_price_updates_match_dense_fits(spark, small_dir):
    found = {r.stock_code: r for r in export_jobs.price_update_list(spark, small_dir).collect()}
    best = {r.stock_code: r for r in export_jobs.recommended_prices_table(spark, small_dir).collect()}
    latest = export_jobs.product_daily(spark, small_dir).groupBy("stock_code").agg(
        F.max_by("unit_price", "date").alias("price")
    )
    latest = {r.stock_code: r.price for r in latest.collect()}
    rows = export_jobs.elasticity_dataset(spark, small_dir).toPandas()
    controls = ["day_of_week", "month", "is_weekend"]
    assert found.keys() == best.keys() == set(rows["stock_code"])
    for code, group in rows.groupby("stock_code"):
        x = np.column_stack([np.ones(len(group)), group[["log_price", *controls]].astype(float)])
        y = group["log_quantity"].to_numpy()
        row, price = found[code], latest[code]
        assert row.current_price == pytest.approx(price)
        assert row.new_price == pytest.approx(best[code].unit_price)
        if np.linalg.matrix_rank(x) < 5:
            assert row.std_error is None and not row.measurable and row.action == "keep"
            continue
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = np.sum((y - x @ fit) ** 2) / (len(y) - 5)
        error = np.sqrt(variance * np.linalg.inv(x.T @ x)[1, 1])
        scenario = [group[c].mode().min() for c in controls]
        revenue = price * np.exp(fit @ [1, np.log(price), *scenario])
        assert row.std_error == pytest.approx(error, rel=1e-6)
        assert row.measurable == (abs(fit[1]) > 1.96 * error)
        assert row.current_revenue == pytest.approx(revenue, rel=1e-6)
        assert row.gain == pytest.approx(best[code].revenue / revenue - 1, abs=1e-6)
        if not row.measurable or row.gain <= 1e-9:
            assert row.action == "keep"
        else:
            assert row.action == ("raise" if row.new_price > price else "lower")


def test_nothing_to_update_without_eligible_products(spark):
    empty = spark.createDataFrame([], "stock_code string, date date, unit_price double")
    best = spark.createDataFrame([], "stock_code string, unit_price double, revenue double")
    fits = "stock_code string, intercept double, elasticity double, b_day_of_week double, "
    fits += "b_month double, b_is_weekend double, std_error double"
    scenario = "stock_code string, day_of_week int, month int, is_weekend int"
    coefficients, scenario = (spark.createDataFrame([], s) for s in (fits, scenario))
    assert pricing.price_updates(best, coefficients, scenario, empty).count() == 0
