"""Approximate and derived queries against exact brute-force answers."""

from __future__ import annotations

import math

from tillsight.plans import export_jobs


def test_products_per_day_within_five_percent(spark, small_dir):
    approx = {r.date: r for r in export_jobs.approx_products_per_day(spark, small_dir).collect()}
    lines = export_jobs.transactions(spark, small_dir).select("date", "stock_code").collect()
    exact: dict = {}
    counts: dict = {}
    for r in lines:
        exact.setdefault(r.date, set()).add(r.stock_code)
        counts[r.date] = counts.get(r.date, 0) + 1
    assert set(approx) == set(exact)
    for day, row in approx.items():
        assert abs(row.products - len(exact[day])) <= 0.05 * len(exact[day])
        assert row.lines == counts[day]


def test_sketch_bounds_within_rank_tolerance(spark, small_dir):
    approx = export_jobs.approx_price_bounds(spark, small_dir).collect()
    rows = export_jobs.elasticity_dataset(spark, small_dir).select("stock_code", "unit_price")
    prices: dict = {}
    for r in rows.collect():
        prices.setdefault(r.stock_code, []).append(r.unit_price)
    assert {r.stock_code for r in approx} == set(prices)
    for r in approx:
        values = sorted(prices[r.stock_code])
        n = len(values)
        slack = math.ceil(0.01 * n)
        for q, got in ((0.05, r.min_price), (0.95, r.max_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.stock_code, got)
            assert min(abs(k - target) for k in ranks) <= slack


def test_direction_counts_add_up(spark, small_dir):
    fits = export_jobs.elasticity_coefficients(spark, small_dir).collect()
    counts = export_jobs.elasticity_direction_counts(spark, small_dir).first()
    assert counts.products == len(fits)
    assert counts.elastic == sum(1 for f in fits if f.elasticity < -1 - 1e-9)
    assert counts.inelastic == sum(1 for f in fits if f.elasticity > -1 + 1e-9)
    assert counts.elastic + counts.inelastic + counts.unit == counts.products
    assert counts.singular_fits == sum(1 for f in fits if f.singular)


def test_recommendations_sit_at_the_range_ends(spark, small_dir):
    best = export_jobs.recommended_prices_table(spark, small_dir).collect()
    bounds = {r.stock_code: r for r in export_jobs.price_bounds(spark, small_dir).collect()}
    assert best
    for r in best:
        b = bounds[r.stock_code]
        if b.max_price > b.min_price and abs(r.elasticity + 1) > 1e-6:
            assert r.step == (59 if r.elasticity > -1 else 0)
            expected = b.max_price if r.step == 59 else b.min_price
            assert math.isclose(r.unit_price, expected, rel_tol=1e-12)
        assert math.isclose(r.revenue, r.unit_price * r.predicted_demand, rel_tol=1e-12)
