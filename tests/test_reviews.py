"""Reviews of past demand and prices against plain Python loops."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tillsight.plans import export_jobs, forecast_jobs, workbook_jobs


@pytest.fixture(scope="module")
def daily(spark, small_dir):
    days = defaultdict(dict)
    for r in export_jobs.product_daily(spark, small_dir).collect():
        days[r.stock_code][r.date] = r
    return days


def test_promotions_match_a_loop(spark, small_dir, daily):
    expected = []
    for code, days in daily.items():
        promoted, runs, running = {}, [], False
        for day in sorted(days):
            before = [d for d in days if dt.timedelta(0) < day - d <= dt.timedelta(90)]
            usual = median(days[d].unit_price for d in before) if before else None
            promoted[day] = usual is not None and days[day].unit_price <= 0.9 * usual + 1e-9
            if promoted[day] and not running:
                runs.append((usual, [d for d in before if not promoted[d]], []))
            if promoted[day]:
                runs[-1][2].append(day)
            running = promoted[day]
        for usual, base, run in runs:
            ratios = [
                mean(days[d][c] for d in run) / mean(days[d][c] for d in base) if base else None
                for c in ("quantity", "revenue")
            ]
            price = mean(days[d].unit_price for d in run)
            expected.append((code, run[0], run[-1], len(run), usual, price, *ratios))
    assert len(expected) > 100
    assert_same_rows(export_jobs.promotion_effects(spark, small_dir).collect(), expected)


def test_stockouts_match_a_loop(spark, small_dir, daily):
    open_days = sorted({d for days in daily.values() for d in days})
    expected = []
    for code, days in daily.items():
        life = [d for d in open_days if d >= min(days)]
        share, spell = len(days) / len(life), []
        for day in [*life, None]:
            if day is not None and day not in days:
                spell.append(day)
                continue
            chance = (1 - share) ** len(spell)
            if spell and chance < 0.001:
                missed = len(spell) * sum(r.quantity for r in days.values()) / (len(life) - len(spell))
                ongoing = spell[-1] == open_days[-1]
                expected.append((code, spell[0], spell[-1], len(spell), ongoing, share, chance, missed))
            spell = []
    assert expected
    assert_same_rows(export_jobs.stockout_suspects(spark, small_dir).collect(), expected)


def test_pricing_backtest_matches_dense_fits(spark, small_dir):
    rows = export_jobs.elasticity_dataset(spark, small_dir).toPandas()
    split = forecast_jobs.time_split(spark, small_dir).toPandas()
    rows = rows.merge(split, on=["stock_code", "date"])
    controls = ["day_of_week", "month", "is_weekend"]
    found = {r.stock_code: r for r in forecast_jobs.pricing_backtest(spark, small_dir).collect()}
    assert found.keys() == set(rows["stock_code"])
    for code, group in rows.groupby("stock_code"):
        train, test = group[group["is_train"]], group[~group["is_train"]]
        row, errors = found[code], []
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        for columns in (["log_price", *controls], controls):
            centre = train[columns].astype(float).mean()
            x, y = train[columns] - centre, train["log_quantity"]
            slopes = np.linalg.pinv(x.to_numpy(float), rcond=1e-9) @ (y - y.mean())
            if len(columns) == 4:
                assert row.elasticity == pytest.approx(slopes[0], rel=1e-5)
            miss = test["log_quantity"] - y.mean() - (test[columns] - centre).to_numpy(float) @ slopes
            errors.append(np.sqrt(np.mean(miss**2)) if len(test) else None)
        assert (row.rmse, row.rmse_without_price) == pytest.approx(tuple(errors), rel=1e-5)
        assert row.price_helps == (len(test) > 0 and errors[0] < errors[1])


def test_shops_are_compared_week_by_week(spark, odd_dir):
    def week(day: dt.date) -> dt.date:
        return day - dt.timedelta(days=day.weekday())

    own, shops, first = defaultdict(list), defaultdict(lambda: defaultdict(list)), {}
    for r in export_jobs.transactions(spark, odd_dir).collect():
        own[r.stock_code, week(r.date)].append((r.unit_price, r.quantity))
    for r in spark.read.parquet(f"{odd_dir}/workbooks.parquet").orderBy("workbook_id").collect():
        first.setdefault(hashlib.sha256(r.body).digest(), r.workbook_id)
    for r in workbook_jobs.workbook_transactions(spark, odd_dir).collect():
        if r.workbook_id in first.values():
            shops[r.stock_code, week(r.date)][r.workbook_id].append(r.unit_price)
    expected = []
    for key in own.keys() & shops.keys():
        price = mean(p for p, _ in own[key])
        market = median(map(mean, shops[key].values()))
        units = sum(q for _, q in own[key])
        expected.append((*key, price, units, len(shops[key]), market, price / market))
    assert len(expected) > 100
    columns = "stock_code week_start own_price own_quantity shops market_price price_ratio".split()
    assert_same_rows(workbook_jobs.shop_price_comparison(spark, odd_dir).select(columns).collect(), expected)


def test_price_tests_use_the_most_similar_unchanged_product(spark, small_dir, daily):
    updates = {r.stock_code: r for r in export_jobs.price_update_list(spark, small_dir).collect()}
    monday = {d: d - dt.timedelta(days=d.weekday()) for days in daily.values() for d in days}
    n_weeks = (max(monday.values()) - min(monday.values())).days // 7 + 1
    series = {code: np.zeros(n_weeks) for code in updates}
    for code in updates:
        for day, row in daily[code].items():
            series[code][(monday[day] - min(monday.values())).days // 7] += row.quantity
    series = {code: np.log(1 + units) for code, units in series.items()}
    controls = sorted(code for code, r in updates.items() if r.action == "keep")
    found = {r.stock_code: r for r in export_jobs.price_test_plan(spark, small_dir).collect()}
    assert found.keys() == updates.keys() - set(controls) and found
    for code, row in found.items():
        own, update = series[code], updates[code]
        likeness = [np.corrcoef(own, series[c])[0, 1] for c in controls]
        best = int(np.argmax(likeness))
        assert (row.control_code, row.correlation) == (controls[best], pytest.approx(likeness[best]))
        effect = update.elasticity * np.log(update.new_price / update.current_price)
        weeks = 2 * 2.8**2 * np.var(own - series[controls[best]], ddof=1) / effect**2
        assert row.weeks_needed == pytest.approx(weeks, rel=1e-6)
