"""Plans for controlled price tests: a control product and the weeks needed.

A tested product is compared with the unchanged product whose weekly demand
moved most like its own. The tested products are taken in blocks of a bounded
size, which are sent to the tasks that hold the candidates; each task returns its
best candidate for each tested product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize

# Tested products that are sent to the tasks at a time.
BLOCK_PRODUCTS = 1000
# Normal quantiles for a 5% error, two-sided, and a power of 80%.
QUANTILES = 1.96 + 0.84
MATCH_SCHEMA = "stock_code string, control_code string, correlation double, spread double"


def weekly_series(daily: DataFrame) -> DataFrame:
    """Per product: ln(1 + units) for each Monday-to-Sunday week, from the first to
    the last week in which any product sold."""
    week = F.date_sub("date", F.weekday("date"))
    first, days = daily.agg(F.min(week), F.datediff(F.max(week), F.min(week))).first()
    number = (F.datediff(week, F.lit(first)) / 7).cast("int").alias("week")
    units = daily.groupBy("stock_code", number).agg(F.sum("quantity").alias("units"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week")
    return units.groupBy("stock_code").agg(by_week).select(
        "stock_code",
        F.transform(
            F.sequence(F.lit(0), F.lit((days or 0) // 7)),
            lambda w: F.log1p(F.coalesce(F.try_element_at("by_week", w), F.lit(0.0))),
        ).alias("series"),
    )


def _standardized(series: np.ndarray) -> np.ndarray:
    """Rows with mean 0 and length 1; a constant row has no direction and is NaN."""
    centred = series - series.mean(axis=1, keepdims=True)
    constant = np.ptp(series, axis=1) == 0
    length = np.where(constant, np.nan, np.linalg.norm(centred, axis=1))
    return centred / length[:, None]


def _best_matches(codes: list[str], tested: np.ndarray):
    """Function that finds each tested product's best match in every batch."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Equal correlations go to the lowest code, which comes first.
            batch = batch.sort_values("stock_code")
            candidates = np.stack(batch["series"])
            found = np.round(_standardized(tested) @ _standardized(candidates).T, 12)
            rows = np.flatnonzero(~np.isnan(found).all(axis=1))
            best = np.nanargmax(found[rows], axis=1)
            spread = np.var(tested[rows] - candidates[best], axis=1, ddof=1)
            yield pd.DataFrame(
                {
                    "stock_code": [codes[k] for k in rows],
                    "control_code": batch["stock_code"].to_numpy()[best],
                    "correlation": found[rows, best],
                    "spread": spread,
                }
            )

    return run


def price_test_plan(updates: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per product to reprice: its prices, the control to compare it with,
    their correlation, and the weeks needed before the change and after it.

    ``updates`` comes from ``pricing.price_updates``. One control may serve several
    tests. Without a control whose demand varies, or if the product's own never
    does, the last three are null.
    """
    series = weekly_series(daily).join(updates.select("stock_code", "action"), "stock_code")
    series = materialize(series, "weekly-series")
    tested = series.where("action != 'keep'")
    controls = series.where("action = 'keep'").select("stock_code", "series")
    n_blocks = -(-tested.count() // BLOCK_PRODUCTS) or 1
    found = []
    for number in range(n_blocks):
        in_block = F.pmod(F.xxhash64("stock_code"), F.lit(n_blocks)) == number
        block = tested.where(in_block).orderBy("stock_code").collect()
        if block:
            matches = _best_matches([r.stock_code for r in block], np.array([r.series for r in block]))
            found.append(controls.mapInPandas(matches, MATCH_SCHEMA))
    none = updates.sparkSession.createDataFrame([], MATCH_SCHEMA)
    match = F.struct("control_code", "correlation", "spread")
    best = reduce(DataFrame.unionByName, found, none).groupBy("stock_code").agg(
        F.min_by(match, F.struct(-F.col("correlation"), "control_code")).alias("match")
    )
    effect = F.col("elasticity") * F.ln(F.col("new_price") / F.col("current_price"))
    return (
        updates.where("action != 'keep'")
        .join(best, "stock_code", "left")
        .select(
            "stock_code",
            "current_price",
            F.col("new_price").alias("test_price"),
            "match.control_code",
            "match.correlation",
            F.try_divide(2 * QUANTILES**2 * F.col("match.spread"), effect * effect).alias("weeks_needed"),
        )
    )
