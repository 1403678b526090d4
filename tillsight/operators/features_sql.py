"""Reference SQL (DuckDB dialect) for the panel and pricing queries.

Built on the cleaned lines of :mod:`tillsight.operators.cleaning_sql`; each
constant states what the Spark query of the same name returns.
"""

from tillsight.operators.cleaning_sql import NORMALIZED_CTE

# Product-days with first description and country by stored position.
PRODUCT_DAILY_CTE = f"""{NORMALIZED_CTE},
product_daily AS (
  SELECT date, stock_code, sum(quantity) AS quantity, avg(unit_price) AS unit_price,
         sum(revenue) AS revenue, arg_min(description, pos) AS description,
         arg_min(country, pos) AS country
  FROM clean GROUP BY date, stock_code
),
features AS (
  SELECT *,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
    CAST(month(date) AS INTEGER) AS month,
    CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    lag(quantity, 1) OVER w AS lag_1,
    lag(quantity, 7) OVER w AS lag_7,
    CASE WHEN count(quantity) OVER r >= 2 THEN avg(quantity) OVER r END AS rolling_mean_7,
    CASE WHEN count(quantity) OVER r >= 2 THEN stddev_samp(quantity) OVER r END AS rolling_std_7
  FROM product_daily
  WINDOW w AS (PARTITION BY stock_code ORDER BY date),
         r AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
panel AS (
  SELECT * FROM features
  WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
),
stats AS (
  SELECT stock_code, count(*) AS observations,
         coalesce(stddev_samp(unit_price), 0) AS price_std, avg(quantity) AS quantity_mean
  FROM panel GROUP BY stock_code
),
eligible AS (
  SELECT *, observations * price_std AS score FROM stats
  WHERE observations >= 20 AND price_std > 0.05 AND quantity_mean > 0
),
elasticity AS (
  SELECT stock_code, date, quantity, unit_price, day_of_week, month, is_weekend,
         ln(quantity) AS log_quantity, ln(unit_price) AS log_price
  FROM panel WHERE stock_code IN (SELECT stock_code FROM eligible)
    AND quantity > 0 AND unit_price > 0
),
bounds AS (
  SELECT stock_code, quantile_cont(unit_price, 0.05) AS min_price,
         quantile_cont(unit_price, 0.95) AS max_price
  FROM elasticity GROUP BY stock_code
),
modes AS (
  SELECT d.stock_code, d.v AS day_of_week, m.v AS month, e.v AS is_weekend
  FROM (SELECT stock_code, v FROM (SELECT stock_code, day_of_week AS v, row_number() OVER (
          PARTITION BY stock_code ORDER BY count(*) DESC, day_of_week) AS rn
        FROM elasticity GROUP BY stock_code, day_of_week) WHERE rn = 1) d
  JOIN (SELECT stock_code, v FROM (SELECT stock_code, month AS v, row_number() OVER (
          PARTITION BY stock_code ORDER BY count(*) DESC, month) AS rn
        FROM elasticity GROUP BY stock_code, month) WHERE rn = 1) m USING (stock_code)
  JOIN (SELECT stock_code, v FROM (SELECT stock_code, is_weekend AS v, row_number() OVER (
          PARTITION BY stock_code ORDER BY count(*) DESC, is_weekend) AS rn
        FROM elasticity GROUP BY stock_code, is_weekend) WHERE rn = 1) e USING (stock_code)
)"""

PRODUCT_DAILY_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT date, stock_code, quantity, unit_price, revenue, description, country
FROM product_daily
"""

CALENDAR_FEATURES_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT DISTINCT date,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(date) AS INTEGER) AS month,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM clean
"""

LAG_FEATURES_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, date, quantity, lag_1, lag_7 FROM features
"""

ROLLING_DEMAND_STATS_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, date, quantity, rolling_mean_7, rolling_std_7 FROM features
"""

DAILY_PRODUCT_DATASET_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT date, stock_code, quantity, unit_price, revenue, description, country,
       day_of_week, month, week_of_year, is_weekend, lag_1, lag_7,
       rolling_mean_7, rolling_std_7
FROM panel
"""

PRODUCT_SALES_DAYS_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT d.stock_code, count(*) AS sales_days, min(d.date) AS first_date,
       max(d.date) AS last_date,
       coalesce((SELECT count(*) FROM panel p WHERE p.stock_code = d.stock_code), 0)
         AS panel_rows
FROM product_daily d GROUP BY d.stock_code
"""

PRODUCT_STATS_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, observations, price_std, quantity_mean FROM stats
"""

ELIGIBLE_PRODUCTS_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, observations, price_std, quantity_mean, score FROM eligible
"""

FOCAL_PRODUCT_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, observations, price_std, quantity_mean, score FROM eligible
ORDER BY score DESC, stock_code LIMIT 1
"""

ELASTICITY_DATASET_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT * FROM elasticity
"""

PRICE_BOUNDS_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT * FROM bounds
"""

MODAL_SCENARIO_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, CAST(day_of_week AS INTEGER) AS day_of_week,
       CAST(month AS INTEGER) AS month, CAST(is_weekend AS INTEGER) AS is_weekend
FROM modes
"""

PRICE_GRID_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT b.stock_code, CAST(s AS INTEGER) AS step,
       CASE WHEN s = 59 THEN b.max_price
            ELSE b.min_price + s * (b.max_price - b.min_price) / 59.0 END AS unit_price,
       ln(CASE WHEN s = 59 THEN b.max_price
               ELSE b.min_price + s * (b.max_price - b.min_price) / 59.0 END) AS log_price,
       CAST(m.day_of_week AS INTEGER) AS day_of_week, CAST(m.month AS INTEGER) AS month,
       CAST(m.is_weekend AS INTEGER) AS is_weekend
FROM bounds b JOIN modes m USING (stock_code), range(0, 60) t(s)
"""

TIME_SPLIT_SQL = f"""
WITH {PRODUCT_DAILY_CTE}
SELECT stock_code, date,
       row_number() OVER (ORDER BY date, stock_code) <= floor(count(*) OVER () * 0.8) AS is_train
FROM panel
"""

# The nine numeric forecast features, in model order.
_NUMERIC = (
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

_TRAIN_CTE = f"""{PRODUCT_DAILY_CTE},
split AS (
  SELECT *, row_number() OVER (ORDER BY date, stock_code) <= floor(count(*) OVER () * 0.8)
    AS is_train
  FROM panel
),
train AS (SELECT * FROM split WHERE is_train)"""

FEATURE_SCALING_SQL = f"""
WITH {_TRAIN_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM train"
    for f in _NUMERIC
)

FEATURE_FILL_VALUES_SQL = f"""
WITH {_TRAIN_CTE}
""" + "\nUNION ALL\n".join(
    [
        f"SELECT '{f}' AS feature, CAST(median({f}) AS DOUBLE) AS fill_number, "
        f"CAST(NULL AS VARCHAR) AS fill_code FROM train"
        for f in _NUMERIC
    ]
    + [
        "SELECT 'stock_code', CAST(NULL AS DOUBLE), "
        "(SELECT stock_code FROM train GROUP BY stock_code ORDER BY count(*) DESC, stock_code "
        "LIMIT 1)"
    ]
)

PRODUCT_ENCODING_SQL = f"""
WITH {_TRAIN_CTE}
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) - 1 AS INTEGER) AS slot,
       CAST(count(*) OVER () AS INTEGER) AS width
FROM (SELECT DISTINCT stock_code FROM train)
"""
