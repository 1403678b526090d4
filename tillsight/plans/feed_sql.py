"""Reference SQL (DuckDB dialect) for the feed and stream queries.

Over views ``invoice_lines`` and ``line_feed``, each constant states what the
Spark query of the same name returns after the whole feed has arrived.
Export lines come before feed lines in stored order; feed lines follow
``feed_seq``.
"""

from tillsight.operators.cleaning_sql import normalized_cte

_RAW = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

# Export and feed lines in one stored order.
_UNION = f"""
SELECT {_RAW}, row_number() OVER () AS pos FROM invoice_lines
UNION ALL
SELECT {_RAW}, 1000000000000 + feed_seq AS pos FROM line_feed
"""

_MERGED = normalized_cte(_UNION)

_PANEL_CTE = f"""{_MERGED},
product_daily AS (
  SELECT date, stock_code, sum(quantity) AS quantity, avg(unit_price) AS unit_price,
         sum(revenue) AS revenue, arg_min(description, pos) AS description,
         arg_min(country, pos) AS country
  FROM clean GROUP BY date, stock_code
),
features AS (
  SELECT *,
    lag(quantity, 1) OVER w AS lag_1,
    lag(quantity, 7) OVER w AS lag_7,
    CASE WHEN count(quantity) OVER r >= 2 THEN avg(quantity) OVER r END AS rolling_mean_7,
    CASE WHEN count(quantity) OVER r >= 2 THEN stddev_samp(quantity) OVER r END AS rolling_std_7
  FROM product_daily
  WINDOW w AS (PARTITION BY stock_code ORDER BY date),
         r AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)"""

FEED_MERGE_TRANSACTIONS_SQL = f"""
WITH {_MERGED}
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, revenue, date
FROM clean
"""

FEED_PRODUCT_DAILY_UPSERT_SQL = f"""
WITH {_PANEL_CTE}
SELECT date, stock_code, quantity, unit_price, revenue, description, country FROM product_daily
"""

FEED_PANEL_REFRESH_SQL = f"""
WITH {_PANEL_CTE}
SELECT stock_code, date, quantity, unit_price, lag_1, lag_7, rolling_mean_7, rolling_std_7
FROM features
WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
"""

STREAM_SALES_SUMMARY_SQL = f"""
WITH {_MERGED}
SELECT count(*) AS transactions,
       count(DISTINCT stock_code) AS unique_products,
       strftime(min(date), '%Y-%m-%d') AS date_start,
       strftime(max(date), '%Y-%m-%d') AS date_end,
       sum(quantity) AS total_units,
       sum(revenue) AS total_revenue,
       avg(unit_price) AS average_price
FROM clean
"""

_FEED_ONLY = normalized_cte(
    "SELECT *, feed_seq AS pos FROM line_feed", clean_extra="min(pos) AS first_feed_seq"
)

STREAM_CLEAN_LINES_SQL = f"""
WITH {_FEED_ONLY}
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, revenue, date, first_feed_seq
FROM clean
"""

STREAM_DAILY_DEMAND_SQL = f"""
WITH {_FEED_ONLY}
SELECT date, sum(quantity) AS quantity, count(*) AS lines FROM clean GROUP BY date
"""

FEED_DELIVERY_REPORT_SQL = f"""
WITH {normalized_cte("SELECT *, feed_seq AS pos FROM line_feed", extra=" arrived_at,",
                     clean_extra="min(pos) AS first_seq", prefix="f_")},
{normalized_cte("SELECT *, row_number() OVER () AS pos FROM invoice_lines", prefix="e_")}
SELECT r.pos AS feed_seq, r.arrived_at,
  CASE
    WHEN r.reason IS NOT NULL THEN 'rejected'
    WHEN EXISTS (
      SELECT 1 FROM e_clean e
      WHERE e.invoice_no IS NOT DISTINCT FROM r.invoice_no AND e.stock_code = r.stock_code
        AND e.description = r.description AND e.quantity = r.quantity
        AND e.invoice_ts = r.invoice_ts AND e.unit_price = r.unit_price
        AND e.customer_id = r.customer_id AND e.country = r.country) THEN 'in_export'
    WHEN r.pos > (
      SELECT c.first_seq FROM f_clean c
      WHERE c.invoice_no IS NOT DISTINCT FROM r.invoice_no AND c.stock_code = r.stock_code
        AND c.description = r.description AND c.quantity = r.quantity
        AND c.invoice_ts = r.invoice_ts AND c.unit_price = r.unit_price
        AND c.customer_id = r.customer_id AND c.country = r.country) THEN 'repeat'
    ELSE 'new'
  END AS outcome
FROM f_reasoned r
"""
