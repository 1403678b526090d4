"""Reference SQL (DuckDB dialect) for the cleaning and profile queries.

Each constant states, over a view ``invoice_lines`` of the raw export, what the
Spark query of the same name returns. Tests run both and compare. Stored
order is the view's scan order, numbered by ``row_number() over ()``.
"""

from tillsight.functions.text import UNICODE_WHITESPACE

# The Unicode white-space set as a DuckDB string expression.
_WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


# Invoice date text to wall-clock timestamp, or null.
PARSE_TS = (
    "CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
    "THEN try_strptime({t}, '%m/%d/%Y %H:%M') "
    "WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
)

def normalized_cte(
    source: str, extra: str = "", clean_extra: str = "min(pos) AS pos", prefix: str = ""
) -> str:
    """CTEs ``normalized``, ``reasoned`` and ``clean`` over ``source``, a
    subquery of raw lines with a ``pos`` column giving their stored order.

    ``extra`` adds raw columns to the normalised rows; ``clean_extra`` is the
    aggregate each distinct clean line keeps; ``prefix`` renames the CTEs.
    """
    return f"""
{prefix}normalized AS (
  SELECT
    pos,{extra}
    InvoiceNo AS invoice_no,
    {_strip("StockCode")} AS stock_code,
    {_strip("coalesce(Description, 'Unknown')")} AS description,
    Quantity AS quantity,
    CAST({PARSE_TS.format(t="InvoiceDate")} AS TIMESTAMP) AS invoice_ts,
    UnitPrice AS unit_price,
    coalesce(CustomerID, -1) AS customer_id,
    {_strip("coalesce(Country, 'Unknown')")} AS country,
    InvoiceDate AS invoice_date_text
  FROM ({source})
),
{prefix}reasoned AS (
  SELECT *,
    CASE
      WHEN invoice_ts IS NULL OR stock_code IS NULL OR quantity IS NULL OR isnan(quantity)
           OR unit_price IS NULL OR isnan(unit_price) THEN 'missing'
      WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive'
      WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
    END AS reason
  FROM {prefix}normalized
),
{prefix}clean AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
         customer_id, country,
         quantity * unit_price AS revenue, CAST(invoice_ts AS DATE) AS date,
         {clean_extra}
  FROM {prefix}reasoned WHERE reason IS NULL
  GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
           customer_id, country
)"""


# Normalised export lines, numbered in scan order, and their clean lines.
NORMALIZED_CTE = normalized_cte("SELECT *, row_number() OVER () AS pos FROM invoice_lines")

CLEAN_TRANSACTIONS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, revenue, date
FROM clean
"""

CLEANING_COUNTS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       8 AS raw_columns,
       (SELECT count(*) FROM clean) AS clean_rows,
       10 AS clean_columns,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM clean) AS removed_rows
"""

REJECTED_LINES_SQL = f"""
WITH {NORMALIZED_CTE},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, description, quantity, invoice_ts,
                   unit_price, customer_id, country ORDER BY pos) AS copy
  FROM reasoned WHERE reason IS NULL
)
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, invoice_date_text, reason
FROM reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, invoice_date_text, 'duplicate'
FROM ranked WHERE copy > 1
"""

PARSE_INVOICE_DATES_SQL = f"""
SELECT InvoiceDate AS invoice_date_text,
       CAST({PARSE_TS.format(t="InvoiceDate")} AS TIMESTAMP) AS invoice_ts,
       count(*) AS lines
FROM invoice_lines WHERE InvoiceDate IS NOT NULL
GROUP BY InvoiceDate
"""

NORMALIZE_STOCK_CODES_SQL = f"""
SELECT StockCode AS raw_stock_code,
       {_strip("StockCode")} AS stock_code,
       count(*) AS lines,
       {_strip("StockCode")} <> StockCode AS padded
FROM invoice_lines WHERE StockCode IS NOT NULL
GROUP BY StockCode
"""

SALES_SUMMARY_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT count(*) AS transactions,
       count(DISTINCT stock_code) AS unique_products,
       strftime(min(date), '%Y-%m-%d') AS date_start,
       strftime(max(date), '%Y-%m-%d') AS date_end,
       sum(quantity) AS total_units,
       sum(revenue) AS total_revenue,
       avg(unit_price) AS average_price
FROM clean
"""

DAILY_DEMAND_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT date, sum(quantity) AS quantity FROM clean GROUP BY date
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {NORMALIZED_CTE},
r AS (SELECT min(unit_price) AS lo, max(unit_price) AS hi FROM clean),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1
              ELSE least(floor((unit_price - r.lo) / ((r.hi - r.lo) / 50.0)) + 1, 50) END AS bin
  FROM clean, r
),
counts AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS lines FROM b GROUP BY 1),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin FROM r, range(1, 51) t(i)
  WHERE r.hi IS NOT NULL AND (r.hi > r.lo OR i = 1)
)
SELECT bins.bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (bins.bin - 1) * ((r.hi - r.lo) / 50.0) END AS lower,
       CASE WHEN r.hi = r.lo OR bins.bin = 50 THEN r.hi
            ELSE r.lo + bins.bin * ((r.hi - r.lo) / 50.0) END AS upper,
       coalesce(counts.lines, 0) AS lines
FROM bins CROSS JOIN r LEFT JOIN counts USING (bin)
"""

PRICE_DENSITY_SQL = f"""
WITH {NORMALIZED_CTE},
s AS (
  SELECT min(unit_price) AS lo, max(unit_price) AS hi, count(*) AS n,
         stddev_samp(unit_price) * pow(count(*), -0.2) AS h
  FROM clean
),
grid AS (
  SELECT CAST(k AS INTEGER) AS step, s.lo + k * (s.hi - s.lo) / 199.0 AS x
  FROM s, range(0, 200) t(k) WHERE s.hi > s.lo
)
SELECT grid.step, grid.x AS unit_price,
       sum(exp(-0.5 * pow((grid.x - clean.unit_price) / s.h, 2)) / sqrt(2 * pi())) / (s.n * s.h)
         AS density
FROM grid CROSS JOIN s CROSS JOIN clean
GROUP BY grid.step, grid.x, s.n, s.h
"""
