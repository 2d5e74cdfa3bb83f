"""DuckDB SQL equivalents of the ledger queries."""

from shelfcast.queries.inputs_sql import (
    CLEAN_PRODUCTS,
    CLEAN_TRANSACTIONS,
    DAILY_SALES,
    LEDGER_WITH_OUTCOME,
)

LEDGER_AUDIT = f"""
SELECT load_date, count(*) AS n_rows,
       count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
       count(*) FILTER (outcome = 'missing_id') AS n_missing_id,
       count(*) FILTER (outcome = 'negative_sales') AS n_negative,
       count(*) FILTER (outcome = 'kept') AS n_kept,
       count(*) FILTER (outcome = 'kept' AND filled) AS n_sales_filled,
       count(*) FILTER (outcome = 'kept' AND load_date - CAST(date AS DATE) > 1) AS n_late,
       CAST(coalesce(sum(sales) FILTER (outcome = 'kept'), 0) AS BIGINT) AS units
FROM ({LEDGER_WITH_OUTCOME}) GROUP BY load_date"""

UNKNOWN_PRODUCT_SALES = f"""
SELECT product_id, count(*) AS n_rows, CAST(sum(sales) AS BIGINT) AS units,
       CAST(min(date) AS DATE) AS first_date, CAST(max(date) AS DATE) AS last_date
FROM ({CLEAN_TRANSACTIONS}) WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id"""

MONTHLY_SALES = f"""
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(sales) AS BIGINT) AS monthly_sales
FROM ({DAILY_SALES}) GROUP BY 1, 2"""

_FEATURES = """
    product_id, date, sales,
    avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS 6 PRECEDING) AS rolling_7,
    avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS 13 PRECEDING) AS rolling_14,
    avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS 29 PRECEDING) AS rolling_30,
    CAST(sum(sales) OVER (PARTITION BY product_id ORDER BY date) AS BIGINT) AS cumulative,
    lag(sales) OVER (PARTITION BY product_id ORDER BY date) AS lag_1"""

DEMAND_FEATURES = f"SELECT {_FEATURES} FROM ({DAILY_SALES})"

CALENDAR_DEMAND_FEATURES = f"""
WITH daily AS ({DAILY_SALES}),
calendar AS (
    SELECT product_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily GROUP BY product_id),
filled AS (
    SELECT product_id, date, coalesce(daily.sales, 0) AS sales, daily.sales IS NOT NULL AS observed
    FROM calendar LEFT JOIN daily USING (product_id, date))
SELECT {_FEATURES}, observed FROM filled"""

VELOCITY = f"""
SELECT product_id,
       CASE WHEN total > 0 THEN (recent / recent_days) / (total / n_days) ELSE 0 END AS speed_ratio,
       CASE WHEN total > 0 AND 10 * recent * n_days >= 13 * total * recent_days THEN 'fast' ELSE 'slow' END
           AS velocity_label
FROM (SELECT product_id, sum(sales) AS total, count(*) AS n_days, least(count(*), 30) AS recent_days,
             list_sum(list(sales ORDER BY date DESC)[1:30]) AS recent
      FROM ({DAILY_SALES}) GROUP BY product_id)"""

CATEGORY_MONTHLY_SALES = f"""
WITH months AS (
    SELECT category, month, count(*) AS n_products, CAST(sum(monthly_sales) AS BIGINT) AS units,
           sum(monthly_sales * unit_cost) AS revenue
    FROM ({MONTHLY_SALES}) JOIN ({CLEAN_PRODUCTS}) USING (product_id) GROUP BY category, month)
SELECT m.*, earlier.units AS units_year_before, m.units / nullif(earlier.units, 0) AS year_ratio
FROM months m LEFT JOIN months earlier
  ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month = m.month - INTERVAL 12 MONTH"""

WEEKDAY_PROFILE = f"""
WITH sold AS (
    SELECT category, isodow(date) - 1 AS weekday, sales FROM ({DAILY_SALES}) JOIN products USING (product_id)),
weeks AS (SELECT category, sum(sales) AS total, unnest(range(7)) AS weekday FROM sold GROUP BY category)
SELECT w.category, CAST(w.weekday AS INTEGER) AS weekday, count(sales) AS n_product_days,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS units, 7 * coalesce(sum(sales), 0) / nullif(total, 0) AS weekday_index
FROM weeks w LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM w.category AND s.weekday = w.weekday
GROUP BY w.category, w.weekday, total"""
