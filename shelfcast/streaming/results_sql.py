"""DuckDB reference queries for the expected output of the streaming jobs after processing the full ledger."""

from shelfcast.queries.inputs_sql import (
    CLEAN_PRODUCTS,
    CLEAN_TRANSACTIONS,
    DAILY_SALES,
    LEDGER_WITH_OUTCOME,
)
from shelfcast.queries.ledger_sql import VELOCITY

INGEST_COUNTS = f"""
SELECT outcome, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(sales) FILTER (outcome = 'kept') AS BIGINT) AS units
FROM ({LEDGER_WITH_OUTCOME}) GROUP BY 1, 2"""

DAILY_TOTALS = f"""
SELECT product_id, CAST(date AS DATE) AS date, CAST(sum(sales) AS BIGINT) AS sales, count(*) AS n_rows
FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1, 2"""

CATEGORY_DEMAND = f"""
SELECT category, last_day, count(*) AS n_rows, CAST(sum(sales) AS BIGINT) AS units, sum(sales * unit_cost) AS revenue
FROM (SELECT p.category, sales, unit_cost, CAST(date AS DATE) + CAST(unnest(range(7)) AS INTEGER) AS last_day
      FROM ({CLEAN_TRANSACTIONS}) JOIN ({CLEAN_PRODUCTS}) p USING (product_id))
GROUP BY category, last_day"""

VELOCITY_LABELS = f"""
SELECT * FROM (SELECT product_id, count(*) AS n_days, max(date) AS last_date FROM ({DAILY_SALES}) GROUP BY product_id)
JOIN ({VELOCITY}) USING (product_id)"""

STOCK_ALERTS = f"""
SELECT product_id, min(load_date) AS alert_date,
       CAST(greatest(arg_min(balance, load_date), 0) AS BIGINT) AS stock_at_alert, reorder_level
FROM (SELECT *, initial_stock - sum(sales) OVER (PARTITION BY product_id ORDER BY load_date) AS balance
      FROM ({CLEAN_TRANSACTIONS}) JOIN ({CLEAN_PRODUCTS}) USING (product_id))
WHERE balance <= reorder_level GROUP BY product_id, reorder_level"""
