"""DuckDB SQL equivalents of the supply queries."""

from shelfcast.queries.forecasting_sql import FORECAST_NAIVE
from shelfcast.queries.inputs_sql import CLEAN_PRODUCTS, DAILY_SALES, LIFETIME_SALES
from shelfcast.queries.replenishment_sql import build_advice_sql
from shelfcast.queries.values_sql import (
    TODAY,
    parse_export_date,
    trimmed,
    null_if_out_of_range,
)

CLEAN_PURCHASE_ORDERS = f"""
SELECT * EXCLUDE (dated),
       CASE WHEN product_id IS NULL THEN 'missing_id'
            WHEN order_date IS NULL OR order_date > {TODAY} THEN 'bad_order_date'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            WHEN dated AND (received_date IS NULL OR received_date < order_date) THEN 'bad_received_date'
            WHEN received_date IS NULL OR received_date > {TODAY} THEN 'open' ELSE 'received' END AS outcome,
       CAST(CASE WHEN outcome = 'received' THEN received_date - order_date END AS INTEGER) AS lead_days
FROM (SELECT order_id, product_id, supplier_id, {parse_export_date("o.order_date")} AS order_date,
             {parse_export_date("o.received_date")} AS received_date,
             CAST(trunc({null_if_out_of_range("o.quantity")}) AS BIGINT) AS quantity,
             CASE WHEN isfinite(o.unit_price) AND o.unit_price >= 0 THEN o.unit_price END AS unit_price,
             {trimmed("o.received_date")} <> '' AS dated
      FROM purchase_orders o)"""

_RECEIVED = f"SELECT * FROM ({CLEAN_PURCHASE_ORDERS}) WHERE outcome = 'received'"

SUPPLIER_LEAD_TIMES = f"""
SELECT supplier_id, count(lead_days) AS n_received, count(*) FILTER (outcome = 'open') AS n_open,
       count(*) FILTER (outcome = 'open' AND {TODAY} - order_date > allowed) AS n_overdue,
       avg(lead_days) AS mean_lead_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(count(lead_days) + 1) // 2] AS p50_lead_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(9 * count(lead_days) + 9) // 10] AS p90_lead_days,
       avg(CAST(lead_days <= allowed AS INTEGER)) AS on_time_share, avg(lead_days - allowed) AS mean_delay_days
FROM ({CLEAN_PURCHASE_ORDERS})
LEFT JOIN (SELECT product_id, greatest(lead_time, 1) AS allowed FROM ({CLEAN_PRODUCTS})) USING (product_id)
WHERE outcome IN ('received', 'open') GROUP BY supplier_id"""

_STOCK_WITH_DELIVERIES = f"""
SELECT product_id, reorder_level, expiration_date, CAST(coalesce(measured, lead_time) AS BIGINT) AS lead_time,
       CAST(coalesce(received, 0) AS BIGINT) AS received_units, CAST(coalesce(awaited, 0) AS BIGINT) AS on_order,
       greatest(initial_stock + coalesce(received, 0) - coalesce(sales, 0), 0) AS current_stock
FROM ({CLEAN_PRODUCTS}) LEFT JOIN ({LIFETIME_SALES}) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) FILTER (outcome = 'received') AS received,
                  sum(quantity) FILTER (outcome = 'open') AS awaited,
                  CAST(ceil(median(lead_days)) AS BIGINT) AS measured
           FROM ({CLEAN_PURCHASE_ORDERS}) GROUP BY 1) USING (product_id)"""

REORDER_WITH_DELIVERIES = f"""
WITH supplied AS MATERIALIZED ({_STOCK_WITH_DELIVERIES})
SELECT product_id, a.lead_time, received_units, on_order, b.current_stock, a.projected_demand_lead_time,
       a.reorder_level, a.recommended_reorder_qty, a.needs_reorder, a.next_order_date, b.waste_estimate
FROM ({build_advice_sql("SELECT * REPLACE (current_stock + on_order AS current_stock) FROM supplied", FORECAST_NAIVE)}) a
JOIN ({build_advice_sql("FROM supplied", FORECAST_NAIVE)}) b USING (product_id) JOIN supplied USING (product_id)"""

STOCK_ROLL_FORWARD = f"""
WITH moves AS (
    SELECT product_id, date, sum(sales) AS sold, sum(quantity) AS received
    FROM (FROM ({DAILY_SALES}) UNION ALL BY NAME SELECT product_id, received_date AS date, quantity FROM ({_RECEIVED}))
    WHERE date < {TODAY} GROUP BY ALL),
calendar AS (
    SELECT product_id, CAST(unnest(range(date_trunc('month', min(date)), {TODAY}, INTERVAL 1 DAY)) AS DATE) AS date
    FROM moves GROUP BY product_id),
days AS (
    SELECT product_id, date, coalesce(received, 0) AS ins, coalesce(sold, 0) AS outs,
           initial_stock + sum(ins - outs) OVER (PARTITION BY product_id ORDER BY date) AS balance
    FROM calendar JOIN ({CLEAN_PRODUCTS}) USING (product_id) LEFT JOIN moves USING (product_id, date))
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(arg_min(balance - ins + outs, date) AS BIGINT) AS opening_stock, CAST(sum(ins) AS BIGINT) AS received_units,
       CAST(sum(outs) AS BIGINT) AS sold_units, CAST(arg_max(balance, date) AS BIGINT) AS closing_stock,
       CAST(count(*) FILTER (balance <= 0) AS INTEGER) AS stockout_days, avg(greatest(balance, 0)) AS mean_stock,
       sold_units / nullif(mean_stock, 0) AS turnover
FROM days GROUP BY 1, 2"""

FIFO_STOCK_VALUATION = f"""
WITH lots AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY received_date NULLS FIRST, order_id) AS through
    FROM (SELECT product_id, order_id, received_date, quantity, coalesce(unit_price, unit_cost) AS unit_price
          FROM ({_RECEIVED}) JOIN ({CLEAN_PRODUCTS}) USING (product_id)
          UNION ALL
          SELECT product_id, NULL, NULL, initial_stock, unit_cost FROM ({CLEAN_PRODUCTS}) WHERE initial_stock > 0)),
matched AS (
    SELECT lots.*, coalesce(max(sold), 0) AS sold, min(date) FILTER (sold >= through) AS reached
    FROM lots LEFT JOIN (SELECT *, sum(sales) OVER (PARTITION BY product_id ORDER BY date) AS sold FROM ({DAILY_SALES}))
    USING (product_id) GROUP BY ALL)
SELECT product_id, order_id, received_date, quantity, unit_price,
       CAST(least(quantity, greatest(through - sold, 0)) AS BIGINT) AS units_left,
       units_left * unit_price AS value_left,
       CASE WHEN reached IS NOT NULL THEN greatest(reached, received_date) END AS sold_out_date,
       CAST(coalesce(sold_out_date, {TODAY}) - received_date AS INTEGER) AS days_held
FROM matched"""
