"""DuckDB SQL equivalents of the catalogue queries."""

from shelfcast.queries.inputs_sql import (
    CLEAN_COUNTED_PRODUCTS,
    CLEAN_PRODUCTS,
    DAILY_SALES,
    LIFETIME_SALES,
)
from shelfcast.queries.ledger_sql import MONTHLY_SALES, VELOCITY
from shelfcast.queries.values_sql import TODAY

_PRODUCT_SALES = f"""
SELECT p.*, coalesce(t.sales, 0) AS sales, coalesce(t.sales, 0) * unit_cost AS annual_revenue
FROM ({CLEAN_PRODUCTS}) p LEFT JOIN ({LIFETIME_SALES}) t USING (product_id)"""

_BOOK_STOCK = "CASE WHEN initial_stock > sales THEN initial_stock - sales ELSE 0 END"

CURRENT_STOCK = f"""
SELECT * EXCLUDE (description, sales, annual_revenue), sales AS total_sales_to_date,
       {_BOOK_STOCK} AS current_stock
FROM ({_PRODUCT_SALES})"""

COUNTED_STOCK = f"""
SELECT c.* EXCLUDE (current_stock), coalesce(sales, 0) AS total_sales_to_date,
       greatest(current_stock, 0) AS current_stock
FROM ({CLEAN_COUNTED_PRODUCTS}) c LEFT JOIN ({LIFETIME_SALES}) USING (product_id)"""

PRODUCT_REVENUE = f"SELECT product_id, category, unit_cost, sales, annual_revenue FROM ({_PRODUCT_SALES})"

STOCK_VS_SALES = f"""
SELECT product_id, category, current_stock, total_sales_to_date, total_sales_to_date * unit_cost AS annual_revenue
FROM ({CURRENT_STOCK})"""

STOCK_DEPLETION = f"""
SELECT product_id,
       min(date) FILTER (initial_stock - sold <= reorder_level) AS level_date,
       min(date) FILTER (initial_stock - sold <= 0) AS stockout_date,
       CAST(greatest(coalesce(sum(sales), 0) - initial_stock, 0) AS BIGINT) AS oversold_units
FROM ({CLEAN_PRODUCTS}) LEFT JOIN (
    SELECT *, sum(sales) OVER (PARTITION BY product_id ORDER BY date) AS sold FROM ({DAILY_SALES})
) USING (product_id)
GROUP BY product_id, initial_stock"""

DEAD_STOCK = f"""
SELECT product_id, category, current_stock, last_sale_date, CAST({TODAY} - last_sale_date AS INTEGER) AS idle_days,
       current_stock * unit_cost AS stock_value
FROM ({CURRENT_STOCK}) LEFT JOIN (
    SELECT product_id, max(date) AS last_sale_date FROM ({DAILY_SALES}) WHERE sales > 0 GROUP BY product_id
) USING (product_id)
WHERE current_stock > 0 AND (last_sale_date IS NULL OR last_sale_date < {TODAY} - 90)"""

STOCK_COUNT_VARIANCE = f"""
SELECT product_id, b.category, b.current_stock AS book_units, c.current_stock AS counted_units,
       counted_units - book_units AS variance_units, variance_units * b.unit_cost AS variance_value
FROM ({CURRENT_STOCK}) b JOIN ({COUNTED_STOCK}) c USING (product_id)"""

FOCUS_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY annual_revenue DESC, product_id) AS INTEGER) AS place,
       product_id, category, sales, annual_revenue
FROM ({_PRODUCT_SALES}) QUALIFY place <= 20"""

MONTHLY_TREND = f"""
SELECT product_id, place, month, monthly_sales
FROM ({FOCUS_PRODUCTS}) JOIN ({MONTHLY_SALES}) USING (product_id) WHERE place <= 3"""


def _classify_abc(revenue_sql: str, partition_clause: str = "") -> str:
    return f"""
    SELECT *, CASE WHEN cum_pct <= 0.8 THEN 'A' WHEN cum_pct <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, sum(annual_revenue) OVER ({partition_clause} ORDER BY annual_revenue DESC, product_id)
                    / coalesce(nullif(sum(annual_revenue) OVER ({partition_clause}), 0), 1) AS cum_pct
          FROM ({revenue_sql}))"""


ABC_CLASSIFICATION = _classify_abc(_PRODUCT_SALES)

ABC_SHARE = f"""
SELECT abc_class, count(*) AS n_products, 100 * count(*) / (SELECT count(*) FROM products) AS pct
FROM ({ABC_CLASSIFICATION}) GROUP BY abc_class"""

ABC_WITHIN_CATEGORY = _classify_abc(
    f"SELECT product_id, category, annual_revenue FROM ({_PRODUCT_SALES})",
    "PARTITION BY category",
)

ABC_VELOCITY_MATRIX = f"""
SELECT abc_class, coalesce(velocity_label, 'unsold') AS velocity_label, count(*) AS n_products,
       sum(annual_revenue) AS revenue, CAST(sum({_BOOK_STOCK}) AS BIGINT) AS stock_units,
       sum({_BOOK_STOCK} * unit_cost) AS stock_value
FROM ({ABC_CLASSIFICATION}) LEFT JOIN ({VELOCITY}) USING (product_id) GROUP BY 1, 2"""

ABC_MIGRATION = f"""
WITH sold AS (
    SELECT product_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter, sum(sales) AS sales
    FROM ({DAILY_SALES}) GROUP BY 1, 2),
every_quarter AS (
    SELECT product_id, unit_cost, unnest((SELECT list(DISTINCT quarter) FROM sold)) AS quarter FROM ({CLEAN_PRODUCTS})),
earned AS (
    SELECT product_id, quarter, coalesce(sales, 0) * unit_cost AS annual_revenue
    FROM every_quarter LEFT JOIN sold USING (product_id, quarter)),
classed AS ({_classify_abc("SELECT * FROM earned", "PARTITION BY quarter")})
SELECT c.quarter, p.abc_class AS previous_class, c.abc_class, count(*) AS n_products, sum(c.annual_revenue) AS revenue
FROM classed c JOIN classed p ON p.product_id = c.product_id AND p.quarter = c.quarter - INTERVAL 3 MONTH
GROUP BY 1, 2, 3"""

SEASONAL_CALENDAR = f"""
SELECT *, CAST(CASE WHEN category = 'Electronics' AND month(date) IN (10, 11, 12, 1) THEN 1.6
                    WHEN category = 'Apparel' AND month(date) IN (3, 4, 5) THEN 1.4
                    WHEN category = 'Grocery' THEN if(month(date) = 12, 1.3, 1.1)
                    WHEN category = 'Beauty' AND month(date) = 2 THEN 1.2 ELSE 1 END AS DOUBLE) AS seasonal_factor
FROM (SELECT product_id, category, {TODAY} + CAST(unnest(range(90)) AS INTEGER) AS date FROM products)"""
