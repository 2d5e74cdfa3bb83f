"""DuckDB SQL equivalents of the job queries."""

from shelfcast.queries.catalogue_sql import CURRENT_STOCK, FOCUS_PRODUCTS
from shelfcast.queries.forecasting_sql import FORECAST_NAIVE
from shelfcast.queries.inputs_sql import CLEAN_TRANSACTIONS
from shelfcast.queries.ledger_sql import DEMAND_FEATURES
from shelfcast.queries.replenishment_sql import build_advice_sql
from shelfcast.queries.values_sql import TODAY

_FOCUS_STOCK = (
    f"SELECT * FROM ({CURRENT_STOCK}) SEMI JOIN ({FOCUS_PRODUCTS}) USING (product_id)"
)
_LAST_WEEK = f"({TODAY} - 7)"
_ATTRIBUTE_COLUMNS = (
    "category, lead_time, reorder_level, initial_stock, unit_cost, expiration_date"
)

FOCUS_REORDER_REPORT = build_advice_sql(_FOCUS_STOCK, FORECAST_NAIVE)

SCHEDULED_RERUN = f"""
SELECT {_LAST_WEEK} AS run_date, * FROM (
    WITH sales_ledger AS (SELECT * FROM sales_ledger WHERE load_date <= {_LAST_WEEK})
    SELECT * FROM ({build_advice_sql(_FOCUS_STOCK, FORECAST_NAIVE, _LAST_WEEK)}))
UNION ALL SELECT {TODAY}, * FROM ({FOCUS_REORDER_REPORT})"""

DEMAND_FEATURES_INCREMENTAL = f"""
SELECT * FROM ({DEMAND_FEATURES}) JOIN (
    SELECT product_id, CAST(date AS DATE) AS date, max(load_date) AS last_load_date
    FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1, 2
) USING (product_id, date)"""

CATALOGUE_UPSERT = f"""
WITH changed AS (SELECT product_id, {_ATTRIBUTE_COLUMNS} FROM counted_products EXCEPT SELECT product_id, {_ATTRIBUTE_COLUMNS} FROM products)
SELECT changed.*, description, CASE WHEN products.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM changed LEFT JOIN products ON products.product_id = changed.product_id
UNION ALL SELECT product_id, {_ATTRIBUTE_COLUMNS}, description, 'unchanged' FROM products ANTI JOIN changed USING (product_id)"""
