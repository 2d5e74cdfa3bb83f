"""DuckDB SQL equivalents of the stock snapshot queries."""

from shelfcast.queries.values_sql import (
    TODAY,
    parse_export_date,
    parse_number,
    trimmed,
    bigint_or_zero,
)

_STRIPPED_PRICE = "regexp_replace(unit_price, '[$,]', '', 'g')"
_STRIPPED_PERCENT = "regexp_replace(percentage, '[^0-9.-]', '', 'g')"
_BLANK_CATEGORY = f"coalesce({trimmed('category')}, '') = ''"
_QUANTITY_COLUMNS = (
    "stock_quantity",
    "reorder_level",
    "reorder_quantity",
    "sales_volume",
)

NORMALIZE_HEADERS = "SELECT * RENAME (catagory AS category) FROM stock_snapshot"

TYPE_SNAPSHOT = f"""
SELECT product_name, catagory AS category, supplier_name, warehouse_location, status, product_id, supplier_id,
       {parse_export_date("date_received")} AS date_received,
       {parse_export_date("last_order_date")} AS last_order_date,
       {parse_export_date("expiration_date")} AS expiration_date,
       {bigint_or_zero(parse_number("stock_quantity"))} AS stock_quantity,
       {bigint_or_zero(parse_number("reorder_level"))} AS reorder_level,
       {bigint_or_zero(parse_number("reorder_quantity"))} AS reorder_quantity,
       coalesce({parse_number(_STRIPPED_PRICE)}, 0) AS unit_price,
       {bigint_or_zero(parse_number("sales_volume"))} AS sales_volume,
       {bigint_or_zero(parse_number("inventory_turnover_rate"))} AS inventory_turnover_rate,
       least(greatest(coalesce({parse_number(_STRIPPED_PERCENT)}, 0) / 100, -3), 3) AS percentage
FROM stock_snapshot"""

_FILLED_CATEGORY = f"""
    CASE WHEN NOT {_BLANK_CATEGORY} THEN category
         WHEN lower(product_name) IN ('milk', 'cheese', 'yogurt') THEN 'Dairy'
         WHEN lower(product_name) IN ('apple', 'banana', 'carrot') THEN 'Produce'
         WHEN lower(product_name) IN ('bread', 'cake') THEN 'Bakery' ELSE 'Grocery' END AS category"""
_NORMALIZED_STATUS = f"""
    CASE lower({trimmed("status")}) WHEN 'backordered' THEN 'Backordered' WHEN 'discontinued' THEN 'Discontinued'
         ELSE 'Active' END AS status"""
_CLAMPED_QUANTITIES = ", ".join(
    f"greatest({column}, 0) AS {column}" for column in _QUANTITY_COLUMNS
)

FILL_CATEGORY = f"SELECT * REPLACE ({_FILLED_CATEGORY}) FROM ({TYPE_SNAPSHOT})"

CLAMP_RANGES = f"SELECT * REPLACE ({_CLAMPED_QUANTITIES}) FROM ({TYPE_SNAPSHOT})"

NORMALIZE_STATUS = f"SELECT * REPLACE ({_NORMALIZED_STATUS}) FROM ({TYPE_SNAPSHOT})"

CLEAN_SNAPSHOT = f"SELECT * REPLACE ({_FILLED_CATEGORY}, {_NORMALIZED_STATUS}, {_CLAMPED_QUANTITIES}) FROM ({TYPE_SNAPSHOT})"

_NEGATIVE_COUNTS = " UNION ALL ".join(
    f"SELECT 'neg_{column}_to_zero', count(*) FROM typed WHERE {column} < 0 HAVING count(*) > 0"
    for column in _QUANTITY_COLUMNS
)

CLEANING_AUDIT = f"""
WITH typed AS ({TYPE_SNAPSHOT})
SELECT 'filled_category' AS rule, count(*) AS n_rows FROM typed WHERE {_BLANK_CATEGORY}
UNION ALL SELECT 'percentage_clipped', count(*) FROM typed WHERE abs(percentage) > 3
UNION ALL SELECT 'status_normalized', count(*) FROM typed
UNION ALL {_NEGATIVE_COUNTS}"""

SNAPSHOT_KEY_CHECK = """
SELECT product_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       CASE WHEN product_id IS NULL THEN 'missing' WHEN count(*) = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM (SELECT *, count(*) AS copies
      FROM (SELECT * REPLACE (nullif(product_id, '') AS product_id) FROM stock_snapshot) GROUP BY ALL)
GROUP BY product_id HAVING product_id IS NULL OR sum(copies) > 1"""

SNAPSHOT_TO_PRODUCTS = f"""
SELECT product_id, category, 7::BIGINT AS lead_time, reorder_level, stock_quantity AS initial_stock,
       unit_price AS unit_cost, expiration_date, stock_quantity AS current_stock
FROM ({TYPE_SNAPSHOT})"""

LOW_STOCK = f"""
SELECT product_id, product_name, category, warehouse_location, status, stock_quantity, reorder_level, reorder_quantity
FROM ({CLEAN_SNAPSHOT}) WHERE stock_quantity <= reorder_level"""

EXPIRING_SOON = f"""
SELECT product_id, product_name, category, warehouse_location, status, stock_quantity, expiration_date
FROM ({CLEAN_SNAPSHOT}) WHERE expiration_date <= {TODAY} + 30"""

TOP_STOCK = f"""
SELECT CAST(row_number() OVER (ORDER BY stock_quantity DESC, product_id NULLS LAST, product_name NULLS LAST,
                                        category, warehouse_location NULLS LAST) AS INTEGER) AS place,
       product_id, product_name, category, warehouse_location, stock_quantity
FROM ({CLEAN_SNAPSHOT}) QUALIFY place <= 10"""

CATEGORY_PRICE = f"""
SELECT category, count(*) AS n_rows, avg(unit_price) AS mean_price
FROM ({CLEAN_SNAPSHOT}) GROUP BY category ORDER BY mean_price DESC, category LIMIT 10"""

CATEGORY_STOCK = f"""
SELECT category, count(*) AS n_rows, avg(stock_quantity) AS mean_stock,
       mean_stock - 1.96 * stddev_samp(stock_quantity) / sqrt(n_rows) AS ci_lower,
       mean_stock + 1.96 * stddev_samp(stock_quantity) / sqrt(n_rows) AS ci_upper
FROM ({CLEAN_SNAPSHOT}) GROUP BY category"""

PROFILE_COLUMNS = f"""
WITH cleaned AS ({CLEAN_SNAPSHOT}),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null),
types AS (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE name)
SELECT column_name, replace(lower(name), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM cleaned) AS n_rows, n_non_null
FROM counts JOIN types USING (column_name)"""

SUPPLIER_REORDER_SUMMARY = f"""
SELECT supplier_id, count(*) AS n_lines, count(*) FILTER (status = 'Backordered') AS n_backordered,
       count(*) FILTER (low) AS n_low, CAST(coalesce(sum(reorder_quantity) FILTER (low), 0) AS BIGINT) AS order_units,
       coalesce(sum(reorder_quantity * unit_price) FILTER (low), 0) AS order_value
FROM (SELECT *, stock_quantity <= reorder_level AS low FROM ({CLEAN_SNAPSHOT})) GROUP BY supplier_id"""

WAREHOUSE_EXPIRY_EXPOSURE = f"""
SELECT warehouse_location,
       CASE WHEN expiration_date IS NULL THEN 'undated' WHEN expiration_date <= {TODAY} THEN 'expired'
            WHEN expiration_date <= {TODAY} + 30 THEN 'soon' ELSE 'later' END AS expiry_band,
       count(*) AS n_lines, CAST(sum(stock_quantity) AS BIGINT) AS stock_units,
       sum(stock_quantity * unit_price) AS stock_value
FROM ({CLEAN_SNAPSHOT}) GROUP BY 1, 2"""
