"""DuckDB SQL that builds the cleaned catalogue and ledger from the raw tables."""

from shelfcast.queries.values_sql import (
    parse_iso_timestamp,
    parse_number,
    null_if_out_of_range,
    bigint_or_zero,
)


def _impute_median(column: str) -> str:
    return f"coalesce({null_if_out_of_range(column)}, median({null_if_out_of_range(column)}) OVER ())"


_CLEAN_ATTRIBUTES = f"""
    product_id, category,
    CAST(trunc({_impute_median("lead_time")}) AS BIGINT) AS lead_time,
    CAST(trunc({_impute_median("reorder_level")}) AS BIGINT) AS reorder_level,
    CAST(trunc({_impute_median("initial_stock")}) AS BIGINT) AS initial_stock,
    {_impute_median("unit_cost")} AS unit_cost,
    CAST({parse_iso_timestamp("expiration_date")} AS DATE) AS expiration_date"""

CLEAN_PRODUCTS = f"SELECT {_CLEAN_ATTRIBUTES}, description FROM products"

CLEAN_COUNTED_PRODUCTS = f"""
SELECT {_CLEAN_ATTRIBUTES}, {bigint_or_zero(parse_number("current_stock"))} AS current_stock FROM counted_products"""

LEDGER_WITH_OUTCOME = f"""
SELECT *, CASE WHEN date IS NULL THEN 'bad_date' WHEN product_id IS NULL THEN 'missing_id'
               WHEN sales < 0 THEN 'negative_sales' ELSE 'kept' END AS outcome
FROM (SELECT {parse_iso_timestamp("l.date")} AS date, product_id, category, {bigint_or_zero("l.sales")} AS sales,
             load_date, {null_if_out_of_range("l.sales")} IS NULL AS filled
      FROM sales_ledger l)"""

CLEAN_TRANSACTIONS = f"""
SELECT date, product_id, category, sales, load_date FROM ({LEDGER_WITH_OUTCOME}) WHERE outcome = 'kept'"""

DAILY_SALES = f"""
SELECT product_id, CAST(date AS DATE) AS date, CAST(sum(sales) AS BIGINT) AS sales
FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1, 2"""

LIFETIME_SALES = f"SELECT product_id, CAST(sum(sales) AS BIGINT) AS sales FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1"
