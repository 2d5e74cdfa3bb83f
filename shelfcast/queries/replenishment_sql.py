"""DuckDB SQL equivalents of the replenishment queries."""

from shelfcast.queries.catalogue_sql import (
    ABC_CLASSIFICATION,
    COUNTED_STOCK,
    CURRENT_STOCK,
)
from shelfcast.queries.forecasting_sql import FORECAST_NAIVE
from shelfcast.queries.inputs_sql import CLEAN_PRODUCTS, DAILY_SALES
from shelfcast.queries.ledger_sql import VELOCITY
from shelfcast.queries.values_sql import TODAY


def build_advice_sql(inventory_sql: str, forecast_sql: str, today: str = TODAY) -> str:
    """Build the reorder recommendation query from inventory and forecast subqueries."""
    return f"""
    WITH steps AS (
        SELECT product_id, ds, step, greatest(yhat, 0) AS demand,
               sum(greatest(yhat, 0)) OVER (PARTITION BY product_id ORDER BY step) AS demand_so_far,
               greatest(i.lead_time, 1) AS lead_time, CAST(current_stock AS DOUBLE) AS stock,
               CAST(reorder_level AS DOUBLE) AS level, expiration_date - {today} AS shelf_life
        FROM ({inventory_sql}) i JOIN ({forecast_sql}) USING (product_id)),
    totals AS (
        SELECT product_id, lead_time, stock, level,
               coalesce(sum(demand) FILTER (step <= least(lead_time, shelf_life)), 0) AS lead_demand,
               sum(demand) FILTER (step <= shelf_life) AS shelf_demand,
               min(ds) FILTER (stock - demand_so_far <= level) AS level_date
        FROM steps GROUP BY ALL)
    SELECT product_id, lead_time, stock AS current_stock, lead_demand AS projected_demand_lead_time,
           level AS reorder_level,
           CAST(greatest(round_even(lead_demand * 1.2::DOUBLE - stock, 0), 0) AS BIGINT) AS recommended_reorder_qty,
           stock - lead_demand < level AS needs_reorder,
           CASE WHEN level_date IS NOT NULL
                THEN {today} + CAST(greatest(level_date - {today} - lead_time, 0) AS INTEGER) END AS next_order_date,
           CASE WHEN shelf_demand IS NOT NULL THEN greatest(stock - shelf_demand, 0) END AS waste_estimate
    FROM totals"""


def _top_ten(query: str, order_by: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY {order_by}, product_id) AS INTEGER) AS place, *
    FROM ({query}) QUALIFY place <= 10"""


REORDER_RECOMMENDATIONS = build_advice_sql(CURRENT_STOCK, FORECAST_NAIVE)

LEAD_TIME_DEMAND = f"SELECT product_id, lead_time, projected_demand_lead_time FROM ({REORDER_RECOMMENDATIONS})"

REORDER_QUANTITY = f"SELECT product_id, recommended_reorder_qty, needs_reorder FROM ({REORDER_RECOMMENDATIONS})"

NEXT_ORDER_DATE = f"SELECT product_id, next_order_date FROM ({REORDER_RECOMMENDATIONS})"

WASTE_ESTIMATE = f"SELECT product_id, waste_estimate FROM ({REORDER_RECOMMENDATIONS})"

REORDER_COUNTED = build_advice_sql(COUNTED_STOCK, FORECAST_NAIVE)

LARGEST_ORDERS = _top_ten(REORDER_RECOMMENDATIONS, "recommended_reorder_qty DESC")

EARLIEST_ORDERS = _top_ten(
    f"SELECT * FROM ({REORDER_RECOMMENDATIONS}) WHERE next_order_date IS NOT NULL",
    "next_order_date",
)

HIGHEST_WASTE = _top_ten(REORDER_RECOMMENDATIONS, "waste_estimate DESC NULLS LAST")

STOCK_PROJECTION = f"""
SELECT product_id, ds, step, sum(greatest(yhat, 0)) OVER (PARTITION BY product_id ORDER BY step) AS cumulative_demand,
       current_stock - cumulative_demand AS projected_stock, projected_stock <= reorder_level AS at_reorder_level
FROM ({CURRENT_STOCK}) JOIN ({FORECAST_NAIVE}) USING (product_id)"""

ORDER_CALENDAR = f"""
SELECT next_order_date, category, count(*) AS n_products, count(*) FILTER (needs_reorder) AS n_flagged,
       CAST(sum(recommended_reorder_qty) AS BIGINT) AS order_units,
       sum(recommended_reorder_qty * unit_cost) AS order_value
FROM ({REORDER_RECOMMENDATIONS}) JOIN ({CLEAN_PRODUCTS}) USING (product_id) GROUP BY next_order_date, category"""

WASTE_BY_CATEGORY = f"""
SELECT category, count(*) AS n_perishable, count(*) FILTER (waste_estimate > 0) AS n_wasting,
       sum(current_stock) AS stock_units, sum(waste_estimate) AS waste_units,
       sum(waste_estimate * unit_cost) AS waste_value
FROM ({REORDER_RECOMMENDATIONS}) JOIN ({CLEAN_PRODUCTS}) USING (product_id)
WHERE waste_estimate IS NOT NULL GROUP BY category"""

CRITICAL_PRODUCTS = f"""
SELECT product_id, category, annual_revenue, velocity_label, current_stock, recommended_reorder_qty, next_order_date,
       greatest(projected_demand_lead_time - current_stock, 0) AS shortfall, shortfall * unit_cost AS shortfall_value
FROM ({REORDER_RECOMMENDATIONS}) JOIN ({ABC_CLASSIFICATION}) USING (product_id) JOIN ({VELOCITY}) USING (product_id)
WHERE abc_class = 'A' AND needs_reorder"""

SAFETY_FACTOR_SWEEP = f"""
SELECT safety_pct, abc_class, count(*) AS n_products, count(*) FILTER (quantity > 0) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS order_units, sum(quantity * unit_cost) AS order_value
FROM (SELECT *, greatest(round_even(projected_demand_lead_time * safety_pct / 100 - current_stock, 0), 0) AS quantity
      FROM (SELECT *, unnest([100, 120, 125, 150, 200]) AS safety_pct FROM ({REORDER_RECOMMENDATIONS})))
JOIN ({ABC_CLASSIFICATION}) USING (product_id) GROUP BY safety_pct, abc_class"""

REORDER_LEVEL_REVIEW = f"""
WITH daily AS ({DAILY_SALES}),
terms AS (SELECT product_id, greatest(lead_time, 1) AS lead_time, reorder_level FROM ({CLEAN_PRODUCTS})),
calendar AS (
    SELECT product_id, CAST(unnest(range(greatest(min(date), {TODAY} - 365), {TODAY}, INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily GROUP BY product_id),
stretches AS (
    SELECT terms.*, coalesce(sum(sales) OVER stretch, 0) AS demand
    FROM calendar JOIN terms USING (product_id) LEFT JOIN daily USING (product_id, date)
    WINDOW stretch AS (PARTITION BY product_id ORDER BY date ROWS lead_time - 1 PRECEDING)
    QUALIFY count(*) OVER stretch = lead_time)
SELECT product_id, lead_time, reorder_level, count(*) AS n_stretches,
       count(*) FILTER (demand <= reorder_level) / count(*) AS covered_share,
       quantile_cont(CAST(demand AS DOUBLE), 0.95) AS suggested_level
FROM stretches GROUP BY ALL"""
