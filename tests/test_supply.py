"""Tests for purchase orders and the reorder policy replay. Other supply queries are checked against reference SQL."""

import datetime as dt
from collections import Counter

import pytest

from shelfcast.operators.orders import recommend_with_deliveries, parse_orders
from shelfcast.plans.purchase_orders import clean_orders
from shelfcast.queries import forecasting, inputs, supply, supply_sql
from shelfcast.queries.inputs import TODAY
from shelfcast.queries.inputs_sql import CLEAN_PRODUCTS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_series_by_product,
)


def replay_reorder_policy(
    lead_time: int,
    reorder_level: int,
    stock: int,
    sales_by_day: dict[int, int],
    last_day: int,
) -> tuple:
    pending_deliveries = Counter()
    lost_sales = []
    order_quantities = []
    daily_stock = []
    sales_history = []
    for day in range(min(sales_by_day), last_day + 1):
        stock += pending_deliveries.pop(day, 0) - sales_by_day.get(day, 0)
        lost_sales = lost_sales + [-stock] * (stock < 0)
        stock = max(stock, 0)
        daily_stock.append(stock)
        sales_history += [sales_by_day[day]] if day in sales_by_day else []
        demand = sales_history[-1] * min(lead_time, 30)
        inventory_position = stock + pending_deliveries.total()
        if (
            len(sales_history) >= 5
            and inventory_position - demand < reorder_level
            and round(demand * 1.2 - inventory_position) > 0
        ):
            order_quantities.append(round(demand * 1.2 - inventory_position))
            pending_deliveries[day + lead_time] += order_quantities[-1]
    return (
        sum(sales_history),
        sum(lost_sales),
        len(lost_sales),
        len(order_quantities),
        sum(order_quantities),
        sum(daily_stock) / len(daily_stock),
        stock,
    )


def test_reorder_policy_replay_matches_reference_implementation(
    spark, data_dir, database
):
    series = get_series_by_product(database)
    last_day = TODAY - dt.timedelta(days=1)
    expected = []
    select_list = (
        "product_id, greatest(lead_time, 1), reorder_level, greatest(initial_stock, 0)"
    )
    for product_id, *policy_params in database.sql(
        f"SELECT {select_list} FROM ({CLEAN_PRODUCTS})"
    ).fetchall():
        if product_id in series and series[product_id][0][0] <= last_day:
            sales_by_day = {
                date.toordinal(): units for date, units in zip(*series[product_id])
            }
            expected.append(
                (
                    product_id,
                    *replay_reorder_policy(
                        *policy_params, sales_by_day, last_day.toordinal()
                    ),
                )
            )
    assert any(row[4] for row in expected)
    assert_rows_equal(supply.reorder_policy_replay(spark, data_dir), expected)


def test_recommend_with_deliveries_accepts_any_forecast_table(spark, awkward_dir):
    orders_df = parse_orders(
        inputs.read_table(spark, awkward_dir, "purchase_orders"), TODAY
    )
    products_df = inputs.catalogue(spark, awkward_dir)
    sales_df = inputs.sales(spark, awkward_dir)
    recommendations_df = recommend_with_deliveries(
        products_df,
        sales_df,
        orders_df,
        forecasting.forecast_naive(spark, awkward_dir),
        TODAY,
    )
    assert_matches_sql(
        recommendations_df,
        connect_duckdb(awkward_dir),
        supply_sql.REORDER_WITH_DELIVERIES,
    )


def test_rejected_orders_are_quarantined_with_their_raw_values(
    spark, awkward_dir, tmp_path
):
    raw_df = inputs.read_table(spark, awkward_dir, "purchase_orders")
    with pytest.raises(ValueError, match=r"\['order_date', 'quantity'\]"):
        clean_orders(raw_df.drop("quantity", "order_date"), tmp_path, TODAY)
    assert not list(tmp_path.iterdir())
    rejected_sql = f"""
    SELECT o.*, outcome AS reason FROM purchase_orders o JOIN ({supply_sql.CLEAN_PURCHASE_ORDERS}) USING (order_id)
    WHERE outcome NOT IN ('received', 'open')"""
    assert_matches_sql(
        clean_orders(raw_df, tmp_path, TODAY).quarantine,
        connect_duckdb(awkward_dir),
        rejected_sql,
    )
