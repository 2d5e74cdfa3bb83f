"""Supply queries: purchase orders, supplier performance, and inventory including deliveries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, forecast, movements, orders, replay
from shelfcast.plans.purchase_orders import clean_orders
from shelfcast.queries import inputs
from shelfcast.session import new_work_folder


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.parse_orders(
        inputs.read_table(spark, data_dir, "purchase_orders"), inputs.today(spark)
    )


def clean_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split purchase orders into clean and quarantine tables, and return their typed union with each row's outcome."""
    today = inputs.today(spark)
    cleaned = clean_orders(
        inputs.read_table(spark, data_dir, "purchase_orders"),
        new_work_folder(spark, "orders"),
        today,
    )
    return cleaned.orders.union(orders.parse_orders(cleaned.quarantine, today))


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's actual lead times and on-time performance against the catalogue lead times."""
    return orders.supplier_lead_times(
        inputs.catalogue(spark, data_dir),
        _load_orders(spark, data_dir),
        inputs.today(spark),
    )


def reorder_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend reorders using a last-value forecast, received and open orders, and measured lead times."""
    summary_df = forecast.with_last_value_path(
        demand.demand_summary(inputs.daily(spark, data_dir))
    )
    position_df = inputs.catalogue(spark, data_dir).join(summary_df, "product_id")
    return orders.compute_advice_with_deliveries(
        position_df, _load_orders(spark, data_dir), inputs.today(spark)
    )


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly book stock, stockout days and turnover for each product."""
    products_df = inputs.catalogue(spark, data_dir)
    sales_df = inputs.sales(spark, data_dir)
    return movements.roll_forward(
        products_df, sales_df, _load_orders(spark, data_dir), inputs.today(spark)
    )


def fifo_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's remaining units, remaining value and days held under FIFO."""
    products_df = inputs.catalogue(spark, data_dir)
    daily_sales_df = inputs.daily(spark, data_dir)
    return movements.fifo_valuation(
        products_df, daily_sales_df, _load_orders(spark, data_dir), inputs.today(spark)
    )


def reorder_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the reorder policy through yesterday and return the resulting orders, lost sales and stock."""
    yesterday = inputs.today(spark) - dt.timedelta(days=1)
    return replay.replay_reorder_policy(
        inputs.catalogue(spark, data_dir), inputs.daily(spark, data_dir), yesterday
    )
