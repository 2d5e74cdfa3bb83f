"""Reorder recommendation queries for the full catalogue. Each query scans the ledger once."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    abc_classes,
    demand,
    forecast,
    purchasing,
    reorder,
    sporadic,
    stock,
)
from shelfcast.operators.reorder import ADVICE_COLUMNS
from shelfcast.queries import inputs


def _load_stock_position(
    spark: SparkSession, data_dir: str, catalogue: str = "products"
) -> DataFrame:
    summary_df = demand.demand_summary(inputs.daily(spark, data_dir))
    return stock.stock_and_revenue(
        inputs.catalogue(spark, data_dir, catalogue), summary_df
    )


def _compute_advice(stock_df: DataFrame) -> DataFrame:
    return reorder.with_advice(
        forecast.with_last_value_path(stock_df), inputs.today(stock_df.sparkSession)
    )


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend reorder quantities and dates from book stock and the naive (last-value) forecast."""
    return _compute_advice(_load_stock_position(spark, data_dir)).select(
        *ADVICE_COLUMNS
    )


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's demand over its lead time, or until its stock expires if that is sooner."""
    return reorder_recommendations(spark, data_dir).select(
        "product_id", "lead_time", "projected_demand_lead_time"
    )


def reorder_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order quantity that covers lead-time demand plus a safety margin.

    ``needs_reorder`` flags products whose stock would fall below the reorder level.
    """
    return reorder_recommendations(spark, data_dir).select(
        "product_id", "recommended_reorder_qty", "needs_reorder"
    )


def next_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's next order date, timed so that delivery arrives as stock reaches the reorder level."""
    return reorder_recommendations(spark, data_dir).select(
        "product_id", "next_order_date"
    )


def waste_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many units of each perishable product will expire unsold."""
    return reorder_recommendations(spark, data_dir).select(
        "product_id", "waste_estimate"
    )


def reorder_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder recommendations based on physical stock counts instead of book stock."""
    return _compute_advice(
        _load_stock_position(spark, data_dir, "counted_products")
    ).select(*ADVICE_COLUMNS)


def reorder_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder recommendations based on the additive model, including its ``forecast`` column."""
    daily_df = inputs.daily(spark, data_dir)
    stock_df = stock.current_stock(
        inputs.catalogue(spark, data_dir), demand.lifetime_sales(daily_df)
    )
    stock_forecast_df = stock_df.join(
        forecast.forecast_paths(daily_df, "additive"), "product_id"
    )
    return reorder.with_advice(stock_forecast_df, inputs.today(spark)).select(
        *ADVICE_COLUMNS, "forecast"
    )


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest recommended orders."""
    return purchasing.largest_orders(reorder_recommendations(spark, data_dir))


def earliest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the earliest order dates."""
    return purchasing.earliest_orders(reorder_recommendations(spark, data_dir))


def highest_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the most stock expected to expire unsold."""
    return purchasing.highest_waste(reorder_recommendations(spark, data_dir))


def stock_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's daily stock over the forecast horizon, assuming no new orders."""
    return reorder.project_stock(
        forecast.with_last_value_path(_load_stock_position(spark, data_dir))
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the number of products to reorder and their cost by order date and category."""
    return purchasing.order_calendar(
        _compute_advice(_load_stock_position(spark, data_dir))
    )


def waste_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the units and value of stock expected to expire unsold by category."""
    return purchasing.waste_by_category(
        _compute_advice(_load_stock_position(spark, data_dir))
    )


def critical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class A products that need reordering, with their projected lost sales during the lead time."""
    abc_df = abc_classes.classify_abc(_load_stock_position(spark, data_dir))
    return purchasing.critical_products(demand.with_velocity(_compute_advice(abc_df)))


def safety_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order costs across safety factors by ABC class."""
    stock_df = _load_stock_position(spark, data_dir).drop(
        "recent_sales", "recent_days", "category"
    )
    return purchasing.safety_factor_sweep(
        _compute_advice(abc_classes.classify_abc(stock_df))
    )


def reorder_level_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each reorder level covered lead-time demand in the last year, and the level for 95% coverage."""
    products_df = inputs.catalogue(spark, data_dir)
    sales_df = inputs.sales(spark, data_dir)
    return sporadic.review_reorder_levels(products_df, sales_df, inputs.today(spark))
