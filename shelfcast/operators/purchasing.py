"""Purchasing reports built on the reorder recommendations.

``advice`` is the output of :func:`shelfcast.operators.reorder.with_advice`, which preserves the catalogue's columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative
from shelfcast.operators.ordering import top_rows
from shelfcast.operators.reorder import order_quantity

DEFAULT_TOP_N = 10
SAFETY_PERCENTAGES = (100, 120, 125, 150, 200)


def largest_orders(advice: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the products with the largest recommended quantities, breaking ties by ascending product id."""
    return top_rows(advice, top_n, F.desc("recommended_reorder_qty"), "product_id")


def earliest_orders(advice: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the products with the earliest next order dates, among those due within the forecast horizon."""
    return top_rows(
        advice.filter(F.col("next_order_date").isNotNull()),
        top_n,
        "next_order_date",
        "product_id",
    )


def highest_waste(advice: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the products with the most stock expected to expire, sorting null estimates last."""
    return top_rows(advice, top_n, F.desc_nulls_last("waste_estimate"), "product_id")


def order_calendar(advice: DataFrame) -> DataFrame:
    """Aggregate recommended orders by order date and category. A null date means not due within the horizon."""
    return advice.groupBy("next_order_date", "category").agg(
        F.count("*").alias("n_products"),
        F.count_if("needs_reorder").alias("n_flagged"),
        F.sum("recommended_reorder_qty").alias("order_units"),
        F.sum(F.col("recommended_reorder_qty") * F.col("unit_cost")).alias(
            "order_value"
        ),
    )


def waste_by_category(advice: DataFrame) -> DataFrame:
    """Aggregate unexpired perishable stock and its estimated waste by category."""
    waste = F.col("waste_estimate")
    perishable_df = advice.filter(waste.isNotNull())
    return perishable_df.groupBy("category").agg(
        F.count("*").alias("n_perishable"),
        F.count_if(waste > 0).alias("n_wasting"),
        F.sum("current_stock").alias("stock_units"),
        F.sum(waste).alias("waste_units"),
        F.sum(waste * F.col("unit_cost")).alias("waste_value"),
    )


def critical_products(advice: DataFrame) -> DataFrame:
    """Return class A products that need reordering, with their projected shortfall over the lead time."""
    shortfall = clip_to_non_negative(
        F.col("projected_demand_lead_time") - F.col("current_stock")
    )
    return advice.filter((F.col("abc_class") == "A") & F.col("needs_reorder")).select(
        "product_id",
        "category",
        "annual_revenue",
        "velocity_label",
        "current_stock",
        "recommended_reorder_qty",
        "next_order_date",
        shortfall.alias("shortfall"),
        (shortfall * F.col("unit_cost")).alias("shortfall_value"),
    )


def safety_factor_sweep(
    advice: DataFrame, percentages: Sequence[int] = SAFETY_PERCENTAGES
) -> DataFrame:
    """Compute order totals by ``abc_class`` for each safety factor, given as a percentage of demand."""
    target_stock = F.col("projected_demand_lead_time") * F.col("safety_pct") / 100
    quantity = F.col("quantity")
    return (
        advice.withColumn("safety_pct", F.explode(F.lit(list(percentages))))
        .withColumn("quantity", order_quantity(target_stock, F.col("current_stock")))
        .groupBy("safety_pct", "abc_class")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(quantity > 0).alias("n_orders"),
            F.sum(quantity).alias("order_units"),
            F.sum(quantity * F.col("unit_cost")).alias("order_value"),
        )
    )
