"""Stock and revenue metrics for the products in a cleaned catalogue.

``sales_totals`` has one row per product with its lifetime ``sales``. Its other columns are passed through, so a single
join with a demand summary can serve several reports.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative, null_to_zero
from shelfcast.operators.demand import (
    lifetime_sales,
    monthly_sales,
    product_history_window,
)
from shelfcast.operators.ordering import top_rows

FOCUS_PRODUCTS = 20
TREND_PRODUCTS = 3


def _join_sales_totals(products: DataFrame, sales_totals: DataFrame) -> DataFrame:
    return (
        products.drop("sales")
        .join(sales_totals, "product_id", "left")
        .withColumn("sales", null_to_zero("sales"))
    )


def _with_current_stock(product_sales: DataFrame) -> DataFrame:
    has_stock_count = "current_stock" in product_sales.columns
    stock = (
        F.col("current_stock")
        if has_stock_count
        else F.col("initial_stock") - F.least("initial_stock", "sales")
    )
    return product_sales.withColumns(
        {
            "total_sales_to_date": F.col("sales"),
            "current_stock": clip_to_non_negative(stock),
        }
    )


def current_stock(products: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Add ``total_sales_to_date`` and a non-negative ``current_stock`` to a catalogue.

    An existing ``current_stock`` column takes precedence. Otherwise stock is calculated as initial stock
    minus total sales.
    """
    return _with_current_stock(_join_sales_totals(products, sales_totals)).drop("sales")


def product_revenue(products: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Add lifetime ``sales`` and ``annual_revenue``, which despite its name is lifetime sales times unit cost."""
    # Adding zero normalizes -0.0 (an unsold product with a negative cost) to 0.0.
    return _join_sales_totals(products, sales_totals).withColumn(
        "annual_revenue", F.col("sales") * F.col("unit_cost") + 0.0
    )


def stock_and_revenue(products: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Add the columns of both :func:`current_stock` and :func:`product_revenue`."""
    return _with_current_stock(product_revenue(products, sales_totals))


def stock_vs_sales(stock_position: DataFrame) -> DataFrame:
    """Select the columns of :func:`stock_and_revenue` used in the overstock and shortage chart."""
    return stock_position.select(
        "product_id",
        "category",
        "current_stock",
        "total_sales_to_date",
        "annual_revenue",
    )


def focus_products(revenue: DataFrame, count: int = FOCUS_PRODUCTS) -> DataFrame:
    """Return the top ``count`` products by revenue, with their rank in ``place``. Ties are broken by ascending id."""
    return top_rows(revenue, count, F.desc("annual_revenue"), "product_id")


def monthly_trend(
    ranked_products: DataFrame, sales: DataFrame, count: int = TREND_PRODUCTS
) -> DataFrame:
    """Return monthly sales for the top ``count`` products."""
    top_products = F.broadcast(
        ranked_products.filter(F.col("place") <= count).select("product_id", "place")
    )
    monthly = monthly_sales(sales.join(top_products, "product_id", "left_semi"))
    return monthly.join(top_products, "product_id").select(
        "product_id", "place", "month", "monthly_sales"
    )


def stock_depletion(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Find the first sales dates on which book stock was at or below the reorder level, and at or below zero."""
    cumulative_sales = F.sum("sales").over(
        product_history_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.col("initial_stock") - null_to_zero("sold")
    return (
        products.join(daily.withColumn("sold", cumulative_sales), "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.min(F.when(balance <= F.col("reorder_level"), F.col("date"))).alias(
                "level_date"
            ),
            F.min(F.when(balance <= 0, F.col("date"))).alias("stockout_date"),
            clip_to_non_negative(-F.min(balance)).alias("oversold_units"),
        )
    )


def dead_stock(
    products: DataFrame, sales: DataFrame, today: dt.date, max_idle_days: int = 90
) -> DataFrame:
    """List in-stock products that never sold or last sold more than ``max_idle_days`` ago, with their stock value."""
    last_sale_date = F.max(F.when(F.col("sales") > 0, F.col("date").cast("date")))
    sales_totals = lifetime_sales(sales, last_sale_date.alias("last_sale_date"))
    idle_days = F.datediff(F.lit(today), "last_sale_date")
    return (
        current_stock(products, sales_totals)
        .filter(
            (F.col("current_stock") > 0)
            & (idle_days.isNull() | (idle_days > max_idle_days))
        )
        .select(
            "product_id",
            "category",
            "current_stock",
            "last_sale_date",
            idle_days.alias("idle_days"),
            (F.col("current_stock") * F.col("unit_cost")).alias("stock_value"),
        )
    )


def stock_count_variance(book_stock: DataFrame, counted_stock: DataFrame) -> DataFrame:
    """Compare physically counted ``current_stock`` with book stock. A negative variance indicates shrinkage."""
    counts = counted_stock.select(
        "product_id", clip_to_non_negative("current_stock").alias("counted_units")
    )
    variance = F.col("counted_units") - F.col("current_stock")
    return book_stock.join(counts, "product_id").select(
        "product_id",
        "category",
        F.col("current_stock").alias("book_units"),
        "counted_units",
        variance.alias("variance_units"),
        (variance * F.col("unit_cost") + 0.0).alias("variance_value"),
    )
