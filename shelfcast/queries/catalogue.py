"""Catalogue queries: cleaning, stock, revenue and ABC classification."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import abc_classes, cleaning, demand, stock, synthetic
from shelfcast.queries import inputs


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with median-imputed missing values, integer counts and parsed expiration dates."""
    return cleaning.clean_products(inputs.read_table(spark, data_dir, "products"))


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate book stock as initial stock minus lifetime sales."""
    return stock.current_stock(
        inputs.catalogue(spark, data_dir), inputs.sales_totals(spark, data_dir)
    )


def counted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after a physical stock count, which takes precedence over the ledger."""
    counted_products = inputs.catalogue(spark, data_dir, "counted_products")
    inventory = stock.current_stock(
        counted_products, inputs.sales_totals(spark, data_dir)
    )
    return inventory.select(*inventory.drop("current_stock").columns, "current_stock")


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the value of each product's lifetime sales."""
    revenue = stock.product_revenue(
        inputs.catalogue(spark, data_dir), inputs.sales_totals(spark, data_dir)
    )
    return revenue.select(
        "product_id", "category", "unit_cost", "sales", "annual_revenue"
    )


def stock_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's stock with its sales and revenue to identify overstock and shortages."""
    stock_position = stock.stock_and_revenue(
        inputs.catalogue(spark, data_dir), inputs.sales_totals(spark, data_dir)
    )
    return stock.stock_vs_sales(stock_position)


def stock_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each product's book stock reached its reorder level, and its stockout date."""
    return stock.stock_depletion(
        inputs.catalogue(spark, data_dir), inputs.daily(spark, data_dir)
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-stock products with no sales in the last 90 days, with their stock value."""
    return stock.dead_stock(
        inputs.catalogue(spark, data_dir),
        inputs.sales(spark, data_dir),
        inputs.today(spark),
    )


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare physically counted stock with book stock."""
    counted_products = cleaning.cast_products(
        inputs.read_table(spark, data_dir, "counted_products")
    )
    return stock.stock_count_variance(current_stock(spark, data_dir), counted_products)


def focus_products(
    spark: SparkSession, data_dir: str, count: int = stock.FOCUS_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue, which the report job forecasts."""
    return stock.focus_products(
        product_revenue(spark, data_dir).drop("unit_cost"), count
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for the top three products by revenue."""
    top_products = focus_products(spark, data_dir, stock.TREND_PRODUCTS).toArrow()
    sales = inputs.sales(spark, data_dir, top_products["product_id"].to_pylist())
    return stock.monthly_trend(spark.createDataFrame(top_products), sales)


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every catalogue product as A, B or C by cumulative share of revenue."""
    return abc_classes.classify_catalogue(
        clean_products(spark, data_dir), inputs.sales_totals(spark, data_dir)
    )


def abc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of products in each ABC class."""
    revenue = product_revenue(spark, data_dir).select("product_id", "annual_revenue")
    return abc_classes.abc_share(abc_classes.classify_abc(revenue))


def abc_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes within each category, so that small categories have their own top products."""
    revenue = product_revenue(spark, data_dir).select(
        "product_id", "category", "annual_revenue"
    )
    return abc_classes.classify_abc(revenue, by=["category"])


def abc_velocity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and stock value by ABC class and sales velocity."""
    summary = demand.with_velocity(demand.demand_summary(inputs.daily(spark, data_dir)))
    stock_position = stock.stock_and_revenue(inputs.catalogue(spark, data_dir), summary)
    stock_position = stock_position.select(
        "product_id", "annual_revenue", "velocity_label", "current_stock", "unit_cost"
    )
    return abc_classes.abc_velocity_matrix(abc_classes.classify_abc(stock_position))


def abc_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that move between ABC classes from one quarter to the next."""
    return abc_classes.abc_migration(
        inputs.catalogue(spark, data_dir), inputs.sales(spark, data_dir)
    )


def approx_abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ABC classes without a sort; exact except within half a percentage point of a class threshold."""
    return abc_classes.approx_classify_abc(
        product_revenue(spark, data_dir).select("product_id", "annual_revenue")
    )


def _next_90_days(spark: SparkSession) -> tuple[dt.date, dt.date]:
    return inputs.today(spark), inputs.today(spark) + dt.timedelta(days=89)


def seasonal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal factor applied to each product's synthetic demand on each of the next 90 days."""
    products = inputs.read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    return synthetic.seasonal_calendar(products, *_next_90_days(spark))


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic ledger for the whole catalogue over the next 90 days, for use in test runs."""
    return synthetic.generate_transactions(
        inputs.catalogue(spark, data_dir), *_next_90_days(spark)
    )
