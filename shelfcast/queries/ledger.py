"""Sales ledger queries: cleaning, demand time series, seasonality and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, clusters, demand, seasonality, sketches
from shelfcast.queries import inputs


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ledger dates, cast quantities to integers, and drop returns and invalid rows."""
    return cleaning.clean_transactions(
        inputs.read_table(spark, data_dir, "sales_ledger")
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, repaired and late-arriving rows in each daily load."""
    return cleaning.audit_ledger(inputs.read_table(spark, data_dir, "sales_ledger"))


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales for product IDs that are missing from the catalogue."""
    return demand.unknown_product_sales(
        inputs.read_table(spark, data_dir, "products"), inputs.sales(spark, data_dir)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and calendar day."""
    return inputs.daily(spark, data_dir)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and calendar month."""
    return demand.monthly_sales(inputs.sales(spark, data_dir))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with rolling means over the last 7, 14 and 30 rows, a running total and a one-row lag."""
    return demand.demand_features(inputs.daily(spark, data_dir))


def calendar_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over calendar days for intermittent demand, filling missing dates with zero sales."""
    features_df = demand.demand_features(
        demand.fill_missing_dates(inputs.daily(spark, data_dir))
    )
    return features_df.select(*features_df.drop("observed").columns, "observed")


def velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as fast or slow movers by comparing recent demand with their historical average."""
    return demand.velocity(inputs.daily(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly units and revenue by category, with a year-over-year comparison."""
    return demand.category_monthly_sales(
        inputs.catalogue(spark, data_dir), monthly_sales(spark, data_dir)
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's sales distribution by day of week."""
    return demand.weekday_profile(
        inputs.read_table(spark, data_dir, "products"), inputs.daily(spark, data_dir)
    )


def seasonality_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each product's sales variation is explained by weekly seasonality."""
    return seasonality.seasonality_strength(inputs.daily(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily sales into trend, weekly seasonality and residual using an outlier-robust method."""
    return seasonality.seasonal_decomposition(inputs.daily(spark, data_dir))


def weekly_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four groups by weekly sales profile, for planning delivery days."""
    return clusters.cluster_profiles(
        clusters.weekly_profiles(inputs.daily(spark, data_dir))
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products sold per ledger category, by month and over twelve months."""
    return sketches.approx_active_products(inputs.sales(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily product demand by category, as a guide for reorder levels."""
    return sketches.approx_demand_quantiles(
        inputs.read_table(spark, data_dir, "products"), inputs.daily(spark, data_dir)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of a month's units sold."""
    return sketches.approx_best_sellers(inputs.sales(spark, data_dir))
