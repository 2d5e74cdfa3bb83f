"""Demand time series and derived aggregates and features.

``sales`` is any DataFrame of cleaned sales with ``product_id``, ``date`` and ``sales``; ``daily`` has one such row per
product and day. Ledger rows are always summed, with map-side partial aggregation, before a join or window. This
removes skew: even the best-selling product then has at most one row per calendar day.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index
from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.partitions import repartition_by_product, estimate_task_count

ROLLING_WINDOWS = (7, 14, 30)
VELOCITY_WINDOW = 30
FAST_RATIO = 1.3


def product_history_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product_id").orderBy("date")


def daily_sales(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum sales by product and calendar day. Missing dates aren't filled in."""
    return sales.groupBy("product_id", F.col("date").cast("date").alias("date")).agg(
        F.sum("sales").alias("sales"), *extra_aggregates
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum sales by product and calendar month; ``month`` is the first day of the month."""
    month = F.trunc(F.col("date").cast("date"), "month").alias("month")
    return sales.groupBy("product_id", month).agg(F.sum("sales").alias("monthly_sales"))


def lifetime_sales(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum each product's sales over its full history."""
    return sales.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), *extra_aggregates
    )


def demand_summary(daily: DataFrame, window: int = VELOCITY_WINDOW) -> DataFrame:
    """Aggregate each series in one pass into the inputs for stock, revenue, velocity and the last-value forecast.

    The columns are the lifetime ``sales``, ``n_days``, ``last_date``, ``last_sales``, and ``recent_sales`` over
    the latest ``recent_days`` rows, at most ``window``. Spark prunes the sort if the last two aren't used.
    """
    is_recent = F.lead("date", window).over(product_history_window()).isNull()
    return lifetime_sales(
        daily.withColumn("recent", F.when(is_recent, F.col("sales"))),
        F.count("*").alias("n_days"),
        F.max("date").alias("last_date"),
        F.max_by("sales", "date").alias("last_sales"),
        F.sum("recent").alias("recent_sales"),
        F.count("recent").alias("recent_days"),
    )


def with_velocity(summary: DataFrame, threshold: float = FAST_RATIO) -> DataFrame:
    """Add ``speed_ratio`` (recent over overall mean sales) and ``velocity_label`` to a demand summary.

    The label uses exact integer arithmetic, so a ratio of exactly ``threshold`` is always labelled fast.
    """
    recent = F.col("recent_sales").cast("decimal(19, 0)") * F.col("n_days")
    overall = F.col("sales").cast("decimal(19, 0)") * F.col("recent_days")
    exact_threshold = Fraction(str(threshold))
    is_fast = (F.col("sales") > 0) & (
        recent * exact_threshold.denominator >= overall * exact_threshold.numerator
    )
    return summary.withColumns(
        {
            "speed_ratio": null_to_zero(
                F.try_divide(recent.cast("double"), overall.cast("double"))
            ),
            "velocity_label": F.when(is_fast, "fast").otherwise("slow"),
        }
    )


def velocity(
    daily: DataFrame, window: int = VELOCITY_WINDOW, threshold: float = FAST_RATIO
) -> DataFrame:
    """Label products fast if their last ``window`` daily rows average at least ``threshold`` times the overall mean."""
    return with_velocity(demand_summary(daily, window), threshold).select(
        "product_id", "speed_ratio", "velocity_label"
    )


def demand_features(
    daily: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add ``rolling_N`` means, the ``cumulative`` total and the previous value ``lag_1`` to daily sales.

    Windows count rows, not days, and are partial at the start of a series. Each mean is computed from a difference
    of running totals, so its cost doesn't grow with the window size.
    """
    history_window = product_history_window()
    with_totals = daily.withColumns(
        {
            "_total": F.sum("sales").over(
                history_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_rows": F.row_number().over(history_window),
        }
    )
    rolling_means = {
        f"rolling_{n}": (F.col("_total") - F.lag("_total", n, 0).over(history_window))
        / F.least("_rows", F.lit(n))
        for n in windows
    }
    features = {
        **rolling_means,
        "cumulative": F.col("_total"),
        "lag_1": F.lag("sales").over(history_window),
    }
    return with_totals.withColumns(features).drop("_total", "_rows")


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Insert a row with 0 sales for each missing date within a series; ``observed`` flags the original rows.

    The explode multiplies rows within each task, so the partition count scales with the input to limit task size.
    """
    days_to_next = F.coalesce(
        F.datediff(F.lead("date").over(product_history_window()), "date"), F.lit(1)
    )
    is_observed = F.col("offset") == 0
    return (
        repartition_by_product(daily, estimate_task_count(daily))
        .withColumn("days_to_next", days_to_next)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .select(
            "product_id",
            F.date_add("date", "offset").alias("date"),
            F.when(is_observed, F.col("sales")).otherwise(0).alias("sales"),
            is_observed.alias("observed"),
        )
    )


def unknown_product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarise sales of product ids missing from the catalogue, which stock and revenue reports exclude."""
    product_totals = sales.groupBy("product_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("sales").alias("units"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
    )
    return product_totals.join(products, "product_id", "left_anti")


def category_monthly_sales(products: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return monthly units and revenue per catalogue category, with a year-over-year comparison of units."""
    totals = (
        monthly.join(products, "product_id")
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("monthly_sales").alias("units"),
            F.sum(F.col("monthly_sales") * F.col("unit_cost")).alias("revenue"),
        )
    )
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return totals.withColumn(
        "units_year_before", F.sum("units").over(prior_year_window)
    ).withColumn("year_ratio", F.try_divide("units", "units_year_before"))


def weekday_totals(amount: Column) -> Column:
    """Aggregate an amount into an array of seven sums, Monday to Sunday, by the weekday of ``date``."""
    return F.array(
        *[
            F.sum(F.when(F.weekday("date") == day, amount).otherwise(0))
            for day in range(7)
        ]
    )


def weekday_profile(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Return sales per catalogue category and weekday (0 is Monday); ``weekday_index`` is 1 for uniform sales."""
    category_totals = (
        daily.join(products, "product_id")
        .groupBy("category")
        .agg(
            weekday_totals(F.lit(1)).alias("n_product_days"),
            weekday_totals(F.col("sales")).alias("units"),
            F.sum("sales").alias("total"),
        )
    )
    by_weekday = category_totals.select(
        "category",
        "total",
        F.posexplode(F.arrays_zip("n_product_days", "units")).alias("weekday", "day"),
    )
    return by_weekday.select(
        "category",
        "weekday",
        "day.*",
        F.try_divide(F.col("day.units") * 7.0, "total").alias("weekday_index"),
    )
