"""Synthetic catalogues and ledgers of any size for testing the jobs. Output is deterministic for a given seed."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.draws import draw_integer, draw_normal, draw_uniform
from shelfcast.session import repartition_for_explode

# Categories and inclusive attribute ranges for synthetic products.
CATEGORIES = ("Electronics", "Apparel", "Home", "Grocery", "Beauty")
ATTRIBUTE_RANGES = {
    "lead_time": (2, 20),
    "reorder_level": (20, 179),
    "initial_stock": (100, 1499),
}
COST_RANGE = (3.0, 350.0)

# Category -> (peak months, peak demand factor, off-peak demand factor).
SEASONS = {
    "Electronics": ((10, 11, 12, 1), 1.6, 1.0),
    "Apparel": ((3, 4, 5), 1.4, 1.0),
    "Grocery": ((12,), 1.3, 1.1),
    "Beauty": ((2,), 1.2, 1.0),
}

# Base daily demand is max(BASE_DAILY_SPEND / (cost + COST_OFFSET), MIN_DEMAND).
# Weekly seasonality and noise are multiplicative.
BASE_DAILY_SPEND = 800.0
COST_OFFSET = 10.0
MIN_DEMAND = 2.0
WEEKLY_AMPLITUDE = 0.2
NOISE_SCALE = 0.2


def generate_products(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """Generate a synthetic catalogue with ids starting at ``P0001`` and uniformly sampled categories and attributes."""
    min_cost, max_cost = COST_RANGE
    return spark.range(1, count + 1).select(
        F.format_string("P%04d", "id").alias("product_id"),
        F.get(
            F.lit(list(CATEGORIES)),
            draw_integer(len(CATEGORIES), seed, "category", "id"),
        ).alias("category"),
        *[
            (low + draw_integer(high - low + 1, seed, name, "id")).alias(name)
            for name, (low, high) in ATTRIBUTE_RANGES.items()
        ],
        F.round(
            min_cost + (max_cost - min_cost) * draw_uniform(seed, "unit_cost", "id"), 2
        ).alias("unit_cost"),
    )


def seasonal_factor(category: Column, date: Column) -> Column:
    """Return the seasonal demand multiplier for a category and date, or 1 for non-seasonal categories."""
    factors = [
        F.when(
            category == name,
            F.when(F.month(date).isin(*peak_months), peak_factor).otherwise(
                off_peak_factor
            ),
        )
        for name, (peak_months, peak_factor, off_peak_factor) in SEASONS.items()
    ]
    return F.coalesce(*factors, F.lit(1.0))


def seasonal_calendar(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Explode each row into one row per ``date`` from start to end, and add its category's ``seasonal_factor``."""
    if end < start:
        raise ValueError(f"The period ends on {end}, before it starts on {start}")
    calendar = repartition_for_explode(df, *df.columns).withColumn(
        "date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return calendar.withColumn(
        "seasonal_factor", seasonal_factor(F.col("category"), F.col("date"))
    )


def generate_transactions(
    products: DataFrame, start: dt.date, end: dt.date, seed: int = 42
) -> DataFrame:
    """Generate a synthetic ledger for a cleaned catalogue.

    Demand is higher for cheaper products and includes weekly seasonality, yearly seasonality and noise.
    """
    base_demand = F.greatest(
        F.try_divide(F.lit(BASE_DAILY_SPEND), F.col("unit_cost") + COST_OFFSET),
        F.lit(MIN_DEMAND),
    )
    product_demand = products.select(
        "product_id", "category", base_demand.alias("base")
    )
    weekly_factor = 1 + WEEKLY_AMPLITUDE * F.sin(
        F.datediff("date", F.lit(start)) % 7 * (2 * math.pi / 7)
    )
    noise = 1 + NOISE_SCALE * draw_normal(seed, "demand", "product_id", "date")
    sales = F.rint(
        F.col("base") * weekly_factor * F.col("seasonal_factor") * noise
    ).cast("bigint")
    ledger = seasonal_calendar(product_demand, start, end).select(
        "date", "product_id", "category", sales.alias("sales")
    )
    return ledger.filter(F.col("sales") > 0)
