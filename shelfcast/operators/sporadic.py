"""Intermittent demand forecasting and reorder level review, treating missing dates as zero demand.

The other models are row-based and ignore gaps, which overestimates demand for intermittent and discontinued products.
Both functions here account for zero-demand days arithmetically, without densifying the series.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.demand import daily_sales, product_history_window


def forecast_intermittent(
    daily: DataFrame, today: dt.date, smoothing: float = 0.05
) -> DataFrame:
    """Forecast daily demand from today onward as ``sale_probability`` times ``sale_size`` (units per day with sales).

    Both are exponentially weighted means, over calendar days and days with sales respectively, so the forecast decays
    once a product stops selling (Teunter, Syntetos and Babai 2011, "Intermittent demand: Linking forecasting to
    inventory obsolescence"). Products with no sales before today are omitted.
    """
    if not 0 < smoothing < 1:
        raise ValueError(f"The smoothing must lie between 0 and 1, not {smoothing}")
    days_ago = F.datediff(F.lit(today), "date")
    recency_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("date"))
    )
    sale_days_weight = F.sum(smoothing * F.pow(1 - smoothing, days_ago - 1))
    all_days_weight = 1 - F.pow(1 - smoothing, F.max(days_ago))
    return (
        daily.filter((F.col("sales") > 0) & (F.col("date") < today))
        .withColumn("weight", F.pow(1 - smoothing, recency_rank))
        .groupBy("product_id")
        .agg(
            F.least(sale_days_weight / all_days_weight, F.lit(1.0)).alias(
                "sale_probability"
            ),
            (F.sum(F.col("weight") * F.col("sales")) / F.sum("weight")).alias(
                "sale_size"
            ),
        )
        .withColumn("yhat", F.col("sale_probability") * F.col("sale_size"))
    )


def review_reorder_levels(
    products: DataFrame,
    sales: DataFrame,
    today: dt.date,
    service_level: float = 0.95,
    lookback_days: int = 365,
) -> DataFrame:
    """Backtest each reorder level against demand in every rolling lead-time window of the last ``lookback_days`` days.

    ``n_stretches`` is the number of windows, ``covered_share`` is the fraction whose demand the current level would
    have met, and ``suggested_level`` is the ``service_level`` percentile of window demand. Windows start no earlier
    than the product's first row; products without a complete window are omitted.
    """
    start = F.lit(today - dt.timedelta(days=lookback_days))
    date = F.col("date")
    # Older rows only show that the product was already on sale, so collapse them to one zero-sales day before shuffling.
    recent_sales = sales.select(
        "product_id",
        F.greatest(date.cast("date"), start).alias("date"),
        F.when(date >= start, F.col("sales")).otherwise(0).alias("sales"),
    )
    policies = products.select(
        "product_id",
        F.greatest("lead_time", F.lit(1)).alias("lead_time"),
        "reorder_level",
    )
    lead_time = F.col("lead_time").cast("int")
    history_window = product_history_window()

    # Rolling demand changes only when a sale enters the window or leaves it one lead time later.
    deltas = F.stack(
        F.lit(2), date, F.col("sales"), F.date_add(date, lead_time), -F.col("sales")
    )
    first_end = F.date_add(F.min("date").over(history_window), lead_time - 1)
    run_length = F.datediff(
        F.least(F.lead("date").over(history_window), F.lit(today)),
        F.greatest(date, first_end),
    )
    lead_time_demand = (
        daily_sales(recent_sales)
        .join(policies.filter(F.col("lead_time") <= lookback_days), "product_id")
        .select(*policies.columns, deltas.alias("date", "change"))
        .select(
            *policies.columns,
            F.sum("change").over(history_window).alias("demand"),
            run_length.alias("n"),
        )
        .filter(F.col("n") > 0)
    )
    covered_windows = F.when(
        F.col("demand") <= F.col("reorder_level"), F.col("n")
    ).otherwise(0)
    return lead_time_demand.groupBy(*policies.columns).agg(
        F.sum("n").alias("n_stretches"),
        (F.sum(covered_windows) / F.sum("n")).alias("covered_share"),
        F.percentile("demand", service_level, F.col("n")).alias("suggested_level"),
    )
