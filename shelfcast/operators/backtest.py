"""Forecast accuracy on held-out days. Only days that have a daily row are scored."""

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.models.additive import AdditiveFit
from shelfcast.models.series import SeriesBatch
from shelfcast.operators.forecast import HORIZON, MIN_DAILY_ROWS
from shelfcast.operators.series import as_dates, map_series

# Maps each model name to its prediction column in the output of ``backtest_additive``.
BACKTESTED_MODELS = {"additive": "yhat", "naive": "yhat_naive"}


def _error_metrics(prediction_col: str, suffix: str = "") -> list[Column]:
    error = F.col(prediction_col).cast("double") - F.col("sales")
    return [
        F.avg(F.abs(error)).alias(f"mae{suffix}"),
        F.sqrt(F.avg(error * error)).alias(f"rmse{suffix}"),
    ]


def forecast_errors(
    scored: DataFrame,
    prediction_cols: Mapping[str, str],
    by: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Compute ``n_days``, ``mae_<model>`` and ``rmse_<model>`` by comparing each prediction column with ``sales``."""
    metrics = [
        metric
        for model, column in prediction_cols.items()
        for metric in _error_metrics(column, f"_{model}")
    ]
    return scored.groupBy(*by).agg(F.count("*").alias("n_days"), *metrics)


def backtest_naive(
    daily: DataFrame, cutoffs: Sequence[dt.date], horizon: int = HORIZON
) -> DataFrame:
    """Evaluate the naive (last-value) forecast per product and cutoff, handling all cutoffs in a single pass.

    ``bias`` is the mean of forecast minus actual sales.
    """
    product_window = Window.partitionBy("product_id")
    date = F.col("date")
    folds = [
        F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.count_if(date <= cutoff).over(product_window).alias("n_known"),
            F.max_by("sales", F.when(date <= cutoff, date))
            .over(product_window)
            .cast("double")
            .alias("yhat"),
        )
        for cutoff in sorted(set(cutoffs))
    ]
    return (
        daily.filter(date <= max(cutoffs) + dt.timedelta(days=horizon))
        .withColumn("trials", F.array(*folds))
        .filter(date > min(cutoffs))
        .select("product_id", "date", "sales", F.inline("trials"))
        .filter(
            (F.col("n_known") >= MIN_DAILY_ROWS)
            & F.datediff("date", "cutoff").between(1, horizon)
        )
        .groupBy("product_id", "cutoff")
        .agg(
            F.count("*").alias("n_days"),
            F.max("yhat").alias("yhat"),
            *_error_metrics("yhat"),
            F.avg(F.col("yhat") - F.col("sales")).alias("bias"),
        )
    )


def backtest_additive(
    daily: DataFrame, cutoff: dt.date, horizon: int = HORIZON
) -> DataFrame:
    """Train on rows up to the cutoff, and return additive and naive forecasts alongside held-out sales."""
    cutoff_day = (cutoff - dt.date(1970, 1, 1)).days

    def predict_holdout(series: SeriesBatch) -> dict:
        is_holdout = series.days > cutoff_day
        train = series.take(
            np.arange(len(series.lengths)), np.bincount(series.owners[~is_holdout])
        )
        products = series.owners[is_holdout]
        days = series.days[is_holdout]
        return {
            "product_id": series.product_ids.take(products),
            "date": as_dates(days),
            "sales": series.sales[is_holdout],
            "yhat_naive": train.sales[train.lasts][products].astype(float),
            **AdditiveFit(train).predict(products, days),
        }

    product_window = Window.partitionBy("product_id")
    date = F.col("date")
    is_testable = (
        F.count_if(date <= cutoff).over(product_window) >= MIN_DAILY_ROWS
    ) & (F.max(date).over(product_window) > cutoff)
    testable_df = (
        daily.filter(date <= cutoff + dt.timedelta(days=horizon))
        .withColumn("testable", is_testable)
        .filter("testable")
    )
    schema = (
        "product_id string, date date, sales bigint, yhat_naive double, yhat double, yhat_lower double,"
        " yhat_upper double"
    )
    return map_series(testable_df, predict_holdout, schema)
