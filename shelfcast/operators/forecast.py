"""Demand forecasts per product.

A forecast table has ``product_id``, ``ds``, ``step``, ``yhat``, ``yhat_lower`` and ``yhat_upper``. Step 1 is the
day after the product's own last daily row. In-sample rows have a null step, and the bounds are null for models
without a prediction interval. A path table stores the future rows more compactly, with one row per product:
``last_date`` and the array ``forecast``.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.additive import AdditiveFit
from shelfcast.models.series import SeriesBatch
from shelfcast.operators.demand import (
    demand_features,
    demand_summary,
    product_history_window,
)
from shelfcast.operators.series import as_dates, map_series

HORIZON = 30
MIN_DAILY_ROWS = 5
MODEL_NAMES = ("additive", "naive")

# A custom model takes a product's date-indexed sales and the dates to predict, and returns one value per date.
SeriesModel = Callable[[pd.Series, pd.DatetimeIndex], ArrayLike]

_FORECAST_SCHEMA = "product_id string, ds date, step int, yhat double, yhat_lower double, yhat_upper double"
_PATH_SCHEMA = "product_id string, last_date date, forecast array<double>"


def validate_forecast_options(model: str | SeriesModel, horizon: int) -> None:
    """Raise ``ValueError`` for an unknown model name or a horizon below 1."""
    if not callable(model) and model not in MODEL_NAMES:
        raise ValueError(
            f"Unknown model {model!r}; choose from {list(MODEL_NAMES)} or pass a function"
        )
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1 day, not {horizon}")


def forecast_demand(
    daily: DataFrame,
    products: DataFrame | Iterable[str] | None = None,
    model: str | SeriesModel = "additive",
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the forecast table for the given products (default all), skipping those with under five daily rows.

    ``"additive"`` fits trend and seasonality and includes in-sample rows and an 80% prediction interval,
    ``"naive"`` repeats the last daily total, and a callable is applied to each product's series.
    """
    validate_forecast_options(model, horizon)
    if isinstance(products, DataFrame):
        daily = daily.join(products, "product_id", "left_semi")
    elif products is not None:
        daily = daily.where(F.col("product_id").isin(list(products)))
    if model == "additive":
        return map_series(
            daily,
            partial(_build_additive_columns, horizon=horizon),
            _FORECAST_SCHEMA,
            MIN_DAILY_ROWS,
        )
    return unpack_paths(forecast_paths(daily, model, horizon))


def forecast_components(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the additive forecast table with the components of ``yhat``: ``trend``, ``weekly`` and ``yearly``.

    A seasonal component is 0 if the product's history is insufficient to estimate it.
    """
    validate_forecast_options("additive", horizon)
    schema = _FORECAST_SCHEMA.replace(
        "yhat double", "trend double, weekly double, yearly double, yhat double"
    )
    return map_series(
        daily,
        partial(_build_additive_columns, horizon=horizon, values=AdditiveFit.explain),
        schema,
        MIN_DAILY_ROWS,
    )


def fit_diagnostics(daily: DataFrame) -> DataFrame:
    """Return additive fit diagnostics per product: row count, seasonalities, noise in units, and convergence."""

    def compute_diagnostics(series: SeriesBatch) -> dict:
        fit = AdditiveFit(series)
        seasonality = {"has_weekly": fit.weekly, "has_yearly": fit.yearly}
        quality = {
            "noise": np.sqrt(fit.noise_variance) * fit.scale,
            "settled": fit.settled,
        }
        return {
            "product_id": series.product_ids,
            "n_days": series.lengths,
            **seasonality,
            **quality,
        }

    schema = "product_id string, n_days bigint, has_weekly boolean, has_yearly boolean, noise double, settled boolean"
    return map_series(daily, compute_diagnostics, schema, MIN_DAILY_ROWS)


def forecast_paths(
    daily: DataFrame, model: str | SeriesModel = "additive", horizon: int = HORIZON
) -> DataFrame:
    """Return the future values of :func:`forecast_demand` as a path table, without exploding to a row per day."""
    validate_forecast_options(model, horizon)
    if model == "naive":
        return with_last_value_path(demand_summary(daily), horizon).select(
            "product_id", "last_date", "forecast"
        )

    def predict_paths(series: SeriesBatch) -> dict:
        if model == "additive":
            values = AdditiveFit(series).predict(*_future_index(series, horizon))[
                "yhat"
            ]
        else:
            values = _run_model(series, model, horizon)
        return {
            "product_id": series.product_ids,
            "last_date": as_dates(series.days[series.lasts]),
            "forecast": pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, horizon, dtype=np.int32), values
            ),
        }

    return map_series(daily, predict_paths, _PATH_SCHEMA, MIN_DAILY_ROWS)


def with_last_value_path(summary: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Filter a demand summary to products with enough history, and add their last-value ``forecast``."""
    return summary.where(F.col("n_days") >= MIN_DAILY_ROWS).withColumn(
        "forecast", F.array_repeat(F.col("last_sales").cast("double"), horizon)
    )


def unpack_paths(paths: DataFrame) -> DataFrame:
    """Explode a path table into a forecast table."""
    step = F.col("index") + 1
    null_bound = F.lit(None).cast("double")
    return paths.select(
        "product_id", "last_date", F.posexplode("forecast").alias("index", "yhat")
    ).select(
        "product_id",
        F.date_add("last_date", step).alias("ds"),
        step.alias("step"),
        "yhat",
        null_bound.alias("yhat_lower"),
        null_bound.alias("yhat_upper"),
    )


def pack_paths(forecasts: DataFrame) -> DataFrame:
    """Aggregate any model's forecast table into a path table; each array's length equals the horizon."""
    future = forecasts.where(F.col("step").isNotNull())
    return future.groupBy("product_id").agg(
        F.date_sub(F.min("ds"), 1).alias("last_date"),
        F.sort_array(F.collect_list(F.struct("step", "yhat")))["yhat"].alias(
            "forecast"
        ),
    )


def with_actual_sales(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Left-join actual ``sales`` to a forecast table; the value is null where there is no daily row."""
    return forecasts.join(
        daily.select("product_id", F.col("date").alias("ds"), "sales"),
        ["product_id", "ds"],
        "left",
    )


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Sum any model's forecast over the horizon, excluding in-sample rows and including negative values."""
    future = forecasts.where(F.col("step").isNotNull())
    return future.groupBy("product_id").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.sum("yhat").alias("total_demand"),
    )


def select_best_window(
    daily: DataFrame, windows: Sequence[int] = (7, 14, 30), tolerance: float = 1e-9
) -> DataFrame:
    """Forecast each product with the rolling mean, or last value, that has the lowest one-step-ahead error.

    ``best_window`` is the shortest window whose mean absolute error is within ``tolerance`` of the lowest.
    """
    windows = sorted({1, *windows})
    errors = {
        f"error_{n}": F.abs(
            F.lag(f"rolling_{n}").over(product_history_window()) - F.col("sales")
        )
        for n in windows
    }
    candidates = [
        F.struct(
            F.lit(n).alias("best_window"),
            F.avg(f"error_{n}").alias("mae"),
            F.max_by(f"rolling_{n}", "date").alias("yhat"),
        )
        for n in windows
    ]
    scored = (
        demand_features(daily, windows)
        .withColumns(errors)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_days"), F.array(*candidates).alias("candidates"))
        .where(F.col("n_days") >= MIN_DAILY_ROWS)
    )
    best = F.filter(
        "candidates",
        lambda candidate: candidate["mae"] <= F.array_min("candidates.mae") + tolerance,
    )[0]
    return scored.withColumn("best", best).select(
        "product_id",
        "best.best_window",
        "best.mae",
        F.col("candidates")[0]["mae"].alias("mae_naive"),
        "best.yhat",
    )


def _future_index(series: SeriesBatch, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the product index and day for every forecast step of every series."""
    days = series.days[series.lasts, None] + np.arange(1, horizon + 1)
    return np.repeat(np.arange(len(days)), horizon), days.ravel()


def _build_additive_columns(
    series: SeriesBatch, horizon: int, values: Callable = AdditiveFit.predict
) -> dict:
    future_products, future_days = _future_index(series, horizon)
    products = np.concatenate([series.owners, future_products])
    days = np.concatenate([series.days, future_days])
    step = days - series.days[series.lasts][products]
    return {
        "product_id": series.product_ids.take(products),
        "ds": as_dates(days),
        "step": pa.array(step.astype(np.int32), mask=step < 1),
        **values(AdditiveFit(series), products, days),
    }


def _run_model(series: SeriesBatch, model: SeriesModel, horizon: int) -> np.ndarray:
    sales = pd.Series(
        series.sales,
        pd.DatetimeIndex(series.days.astype("datetime64[D]"), name="date"),
        name="sales",
    )
    future_dates = pd.DatetimeIndex(
        _future_index(series, horizon)[1].astype("datetime64[D]"), name="date"
    )
    paths = []
    for index, (start, length) in enumerate(zip(series.starts, series.lengths)):
        history = sales.iloc[start : start + length]
        dates = future_dates[index * horizon : (index + 1) * horizon]
        path = np.asarray(model(history, dates), dtype=float)
        if path.shape != (horizon,) or not np.isfinite(path).all():
            raise ValueError(
                f"The model must give {horizon} finite values for product {series.product_ids[index]}"
            )
        paths.append(path)
    return np.concatenate(paths)
