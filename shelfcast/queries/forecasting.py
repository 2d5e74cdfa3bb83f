"""Queries that forecast demand and evaluate forecast accuracy."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.weekday_mean import weekday_mean
from shelfcast.operators import abc_classes, backtest, demand, forecast, sporadic, stock
from shelfcast.plans.evaluation import evaluate_additive_model, evaluate_pooled_model
from shelfcast.queries import inputs
from shelfcast.queries.catalogue import focus_products
from shelfcast.session import new_work_folder, materialize

_INTERVAL_COLUMNS = ("yhat_lower", "yhat_upper")


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per product by repeating its last daily total."""
    return forecast.forecast_demand(inputs.daily(spark, data_dir), model="naive").drop(
        *_INTERVAL_COLUMNS
    )


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's trend and seasonality fit and 30-day forecast, with an 80% prediction interval."""
    return forecast.forecast_demand(inputs.daily(spark, data_dir), model="additive")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the additive forecast into trend, weekly seasonality and yearly seasonality."""
    return forecast.forecast_components(inputs.daily(spark, data_dir))


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasonal components, noise level and convergence of each product's additive fit."""
    return forecast.fit_diagnostics(inputs.daily(spark, data_dir))


def forecast_custom_model(
    spark: SparkSession, data_dir: str, model: forecast.SeriesModel = weekday_mean
) -> DataFrame:
    """Forecast 30 days per product with a caller-supplied model."""
    return forecast.forecast_demand(inputs.daily(spark, data_dir), model=model).drop(
        *_INTERVAL_COLUMNS
    )


def _focus_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    product_ids = [row.product_id for row in focus_products(spark, data_dir).collect()]
    return demand.daily_sales(inputs.sales(spark, data_dir, product_ids))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 20 highest-revenue products with both built-in models."""
    daily_df = _focus_daily_sales(spark, data_dir)
    additive_df, naive_df = (
        forecast.forecast_demand(daily_df, model=model).select(
            F.lit(model).alias("model"), "*"
        )
        for model in forecast.MODEL_NAMES
    )
    return additive_df.unionByName(naive_df)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive fit, prediction interval and actual sales for charting the 20 highest-revenue products."""
    daily_df = _focus_daily_sales(spark, data_dir)
    return forecast.with_actual_sales(forecast.forecast_demand(daily_df), daily_df)


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each product's naive forecast over the horizon."""
    return forecast.forecast_totals(forecast_naive(spark, data_dir))


def forecast_window_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling window with the lowest historical error for each product, and its forecast."""
    return forecast.select_best_window(inputs.daily(spark, data_dir))


def forecast_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand per calendar day from today, accounting for days without sales."""
    return sporadic.forecast_intermittent(
        inputs.daily(spark, data_dir), inputs.today(spark)
    )


def _cutoff(spark: SparkSession, periods: int = 1) -> dt.date:
    """Return the last training date before a holdout of ``periods`` 30-day periods ending yesterday."""
    return inputs.today(spark) - dt.timedelta(days=1 + periods * forecast.HORIZON)


def backtest_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive forecast's error per product at three historical cutoffs."""
    return backtest.backtest_naive(
        inputs.daily(spark, data_dir),
        [_cutoff(spark, periods) for periods in (1, 2, 3)],
    )


def backtest_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive and naive forecasts with actual sales, holding out the last 30 days."""
    output_dir = new_work_folder(spark, "backtest")
    return evaluate_additive_model(
        inputs.daily(spark, data_dir), output_dir, _cutoff(spark)
    ).predictions


def backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's MAE and RMSE on the 30-day holdout for the additive and naive models."""
    output_dir = new_work_folder(spark, "backtest")
    return evaluate_additive_model(
        inputs.daily(spark, data_dir), output_dir, _cutoff(spark)
    ).errors


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors by ABC class as of the cutoff, to show where the additive model justifies its cost."""
    daily_df = materialize(inputs.daily(spark, data_dir), "daily-sales")
    cutoff = _cutoff(spark)
    revenue_df = stock.product_revenue(
        inputs.catalogue(spark, data_dir),
        demand.lifetime_sales(daily_df.filter(F.col("date") <= cutoff)),
    )
    abc_df = abc_classes.classify_abc(revenue_df.select("product_id", "annual_revenue"))
    predictions_df = backtest.backtest_additive(daily_df, cutoff).join(
        abc_df, "product_id"
    )
    return backtest.forecast_errors(
        predictions_df, backtest.BACKTESTED_MODELS, by=["abc_class"]
    )


def forecast_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one observation ahead over the last 30 days with a pooled model trained on all products' earlier features."""
    output_dir = new_work_folder(spark, "pooled-model")
    return evaluate_pooled_model(
        inputs.daily(spark, data_dir), output_dir, _cutoff(spark)
    ).predictions
