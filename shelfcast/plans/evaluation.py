"""Jobs that evaluate a forecasting model on a holdout period and write its predictions and errors as Parquet."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.backtest import (
    BACKTESTED_MODELS,
    backtest_additive,
    forecast_errors,
)
from shelfcast.operators.forecast import HORIZON
from shelfcast.operators.pooled_model import PooledModel, build_training_examples
from shelfcast.session import cached, run_together
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import write_parquet


@dataclass(frozen=True)
class Evaluation:
    """Predicted and actual sales, with error metrics for the model and the naive last-value baseline."""

    predictions: DataFrame
    errors: DataFrame


def evaluate_additive_model(
    daily: DataFrame, output_dir: Location, cutoff: dt.date, horizon: int = HORIZON
) -> Evaluation:
    """Fit a model per product up to the cutoff and evaluate it on the following days. Errors are per product."""
    predictions = write_parquet(
        backtest_additive(daily, cutoff, horizon), output_dir, "predictions"
    )
    errors = forecast_errors(predictions, BACKTESTED_MODELS)
    return Evaluation(predictions, write_parquet(errors, output_dir, "errors"))


def evaluate_pooled_model(
    daily: DataFrame, output_dir: Location, cutoff: dt.date
) -> Evaluation:
    """Train the pooled model up to the cutoff and predict every later row. Errors are aggregated over all products.

    The model is also saved and can be reloaded with ``PooledModel.load(spark, output_dir)``.
    """
    spark = daily.sparkSession
    with cached(build_training_examples(daily)) as examples:
        model = PooledModel.train(examples.filter(F.col("date") <= cutoff))
        holdout = model.predict(examples.filter(F.col("date") > cutoff))
        holdout = holdout.select("product_id", "date", "sales", "lag_1", "yhat")
        predictions, _ = run_together(
            spark,
            lambda: write_parquet(holdout, output_dir, "predictions"),
            lambda: model.save(spark, output_dir),
        )
    errors = forecast_errors(predictions, {"pooled": "yhat", "naive": "lag_1"}, by=())
    return Evaluation(predictions, write_parquet(errors, output_dir, "errors"))
