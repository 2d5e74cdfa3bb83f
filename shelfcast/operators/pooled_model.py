"""A linear demand model pooled across all products that predicts daily sales from each product's history.

Pooling lets products with short histories benefit from those with long ones. Each weekday has its own coefficients
for the lag and rolling mean features. Training minimises Huber loss by iteratively reweighted least squares (IRLS):
each iteration builds the normal equations in a single aggregation.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_to_non_negative, literal_matrix
from shelfcast.operators.demand import (
    ROLLING_WINDOWS,
    demand_features,
    product_history_window,
)
from shelfcast.sources import paths
from shelfcast.sources.paths import Location
from shelfcast.sources.tables import read_parquet, write_parquet

logger = logging.getLogger(__name__)

_ROLLING_MEAN_COLUMNS = tuple(
    f"rolling_{window_size}" for window_size in ROLLING_WINDOWS
)
FEATURE_NAMES = ("intercept", "lag_1", *_ROLLING_MEAN_COLUMNS)

# The fit is regularized toward the naive (last-value) forecast with the weight of about one example, and falls back
# to it when there is no training data.
_NAIVE_COEFFICIENTS = np.array([name == "lag_1" for name in FEATURE_NAMES], dtype=float)

# Huber threshold, as a multiple of recent demand. Larger errors get a linear loss so spikes can't dominate the fit.
_LARGE_ERROR_THRESHOLD = 2.0
_SAVED_MODEL_NAME = "pooled_model"


def build_training_examples(daily_sales: DataFrame) -> DataFrame:
    """Add ``lag_1`` and rolling means over the preceding rows, dropping each product's first row."""
    lagged_means = {
        name: F.lag(name).over(product_history_window())
        for name in _ROLLING_MEAN_COLUMNS
    }
    return (
        demand_features(daily_sales)
        .withColumns(lagged_means)
        .filter(F.col("lag_1").isNotNull())
        .drop("cumulative")
    )


def _feature_columns() -> list[Column]:
    return [F.lit(1.0), *[F.col(name).cast("double") for name in FEATURE_NAMES[1:]]]


@dataclass(frozen=True)
class PooledModel:
    """A trained model with one row of coefficients per weekday (Monday first), in ``FEATURE_NAMES`` order."""

    coefficients: np.ndarray

    @classmethod
    def train(
        cls, examples: DataFrame, tolerance: float = 0.01, max_iterations: int = 30
    ) -> "PooledModel":
        """Fit on all examples until no coefficient changes by more than ``tolerance``; warn if it doesn't converge."""
        model = cls(np.tile(_NAIVE_COEFFICIENTS, (7, 1)))
        for _ in range(max_iterations):
            previous, model = model, model._refitted(examples)
            if np.abs(model.coefficients - previous.coefficients).max() <= tolerance:
                return model
        logger.warning(
            "The pooled model had not settled after %d passes", max_iterations
        )
        return model

    def _refitted(self, examples: DataFrame) -> "PooledModel":
        # Residuals grow with demand, so scale them to keep a few best sellers from dominating the fit.
        demand_scale = 1 + F.col(_ROLLING_MEAN_COLUMNS[-1])
        residual_ratio = F.greatest(
            F.abs(F.col("sales") - self._linear())
            / (demand_scale * _LARGE_ERROR_THRESHOLD),
            F.lit(1.0),
        )
        weighted_df = examples.withColumn(
            "divisor", demand_scale * F.sqrt(residual_ratio)
        )
        scaled = [
            value / F.col("divisor") for value in (*_feature_columns(), F.col("sales"))
        ]
        equations = F.array(
            *[
                F.array(*[F.sum(left * right) for right in scaled])
                for left in scaled[:-1]
            ]
        )
        coefficients = np.tile(_NAIVE_COEFFICIENTS, (7, 1))
        for weekday, sums in (
            weighted_df.groupBy(F.weekday("date")).agg(equations).collect()
        ):
            xtx = np.array(sums)[:, :-1]
            xty = np.array(sums)[:, -1]
            coefficients[weekday] = np.linalg.solve(
                xtx + np.eye(len(FEATURE_NAMES)), xty + _NAIVE_COEFFICIENTS
            )
        # Round away floating-point differences caused by summation order, so predictions are reproducible.
        return PooledModel(coefficients.round(5))

    def _linear(self) -> Column:
        weights = F.get(literal_matrix(self.coefficients), F.weekday("date"))
        return sum(
            feature * weights[index] for index, feature in enumerate(_feature_columns())
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the prediction column ``yhat``, clipped at 0."""
        return examples.withColumn("yhat", clip_to_non_negative(self._linear()))

    def save(self, spark: SparkSession, model_dir: Location) -> None:
        """Write the coefficients to ``model_dir`` as a Parquet table with one row per weekday."""
        rows = F.posexplode(literal_matrix(self.coefficients)).alias("weekday", "row")
        columns = [
            F.col("row")[index].alias(name) for index, name in enumerate(FEATURE_NAMES)
        ]
        write_parquet(
            spark.range(1, numPartitions=1).select(rows).select("weekday", *columns),
            model_dir,
            _SAVED_MODEL_NAME,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: Location) -> "PooledModel":
        """Load a model written by :meth:`save`."""
        coefficients_df = read_parquet(
            spark, paths.join(model_dir, f"{_SAVED_MODEL_NAME}.parquet")
        )
        return cls(
            np.array(
                coefficients_df.orderBy("weekday").select(*FEATURE_NAMES).collect()
            )
        )
