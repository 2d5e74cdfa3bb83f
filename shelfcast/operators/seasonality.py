"""Weekly seasonality of each product's demand, using robust STL decomposition.

A product's daily rows are treated as consecutive observations: date gaps aren't filled, and zero-sales rows are kept.
"""

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.models.series import SeriesBatch
from shelfcast.models.stl import decompose
from shelfcast.operators.series import as_dates, map_series

_DECIMALS = 6
_NEGLIGIBLE_STRENGTH = 1e-9


def _require_period(period: int) -> None:
    if period < 2:
        raise ValueError(f"The period must be at least 2, not {period}")


def _variances(values: np.ndarray, series: SeriesBatch) -> np.ndarray:
    means = np.add.reduceat(values, series.starts) / series.lengths
    return (
        np.add.reduceat((values - means[series.owners]) ** 2, series.starts)
        / series.lengths
    )


def seasonal_decomposition(daily_sales: DataFrame, period: int = 7) -> DataFrame:
    """Decompose each series of at least two periods into ``trend``, ``seasonal`` and ``remainder``, to 6 decimals."""
    _require_period(period)

    def decompose_batch(series: SeriesBatch) -> dict:
        sales = series.sales.astype(float)
        trend, seasonal = decompose(sales, series.lengths, period)
        components = {
            "trend": trend,
            "seasonal": seasonal,
            "remainder": sales - trend - seasonal,
        }
        return {
            "product_id": series.product_ids.take(series.owners),
            "date": as_dates(series.days),
            "sales": series.sales,
            **{
                name: component.round(_DECIMALS) + 0.0
                for name, component in components.items()
            },
        }

    schema = "product_id string, date date, sales bigint, trend double, seasonal double, remainder double"
    return map_series(daily_sales, decompose_batch, schema, min_rows=2 * period)


def seasonality_strength(daily_sales: DataFrame, period: int = 7) -> DataFrame:
    """Score each product by the ratio of its seasonal component's variance to the total variance of its series.

    A series that is constant or shorter than two periods scores 0. Scores can exceed 1.
    """
    _require_period(period)

    def score_batch(series: SeriesBatch) -> dict:
        total_variance = _variances(series.sales.astype(float), series)
        eligible_indices = np.flatnonzero(
            (series.lengths >= 2 * period) & (total_variance > 0)
        )
        strength = np.zeros(len(total_variance))
        if len(eligible_indices):
            eligible_series = series.take(eligible_indices)
            _, seasonal = decompose(
                eligible_series.sales.astype(float), eligible_series.lengths, period
            )
            strength[eligible_indices] = (
                _variances(seasonal, eligible_series) / total_variance[eligible_indices]
            )
        strength[strength < _NEGLIGIBLE_STRENGTH] = 0
        return {"product_id": series.product_ids, "seasonality_strength": strength}

    return map_series(
        daily_sales, score_batch, "product_id string, seasonality_strength double"
    )
