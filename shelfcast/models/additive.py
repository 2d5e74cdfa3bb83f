"""An additive demand model: a piecewise-linear trend plus weekly and yearly Fourier terms.

The model and priors follow Taylor and Letham (2018), "Forecasting at Scale". MAP coefficients are estimated by
iteratively reweighted ridge regression, and prediction intervals are analytic rather than simulated, so every fit
is deterministic. Time is scaled to [0, 1] over a product's history, and sales are scaled by their maximum.

The paper's priors assume daily observations. On sparse series, the slope and seasonal terms could
overfit and oscillate between observations, so their priors tighten as the row count decreases.
"""

import warnings
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from shelfcast.models.series import SeriesBatch

COMPONENTS = ("trend", "weekly", "yearly")
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10

# Prior scales: normal for intercept and slope, normal for seasonal terms, Laplace for slope changes at changepoints.
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
CHANGEPOINT_PRIOR_SCALE = 0.05

# Minimum row counts for the slope, weekly and yearly terms to use the full prior scales above.
_MIN_ROWS_FOR_SLOPE = 100
_MIN_ROWS_FOR_WEEKLY = 100
_MIN_ROWS_FOR_YEARLY = 730
_MIN_YEARLY_PRIOR_SCALE = 0.01

# The 90th percentile of the standard normal distribution, for an 80% prediction interval.
_INTERVAL_Z_SCORE = 1.2815515655446004
_MIN_NOISE_VARIANCE = 1e-6
_MAX_EXCESS_ERROR = 0.019
_LINEAR_TREND_ITERATIONS = 8
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-4
_CHANGEPOINT_EPSILON = 1e-9

# Coefficient order: intercept, slope, changepoints, weekly terms, then yearly terms if present.
_CHANGEPOINT_SLICE = slice(2, 2 + MAX_CHANGEPOINTS)
_NUM_NON_YEARLY_TERMS = 2 + MAX_CHANGEPOINTS + 2 * WEEKLY_ORDER


@cache
def _fourier_cycle(period: float, order: int) -> np.ndarray:
    """Return daily Fourier terms up to the point where they repeat exactly, followed by a row of zeros."""
    days = np.arange(float(period).as_integer_ratio()[0])
    angles = np.outer(days % period, np.arange(1, order + 1)) * (2 * np.pi / period)
    return np.vstack([np.hstack([np.sin(angles), np.cos(angles)]), np.zeros(2 * order)])


def _fourier_terms(
    days: np.ndarray, enabled: np.ndarray, period: float, order: int
) -> np.ndarray:
    cycle = _fourier_cycle(period, order)
    return cycle.take(np.where(enabled, days % (len(cycle) - 1), -1), axis=0)


class AdditiveFit:
    """One fitted model per series in a batch. Every series needs at least two rows."""

    def __init__(self, series: SeriesBatch):
        product_idx, starts = series.owners, series.starts
        self.first_day = series.days[starts]
        self.span = series.days[series.lasts] - self.first_day
        self.scale = np.maximum(
            np.maximum.reduceat(np.abs(series.sales), starts), 1
        ).astype(float)
        gaps = np.diff(series.days, prepend=0)
        gaps[starts] = 7
        self.weekly = (self.span >= 14) & (np.minimum.reduceat(gaps, starts) < 7)
        self.yearly = self.span >= 730

        # Place changepoints on evenly spaced rows of the early history; unused ones are set to infinity (no effect).
        last_row = np.maximum((series.lengths * CHANGEPOINT_RANGE).astype(int) - 1, 0)[
            :, None
        ]
        n_changepoints = np.minimum(last_row, MAX_CHANGEPOINTS)
        ordinals = np.arange(1, MAX_CHANGEPOINTS + 1)
        rows = np.minimum(
            np.rint(ordinals * last_row / np.maximum(n_changepoints, 1)).astype(int),
            last_row,
        )
        time = self._time(product_idx, series.days)
        self.bends = np.where(
            ordinals <= n_changepoints, time[starts[:, None] + rows], np.inf
        )

        sales = series.sales / self.scale[product_idx]
        terms = self._terms(product_idx, series.days)
        baseline_rmse = _linear_baseline_rmse(
            time,
            sales,
            product_idx * 7 + series.days % 7 * self.weekly[product_idx],
            series.lengths,
        )
        self.coefficients = np.zeros((len(starts), terms.shape[1]))
        self.covariance = np.zeros((len(starts), terms.shape[1], terms.shape[1]))
        self.noise_variance = np.zeros(len(starts))
        self.settled = np.ones(len(starts), bool)
        for indices, width in self._by_width(np.arange(len(starts))):
            blocks = np.split(np.column_stack([terms[:, :width], sales]), starts[1:])
            moments = np.array(
                [blocks[product].T @ blocks[product] for product in indices]
            )
            lengths = series.lengths[indices]
            max_mse = (baseline_rmse[indices] + _MAX_EXCESS_ERROR) ** 2
            fit = _fit_map_estimate(moments, lengths)
            # Refit any series whose error is clearly worse than a linear baseline with weekday offsets.
            underfit = np.flatnonzero(fit.error > max_mse)
            if len(underfit):
                future_moments = np.array(
                    [
                        self._outlook(product, blocks[product])
                        for product in indices[underfit]
                    ]
                )
                for values, refitted in zip(
                    fit,
                    _select_most_stable_fit(
                        moments[underfit],
                        future_moments,
                        lengths[underfit],
                        max_mse[underfit],
                    ),
                ):
                    values[underfit] = refitted
            self.coefficients[indices, :width], self.settled[indices] = (
                fit.coefficients,
                fit.settled,
            )
            self.noise_variance[indices], self.covariance[indices, :width, :width] = (
                _estimate_uncertainty(moments, lengths, fit)
            )
        if not self.settled.all():
            warnings.warn(
                f"The fit had not settled for {series.product_ids.filter(~self.settled).to_pylist()}"
            )

    def explain(self, products: np.ndarray, days: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``trend``, ``weekly``, ``yearly``, their sum ``yhat`` and its 80% interval per product index and day."""
        terms = self._terms(products, days)
        scale = self.scale[products]
        weighted = self.coefficients.take(products, axis=0)
        weighted *= terms
        groups = np.split(
            weighted, [_CHANGEPOINT_SLICE.stop, _NUM_NON_YEARLY_TERMS], axis=1
        )
        components = {
            name: group.sum(axis=1) * scale for name, group in zip(COMPONENTS, groups)
        }
        yhat = sum(components.values())
        variance = self.noise_variance[products]
        horizon = self._time(products, days) - 1
        is_future = horizon > 0
        variance[is_future] += self._forecast_variance(
            products[is_future], terms[is_future], horizon[is_future]
        )
        margin = _INTERVAL_Z_SCORE * np.sqrt(variance) * scale
        return {
            **components,
            "yhat": yhat,
            "yhat_lower": yhat - margin,
            "yhat_upper": yhat + margin,
        }

    def predict(self, products: np.ndarray, days: np.ndarray) -> dict[str, np.ndarray]:
        """Return only ``yhat`` and its prediction interval."""
        return {
            name: values
            for name, values in self.explain(products, days).items()
            if name not in COMPONENTS
        }

    def _forecast_variance(
        self, products: np.ndarray, terms: np.ndarray, horizon: np.ndarray
    ) -> np.ndarray:
        """Return the additional out-of-sample variance from coefficient uncertainty and future changepoints."""
        # Assume future changepoints have the same frequency and magnitude as historical ones.
        total_slope_change = np.abs(self.coefficients[:, _CHANGEPOINT_SLICE]).sum(
            axis=1
        )
        drift = (
            2
            * total_slope_change**2
            / np.maximum(np.isfinite(self.bends).sum(axis=1), 1)
        )
        variance = drift[products] * horizon**3 / 3
        for indices, width in self._by_width(products):
            for rows in np.split(
                indices, np.flatnonzero(np.diff(products[indices])) + 1
            ):
                product_terms = terms[rows, :width]
                covariance = self.covariance[products[rows[0]], :width, :width].copy()
                # Evaluate per day, because rounding in a single matrix product depends on the number of days.
                variance[rows] += np.maximum(
                    _quadratic_form(covariance, product_terms), 0
                )
        return variance

    def _outlook(self, product: int, history: np.ndarray) -> np.ndarray:
        """Return mean cross products for 28 days of future pseudo-observations at the product's mean sales."""
        days = self.first_day[product] + self.span[product] + np.arange(1, 29)
        terms = self._terms(np.full(len(days), product), days)[
            :, : history.shape[1] - 1
        ]
        pseudo_observations = np.column_stack(
            [terms, np.full(len(days), history[:, -1].mean())]
        )
        return pseudo_observations.T @ pseudo_observations / len(days)

    def _by_width(self, products: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Group products by design matrix width, so that each fit is independent of the rest of its batch."""
        for has_yearly in np.unique(self.yearly[products]):
            width = _NUM_NON_YEARLY_TERMS + 2 * YEARLY_ORDER * int(has_yearly)
            yield np.flatnonzero(self.yearly[products] == has_yearly), width

    def _time(self, products: np.ndarray, days: np.ndarray) -> np.ndarray:
        return (days - self.first_day[products]) / self.span[products]

    def _terms(self, products: np.ndarray, days: np.ndarray) -> np.ndarray:
        time = self._time(products, days)
        terms = np.empty(
            (
                len(days),
                _NUM_NON_YEARLY_TERMS + 2 * YEARLY_ORDER * int(self.yearly.any()),
            )
        )
        hinge_terms = self.bends.take(products, axis=0)
        np.maximum(
            np.subtract(time[:, None], hinge_terms, out=hinge_terms), 0, out=hinge_terms
        )
        terms[:, 0], terms[:, 1], terms[:, _CHANGEPOINT_SLICE] = 1, time, hinge_terms
        terms[:, _CHANGEPOINT_SLICE.stop : _NUM_NON_YEARLY_TERMS] = _fourier_terms(
            days, self.weekly[products], 7, WEEKLY_ORDER
        )
        if self.yearly.any():
            terms[:, _NUM_NON_YEARLY_TERMS:] = _fourier_terms(
                days, self.yearly[products], 365.25, YEARLY_ORDER
            )
        return terms


def _linear_baseline_rmse(
    time: np.ndarray, sales: np.ndarray, group: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each series' RMSE for a least-squares line with one intercept per group."""
    group_size = np.bincount(group)[group]
    time = time - np.bincount(group, time)[group] / group_size
    sales = sales - np.bincount(group, sales)[group] / group_size
    tt, ts, ss = np.add.reduceat(
        [time * time, time * sales, sales * sales], lengths.cumsum() - lengths, axis=1
    )
    explained = np.divide(ts * ts, tt, out=np.zeros_like(tt), where=tt > 0)
    return np.sqrt(np.maximum(ss - explained, 0) / lengths)


class _Fit(NamedTuple):
    """Per-series fit results: coefficients, mean squared error, ridge penalty and convergence flag."""

    coefficients: np.ndarray
    error: np.ndarray
    penalty: np.ndarray
    settled: np.ndarray


def _select_most_stable_fit(
    moments: np.ndarray,
    future_moments: np.ndarray,
    rows: np.ndarray,
    max_mse: np.ndarray,
) -> _Fit:
    """For each series, select the fit within ``max_mse`` whose forecast stays closest to its mean sales.

    On very short series the priors can dominate the data, but removing them would let the forecast diverge.
    """
    base_penalty = np.ones(moments.shape[1] - 1)
    (
        base_penalty[: _CHANGEPOINT_SLICE.stop],
        base_penalty[_CHANGEPOINT_SLICE.stop : _NUM_NON_YEARLY_TERMS],
    ) = (1e-4, 0.1)
    fit = _Fit(
        np.zeros((len(rows), len(base_penalty))),
        np.zeros(len(rows)),
        np.tile(base_penalty, (len(rows), 1)),
        rows > 0,
    )
    underfit = np.arange(len(rows))
    for weight in 3.0 ** -np.arange(30):
        fit.penalty[underfit] = weight * base_penalty
        fit.coefficients[underfit], _ = _solve_ridge(
            moments[underfit] + weight * future_moments[underfit],
            rows[underfit],
            fit.penalty[underfit],
        )
        fit.error[underfit] = _mean_squared_error(
            moments[underfit], rows[underfit], fit.coefficients[underfit]
        )
        underfit = underfit[fit.error[underfit] > max_mse[underfit]]
        if not len(underfit):
            break
    fit.settled[underfit] = False
    return fit


def _fit_map_estimate(moments: np.ndarray, rows: np.ndarray) -> _Fit:
    """Compute each series' MAP estimate from the cross products of its design matrix and sales."""
    width = moments.shape[1] - 1
    prior = np.empty((len(rows), width))
    prior[:] = (
        SEASONALITY_PRIOR_SCALE
        * np.clip(rows[:, None] / _MIN_ROWS_FOR_WEEKLY, 0.1, 1) ** 2
    )
    prior[:, 0], prior[:, 1] = TREND_PRIOR_SCALE, TREND_PRIOR_SCALE * np.clip(
        rows / _MIN_ROWS_FOR_SLOPE, 0.1, 1
    )
    yearly_prior = np.clip(
        SEASONALITY_PRIOR_SCALE * (rows / _MIN_ROWS_FOR_YEARLY) ** 3,
        _MIN_YEARLY_PRIOR_SCALE,
        SEASONALITY_PRIOR_SCALE,
    )
    prior[:, _NUM_NON_YEARLY_TERMS:] = yearly_prior[:, None]
    precision = prior**-2

    # Start without changepoints, alternately estimating the coefficients and the residual variance.
    linear_idx = np.delete(np.arange(width + 1), _CHANGEPOINT_SLICE)
    linear_moments = moments.take(linear_idx, axis=1).take(linear_idx, axis=2)
    coefficients = np.zeros((len(rows), width))
    variance = np.ones(len(rows))
    precision[:, _CHANGEPOINT_SLICE] = 1 / (
        CHANGEPOINT_PRIOR_SCALE * _CHANGEPOINT_EPSILON
    )
    for _ in range(_LINEAR_TREND_ITERATIONS):
        penalty = variance[:, None] * precision
        coefficients[:, linear_idx[:-1]], variance = _solve_ridge(
            linear_moments, rows, penalty[:, linear_idx[:-1]]
        )

    # The linear fit is final unless a changepoint's correlation with the residuals exceeds its L1 penalty.
    correlation = moments[:, _CHANGEPOINT_SLICE, -1] - (
        moments[:, _CHANGEPOINT_SLICE, :-1] * coefficients[:, None]
    ).sum(axis=2)
    active = np.flatnonzero(
        np.abs(correlation).max(axis=1) > variance / CHANGEPOINT_PRIOR_SCALE
    )
    coefficients[active, _CHANGEPOINT_SLICE] = CHANGEPOINT_PRIOR_SCALE
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        previous = coefficients[active]
        active_moments = moments[active]
        precision[active, _CHANGEPOINT_SLICE] = 1 / (
            CHANGEPOINT_PRIOR_SCALE
            * np.maximum(np.abs(previous[:, _CHANGEPOINT_SLICE]), _CHANGEPOINT_EPSILON)
        )
        penalty[active] = variance[active, None] * precision[active]
        coefficients[active], variance[active] = _solve_ridge(
            active_moments, rows[active], penalty[active]
        )
        change = (
            _quadratic_form(
                active_moments[:, :-1, :-1], coefficients[active] - previous
            )
            / rows[active]
        )
        active = active[change > _CONVERGENCE_TOLERANCE**2]
    return _Fit(coefficients, variance, penalty, ~np.isin(np.arange(len(rows)), active))


def _estimate_uncertainty(
    moments: np.ndarray, rows: np.ndarray, fit: _Fit
) -> tuple[np.ndarray, np.ndarray]:
    """Return the noise variance, corrected for effective degrees of freedom, and the coefficient covariance."""
    inverse = np.linalg.inv(_penalised_normal_matrix(moments, rows, fit.penalty))
    effective_dof = (inverse * moments[:, :-1, :-1]).sum(axis=2).sum(axis=1)
    variance = fit.error * rows / np.maximum(rows - effective_dof, 1)
    return variance, variance[:, None, None] * inverse


def _penalised_normal_matrix(
    moments: np.ndarray, rows: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    normal = moments[:, :-1, :-1].copy()
    diagonal = np.arange(normal.shape[1])
    normal[:, diagonal, diagonal] += np.maximum(penalty, 1e-13 * rows[:, None])
    return normal


def _solve_ridge(
    moments: np.ndarray, rows: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coefficients = np.linalg.solve(
        _penalised_normal_matrix(moments, rows, penalty), moments[:, :-1, -1:]
    )[:, :, 0]
    return coefficients, _mean_squared_error(moments, rows, coefficients)


def _mean_squared_error(
    moments: np.ndarray, rows: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    squared_error = _quadratic_form(
        moments, np.column_stack([coefficients, -np.ones(len(rows))])
    )
    return np.maximum(squared_error / rows, _MIN_NOISE_VARIANCE)


def _quadratic_form(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return ((matrices @ vectors[:, :, None])[:, :, 0] * vectors).sum(axis=1)
