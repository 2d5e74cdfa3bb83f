"""Robust seasonal-trend decomposition of a batch of series.

Implements Cleveland, Cleveland, McRae and Terpenning (1990), "STL: A Seasonal-Trend Decomposition Procedure
Based on Loess". Every series goes through the same operations, so its results are bitwise identical in any batch.
"""

import math
from functools import cache

import numpy as np

from shelfcast.models.series import positions_within_series

SEASONAL_SPAN = 7
INNER_PASSES = 2
REWEIGHTINGS = 15
MIN_ROBUSTNESS_SCALE = 1e-6

# NumPy convolves several times faster with kernels up to this length.
_MAX_FAST_KERNEL_SIZE = 11
# Pad matrix products to a multiple of this many columns, because leftover columns may be rounded differently.
_COLUMNS = 16


def _taper_weights(ratio: np.ndarray, power: int) -> np.ndarray:
    """Return bisquare (power 2) or tricube (power 3) weights, set to 1 for ratios near 0 and to 0 near or above 1."""
    complement = 1 - math.prod([ratio] * (power - 1), start=ratio)
    weights = math.prod([complement] * (power - 1), start=complement)
    np.putmask(weights, ratio > 0.999, 0.0)
    np.putmask(weights, ratio <= 0.001, 1.0)
    return weights


def _apply_kernel(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Cross-correlate the values with a centred kernel, which must be symmetric or antisymmetric."""
    if len(kernel) <= _MAX_FAST_KERNEL_SIZE:
        return np.correlate(values, kernel, "same")
    sums = _apply_kernel(values, kernel[1:-1])
    radius = len(kernel) // 2
    outermost = kernel[-1] * values
    sums[:-radius] += outermost[radius:]
    (np.add if kernel[0] == kernel[-1] else np.subtract)(
        sums[radius:], outermost[:-radius], out=sums[radius:]
    )
    return sums


@cache
def _boundary_kernels(length: int, span: int, margin: int) -> np.ndarray:
    """Return the weights at one boundary of a sequence with ``length <= span``, indexed by moment, point, neighbour."""
    positions = np.arange(-margin, min(span // 2, (length + 1) // 2))[:, None]
    # The farthest neighbour in a full window has zero weight, so it is excluded.
    offsets = np.arange(min(length, span - 1)) - positions
    weights = _taper_weights(
        np.abs(offsets) / (length - 1 - positions + (span - length) // 2), 3
    )
    return np.array([weights * offsets**power for power in range(3)])


class _Loess:
    """Local linear regression (LOESS) over concatenated sequences, each padded by ``margin`` points on both sides.

    Each fit needs only weighted sums over the point's neighbours. Interior points share the same weights, so their
    sums are convolutions. Boundary weights, indexed from the edge inwards, are shared by all sequences at least as
    long as the span, and by shorter sequences of equal length, so boundary sums take a few matrix products. Padding
    points receive fitted values but do not contribute to any fit.
    """

    def __init__(self, lengths: np.ndarray, span: int, margin: int = 0):
        half_span = span // 2
        padded_lengths = lengths + 2 * margin
        positions = positions_within_series(padded_lengths) - margin
        self.step_inward = (
            np.clip(positions, 0, np.repeat(lengths, padded_lengths) - 1) - positions
        )
        self.least_spread = np.repeat((0.001 * (lengths - 1)) ** 2, padded_lengths)

        offsets = np.arange(1 - half_span, half_span)
        self.kernels = [
            _taper_weights(np.abs(offsets) / half_span, 3) * offsets**power
            for power in range(3)
        ]

        self.ends = []
        starts = padded_lengths.cumsum() - padded_lengths + margin
        window_sizes = np.minimum(lengths, span)
        for window_size in np.unique(window_sizes).tolist():
            series_idx = np.flatnonzero(window_sizes == window_size)
            series_idx = series_idx.take(
                np.arange(len(series_idx) + -len(series_idx) % _COLUMNS), mode="clip"
            )
            kernels = _boundary_kernels(window_size, span, margin)
            edges = np.concatenate(
                [starts[series_idx], starts[series_idx] + lengths[series_idx] - 1]
            )
            directions = np.repeat([1, -1], len(series_idx))
            points = edges + np.outer(np.arange(kernels.shape[1]) - margin, directions)
            self.ends.append(
                (
                    points.ravel(),
                    edges + np.outer(np.arange(kernels.shape[2]), directions),
                    kernels,
                )
            )
        self.reweigh(np.ones(padded_lengths.sum()))

    def reweigh(self, robustness: np.ndarray) -> None:
        """Recompute the smoothing coefficients for new per-point robustness weights."""
        total_weight, first_moment, second_moment = self._moments(robustness, 3)
        self.robustness, self.unweighted = robustness, (total_weight == 0).nonzero()[0]
        self.stand_ins = self.unweighted + self.step_inward[self.unweighted]
        total_weight[self.unweighted] = 1
        self.level_share = 1 / total_weight
        mean_offset = first_moment * self.level_share
        spread = second_moment - mean_offset * first_moment
        # If the weight is concentrated on one point, the slope cannot be estimated; fall back to a weighted mean.
        np.putmask(spread, spread <= self.least_spread * total_weight, np.inf)
        self.slope_share = mean_offset / spread
        self.level_share += mean_offset * self.slope_share

    def smooth(self, values: np.ndarray) -> np.ndarray:
        """Smooth the values. With zero total weight, a point keeps its value and padding copies the adjacent fit."""
        smoothed, slope = self._moments(values * self.robustness, 2)
        smoothed *= self.level_share
        slope *= self.slope_share
        smoothed -= slope
        if len(self.unweighted):
            smoothed[self.unweighted] = values[self.stand_ins]
            smoothed[self.unweighted] = smoothed[self.stand_ins]
        return smoothed

    def _moments(self, values: np.ndarray, n_moments: int) -> list[np.ndarray]:
        """Sum each point's neighbours, weighted by tricube weight times ``offset**k``, for each ``k < n_moments``."""
        moments = [_apply_kernel(values, kernel) for kernel in self.kernels[:n_moments]]
        for points, neighbours, kernels in self.ends:
            boundary_moments = kernels[:n_moments].reshape(
                -1, len(neighbours)
            ) @ values.take(neighbours)
            for sums, boundary_sums in zip(
                moments, boundary_moments.reshape(n_moments, -1)
            ):
                sums[points] = boundary_sums
        return moments


class _UnweightedLoess(_Loess):
    """LOESS without robustness weights, which reduces each fit to a single precomputed weighted sum."""

    def __init__(self, lengths: np.ndarray, span: int):
        super().__init__(lengths, span)
        self.kernels = [self.kernels[0] / self.kernels[0].sum()]
        for group, (points, neighbours, kernels) in enumerate(self.ends):
            boundary_idx = points[:: neighbours.shape[1], None]
            combined = (
                kernels[:1] * self.level_share[boundary_idx]
                - kernels[1:2] * self.slope_share[boundary_idx]
            )
            self.ends[group] = points, neighbours, combined

    def smooth(self, values: np.ndarray) -> np.ndarray:
        """Smooth the values."""
        return self._moments(values, 1)[0]


def _robustness_weights(residuals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return bisquare weights for the residuals, scaled by six times each series' median absolute residual."""
    abs_residuals = np.abs(residuals)
    padded = np.full((len(lengths), lengths.max()), np.inf)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = abs_residuals
    padded.sort(axis=1)
    series_idx = np.arange(len(lengths))
    scale = 3 * (
        padded[series_idx, (lengths - 1) // 2] + padded[series_idx, lengths // 2]
    )
    return _taper_weights(
        abs_residuals / np.repeat(np.maximum(scale, MIN_ROBUSTNESS_SCALE), lengths), 2
    )


def decompose(
    values: np.ndarray, lengths: np.ndarray, period: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of concatenated series, each at least two periods long."""
    # Use the spans recommended in the paper: for a weekly period, 15 for the trend and 9 for the low-pass filter.
    trend_smoother = _Loess(
        lengths, math.ceil(1.5 * period / (1 - 1.5 / SEASONAL_SPAN)) | 1
    )
    low_pass_smoother = _UnweightedLoess(lengths, (period + 1) | 1)

    # Each cycle-subseries (phase) is smoothed separately, which extends a series by one period at each end.
    phase = (
        np.repeat(np.arange(len(lengths)) * period, lengths)
        + positions_within_series(lengths) % period
    )
    phase_lengths = np.bincount(phase)
    phase_smoother = _Loess(phase_lengths, SEASONAL_SPAN, margin=1)
    phase_order = np.zeros(len(phase_smoother.step_inward), int)
    phase_order[phase_smoother.step_inward == 0] = np.argsort(phase, kind="stable")
    extended_starts = (lengths + 2 * period).cumsum() - (lengths + 2 * period)
    phase_starts = (extended_starts[:, None] + np.arange(period)).ravel()
    time_order = np.argsort(
        np.repeat(phase_starts, phase_lengths + 2)
        + period * positions_within_series(phase_lengths + 2)
    )
    valid_idx = np.repeat(extended_starts, lengths) + positions_within_series(lengths)
    centred_idx = valid_idx + period
    moving_avg_kernels = [np.full(width, 1 / width) for width in (period, period, 3)]

    trend = seasonal = np.zeros(len(values))
    for iteration in range(REWEIGHTINGS + 1):
        if iteration:
            robustness = _robustness_weights(values - (trend + seasonal), lengths)
            phase_smoother.reweigh(robustness.take(phase_order))
            trend_smoother.reweigh(robustness)
        for _ in range(INNER_PASSES):
            cycles = low_pass = phase_smoother.smooth(
                (values - trend).take(phase_order)
            ).take(time_order)
            for kernel in moving_avg_kernels:
                low_pass = np.correlate(low_pass, kernel, "valid")
            seasonal = cycles.take(centred_idx)
            seasonal -= low_pass_smoother.smooth(low_pass.take(valid_idx))
            trend = trend_smoother.smooth(values - seasonal)
    return trend, seasonal
