"""Estimate each instrument's sensitivity to real rates with Huber regression.

A tenfold price jump is a 900 percent return, which would dominate least squares. The Huber loss is
quadratic for small residuals and linear beyond ``delta``, which limits any one month's influence.
"""

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame

from troylake.functions.numbers import EPSILON
from troylake.learning.histories import fit_per_instrument, build_rate_histories

_MAX_STEPS = 200
_OUTLIER_CURVATURE = 1e-6


def robust_rate_sensitivity(returns: DataFrame, delta: float = 5.0) -> DataFrame:
    """Regress the monthly return in percent on ``rate_change``, for each instrument."""

    def fit_history(history: np.ndarray) -> tuple[float, ...]:
        return fit_huber_regression(history[:, 0], 100 * history[:, 1], delta)

    return fit_per_instrument(
        build_rate_histories(returns), fit_history, ["intercept", "slope", "total_loss"]
    )


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    abs_error = np.abs(residuals)
    return float(
        np.where(
            abs_error <= delta, abs_error**2 / 2, delta * (abs_error - delta / 2)
        ).sum()
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, delta: float
) -> tuple[float, float, float]:
    """Minimize the Huber loss and return the intercept, slope and final loss.

    The loss is convex and piecewise quadratic, so Newton's method with an exact line search reaches
    the exact minimum in a few iterations.
    """
    x_mean, x_std = x.mean(), x.std()
    design = np.column_stack([np.ones_like(x), (x - x_mean) / x_std])
    params = np.array([np.median(y), 0.0])
    loss = np.inf
    for _ in range(_MAX_STEPS):
        residuals = y - design @ params
        prev_loss = loss
        loss = huber_loss(residuals, delta)
        neg_gradient = design.T @ np.clip(residuals, -delta, delta)
        if loss >= prev_loss or np.abs(neg_gradient).max() < EPSILON:
            break
        curvature = np.where(np.abs(residuals) <= delta, 1.0, _OUTLIER_CURVATURE)
        direction = np.linalg.solve(
            design.T @ (design * curvature[:, None]), neg_gradient
        )
        params = params + direction * _exact_line_search(
            residuals, design @ direction, delta
        )
    else:
        raise RuntimeError(f"The Huber line has not settled after {_MAX_STEPS} steps")
    slope = params[1] / x_std
    intercept = params[0] - slope * x_mean
    return intercept, slope, huber_loss(y - intercept - slope * x, delta)


def _exact_line_search(residuals: np.ndarray, shift: np.ndarray, delta: float) -> float:
    """Return the step size that minimizes the loss when the predictions move along ``shift``.

    The derivative is piecewise linear, with breakpoints where a residual crosses ``+/-delta``.
    """
    residuals, shift = residuals[shift != 0], shift[shift != 0]

    def derivative(step: float) -> float:
        return -shift @ np.clip(residuals - step * shift, -delta, delta)

    breakpoints = np.concatenate(
        [(residuals - delta) / shift, (residuals + delta) / shift]
    )
    steps = np.concatenate([[0.0], np.sort(breakpoints[breakpoints > 0])])
    upper_index = bisect_left(steps, 0.0, key=derivative)
    if upper_index in (0, len(steps)):
        return 0.0
    low = steps[upper_index - 1]
    high = steps[upper_index]
    return low + (high - low) * derivative(low) / (derivative(low) - derivative(high))
