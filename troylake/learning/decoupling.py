"""Detect price/real-rate decoupling with a two-state Markov-switching regression.

In the *coupled* state, an instrument's monthly return has a negative slope on the real rate change;
in the *decoupled* state, the rate has no effect. Both states share a mean and a variance, so they
differ only in coupling, not in volatility. Parameters are estimated per instrument by expectation
maximization (EM; Hamilton, 1990), vectorized across instruments.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON
from troylake.learning.histories import to_matrices, build_histories
from troylake.runtime.session import register_pickle_by_value
from troylake.runtime.sizing import get_task_count

TOLERANCE = 1e-7
_MAX_STEPS = 100_000
_INSTRUMENT_BATCH_SIZE = 256
# The prior favors persistent regimes: pseudo-counts of 48 months and two switches per state.
_PRIOR_MONTHS, _PRIOR_SWITCHES = 48.0, 2.0
# Clip values to within this many median absolute deviations of the median.
_OUTLIER_CLIP_FACTOR = 6.0
_SCHEMA = (
    "source_id string, month date, rate_beta double, coupled_probability double, switched boolean,"
    " month_count long"
)


def detect_decoupling(returns: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the most likely ``regime`` for each instrument and month.

    ``rate_beta`` is the instrument's return in percent per point of real rate while coupled.
    ``event`` is ``decouples`` or ``recouples`` in the first month of a new regime, else null. The
    probabilities are smoothed over the full history, so they identify past regime changes and must
    not be used as a real-time signal.

    Every month with a return and a rate change gets a row, however short the history;
    ``month_count`` is the sample size of the fit. If an instrument's rate changes are constant,
    coupling is not identifiable: it is labeled decoupled, with a null ``rate_beta``. An instrument
    has converged once an iteration changes none of its probabilities by more than ``tolerance``.
    """
    is_coupled = F.col("coupled_probability") > 0.5
    event_type = F.when(is_coupled, "recouples").otherwise("decouples")
    register_pickle_by_value()
    return (
        build_histories(returns, ["rate_change", "return_1m"], min_months=1)
        .repartition(get_task_count(returns.sparkSession), "source_id")
        .mapInArrow(partial(_decode_batches, tolerance=tolerance), _SCHEMA)
        .select(
            "source_id",
            "month",
            F.when(is_coupled, "coupled").otherwise("decoupled").alias("regime"),
            F.when(F.col("switched"), event_type).alias("event"),
            "coupled_probability",
            "rate_beta",
            "month_count",
        )
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort by history length to minimize padding within each slice.
        batch = batch.take(pc.sort_indices(batch["history"].value_lengths()))
        for start in range(0, batch.num_rows, _INSTRUMENT_BATCH_SIZE):
            yield _decode_batch(batch.slice(start, _INSTRUMENT_BATCH_SIZE), tolerance)


def _decode_batch(batch: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    matrices = to_matrices(batch["history"])
    lengths = np.array([len(matrix) for matrix in matrices])
    mask = np.arange(lengths.max()) < lengths[:, None]
    rate_changes = np.zeros(mask.shape)
    returns = np.zeros(mask.shape)
    rate_changes[mask], returns[mask] = np.concatenate(
        [_clip_outliers(matrix) for matrix in matrices]
    ).T

    beta, p_coupled = _fit_regime_model(rate_changes, 100 * returns, mask, tolerance)
    switched = np.diff(p_coupled > 0.5, axis=1, prepend=p_coupled[:, :1] > 0.5)
    instrument_indices = np.nonzero(mask)[0]
    return pa.record_batch(
        {
            "source_id": batch["source_id"].take(instrument_indices),
            "month": batch["history"].flatten().field("month"),
            "rate_beta": pa.array(beta[instrument_indices], from_pandas=True),
            "coupled_probability": p_coupled[mask],
            "switched": switched[mask],
            "month_count": lengths[instrument_indices],
        }
    )


def _clip_outliers(history: np.ndarray) -> np.ndarray:
    median = np.median(history, axis=0)
    max_deviation = _OUTLIER_CLIP_FACTOR * np.median(np.abs(history - median), axis=0)
    max_deviation[max_deviation < EPSILON] = np.inf
    return np.clip(history, median - max_deviation, median + max_deviation)


def _fit_regime_model(
    x: np.ndarray, y: np.ndarray, mask: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the coupled slope per instrument and the coupling probability per month by EM.

    Input arrays have shape (instruments, months); ``mask`` is false for padding. Converged
    instruments are no longer updated, so each result is independent of the rest of the batch.
    """
    beta = np.full(len(x), np.nan)
    p_coupled = np.full(x.shape, 0.5)
    p_switch = np.full((2, len(x)), _PRIOR_SWITCHES / _PRIOR_MONTHS)
    active = np.flatnonzero((np.abs(x - x[:, :1]) * mask).max(axis=1) >= EPSILON)
    for _ in range(_MAX_STEPS):
        if not len(active):
            # Without a negative slope the states are identical, so the instrument is never coupled.
            return beta, np.where(beta[:, None] < 0, p_coupled, 0.0)
        p_previous = p_coupled[active]
        active_mask = mask[active]
        beta[active], likelihood_ratios = _fit_weighted_regression(
            x[active], y[active], active_mask, p_previous
        )
        p_coupled[active], p_switch[:, active] = _forward_backward(
            likelihood_ratios, p_switch[:, active], active_mask
        )
        active = active[
            (np.abs(p_coupled[active] - p_previous) * active_mask).max(axis=1)
            > tolerance
        ]
    raise RuntimeError(
        f"{len(active)} instruments have not settled after {_MAX_STEPS} steps"
    )


def _fit_weighted_regression(
    x: np.ndarray, y: np.ndarray, mask: np.ndarray, p_coupled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability-weighted slope and each month's coupled/decoupled likelihood ratio."""

    def masked_mean(values: np.ndarray) -> np.ndarray:
        return (values * mask).sum(axis=1, keepdims=True) / mask.sum(
            axis=1, keepdims=True
        )

    x_mean = masked_mean(p_coupled * x)
    x_variance = np.maximum(masked_mean(p_coupled * x * x) - x_mean**2, EPSILON**2)
    beta = np.minimum(
        (masked_mean(p_coupled * x * y) - x_mean * masked_mean(y)) / x_variance, 0.0
    )
    error_decoupled = y - (masked_mean(y) - beta * x_mean)
    sq_error_decoupled = error_decoupled**2
    sq_error_coupled = (error_decoupled - beta * x) ** 2
    variance = (
        masked_mean(p_coupled * sq_error_coupled + (1 - p_coupled) * sq_error_decoupled)
        + EPSILON
    )
    log_ratios = np.clip(
        (sq_error_decoupled - sq_error_coupled) / (2 * variance), -30, 30
    )
    return beta[:, 0], np.exp(log_ratios * mask)


def _forward_backward(
    likelihood_ratios: np.ndarray, p_switch: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed coupling probabilities and the re-estimated transition probabilities."""
    p_decouple, p_recouple = p_switch
    filtered = np.empty(likelihood_ratios.shape)
    prior = np.full(len(likelihood_ratios), 0.5)
    for month in range(likelihood_ratios.shape[1]):
        weight = prior * likelihood_ratios[:, month]
        filtered[:, month] = weight / (weight + 1 - prior)
        prior = p_recouple + filtered[:, month] * (1 - p_decouple - p_recouple)

    p_decouple = p_decouple[:, None]
    p_recouple = p_recouple[:, None]
    predicted = p_recouple + filtered * (1 - p_decouple - p_recouple)
    # Probability that a month is coupled, conditional on the next month's state.
    given_coupled = filtered * (1 - p_decouple) / predicted
    given_decoupled = filtered * p_decouple / (1 - predicted)
    smoothed = filtered.copy()
    for month in reversed(range(likelihood_ratios.shape[1] - 1)):
        p_next = smoothed[:, month + 1]
        smoothed[:, month] = (
            p_next * given_coupled[:, month] + (1 - p_next) * given_decoupled[:, month]
        )

    p_current = smoothed[:, :-1]
    p_next = smoothed[:, 1:]
    transition_mask = mask[:, 1:]
    switches = np.array(
        [(1 - p_next) * given_decoupled[:, :-1], p_next * (1 - given_coupled[:, :-1])]
    )
    occupancy = np.array([p_current, 1 - p_current])
    p_switch = ((switches * transition_mask).sum(axis=2) + _PRIOR_SWITCHES) / (
        (occupancy * transition_mask).sum(axis=2) + _PRIOR_MONTHS
    )
    return np.clip(smoothed, 0, 1), p_switch
