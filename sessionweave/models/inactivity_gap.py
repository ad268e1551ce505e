"""Estimate the inactivity gap as the decision boundary between within-session and between-session pauses.

On a log scale, the pauses between user events follow a two-component Gaussian mixture (Halfaker et al.,
"User Session Identification Based on Strong Regularities in Inter-activity Time", WWW 2015). Spark aggregates
the pauses into sufficient statistics for narrow bins in one pass. The bin count is bounded by the longest pause,
not the data volume, so expectation-maximization (EM) can iterate to convergence without rescanning the data.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.analytics.gaps import compute_user_event_gaps
from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import MS_PER_DAY, MS_PER_SECOND

_MAX_PAUSE_MS = 6 * MS_PER_DAY
_MIN_DISTINCT_PAUSES = 100
# The range from 1 ms to six days spans just over 20 natural log units, giving at most about 41,000 bins.
_BINS_PER_UNIT = 2048
_MIN_STDDEV = 0.01
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100_000
_FITTED_COLUMNS = [
    "short_weight",
    "short_mean",
    "short_sd",
    "long_mean",
    "long_sd",
    "gap_seconds",
]


@dataclass(frozen=True)
class GaussianMixture:
    """A two-component Gaussian mixture. Each array has one entry per component."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_densities(self, x: np.ndarray | float) -> np.ndarray:
        """Return the weighted log density of each component at ``x``, up to a shared constant."""
        z_scores = (np.asarray(x)[..., None] - self.means) / self.deviations
        return np.log(self.weights / self.deviations) - z_scores**2 / 2

    def crossing(self) -> float | None:
        """Return the point between the means where the weighted densities are equal, or None if there is none."""
        low, high = self.means

        def is_first_dominant(x: float) -> bool:
            first, second = self.log_densities(x)
            return first >= second

        # The log density ratio decreases monotonically from the first mean to the second, so bisection applies.
        if not is_first_dominant(low) or is_first_dominant(high):
            return None
        while abs(high - low) > _TOLERANCE:
            middle = (low + high) / 2
            low, high = (middle, high) if is_first_dominant(middle) else (low, middle)
        return float(low)


def learn_gap(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with ``n_pauses``, the mixture parameters in log seconds, and the ``gap_seconds`` threshold.

    Pauses longer than six days are excluded. With too few distinct pauses, all columns except ``n_pauses`` are null.
    """
    log_pause = F.log(F.col("pause_ms") / MS_PER_SECOND)
    count = F.col("count")
    bins = (
        compute_user_event_gaps(logs, rules)
        .filter(F.col("pause_ms") <= _MAX_PAUSE_MS)
        .groupBy("pause_ms")
        .count()
        .groupBy(F.floor(log_pause * _BINS_PER_UNIT))
        .agg(
            F.count("*"),
            F.sum(count),
            F.sum(count * log_pause),
            F.sum(count * log_pause * log_pause),
        )
        .collect()
    )
    _, n_distinct, counts, sums, sums_of_squares = (
        np.array(sorted(bins), dtype=float).reshape(-1, 5).T
    )

    fitted = [None] * len(_FITTED_COLUMNS)
    if n_distinct.sum() >= _MIN_DISTINCT_PAUSES:
        mixture = fit_mixture(counts, sums, sums_of_squares)
        (short_mean, long_mean), (short_sd, long_sd) = (
            mixture.means.tolist(),
            mixture.deviations.tolist(),
        )
        log_threshold = mixture.crossing()
        gap_seconds = None if log_threshold is None else math.exp(log_threshold)
        fitted = [
            float(mixture.weights[0]),
            short_mean,
            short_sd,
            long_mean,
            long_sd,
            gap_seconds,
        ]
    return logs.sparkSession.range(1, numPartitions=1).select(
        F.lit(int(counts.sum())).cast("long").alias("n_pauses"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(_FITTED_COLUMNS, fitted, strict=True)
        ),
    )


def fit_mixture(
    counts: np.ndarray, sums: np.ndarray, sums_of_squares: np.ndarray
) -> GaussianMixture:
    """Fit a two-component Gaussian mixture with EM, given each bin's count, sum and sum of squares.

    Initializes with equal weights, means 3 and 9, and standard deviations of 1. Components are sorted by ascending mean.
    """
    bin_means = sums / counts
    parameters = np.array([[0.5, 0.5], [3.0, 9.0], [1.0, 1.0]])
    for _ in range(_MAX_ITERATIONS):
        log_densities = GaussianMixture(*parameters).log_densities(bin_means)
        responsibilities = np.exp(
            log_densities - np.logaddexp(log_densities[:, :1], log_densities[:, 1:])
        )
        soft_counts = np.maximum(counts @ responsibilities, np.finfo(float).tiny)
        means = sums @ responsibilities / soft_counts
        variances = np.maximum(
            sums_of_squares @ responsibilities / soft_counts - means**2, _MIN_STDDEV**2
        )
        previous = parameters
        parameters = np.array([soft_counts / counts.sum(), means, np.sqrt(variances)])
        if np.allclose(parameters, previous, rtol=_TOLERANCE, atol=0):
            break
    return GaussianMixture(*parameters[:, np.argsort(parameters[1])])
