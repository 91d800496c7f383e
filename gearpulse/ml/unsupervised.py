"""Unsupervised vibration anomaly detection using multivariate Gaussian models of all channels."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.aggregates import has_multiple_values
from gearpulse.functions.readings import CHANNELS
from gearpulse.ml.kernels import as_matrix, mixture_moments
from gearpulse.workspace import cached, materialize

# The 99.9th percentile of the squared Mahalanobis distance for eight Gaussian channels.
ANOMALY_DISTANCE_SQ = 26.12

# A correlation matrix with an eigenvalue below this is numerically singular.
SINGULAR_EIGENVALUE = 1e-12

# EM has converged once an iteration improves the mean log-likelihood by less than this.
CONVERGENCE_TOLERANCE = 1e-6

# Minimum variance, as a fraction of the channel's overall variance, to prevent component collapse.
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian over the channels, with its mixture ``weight``."""

    mean: np.ndarray
    covariance: np.ndarray
    weight: float = 1.0

    def is_singular(self) -> bool:
        """Return whether any channel is constant or linearly dependent on the others."""
        stddevs = np.sqrt(np.diag(self.covariance))
        if not (np.isfinite(self.covariance).all() and stddevs.all()):
            return True
        correlation = self.covariance / np.outer(stddevs, stddevs)
        return bool(np.linalg.eigvalsh(correlation)[0] < SINGULAR_EIGENVALUE)

    def whitener(self) -> np.ndarray:
        """Return the triangular whitening matrix, the covariance's inverse Cholesky factor."""
        return np.tril(np.linalg.inv(np.linalg.cholesky(self.covariance)))

    def log_peak(self) -> float:
        """Return the log of the weighted density at the mean, up to a shared constant."""
        return math.log(self.weight) + float(np.log(np.diag(self.whitener())).sum())

    def squared_distance(self) -> Column:
        """Build a native SQL expression for a reading's squared Mahalanobis distance."""
        offsets = [
            f"({name} - {mean!r}D)" for name, mean in zip(CHANNELS, self.mean.tolist())
        ]
        whitened_exprs = [
            " + ".join(
                f"{factor!r}D * {offset}"
                for factor, offset in zip(row, offsets)
                if factor
            )
            for row in self.whitener().tolist()
        ]
        return F.expr(" + ".join(f"({expr}) * ({expr})" for expr in whitened_exprs))


def fit_gaussian(readings: DataFrame) -> Gaussian | None:
    """Estimate the mean and sample covariance of materialized readings; None if under two rows."""
    mean_exprs = [
        F.when(has_multiple_values(F.col(name)), F.avg(name)).otherwise(F.min(name))
        for name in CHANNELS
    ]
    n_rows, *means = readings.agg(F.count("*"), *mean_exprs).first()
    if n_rows < 2:
        return None
    centred_df = readings.select(
        [(F.col(c) - mean).alias(c) for c, mean in zip(CHANNELS, means)]
    )
    products = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(CHANNELS, 2)
    ]
    upper = np.zeros((len(CHANNELS), len(CHANNELS)))
    upper[np.triu_indices(len(CHANNELS))] = centred_df.selectExpr(products).first()
    return Gaussian(np.array(means), (upper + np.triu(upper, 1).T) / (n_rows - 1))


def with_mahalanobis_distance(readings: DataFrame, healthy_df: DataFrame) -> DataFrame:
    """Add ``distance_sq`` (squared Mahalanobis distance from healthy samples) and ``is_anomaly``.

    Both are null if the samples' covariance is undefined or singular.
    """
    gaussian = fit_gaussian(healthy_df)
    is_usable = gaussian is not None and not gaussian.is_singular()
    distance_sq = (
        gaussian.squared_distance() if is_usable else F.lit(None).cast("double")
    )
    scored_df = readings.withColumn("distance_sq", distance_sq)
    return scored_df.withColumn(
        "is_anomaly", F.col("distance_sq") > ANOMALY_DISTANCE_SQ
    )


def with_roughness(readings: DataFrame) -> DataFrame:
    """Add ``p_rough`` and ``is_rough`` from a two-component Gaussian mixture.

    Both describe membership in the higher-variance component. MLlib's ``GaussianMixture`` uses raw
    densities, which underflow for extreme outliers and give them equal membership in both
    components. This implementation works in log space instead.
    """
    readings = materialize(readings)
    with cached(readings.select(*CHANNELS)) as channels_df:
        overall = fit_gaussian(channels_df)
        components = (
            [] if overall is None else fit_gaussian_mixture(channels_df, overall)
        )
    p_rough = F.lit(0.0)
    if components:
        low_var, high_var = sorted(
            components, key=lambda gaussian: np.trace(gaussian.covariance)
        )
        exponent_diff = (high_var.squared_distance() - low_var.squared_distance()) / 2
        low_var_odds = F.exp(exponent_diff + (low_var.log_peak() - high_var.log_peak()))
        p_rough = F.nanvl(1 / (1 + low_var_odds), F.lit(1.0))
    return readings.withColumn("p_rough", p_rough).withColumn(
        "is_rough", F.col("p_rough") > 0.5
    )


def fit_gaussian_mixture(channels_df: DataFrame, overall: Gaussian) -> list[Gaussian]:
    """Fit a two-component Gaussian mixture by expectation-maximisation (EM).

    Starts from a low-variance majority component and a high-variance minority component, and runs
    until convergence, which is guaranteed because the variance floor bounds the likelihood.
    """
    variances = np.diag(overall.covariance)
    variance_floor = np.diag(VARIANCE_FLOOR * np.where(variances > 0, variances, 1.0))
    components = [
        Gaussian(overall.mean, overall.covariance * 0.8 + variance_floor, weight=0.9),
        Gaussian(overall.mean, overall.covariance * 3.0 + variance_floor, weight=0.1),
    ]
    prev_log_likelihood = -math.inf
    while True:
        log_likelihood, moments = _expectation(channels_df, components)
        if not math.isfinite(log_likelihood):
            raise ArithmeticError(
                "The readings are too large for their likelihood to be finite."
            )
        n_rows = moments[:, 0, 0].sum()
        components = [
            _update_component(*pair, n_rows, variance_floor)
            for pair in zip(components, moments)
        ]
        if log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE * n_rows:
            return components
        prev_log_likelihood = log_likelihood


def _expectation(
    channels_df: DataFrame, components: Sequence[Gaussian]
) -> tuple[float, np.ndarray]:
    """Run the E-step in one pass, returning the log-likelihood and each component's moments."""
    params = [
        (gaussian.log_peak(), gaussian.mean, gaussian.whitener())
        for gaussian in components
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_stats = (
            mixture_moments(as_matrix(batch.columns), params) for batch in batches
        )
        total = np.atleast_1d(sum(batch_stats, 0.0))
        yield pa.record_batch({"slot": np.arange(len(total)), "amount": total})

    by_slot = channels_df.mapInArrow(
        aggregate_partition, "slot bigint, amount double"
    ).groupBy("slot")
    log_likelihood, *moments = [
        amount for _, amount in sorted(by_slot.sum("amount").collect())
    ]
    dim = len(CHANNELS) + 1
    return log_likelihood, np.reshape(moments, (len(components), dim, dim))


def _update_component(
    gaussian: Gaussian, moments: np.ndarray, n_rows: float, variance_floor: np.ndarray
) -> Gaussian:
    effective_count = max(moments[0, 0], np.finfo(float).eps)
    mean_shift = moments[0, 1:] / effective_count
    covariance = (
        moments[1:, 1:] / effective_count
        - np.outer(mean_shift, mean_shift)
        + variance_floor
    )
    return Gaussian(gaussian.mean + mean_shift, covariance, effective_count / n_rows)
