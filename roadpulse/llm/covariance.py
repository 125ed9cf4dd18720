"""Minimum covariance determinant (MCD) estimation for many strata at once, using all their points.

The estimate is the mean and covariance of the fixed-size subset of a stratum with the smallest covariance determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999) starting from the coordinate-wise
median, and then reweighted. Ridge regularisation keeps the covariance invertible when most points have the same value
in a coordinate (Boudt et al., 2020).

Each step is a single aggregation: moments are summed by stratum and narrow distance bucket, so that the nearest
fraction of points can be selected afterwards. No task sorts a stratum's points or holds them in memory.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, hypot, lit, log, percentile

from roadpulse.llm.words import to_matrix
from roadpulse.operators.layout import prepare_lookup_table

_MODEL_SCHEMA = "stratum bigint, centre array<double>, whitening array<double>, log_det double, gain double"
_BUCKETS_PER_LOG_UNIT = 64
_REWEIGHTING_QUANTILE = 0.975
_MIN_GAIN = 0.01
_MAX_STEPS = 30


def fit_robust_covariance(
    points_df: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Fit a model per stratum and return a lookup table of ``stratum, centre, whitening``.

    ``points_df`` is a materialised table of ``stratum, point``. ``support`` is the fraction of each stratum assumed to
    be inliers. ``resolutions`` are the minimum standard deviations of the coordinates; their squares form the ridge.
    """
    models_df = _init_models_from_quartiles(points_df, resolutions)
    for _ in range(_MAX_STEPS):
        models_df = _refit_models(points_df, models_df, resolutions, support)
        if models_df.filter(col("gain") > _MIN_GAIN).isEmpty():
            break
    return _refit_models(points_df, models_df, resolutions, None).select(
        "stratum", "centre", "whitening"
    )


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``point`` under the model joined to that row."""
    deltas = [f"(point[{j}] - centre[{j}])" for j in range(n_dimensions)]
    whitened = [
        "+".join(
            f"whitening[{i * n_dimensions + j}] * {deltas[j]}" for j in range(i + 1)
        )
        for i in range(len(deltas))
    ]
    return expr("+".join(f"pow({component}, 2)" for component in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom, found by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(x) + 50))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _init_models_from_quartiles(
    points_df: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Initialise the models from quartiles. Coordinates are rounded first to bound the aggregation state."""
    quartiles = [
        percentile(
            F.round(col("point")[j] / resolution, 1) * resolution, [0.25, 0.5, 0.75]
        )
        for j, resolution in enumerate(resolutions)
    ]
    scales = [
        hypot((q[2] - q[0]) / 1.349, lit(resolution))
        for q, resolution in zip(quartiles, resolutions)
    ]
    whitening = [
        1 / scale if i == j else lit(0.0)
        for i in range(len(scales))
        for j, scale in enumerate(scales)
    ]
    models_df = points_df.groupBy("stratum").agg(
        array(*[q[1] for q in quartiles]).alias("centre"),
        array(*whitening).alias("whitening"),
        lit(math.inf).alias("log_det"),
    )
    return prepare_lookup_table(models_df, len(whitening))


def _refit_models(
    points_df: DataFrame,
    models_df: DataFrame,
    resolutions: Sequence[float],
    support: float | None,
) -> DataFrame:
    """Refit the models on the nearest ``support`` fraction of each stratum, or on all inliers if it is None."""
    n_dimensions = len(resolutions)
    fraction = support or _REWEIGHTING_QUANTILE
    threshold = chi_square_quantile(fraction, n_dimensions)
    # Truncating the tails shrinks a normal distribution's covariance by the inverse of this factor.
    consistency_factor = fraction / _chi_square_cdf(threshold, n_dimensions + 2)

    distances_df = points_df.join(models_df, "stratum").withColumn(
        "distance", squared_mahalanobis_distance(n_dimensions)
    )
    if support is None:
        distances_df = distances_df.filter(col("distance") <= threshold)
    bucket = floor(log(col("distance") + 0.01) * _BUCKETS_PER_LOG_UNIT).alias("bucket")
    factors = ["1d", *(f"point[{j}]" for j in range(n_dimensions))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    buckets_df = distances_df.groupBy("stratum", "log_det", bucket).agg(
        expr(f"array({sums})").alias("moments")
    )

    def fit(stratum_buckets: pa.Table) -> pa.Table:
        return _fit_stratum(
            stratum_buckets,
            support or 1.0,
            consistency_factor,
            np.diag(np.square(resolutions)),
        )

    return prepare_lookup_table(
        buckets_df.groupBy("stratum").applyInArrow(fit, _MODEL_SCHEMA), n_dimensions**2
    )


def _fit_stratum(
    buckets: pa.Table, support: float, consistency_factor: float, ridge: np.ndarray
) -> pa.Table:
    upper_indices = np.triu_indices(len(ridge) + 1)
    bucket_moments = to_matrix(
        buckets.sort_by("bucket")["moments"], len(upper_indices[0])
    )
    counts = bucket_moments[:, 0]
    # The bucket that contains the support cutoff gets a fractional weight.
    weights = np.clip(
        (math.ceil(support * counts.sum()) - np.cumsum(counts) + counts) / counts, 0, 1
    )
    moments = np.zeros((len(ridge) + 1,) * 2)
    moments[upper_indices] = moments.T[upper_indices] = (
        weights @ bucket_moments / (weights @ counts)
    )
    centre = moments[0, 1:]
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * (moments[1:, 1:] - np.outer(centre, centre)) + ridge
    )
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "stratum": buckets["stratum"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [buckets["log_det"][0].as_py() - log_det],
        }
    )
