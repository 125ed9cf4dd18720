"""Entropy balancing (Hainmueller, Political Analysis 2012) of document sampling rates.

Each document has ``max_copies`` slots in the mixture. The maximum-entropy solution under the word-count constraints
tilts the odds of filling each slot by ``exp(level of the source + slopes . features)``, where a level is a per-source
intercept. A document's rate is its expected number of copies, so the cap holds by construction. Levels and slopes
minimise the convex dual

    sum of words * max_copies * log(1 + exp(tilt))  -  sum of level * target

by Newton's method. The Hessian is diagonal in the levels, so Spark eliminates them per source, and only the
Schur complement, one row and column per feature, is collected to the driver. This scales to any number of sources.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from roadpulse.operators.layout import broadcast_if_small
from roadpulse.session import checkpointed

# Beyond this level the rate saturates at 0 or the cap in double precision.
_LEVEL_AT_BOUND = 1e3
# A small L2 penalty keeps the slopes finite when a feature's constraint is infeasible.
_RIDGE = 1e-4
_TOLERANCE = 1e-5
_MAX_PASSES = 100


class TiltParams(NamedTuple):
    """Fitted tilt parameters: a DataFrame of ``source_key, level`` and one slope per feature."""

    levels: DataFrame
    slopes: np.ndarray


def rate(slopes: np.ndarray, max_copies: int) -> Column:
    """Return the expected number of copies of a row, given its ``level`` and ``features`` array."""
    return max_copies / (1 + exp(-_log_odds(slopes)))


def fit_tilt(
    cells_df: DataFrame, sources_df: DataFrame, n_features: int, max_copies: int
) -> TiltParams:
    """Fit the tilt so that each source meets its target and each feature's word-weighted mean is close to 0.

    ``cells_df`` has ``source_key, features, words``, and ``sources_df`` has ``source_key, source_size, target``. Both
    are read in every iteration, so they should be materialised.
    """
    target = col("target")
    max_words = max_copies * col("source_size")
    initial_level = (
        when(target <= 0, -_LEVEL_AT_BOUND)
        .when(target >= max_words * (1 - 1e-12), _LEVEL_AT_BOUND)
        .otherwise(0.0)
    )
    sources_df = sources_df.select(
        "source_key",
        "target",
        initial_level.alias("level"),
        (initial_level == 0).alias("is_free"),
    )
    ridge = _RIDGE * max(sources_df.agg(F.sum("target")).first()[0] or 0, 1)
    state_df = sources_df.withColumn("step", lit(0.0))
    slopes = np.zeros(n_features)
    best_dual = np.inf
    slope_step, step_size = slopes, 1.0
    for _ in range(_MAX_PASSES):
        levels_df = state_df.withColumn(
            "level", col("level") + step_size * col("step")
        ).select(*sources_df.columns)
        trial_slopes = slopes + step_size * slope_step
        terms_df = checkpointed(
            _aggregate_dual_terms(cells_df, levels_df, trial_slopes, max_copies)
        )
        totals = _eliminate_levels(terms_df, n_features).first()
        dual = (totals.dual or 0) + ridge * (trial_slopes @ trial_slopes) / 2
        if dual > best_dual + 1e-12 * abs(best_dual):
            step_size /= 4
            continue
        slopes = trial_slopes
        best_dual = dual
        step_size = min(1.0, 4 * step_size)
        hessian = np.reshape(totals.hessian, (n_features, n_features)) + ridge * np.eye(
            n_features
        )
        slope_step = -np.linalg.solve(
            hessian, np.array(totals.gradient) + ridge * slopes
        )
        if max([totals.worst_gap or 0, *np.abs(slope_step)]) <= _TOLERANCE:
            return TiltParams(terms_df.select("source_key", "level"), slopes)
        residual = sum(
            (col("coupling")[j] * float(step) for j, step in enumerate(slope_step)),
            col("gap"),
        )
        state_df = terms_df.withColumn("step", -residual / col("curvature"))
    raise ArithmeticError(f"entropy balancing did not converge in {_MAX_PASSES} passes")


def _log_odds(slopes: np.ndarray) -> Column:
    logit = sum(
        (col("features")[j] * float(slope) for j, slope in enumerate(slopes)),
        col("level"),
    )
    return when(F.abs("level") == _LEVEL_AT_BOUND, col("level")).otherwise(logit)


def _aggregate_dual_terms(
    cells_df: DataFrame, levels_df: DataFrame, slopes: np.ndarray, max_copies: int
) -> DataFrame:
    """Compute each source's contribution to the dual objective, its gradient and its Hessian."""
    log_odds = _log_odds(slopes)
    is_free = col("is_free")
    features = [col("features")[j] for j in range(len(slopes))]
    expected_words = col("words") * rate(slopes, max_copies)
    variance = expected_words / (1 + exp(log_odds))
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    dual = F.sum(col("words") * max_copies * softplus) - col("level") * col("target")
    # A source whose rates are fixed at a bound contributes only the linear feature term.
    dual_at_bound = F.sum(
        expected_words
        * sum((x * float(slope) for x, slope in zip(features, slopes)), lit(0.0))
    )
    gap = when(is_free, F.sum(expected_words) - col("target")).otherwise(0.0)
    by_source = cells_df.join(broadcast_if_small(levels_df), "source_key").groupBy(
        *levels_df.columns
    )
    return by_source.agg(
        when(is_free, dual).otherwise(dual_at_bound).alias("dual"),
        gap.alias("gap"),
        # The curvature floor limits the Newton step for a source whose rates are all near a bound.
        greatest(F.sum(variance), F.abs(gap) / 8, lit(1e-9)).alias("curvature"),
        _to_double_array([F.sum(expected_words * x) for x in features]).alias(
            "gradient"
        ),
        _to_double_array([F.sum(variance * x) for x in features]).alias("coupling"),
        _to_double_array(
            [F.sum(variance * x * y) for x, y in product(features, repeat=2)]
        ).alias("hessian"),
    )


def _eliminate_levels(terms_df: DataFrame, n_features: int) -> DataFrame:
    coupling = col("coupling")
    curvature = col("curvature")
    gradient = [
        col("gradient")[j] - coupling[j] * col("gap") / curvature
        for j in range(n_features)
    ]
    pairs = enumerate(product(range(n_features), repeat=2))
    hessian = [
        col("hessian")[flat_index] - coupling[j] * coupling[k] / curvature
        for flat_index, (j, k) in pairs
    ]
    return terms_df.agg(
        F.sum("dual").alias("dual"),
        F.max(try_divide(F.abs("gap"), "target")).alias("worst_gap"),
        _to_double_array([F.sum(term) for term in gradient]).alias("gradient"),
        _to_double_array([F.sum(term) for term in hessian]).alias("hessian"),
    )


def _to_double_array(values: list[Column]) -> Column:
    return array(*[coalesce(value, lit(0.0)) for value in values]).cast("array<double>")
