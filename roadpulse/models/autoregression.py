"""Per-location AR(1) models that predict the next window's speed from the current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    var_pop,
)

from roadpulse.functions.clock import WINDOW_S
from roadpulse.operators.timeline import speed_at, with_context

_MIN_SPREAD_KMH = 1e-6


def fit_autoregression(series: DataFrame, min_pairs: int) -> DataFrame:
    """Fit a least-squares AR(1) model of speed for each location and return its coefficients and ``rmse``.

    All models are fitted from mergeable statistics in a single aggregation. Locations with constant speed are omitted.
    """
    pairs = with_context(series, {"next_speed": speed_at(WINDOW_S)}, after_s=WINDOW_S)
    # Fitting the speed delta gives the same residuals as fitting the next speed, with less loss of precision.
    x = col("speed")
    delta = col("next_speed") - col("speed")
    moments = (
        pairs.filter("next_speed IS NOT NULL")
        .groupBy("tmc_code")
        .agg(
            count("*").alias("n_pairs"),
            (F.max(x) - F.min(x)).alias("spread"),
            avg(x).alias("mean_x"),
            avg(delta).alias("mean_change"),
            var_pop(x).alias("var_x"),
            var_pop(delta).alias("var_change"),
            covar_pop(x, delta).alias("covariance"),
        )
        .filter((col("n_pairs") >= min_pairs) & (col("spread") > _MIN_SPREAD_KMH))
    )
    delta_slope = col("covariance") / col("var_x")
    residual_variance = greatest(
        col("var_change") - delta_slope * col("covariance"), lit(0.0)
    )
    return moments.select(
        "tmc_code",
        "n_pairs",
        (1 + delta_slope).alias("slope"),
        (col("mean_change") - delta_slope * col("mean_x")).alias("intercept"),
        sqrt(residual_variance).alias("rmse"),
    )
