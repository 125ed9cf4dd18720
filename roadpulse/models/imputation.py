"""Impute missing windows from neighboring samples and the location's calendar profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from roadpulse.functions.clock import HOUR_S, WINDOW_S
from roadpulse.models.calendar import SLOT_S, CalendarProfile, expected_at
from roadpulse.models.fitting import fit_linear, with_features
from roadpulse.operators.documents import SAMPLE_KEY
from roadpulse.operators.timeline import by_time, speed_at, with_context
from roadpulse.session import staged


def impute_speeds(series: DataFrame, missing: DataFrame) -> DataFrame:
    """Return ``tmc_code, window_end, mean_speed, imputed_speed`` for ``missing`` windows whose code is in ``series``.

    The model is trained on the series itself with leave-one-out features: each observed sample is predicted from
    the others, exactly as a missing window is, and linear regression learns the feature weights.
    """
    speed = col("speed")
    row_stats = struct(
        speed.isNotNull().cast("int").alias("n"),
        coalesce(speed, lit(0.0)).alias("total"),
    )

    def leave_one_out_mean(radius_s: int) -> Column:
        window_spec = by_time().rangeBetween(-radius_s, radius_s)
        return try_divide(
            F.sum(speed).over(window_spec) - row_stats["total"],
            count(speed).over(window_spec) - row_stats["n"],
        )

    context = {
        "before": speed_at(-WINDOW_S),
        "after": speed_at(WINDOW_S),
        "adjacent_mean": leave_one_out_mean(WINDOW_S),
        "near_mean": leave_one_out_mean(SLOT_S),
        "wide_mean": leave_one_out_mean(HOUR_S),
    }
    windows = series.select(*SAMPLE_KEY, "speed").unionByName(
        missing.select(*SAMPLE_KEY), allowMissingColumns=True
    )
    features_df = CalendarProfile.fit(series).predict(
        with_context(windows, context, before_s=HOUR_S, after_s=HOUR_S),
        expected=expected_at(col("window_end"), leave_out=row_stats),
    )
    features_df = staged(
        features_df.filter("expected IS NOT NULL"), "imputation-context"
    )

    expected = col("expected")
    residuals = [
        col(name) - expected for name in ("adjacent_mean", "near_mean", "wide_mean")
    ]
    has_both_neighbors = col("before").isNotNull() & col("after").isNotNull()
    is_stuck = col("before") == col("after")
    features = [
        *residuals,
        when(has_both_neighbors, residuals[0]),
        when(is_stuck, residuals[0]),
    ]
    regression = fit_linear(
        features_df.filter(speed.isNotNull()), features, speed - expected
    )
    scored = regression.transform(
        with_features(features_df.filter(speed.isNull()), features)
    )
    imputed = greatest(expected + col("prediction"), lit(0.0))
    return scored.select(*SAMPLE_KEY, "mean_speed", imputed.alias("imputed_speed"))
