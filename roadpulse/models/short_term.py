"""Forecast speed and the risk of congestion onset 15 minutes ahead.

Both models combine a location's last hour of samples with its calendar profile. They take a series of measured
speeds and score each sample without using any later samples.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, log, when

from roadpulse.functions.clock import HOUR_S, WINDOW_S, add_seconds
from roadpulse.functions.speeds import SLOW_KMH, is_slow
from roadpulse.models.calendar import (
    SLOT_S,
    CalendarProfile,
    expected_at,
    samples_of_slot,
)
from roadpulse.models.fitting import fit_classifier, fit_linear, with_features
from roadpulse.operators.documents import SAMPLE_KEY
from roadpulse.operators.timeline import by_time, speed_at, with_context

HORIZON_S = SLOT_S
LOOKBACK_S = HOUR_S
# Speeds below this fraction of the expected speed are dips that seasonality does not explain.
_DIP_RATIO = 0.6
_REGIMES = ("normal", "new dip", "lasting dip", "stuck")


@dataclass(frozen=True)
class SpeedForecaster:
    """A linear model of the change in speed, with separate weights for normal traffic, dips and stuck sensors."""

    profile: CalendarProfile
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, series: DataFrame) -> "SpeedForecaster":
        """Train on every sample whose location has a sample 15 minutes later."""
        profile = CalendarProfile.fit(series)
        train_df = _build_features(series, profile, is_training=True).filter(
            "later_speed IS NOT NULL"
        )
        return cls(
            profile,
            fit_linear(
                train_df, _reversion_features(), col("later_speed") - col("speed")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpeedForecaster":
        """Load a model written by :meth:`save`."""
        return cls(
            CalendarProfile.load(spark, f"{path}/profile"),
            LinearRegressionModel.load(f"{path}/regression"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.profile.save(f"{path}/profile")
        self.regression.save(f"{path}/regression")

    def predict(self, series: DataFrame) -> DataFrame:
        """Return each sample's ``predicted_speed`` 15 minutes ahead, and the actual ``later_speed`` if available."""
        scored = self.regression.transform(
            with_features(_build_features(series, self.profile), _reversion_features())
        )
        predicted = greatest(col("speed") + col("prediction"), lit(0.0))
        return scored.select(
            *SAMPLE_KEY, "speed", "later_speed", predicted.alias("predicted_speed")
        )


@dataclass(frozen=True)
class OnsetModel:
    """A logistic regression model that predicts whether a non-slow location will be slow in 15 minutes."""

    profile: CalendarProfile
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, series: DataFrame) -> "OnsetModel":
        """Train on every non-slow sample that has a known outcome."""
        profile = CalendarProfile.fit(series)
        features_df = _build_features(series, profile, is_training=True)
        train_df = features_df.filter(
            (col("speed") >= SLOW_KMH) & col("later_speed").isNotNull()
        )
        features = _threshold_margin_features()
        zero_vectors = [[0.0] * len(features)] * 2
        return cls(
            profile,
            fit_classifier(
                train_df, features, is_slow(col("later_speed")), zero_vectors
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OnsetModel":
        """Load a model written by :meth:`save`."""
        return cls(
            CalendarProfile.load(spark, f"{path}/profile"),
            LogisticRegressionModel.load(f"{path}/classifier"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.profile.save(f"{path}/profile")
        self.classifier.save(f"{path}/classifier")

    def predict(self, series: DataFrame) -> DataFrame:
        """Return each non-slow sample's ``risk``, and the ``turned_slow`` label if available."""
        candidates = _build_features(series, self.profile).filter(
            col("speed") >= SLOW_KMH
        )
        scored = self.classifier.transform(
            with_features(candidates, _threshold_margin_features())
        )
        risk = vector_to_array(col("probability"))[1]
        return scored.select(
            *SAMPLE_KEY,
            is_slow(col("later_speed")).alias("turned_slow"),
            risk.alias("risk"),
        )


def _build_features(
    series: DataFrame, profile: CalendarProfile, is_training: bool = False
) -> DataFrame:
    """Add lag and rolling features, the expected speeds now and at the horizon, and the target ``later_speed``."""
    lookback_window = by_time().rangeBetween(1 - LOOKBACK_S, 0)
    context = {
        "previous_speed": speed_at(-WINDOW_S),
        "earlier_speed": speed_at(-SLOT_S),
        "quarter_mean": avg("speed").over(by_time().rangeBetween(-SLOT_S, 0)),
        "hour_mean": avg("speed").over(lookback_window),
        "hour_min": F.min("speed").over(lookback_window),
        "later_speed": speed_at(HORIZON_S),
    }
    current_holdout = horizon_holdout = None
    if is_training:
        context |= {"slot_now": samples_of_slot(), "slot_then": samples_of_slot(1)}
        current_holdout = col("slot_now")
        horizon_holdout = col("slot_then")
    window_end = col("window_end")
    return profile.predict(
        with_context(series, context, before_s=LOOKBACK_S, after_s=HORIZON_S + SLOT_S),
        expected_now=expected_at(window_end, current_holdout),
        expected_then=expected_at(add_seconds(window_end, HORIZON_S), horizon_holdout),
    )


def _reversion_features() -> list[Column]:
    """Build mean-reversion features: each baseline minus the current speed, set only for the sample's regime."""
    speed = col("speed")
    dip_threshold = _DIP_RATIO * col("expected_now")
    regime = (
        when(speed == col("previous_speed"), "stuck")
        .when(speed >= dip_threshold, "normal")
        .when(col("earlier_speed") < dip_threshold, "lasting dip")
        .when(speed < dip_threshold, "new dip")
        .otherwise("normal")
    )
    baselines = (
        "quarter_mean",
        "hour_mean",
        "mean_speed",
        "expected_now",
        "expected_then",
    )
    return [
        when(regime == name, col(baseline) - speed)
        for name in _REGIMES
        for baseline in baselines
    ]


def _threshold_margin_features() -> list[Column]:
    """Return the log ratio of each speed feature to the slow-traffic threshold."""
    speed_columns = (
        "speed",
        "quarter_mean",
        "hour_mean",
        "hour_min",
        "mean_speed",
        "expected_now",
        "expected_then",
    )
    return [
        log(greatest(coalesce(name, "hour_mean"), lit(1.0)) / SLOW_KMH)
        for name in speed_columns
    ]
