"""Queries that train models on the speed series. Prediction queries return both actual and predicted values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, unix_seconds

from roadpulse.analytics.detours import get_valid_reports
from roadpulse.functions.clock import WINDOW_S, as_utc, timestamp_literal, add_seconds
from roadpulse.models.autoregression import fit_autoregression
from roadpulse.models.day_shapes import cluster_shapes, daily_shapes, mean_shapes
from roadpulse.models.imputation import impute_speeds
from roadpulse.models.short_term import (
    HORIZON_S,
    LOOKBACK_S,
    OnsetModel,
    SpeedForecaster,
)
from roadpulse.operators.documents import (
    SAMPLE_KEY,
    parse_documents,
    filter_valid_documents,
    speed_series,
)
from roadpulse.operators.layout import repartition_by_size
from roadpulse.operators.windows import window_avg_speed
from roadpulse.session import scratch_folder, staged
from roadpulse.sources.data_folder import DataFolder

# Train/test cutoff: models are trained on windows that end before this time and evaluated on the rest.
SPLIT = "2025-03-13"


def forecast_speed_15_minutes(
    spark: SparkSession, data_dir: str, split: str = SPLIT
) -> DataFrame:
    """Train a model to forecast each location's speed 15 minutes ahead, and predict windows from ``split`` onwards."""
    samples = _load_samples(spark, data_dir)
    path = scratch_folder(spark, "forecaster")
    end = col("window_end")
    # The first forecast is made one horizon before the split, so training must stop there to avoid data leakage.
    train_end = as_utc(split) - timedelta(seconds=HORIZON_S)
    SpeedForecaster.fit(samples.filter(end <= timestamp_literal(train_end))).save(path)
    scoring_samples = samples.filter(
        end >= timestamp_literal(train_end - timedelta(seconds=LOOKBACK_S))
    )
    forecasts = SpeedForecaster.load(spark, path).predict(scoring_samples)
    return forecasts.filter(
        (end >= timestamp_literal(train_end)) & col("later_speed").isNotNull()
    ).select(
        "tmc_code",
        add_seconds(end, HORIZON_S).alias("window_end"),
        col("later_speed").alias("actual_speed"),
        col("speed").alias("last_speed"),
        "predicted_speed",
    )


def predict_congestion_onset(
    spark: SparkSession, data_dir: str, split: str = SPLIT
) -> DataFrame:
    """Model the risk that an uncongested location is slow 15 minutes later, and score samples from ``split`` on."""
    samples = _load_samples(spark, data_dir)
    path = scratch_folder(spark, "onset")
    end = col("window_end")
    OnsetModel.fit(samples.filter(end < timestamp_literal(split))).save(path)
    scoring_samples = samples.filter(
        end >= timestamp_literal(as_utc(split) - timedelta(seconds=LOOKBACK_S))
    )
    predictions = OnsetModel.load(spark, path).predict(scoring_samples)
    return predictions.filter(
        (end >= timestamp_literal(split)) & col("turned_slow").isNotNull()
    )


def impute_missing_speeds(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 10
) -> DataFrame:
    """Train a model to impute missing windows and apply it to a holdout set from the series."""
    samples = _load_samples(spark, data_dir)
    n_folds = lit(hold_out_one_in)
    window_index = floor(unix_seconds("window_end") / WINDOW_S)
    is_holdout = pmod(pmod("tmc_code", n_folds) + window_index, n_folds) == 0
    holdout = samples.filter(is_holdout)
    estimates = impute_speeds(samples.filter(~is_holdout), holdout.select(*SAMPLE_KEY))
    imputed = repartition_by_size(holdout, *SAMPLE_KEY).join(estimates, SAMPLE_KEY)
    return imputed.withColumnsRenamed(
        {"speed": "actual_speed", "mean_speed": "baseline_speed"}
    )


def cluster_daily_profiles(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, shapes: str | None = None
) -> DataFrame:
    """Cluster locations by daily speed profile and write each cluster's mean to the new directory ``shapes``."""
    clustered = cluster_shapes(
        daily_shapes(DataFolder(spark, data_dir).series()), n_clusters
    )
    mean_shapes(clustered).write.parquet(
        shapes or scratch_folder(spark, "cluster-shapes")
    )
    return clustered.select("tmc_code", "n_hours", "cluster_no")


def fit_location_autoregression(
    spark: SparkSession, data_dir: str, min_pairs: int = 20
) -> DataFrame:
    """Fit an AR(1) model per location, regressing each window's speed on that of the previous window."""
    return fit_autoregression(DataFolder(spark, data_dir).measured_series(), min_pairs)


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(
        DataFolder(spark, data_dir).measured_series().select(*SAMPLE_KEY, "speed"),
        "samples",
    )
