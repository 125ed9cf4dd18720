"""Jobs that train the short-term models on the stored index and forecast from its latest windows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.clock import as_utc, timestamp_literal, add_seconds
from roadpulse.models.short_term import (
    HORIZON_S,
    LOOKBACK_S,
    OnsetModel,
    SpeedForecaster,
)
from roadpulse.operators.documents import SAMPLE_KEY, filter_measured_speeds
from roadpulse.session import staged
from roadpulse.sources.speed_index import read_speed_series


def train_forecast_models(
    spark: SparkSession,
    index: str,
    model: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> None:
    """Fit the speed and congestion models on a time range of the index and save them to the new directory ``model``."""
    samples_df = staged(
        filter_measured_speeds(read_speed_series(spark, index, start, end)).select(
            *SAMPLE_KEY, "speed"
        ),
        "samples",
    )
    SpeedForecaster.fit(samples_df).save(f"{model}/speed")
    OnsetModel.fit(samples_df).save(f"{model}/onset")


def forecast_from_window(
    spark: SparkSession, index: str, model: str, window_end: datetime | str
) -> DataFrame:
    """Forecast speed and congestion risk 15 minutes ahead for each location measured in the given window.

    ``risk`` is the risk of congestion onset, so it is null for locations that are already congested.
    """
    recent_df = filter_measured_speeds(
        read_speed_series(
            spark, index, as_utc(window_end) - timedelta(seconds=LOOKBACK_S), window_end
        )
    )
    speeds_df = SpeedForecaster.load(spark, f"{model}/speed").predict(recent_df)
    risks_df = OnsetModel.load(spark, f"{model}/onset").predict(recent_df)
    latest_df = speeds_df.join(risks_df, SAMPLE_KEY, "left").filter(
        col("window_end") == timestamp_literal(window_end)
    )
    forecast_end = add_seconds(col("window_end"), HORIZON_S).alias("window_end")
    return latest_df.select(
        "tmc_code",
        forecast_end,
        col("speed").alias("last_speed"),
        "predicted_speed",
        "risk",
    )
