"""Cluster locations by daily speed profile, such as a morning peak, an evening peak or no peak."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from roadpulse.functions.clock import hour_of_day
from roadpulse.session import checkpointed


def daily_shapes(series: DataFrame) -> DataFrame:
    """Compute each location's daily speed profile as ``tmc_code, n_hours, shape``.

    ``shape`` holds 24 hourly means of positive speeds, normalized by the overall mean. Missing hours default to 1.
    """
    hourly_stats = (
        series.filter("speed > 0")
        .groupBy("tmc_code", hour_of_day(col("window_end")).alias("hour"))
        .agg(count("*").alias("n"), F.sum("speed").alias("total"))
    )
    location_stats = hourly_stats.groupBy("tmc_code").agg(
        map_from_entries(collect_list(struct("hour", col("total") / col("n")))).alias(
            "means"
        ),
        (F.sum("total") / F.sum("n")).alias("overall"),
    )
    shape = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("means", hour) / col("overall"), lit(1.0)),
    )
    return location_stats.select(
        "tmc_code", size("means").alias("n_hours"), shape.alias("shape")
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster the output of :func:`daily_shapes` with k-means and add ``cluster_no``."""
    # Round so that floating-point noise from summation order cannot split equal profiles across clusters.
    features = array_to_vector(transform("shape", lambda value: F.round(value, 9)))
    features_df = checkpointed(shapes.withColumn("features", features))
    if features_df.isEmpty():
        return shapes.withColumn("cluster_no", lit(0))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def mean_shapes(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean profile as ``cluster_no, hour_of_day, n_locations, relative_speed``."""
    return (
        clustered.select(
            "cluster_no", posexplode("shape").alias("hour_of_day", "value")
        )
        .groupBy("cluster_no", "hour_of_day")
        .agg(count("*").alias("n_locations"), avg("value").alias("relative_speed"))
    )
