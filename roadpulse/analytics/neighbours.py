"""Spatial neighbour analytics: speed imputation, lagged correlation and traffic jam detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    stddev_pop,
    struct,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from roadpulse.functions.clock import MINUTE_S, WEEK_S, WINDOW_S, add_seconds
from roadpulse.functions.speeds import is_slow
from roadpulse.operators.components import connected_components, with_component
from roadpulse.operators.documents import SAMPLE_KEY, with_day
from roadpulse.operators.layout import (
    copartitioned_joins,
    prepare_lookup_table,
    estimate_task_count,
)
from roadpulse.operators.spatial import (
    CELL,
    POINT,
    pairs_within,
    proximity_edges,
    with_cell,
)
from roadpulse.session import checkpointed, staged

# Shorter distances are clamped to this value to cap the inverse distance weight.
_MIN_SOURCE_DISTANCE_M = 10.0
# Side length of a spatial bucket (district) in search radii, and its approximate maximum number of locations.
_DISTRICT_RADII = 20
_DISTRICT_CODES = 1_000
# Partition count multiplier to allow for join fan-out, since each source contributes to several estimates.
_SOURCE_SPREAD = 4


def impute_missing_speeds(
    series: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Impute speeds for the missing windows of catalogued locations from neighbouring samples.

    Sources are weighted by inverse squared distance. Codes with the same coordinates (``place``) are pre-aggregated and
    share one estimate, and distances are computed once per point pair rather than per window. Sources are replicated
    to every spatial bucket in range, so each bucket and day is processed in one task without shuffling partial sums.
    """
    samples = staged(series.select(*SAMPLE_KEY, "speed"), "samples")
    samples, n_partitions, partition_cols = (
        with_day(samples),
        _SOURCE_SPREAD * estimate_task_count(samples),
        ["district", "day_no"],
    )
    points = checkpointed(points)
    unique_points = points.groupBy(*POINT).agg(
        F.min("tmc_code").alias("tmc_code"), count("*").alias("n_codes")
    )
    unique_points = _assign_spatial_buckets(
        unique_points, _DISTRICT_RADII * radius_m
    ).drop("tmc_code")
    # Checkpoint to keep the generated IDs stable.
    unique_points = checkpointed(
        unique_points.withColumn("place", monotonically_increasing_id())
    )
    code_to_point = checkpointed(
        points.join(unique_points, POINT).select("tmc_code", "place", "n_codes")
    )

    code_days = samples.select("tmc_code", "day_no").distinct()
    source_days = checkpointed(
        code_days.join(code_to_point, "tmc_code").select("place", "day_no").distinct()
    )
    source_points = unique_points.select("place", *POINT).join(
        source_days, "place", "left_semi"
    )
    weights = pairs_within(source_points, unique_points, radius_m).select(
        "here.place",
        "there.district",
        col("there.place").alias("target"),
        F.pow(greatest("distance_m", lit(_MIN_SOURCE_DISTANCE_M)), -2).alias("weight"),
        expr("here.place = there.place AND there.n_codes = 1").alias("is_same_code"),
    )
    weights = checkpointed(weights)
    weight = col("weight")
    target_buckets = weights.groupBy("place", "district").agg(
        bool_or(col("place") == col("target")).alias("is_home")
    )
    samples = samples.join(
        prepare_lookup_table(code_to_point.join(target_buckets, "place")), "tmc_code"
    )

    sources = _aggregate_by_point(samples, [*partition_cols, "window_end"]).repartition(
        n_partitions, *partition_cols
    )
    estimates = (
        weights.join(source_days, "place")
        .repartition(n_partitions, *partition_cols)
        .join(
            sources.withColumn("mean", col("total") / col("n")),
            [*partition_cols, "place"],
        )
        .groupBy(*partition_cols, "target", "window_end")
        .agg(
            F.sum("n").alias("n_sources"),
            (F.sum(weight * col("total")) / F.sum(weight * col("n"))).alias("speed"),
            F.min("mean").alias("least"),
            F.max("mean").alias("greatest"),
            bool_or("is_same_code").alias("is_measured"),
        )
        .filter("NOT is_measured")
    )
    # Only codes that share a point can still have both an estimate and an observed sample.
    shared_samples = (
        samples.filter("n_codes > 1 AND is_home")
        .select(*partition_cols, *SAMPLE_KEY)
        .repartition(n_partitions, *partition_cols)
    )
    targets = prepare_lookup_table(
        code_to_point.select("tmc_code", col("place").alias("target"))
    )
    imputed = estimates.join(targets, "target").join(
        shared_samples, [*partition_cols, *SAMPLE_KEY], "left_anti"
    )
    # Clamp the weighted mean to the range of its sources to guard against floating-point error.
    speed = least(greatest("speed", "least"), "greatest")
    with copartitioned_joins(series.sparkSession, n_partitions):
        return staged(
            imputed.select(*SAMPLE_KEY, "n_sources", speed.alias("speed")), "estimates"
        )


def compute_lag_correlation(
    series: DataFrame,
    points: DataFrame,
    radius_m: float,
    lags_minutes: Sequence[int],
    min_pairs: int,
) -> DataFrame:
    """Compute the Pearson correlation between each location's speed and each neighbour's later speed at every lag.

    Follower speeds are pivoted to one column per lag, so a single join covers all lags. Leaders and followers are
    co-partitioned by spatial bucket and week, which avoids shuffling each sample once per neighbour.
    """

    def get_week_index(window_end: Column) -> Column:
        return floor(unix_seconds(window_end) / WEEK_S)

    def get_lead_window_end(lag: int | Column) -> Column:
        return add_seconds(col("window_end"), -MINUTE_S * lit(lag))

    samples = staged(series.select(*SAMPLE_KEY, "speed"), "samples")
    n_partitions = estimate_task_count(samples)
    partition_cols = ["district", "week"]
    sample_week = get_week_index(col("window_end"))
    weekly_counts = checkpointed(
        samples.groupBy("tmc_code", sample_week.alias("week")).count()
    )
    eligible_codes = (
        weekly_counts.groupBy("tmc_code")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_pairs)
    )
    eligible_points = checkpointed(
        _assign_spatial_buckets(
            points.join(eligible_codes, "tmc_code", "left_semi"),
            _DISTRICT_RADII * radius_m,
        )
    )
    pairs = checkpointed(
        pairs_within(eligible_points, eligible_points, radius_m)
        .selectExpr(
            "here.district",
            "here.tmc_code AS lead_code",
            "there.tmc_code AS follow_code",
        )
        .filter("lead_code != follow_code")
        .join(weekly_counts.selectExpr("tmc_code AS lead_code", "week"), "lead_code")
    )

    def partition_samples(code_col: str, week: Column) -> DataFrame:
        with_week = samples.select(
            col("tmc_code").alias(code_col), "window_end", "speed", week.alias("week")
        )
        bucket_lookup = prepare_lookup_table(
            pairs.select(code_col, *partition_cols).distinct()
        )
        return with_week.join(bucket_lookup, [code_col, "week"]).repartition(
            n_partitions, *partition_cols
        )

    lead_weeks = array_distinct(
        array(*[get_week_index(get_lead_window_end(lag)) for lag in lags_minutes])
    )
    followers = (
        partition_samples("follow_code", explode(lead_weeks))
        .withColumn("lag", explode(lit(list(lags_minutes))))
        .groupBy(
            *partition_cols,
            "follow_code",
            get_lead_window_end(col("lag")).alias("window_end"),
        )
        .agg(
            *[
                F.max(when(col("lag") == lag, col("speed"))).alias(f"after_{lag}")
                for lag in lags_minutes
            ]
        )
    )

    def build_lag_stats(lag: int) -> Column:
        follow_speed = col(f"after_{lag}")
        lead_speed = when(follow_speed.isNotNull(), col("speed"))
        has_variance = (F.min(lead_speed) < F.max(lead_speed)) & (
            F.min(follow_speed) < F.max(follow_speed)
        )
        corr = try_divide(
            covar_pop(lead_speed, follow_speed),
            stddev_pop(lead_speed) * stddev_pop(follow_speed),
        )
        return struct(
            lit(lag).alias("lag_minutes"),
            count(follow_speed).alias("n_pairs"),
            when(has_variance, least(greatest(corr, lit(-1.0)), lit(1.0))).alias(
                "correlation"
            ),
        )

    correlations = (
        partition_samples("lead_code", sample_week)
        .join(
            pairs.repartition(n_partitions, *partition_cols).hint("shuffle_hash"),
            [*partition_cols, "lead_code"],
        )
        .join(
            followers.hint("shuffle_hash"),
            [*partition_cols, "follow_code", "window_end"],
        )
        .groupBy("lead_code", "follow_code")
        .agg(array(*map(build_lag_stats, lags_minutes)).alias("lags"))
        .select("lead_code", "follow_code", inline("lags"))
        .filter(col("n_pairs") >= min_pairs)
    )
    with copartitioned_joins(series.sparkSession, n_partitions):
        return staged(correlations, "correlations")


def find_jams(series: DataFrame, radius_m: float) -> DataFrame:
    """Find connected components of slow samples adjacent in space (same window, within the radius) or time (same code).

    Returns one row per jam: ``first_end, first_code, last_end, n_codes, n_samples, avg_speed``.
    """
    # Assign IDs in time order so that adjacent samples get nearby IDs. Checkpoint to keep the IDs stable.
    slow_samples = series.filter(is_slow(col("speed"))).repartitionByRange(
        "window_end", "tmc_code"
    )
    slow_samples = checkpointed(
        slow_samples.sortWithinPartitions("window_end").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    next_window_end = add_seconds(col("window_end"), WINDOW_S)
    temporal_edges = slow_samples.select(
        "tmc_code", next_window_end.alias("window_end"), col("node").alias("a")
    ).join(slow_samples.select(*SAMPLE_KEY, col("node").alias("b")), SAMPLE_KEY)
    edges = proximity_edges(slow_samples, radius_m, on=["window_end"]).union(
        temporal_edges.select("a", "b")
    )
    code_stats = (
        with_component(slow_samples, "node", connected_components(edges))
        .groupBy("component", "tmc_code")
        .agg(
            F.min("window_end").alias("since"),
            F.max("window_end").alias("until"),
            count("*").alias("n"),
            F.sum("speed").alias("total"),
        )
    )
    jams = code_stats.groupBy("component").agg(
        F.min("since").alias("first_end"),
        F.min(struct("since", "tmc_code"))["tmc_code"].alias("first_code"),
        F.max("until").alias("last_end"),
        count("*").alias("n_codes"),
        F.sum("n").alias("n_samples"),
        (F.sum("total") / F.sum("n")).alias("avg_speed"),
    )
    return jams.drop("component")


def _aggregate_by_point(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample count ``n`` and speed sum ``total``, grouped by ``place`` and ``keys``.

    Points with a single code already have one row per group, so they skip the aggregation.
    """
    single_code = samples.filter("n_codes = 1").selectExpr(
        *keys, "place", "1L AS n", "speed AS total"
    )
    multi_code = samples.filter("n_codes > 1").groupBy(*keys, "place")
    return single_code.unionByName(
        multi_code.agg(count("*").alias("n"), F.sum("speed").alias("total"))
    )


def _assign_spatial_buckets(points: DataFrame, cell_size_m: float) -> DataFrame:
    """Add the spatial bucket ID ``district`` to group nearby points, salting dense grid cells to limit skew."""
    cell_points = checkpointed(with_cell(points, cell_size_m))
    salt = pmod(xxhash64("tmc_code"), ceil(col("count") / _DISTRICT_CODES))
    with_counts = cell_points.join(
        checkpointed(cell_points.groupBy(CELL).count()), CELL
    )
    return with_counts.select(*points.columns, xxhash64(*CELL, salt).alias("district"))
