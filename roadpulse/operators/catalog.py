"""Location catalog operations: deduplication, upserts, version history and lookup joins.

*Points* are ``tmc_code, lat, lon`` rows, with one row per code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from roadpulse.functions.geo import has_valid_point, point_validation_error
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.ordering import OrderedRows
from roadpulse.session import checkpointed

# Sentinel for an unbounded valid_from, in epoch microseconds.
_MIN_VALID_FROM_US = -(2**62)
_MAX_JOINED_VERSIONS = 16


def current_points(entries: DataFrame) -> DataFrame:
    """Return each code's latest valid point by ``entry_id``. Later invalid entries do not overwrite it."""
    return (
        entries.filter(has_valid_point())
        .groupBy("tmc_code")
        .agg(
            max_by("lat", "entry_id").alias("lat"),
            max_by("lon", "entry_id").alias("lon"),
        )
    )


def entry_summary(entries: DataFrame) -> DataFrame:
    """Return :func:`current_points` with ``n_entries`` and ``n_points``; ``n_points > 1`` indicates a conflict."""
    per_point = (
        entries.filter(has_valid_point())
        .groupBy("tmc_code", "lat", "lon")
        .agg(F.max("entry_id").alias("entry_id"), count("*").alias("n_entries"))
    )
    return per_point.groupBy("tmc_code").agg(
        max_by("lat", "entry_id").alias("lat"),
        max_by("lon", "entry_id").alias("lon"),
        F.sum("n_entries").alias("n_entries"),
        count("*").alias("n_points"),
    )


def invalid_points(df: DataFrame) -> DataFrame:
    """Return the entries or edits without a valid point, with the validation error in ``reason``."""
    return df.filter(~has_valid_point()).withColumn(
        "reason", point_validation_error(col("lat"), col("lon"))
    )


def filter_known_tmc(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Return the readings whose code exists in ``points``."""
    return readings.join(
        prepare_lookup_table(points.select("tmc_code")), "tmc_code", "left_semi"
    )


def locate_readings(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to readings, dropping those with unknown codes."""
    return readings.join(prepare_lookup_table(points), "tmc_code")


def edited_points(edits: DataFrame) -> DataFrame:
    """Return the point from each code's latest valid edit by ``edited_at``, breaking ties by ``edit_id``."""
    latest = F.max(struct("edited_at", "edit_id", "lat", "lon")).alias("latest")
    per_code = edits.filter(has_valid_point()).groupBy("tmc_code").agg(latest)
    return per_code.select("tmc_code", "latest.lat", "latest.lon")


def added_points(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edited points whose code is not yet in ``points``."""
    return edited_points(edits).join(points, "tmc_code", "left_anti")


def merge_edits(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into ``points`` and label each row's ``outcome`` as added, moved or kept."""
    old, new = col("old"), col("new")
    joined = points.select("tmc_code", struct("lat", "lon").alias("old")).join(
        edited_points(edits).select("tmc_code", struct("lat", "lon").alias("new")),
        "tmc_code",
        "full",
    )
    outcome = when(old.isNull(), "added").when(new != old, "moved").otherwise("kept")
    merged = joined.select(
        "tmc_code", coalesce(new, old).alias("point"), outcome.alias("outcome")
    )
    return merged.select("tmc_code", "point.*", "outcome")


def version_history(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each code: ``tmc_code, version_no, lat, lon, valid_from, valid_to``.

    Open-ended intervals use null: ``valid_from`` for the original catalog point and ``valid_to`` for the current
    version. Edits that leave the point unchanged do not create a version.
    """
    code = col("tmc_code")
    from_us = col("from_us")
    versions = OrderedRows(checkpointed(_versions(points, edits)), [code], [from_us])
    previous = versions.earlier_max(struct("from_us", "point"))
    changes = versions.rows.withColumn(
        "is_move", ~previous["point"].eqNullSafe(col("point"))
    ).filter("is_move")

    ascending = OrderedRows(checkpointed(changes.drop("is_move")), [code], [from_us])
    numbered = ascending.rows.withColumn(
        "version_no", (ascending.earlier_count() + 1).cast("int")
    )
    descending = OrderedRows(numbered, [code], [-from_us])
    return descending.rows.select(
        "tmc_code",
        "version_no",
        "point.*",
        when(from_us != _MIN_VALID_FROM_US, timestamp_micros(from_us)).alias(
            "valid_from"
        ),
        timestamp_micros(-descending.earlier_max(-from_us)).alias("valid_to"),
    )


def relocate_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Replace each event's point with the one valid at event time, using an as-of join to :func:`version_history`.

    ``status`` is same, corrected, or unlocated if no version was valid. Only codes with few versions use a range
    join, which avoids a join explosion for locations with many events and a long history.
    """
    history = checkpointed(
        history.select("tmc_code", "version_no", "valid_from", "valid_to", _point())
    )
    long_history_codes = history.filter(
        col("version_no") == _MAX_JOINED_VERSIONS + 1
    ).select("tmc_code")
    versions = history.join(
        long_history_codes, "tmc_code", "left_anti"
    ).withColumnRenamed("tmc_code", "version_code")
    join_condition = expr(
        "tmc_code = version_code AND (valid_from IS NULL OR valid_from <= timestamp_millis(ts_ms)) "
        "AND (valid_to IS NULL OR timestamp_millis(ts_ms) < valid_to)"
    )
    located = events.join(prepare_lookup_table(versions), join_condition, "left")
    if not long_history_codes.isEmpty():
        lookup_keys = (
            filter_known_tmc(events, long_history_codes)
            .select("tmc_code", "ts_ms")
            .distinct()
        )
        as_of_points = _lookup_points_as_of(
            lookup_keys, history.join(long_history_codes, "tmc_code")
        ).withColumnRenamed("point", "merged")
        located = located.join(
            prepare_lookup_table(as_of_points), lookup_keys.columns, "left"
        )
        located = located.withColumn("point", coalesce("point", "merged"))
    point = col("point")
    status = (
        when(point.isNull(), "unlocated")
        .when(point == _point(), "same")
        .otherwise("corrected")
    )
    relocated = located.withColumns(
        {"status": status, "lat": point["lat"], "lon": point["lon"]}
    )
    return relocated.select(*events.columns, "status")


def _lookup_points_as_of(lookup_keys: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``point`` valid at each distinct ``tmc_code, ts_ms`` key, using a union-and-sort as-of join."""
    from_us = coalesce(unix_micros("valid_from"), lit(_MIN_VALID_FROM_US))
    changes = history.select("tmc_code", from_us.alias("time_us"), "point")
    timeline = lookup_keys.withColumn("time_us", col("ts_ms") * 1000).unionByName(
        changes, allowMissingColumns=True
    )
    is_lookup = col("ts_ms").isNotNull()
    ordered = OrderedRows(
        checkpointed(timeline), [col("tmc_code")], [col("time_us"), is_lookup]
    )
    latest = ordered.earlier_max(when(~is_lookup, struct("time_us", "point")))
    return (
        ordered.rows.withColumn("point", latest["point"])
        .filter(is_lookup)
        .select(*lookup_keys.columns, "point")
    )


def _point() -> Column:
    return struct("lat", "lon").alias("point")


def _versions(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Union points and valid edits as ``tmc_code, from_us, point``, keeping the highest ``edit_id`` per code and time."""
    edited = (
        edits.filter(has_valid_point())
        .groupBy("tmc_code", unix_micros("edited_at").alias("from_us"))
        .agg(max_by(_point(), "edit_id").alias("point"))
    )
    original = points.select(
        "tmc_code", lit(_MIN_VALID_FROM_US).alias("from_us"), _point()
    )
    return original.unionByName(edited)
