"""Format and parse index documents, and deduplicate them into speed series.

A *speed series* has one *sample* per ``tmc_code`` and ``window_end``, with ``lat``, ``lon`` and ``speed``.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    max_by,
    substring_index,
    unix_seconds,
    when,
)

from roadpulse.functions.clock import DAY_S, as_utc, timestamp_literal, format_timestamp
from roadpulse.functions.geo import has_valid_point
from roadpulse.functions.text import (
    NUMBER_PATTERN,
    is_full_match,
    parse_timestamp,
    print_double,
)
from roadpulse.operators.layout import repartition_by_size, with_columns_evaluated_once

SAMPLE_KEY = ["tmc_code", "window_end"]


def to_speed_documents(speeds: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Format window averages for serving: ``tmc_code, timestamp, location, speed``, then ``extra_cols``."""
    location = concat(print_double(col("lat")), lit(","), print_double(col("lon")))
    timestamp = format_timestamp(col("window_end"))
    return speeds.select(
        "tmc_code",
        timestamp.alias("timestamp"),
        location.alias("location"),
        "speed",
        *extra_cols,
    )


def parse_documents(raw: DataFrame) -> DataFrame:
    """Add parsed ``lat``, ``lon`` and ``window_end`` to raw documents, plus a rejection ``reason`` if invalid."""
    latlon = col("latlon")
    lat, lon = (
        substring_index(latlon, ",", side).try_cast("double") for side in (1, -1)
    )
    parsed = with_columns_evaluated_once(
        raw,
        lat=when(is_full_match(latlon, f"{NUMBER_PATTERN},{NUMBER_PATTERN}"), lat),
        lon=lon,
        window_end=parse_timestamp(col("end_text")),
    )
    reason = (
        when(col("doc_id").isNull() | col("tmc_code").isNull(), "id or code missing")
        .when(col("speed").isNull(), "speed missing")
        .when(col("window_end").isNull(), "timestamp unreadable")
        .when(~has_valid_point(), "location unreadable")
    )
    return parsed.withColumn("reason", reason)


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid rows from :func:`parse_documents`."""
    return parsed.filter("reason IS NULL").select(
        "doc_id", "tmc_code", "lat", "lon", "speed", "window_end"
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`parse_documents` with their raw columns and rejection ``reason``."""
    return parsed.filter("reason IS NOT NULL").drop("lat", "lon", "window_end")


def speed_series(documents: DataFrame) -> DataFrame:
    """Deduplicate parsed documents, keeping the latest (highest ``doc_id``) per TMC code and window end."""
    latest = [max_by(name, "doc_id").alias(name) for name in ("lat", "lon", "speed")]
    return aggregate_per_sample(documents, *latest)


def aggregate_per_sample(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate documents by TMC code and window end, in partitions of bounded size.

    Partitioning by location and day improves shuffle and file compression, and downstream partial aggregation.
    """
    partitioned = repartition_by_size(with_day(documents), "tmc_code", "day_no")
    return partitioned.groupBy(*SAMPLE_KEY, "day_no").agg(*aggregates).drop("day_no")


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day_no``, the number of days from the Unix epoch to ``window_end``."""
    return df.withColumn("day_no", floor(unix_seconds("window_end") / DAY_S))


def filter_measured_speeds(series: DataFrame) -> DataFrame:
    """Keep rows with a measured speed. Feeds use a negative speed as a sentinel for missing data."""
    return series.filter(col("speed") >= 0)


def prefilter_by_date(
    raw: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Coarsely filter raw documents to a time range, using string comparisons that allow predicate pushdown.

    The range is padded because a timestamp's date prefix can differ from its UTC date by up to one day.
    """
    if start is not None and (start_date := as_utc(start).date()) > date.min:
        raw = raw.filter(col("end_text") >= str(start_date - timedelta(days=1)))
    if end is not None and (end_date := as_utc(end).date()) < date.max:
        raw = raw.filter(col("end_text") < f"{end_date + timedelta(days=1)}T24")
    return raw


def filter_time_range(
    documents: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Keep documents with ``window_end`` between ``start`` and ``end``, inclusive. None means unbounded."""
    if start is not None:
        documents = documents.filter(col("window_end") >= timestamp_literal(start))
    if end is not None:
        documents = documents.filter(col("window_end") <= timestamp_literal(end))
    return documents
