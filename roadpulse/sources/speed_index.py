"""The speed index: one document per location and window, in a table partitioned by date.

Location and time are stored as typed columns, so bounding box and time filters are pushed down to the Parquet scan.
:func:`roadpulse.operators.documents.to_speed_documents` converts them to strings.
"""

import warnings
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from roadpulse.functions.clock import WINDOW_MINUTES, as_utc, utc_date
from roadpulse.operators.documents import SAMPLE_KEY, filter_time_range
from roadpulse.sources.table import Table

_INDEX_SCHEMA = """
    tmc_code bigint,
    window_end timestamp,
    lat double,
    lon double,
    speed double,
    span_minutes int COMMENT 'length of the window',
    n_samples bigint COMMENT 'documents that were rolled up into this one',
    doc_id bigint COMMENT 'order of storing among imported documents',
    outcome string COMMENT 'what the last repair of its date did to the document',
    index_date date COMMENT 'UTC date of the window end'
"""


def index_table(spark: SparkSession, path: str) -> Table:
    """Open the index table at ``path``. Use :func:`to_index_rows` to convert rows to its schema."""
    return Table(spark, path, _INDEX_SCHEMA, partition_by="index_date")


def to_index_rows(speeds: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Convert ``tmc_code, window_end, lat, lon, speed`` rows to the index schema, with defaults for missing columns."""
    defaults = {"span_minutes": minutes, "n_samples": 1, "doc_id": 0, "outcome": "kept"}
    optional_cols = [
        name if name in speeds.columns else lit(value).alias(name)
        for name, value in defaults.items()
    ]
    index_date = utc_date(col("window_end")).alias("index_date")
    return speeds.select(
        "tmc_code", "window_end", "lat", "lon", "speed", *optional_cols, index_date
    )


def write_speed_index(
    speeds: DataFrame, path: str, minutes: int = WINDOW_MINUTES
) -> None:
    """Append one document per window average to the index."""
    index_table(speeds.sparkSession, path).append(to_index_rows(speeds, minutes))


def read_speed_index(
    spark: SparkSession,
    path: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Read the documents whose window ends between ``start`` and ``end``, pruning other date partitions."""
    return _read_time_range(spark, path, start, end).drop("write_id")


def read_speed_series(
    spark: SparkSession,
    path: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Read windows of length ``minutes`` as a deduplicated speed series. Analyses and models expect five minutes.

    Raises ValueError if the range contains only windows of other lengths, such as hourly rollups. If it contains a
    mix, the other lengths are excluded with a warning.
    """
    documents = _read_time_range(spark, path, start, end)
    counts_by_span = dict(documents.groupBy("span_minutes").count().collect())
    if excluded_counts := {
        span: n for span, n in sorted(counts_by_span.items()) if span != minutes
    }:
        summary = ", ".join(
            f"{n} of {span} minutes" for span, n in excluded_counts.items()
        )
        if minutes not in counts_by_span:
            raise ValueError(
                f"this range of {path} has no windows of {minutes} minutes, but {summary}"
            )
        warnings.warn(
            f"the series leaves out windows of {path} that do not last {minutes} minutes: {summary}"
        )
    return deduplicate_index_rows(
        documents.filter(col("span_minutes") == minutes)
    ).drop("span_minutes", "n_samples")


def deduplicate_index_rows(index_rows: DataFrame) -> DataFrame:
    """Keep the most recently written row per TMC code and window. The input must include ``write_id``."""
    key_cols = [*SAMPLE_KEY, "span_minutes"]
    value_cols = ["lat", "lon", "speed", "n_samples"]
    latest = index_rows.groupBy(key_cols).agg(
        F.max(struct("write_id", "doc_id", *value_cols)).alias("latest")
    )
    return latest.select(*key_cols, *[f"latest.{name}" for name in value_cols])


def date_partitions_between(
    index: Table, start: datetime | str | None, end: datetime | str | None
) -> list[str]:
    """Return the index partitions that may contain windows ending between ``start`` and ``end``."""
    start_date, end_date = (
        str(as_utc(bound).date())
        for bound in (start or datetime.min, end or datetime.max)
    )
    # ISO dates sort lexicographically. Only the last possible window ends in a five-digit year, which has a "+" prefix.
    return [
        day
        for day in index.partitions
        if start_date <= day <= end_date or (end is None and day.startswith("+"))
    ]


def _read_time_range(
    spark: SparkSession,
    path: str,
    start: datetime | str | None,
    end: datetime | str | None,
) -> DataFrame:
    index = index_table(spark, path)
    if not index.exists:
        raise FileNotFoundError(f"there is no speed index at {path}")
    return filter_time_range(
        index.read(date_partitions_between(index, start, end), with_write_id=True),
        start,
        end,
    )
