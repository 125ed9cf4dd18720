"""File storage for feed snapshots. A poller lands the traffic service's responses here for Spark to read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, xxhash64

from roadpulse.schemas import SNAPSHOTS
from roadpulse.sources.files import append_segment, read_files

FORMATS = ("parquet", "json", "raw")


def land_snapshots(snapshots: DataFrame, path: str) -> None:
    """Atomically append snapshots to a landing folder as Parquet files."""
    append_segment(
        snapshots.select("snapshot_id", "feed_id", "fetched_at", "body"), path
    )


def read_flow_payloads(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Read one row per snapshot: ``snapshot_id, feed_id, fetched_at, body``.

    ``parquet`` and ``json`` (JSON Lines) files contain these columns. A ``raw`` file is one unmodified response:
    the snapshot id is a hash of its path, the feed id comes from a ``feed_id=N`` folder if there is one, and the
    fetch time is its modification time.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"snapshots are stored as one of {FORMATS}, not {file_format!r}"
        )
    if file_format != "raw":
        return read_files(spark, path, SNAPSHOTS, file_format, streaming, **options)
    raw_df = read_files(
        spark, path, "body string", "text", streaming, wholetext=True, **options
    )
    feed_id = regexp_extract("_metadata.file_path", r"/feed_id=(\d+)/", 1).try_cast(
        "bigint"
    )
    return raw_df.select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        coalesce(feed_id, lit(0)).alias("feed_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        "body",
    )
