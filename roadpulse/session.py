"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small Arrow batches bound Python worker and JVM off-heap memory when rows are large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # These tables compress so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Let adaptive query execution resize the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Settings that only take effect at session startup.
_STARTUP_DEFAULTS = {
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression would add most of a second to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The master comes from ``settings`` or ``spark-submit``."""
    merged_settings = {**_STARTUP_DEFAULTS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding existing session settings."""
    _set_missing(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    added_keys = _set_missing(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring the previous values on exit."""
    previous = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) is not None
    }
    with default_settings(spark, settings):
        try:
            for key in previous:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """Return the root of the library's scratch space in the shared folder."""
    return f"{shared_folder(spark)}/roadpulse"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss.

    A DataFrame returned by this function is not checkpointed again.
    """
    if df not in _CHECKPOINTS:
        shared_folder(df.sparkSession)
        df = df.checkpoint()
        _CHECKPOINTS.add(df)
    return df


def staged(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpointed`, but as Parquet, for large results that benefit from column pruning or pushdown."""
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _set_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
