"""Location catalog storage: hand-edited CSV, Parquet entries, or a table with one row per TMC code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadpulse.functions.geo import point_validation_error
from roadpulse.operators.catalog import current_points
from roadpulse.operators.events import filter_bbox
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.schemas import CATALOG_ENTRIES
from roadpulse.sources.files import Folder, append_missing, read_files
from roadpulse.sources.table import Table

_POINTS_SCHEMA = "tmc_code bigint, lat double, lon double"

# Default catalog when none is configured: TMC code, latitude and longitude of five locations in central Munich.
SEED_POINTS = [
    (27944, 48.15980, 11.56305),
    (27945, 48.17660, 11.56760),
    (27959, 48.14760, 11.55885),
    (27960, 48.15950, 11.54740),
    (27961, 48.16590, 11.53790),
]


def catalog_table(spark: SparkSession, path: str) -> Table:
    """Return the catalog table. ``outcome`` records the result of the last merge for each code."""
    return Table(spark, path, f"{_POINTS_SCHEMA}, outcome string")


def load_tmc_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load ``tmc_code, lat, lon`` from a catalog table, ``*.csv`` entries or Parquet entries."""
    if path is None:
        return spark.createDataFrame(SEED_POINTS, _POINTS_SCHEMA)
    if str(path).rstrip("/").endswith(".csv"):
        return current_points(read_catalog_csv(spark, path))
    table = catalog_table(spark, path)
    if table.exists:
        return table.read().drop("outcome")
    return current_points(read_files(spark, path, CATALOG_ENTRIES))


class CatalogLookup:
    """A cached lookup table of catalog points, optionally filtered to a bounding box."""

    def __init__(self, path: str | None, bbox: str | None = None):
        self._path, self._bbox = path, bbox
        self._stamp = self._lookup = None

    def current(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table, rebuilding it only if the catalog files have changed."""
        version = (
            self._path is None
            or catalog_table(spark, self._path).version
            or Folder(spark, self._path).stamp()
        )
        if version != self._stamp:
            points = load_tmc_catalog(spark, self._path)
            self._lookup = prepare_lookup_table(
                points if self._bbox is None else filter_bbox(points, self._bbox)
            )
            self._stamp = version
        return self._lookup


def write_catalog_csv(entries: DataFrame, path: str) -> None:
    """Write catalog entries as CSV files with a header, for manual editing."""
    entries.select("entry_id", "tmc_code", "lat", "lon").write.csv(path, header=True)


def read_catalog_csv(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read valid entries from CSV. If ``quarantine`` is set, append invalid rows there with a rejection reason."""
    schema = f"{CATALOG_ENTRIES}, malformed_line string"
    raw_df = read_files(
        spark,
        path,
        schema,
        "csv",
        header=True,
        columnNameOfCorruptRecord="malformed_line",
    )
    reason = (
        when(col("malformed_line").isNotNull(), "malformed line")
        .when(col("entry_id").isNull() | col("tmc_code").isNull(), "id or code missing")
        .otherwise(point_validation_error(col("lat"), col("lon")))
    )
    validated = raw_df.withColumn("reason", reason)
    if quarantine:
        append_missing(validated.filter("reason IS NOT NULL"), quarantine)
    return validated.filter("reason IS NULL").drop("malformed_line", "reason")
