"""Access to a data folder of standard tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.catalog import current_points
from roadpulse.operators.documents import (
    filter_time_range,
    filter_measured_speeds,
    parse_documents,
    filter_valid_documents,
    speed_series,
    prefilter_by_date,
)
from roadpulse.operators.events import decode_events
from roadpulse.operators.layout import spread
from roadpulse.schemas import TABLES
from roadpulse.sources.files import read_files


class DataFolder:
    """Reader for the tables in :data:`roadpulse.schemas.TABLES` and commonly used views derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self._root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_files(self._spark, self.path(table), TABLES[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream whose first micro-batch contains all existing rows."""
        return read_files(self._spark, self.path(table), TABLES[table], streaming=True)

    def snapshots(self) -> DataFrame:
        """Read the raw snapshots, partitioned for parallel parsing on all cores."""
        return spread(self.read("flow_snapshots"), "snapshot_id")

    def points(self) -> DataFrame:
        """Return the current coordinates of each TMC code in the catalog."""
        return current_points(self.read("tmc_catalog"))

    def events(self) -> DataFrame:
        """Read the table of decoded events."""
        return self.read("speed_events")

    def logged_events(self) -> DataFrame:
        """Decode events from the binary log, dropping corrupt messages."""
        return decode_events(self.read("event_log"))

    def raw_documents(self) -> DataFrame:
        """Read the raw index documents, partitioned for parallel parsing on all cores."""
        return spread(self.read("speed_docs"), "doc_id")

    def documents(
        self, start: datetime | str | None = None, end: datetime | str | None = None
    ) -> DataFrame:
        """Return valid, parsed index documents, including replayed duplicates, optionally within a time range."""
        raw_df = spread(
            prefilter_by_date(self.read("speed_docs"), start, end), "doc_id"
        )
        return filter_time_range(
            filter_valid_documents(parse_documents(raw_df)), start, end
        )

    def series(self) -> DataFrame:
        """Return the speed series, with one sample per location and window."""
        return speed_series(self.documents())

    def measured_series(self) -> DataFrame:
        """Return the speed series, excluding negative speeds."""
        return filter_measured_speeds(self.series())
