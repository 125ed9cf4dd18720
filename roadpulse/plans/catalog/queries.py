"""Queries that load, extend and apply the location catalog."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.feeds import interpolate_missing_points
from roadpulse.jobs.catalog import (
    apply_catalog_edits,
    recover_added_locations,
    store_catalog,
)
from roadpulse.operators.catalog import entry_summary, relocate_as_of, version_history
from roadpulse.session import scratch_folder, staged
from roadpulse.sources.catalog import catalog_table, read_catalog_csv, write_catalog_csv
from roadpulse.sources.data_folder import DataFolder


def load_location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from CSV and return one point per code, with counts that expose conflicting entries."""
    work_dir = scratch_folder(spark, "catalog-csv")
    write_catalog_csv(
        DataFolder(spark, data_dir).read("tmc_catalog"), f"{work_dir}/entries.csv"
    )
    return entry_summary(
        read_catalog_csv(
            spark, f"{work_dir}/entries.csv", quarantine=f"{work_dir}/invalid"
        )
    )


def merge_catalog_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, merge the edits into it, and return it with the merge outcome for each code."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "catalog-merge")
    catalog_path = f"{work_dir}/catalog"
    store_catalog(spark, data.path("tmc_catalog"), catalog_path)
    apply_catalog_edits(
        spark, data.path("tmc_edits"), catalog_path, quarantine=f"{work_dir}/rejected"
    )
    return catalog_table(spark, catalog_path).read()


def backfill_added_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a log with the events dropped at ingest for codes that the catalog edits add."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "added-locations")
    input_paths = map(data.path, ("flow_snapshots", "tmc_catalog", "tmc_edits"))
    return recover_added_locations(
        spark, *input_paths, log=f"{work_dir}/log", ledger=f"{work_dir}/ledger"
    )


def propose_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for uncatalogued codes from their catalogued neighbours on the road."""
    data = DataFolder(spark, data_dir)
    return interpolate_missing_points(data.snapshots(), data.points())


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each code's coordinates with their validity intervals (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    return staged(
        version_history(data.points(), data.read("tmc_edits")), "catalog-history"
    )


def relocate_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's coordinates as of its event time, flagging events recorded with different ones."""
    data = DataFolder(spark, data_dir)
    relocated = relocate_as_of(
        data.events(), version_history(data.points(), data.read("tmc_edits"))
    )
    return relocated.select("event_id", "tmc_code", "lat", "lon", "status")
