"""Jobs that extend coverage: merge edits into the catalog and recover events that ingestion dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse.operators.catalog import added_points, invalid_points, merge_edits
from roadpulse.operators.screening import extract_events, poll_order, validate_snapshots
from roadpulse.schemas import CATALOG_EDITS
from roadpulse.sources.catalog import catalog_table, load_tmc_catalog
from roadpulse.sources.event_log import write_event_log
from roadpulse.sources.files import Folder, append_missing, append_segment, read_files
from roadpulse.sources.snapshots import read_flow_payloads

_RECOVERED_SCHEMA = "snapshot_id bigint, mid string, ts_ms bigint, lon double, lat double, speed double, tmc_code bigint"


def store_catalog(spark: SparkSession, entries: str | None, catalog: str) -> None:
    """Write the current coordinates from manually maintained entries to a table with one row per TMC code."""
    catalog_table(spark, catalog).replace(
        load_tmc_catalog(spark, entries).withColumn("outcome", lit("kept"))
    )


def apply_catalog_edits(
    spark: SparkSession, edits: str, catalog: str, quarantine: str
) -> None:
    """Upsert the latest valid edit for each TMC code into the stored catalog and quarantine invalid edits."""
    edits_df = read_files(spark, edits, CATALOG_EDITS)
    append_missing(invalid_points(edits_df).distinct(), quarantine)
    table = catalog_table(spark, catalog)
    table.replace(merge_edits(table.read(), edits_df))


def recover_added_locations(
    spark: SparkSession,
    snapshots: str,
    catalog: str | None,
    edits: str,
    log: str,
    ledger: str,
    snapshot_format: str = "parquet",
) -> DataFrame:
    """Backfill the log with archived events for the TMC codes that ``edits`` add to ``catalog``.

    Events are first recorded in ``ledger``, then each ledger segment is published once. The job is idempotent,
    and rerunning after an interruption publishes any pending segments. Returns the full ledger.
    """
    ledger_dir = Folder(spark, ledger)
    ledger_dir.create()
    added_df = added_points(
        load_tmc_catalog(spark, catalog), read_files(spark, edits, CATALOG_EDITS)
    )
    events_df = extract_events(
        validate_snapshots(
            read_flow_payloads(spark, snapshots, snapshot_format), added_df
        )
    )
    new_df = events_df.join(
        read_files(spark, ledger, _RECOVERED_SCHEMA),
        ["snapshot_id", "tmc_code"],
        "left_anti",
    )
    append_segment(new_df, ledger)
    for segment in sorted(set(ledger_dir.names()) - set(ledger_dir.names("_sent"))):
        pending_df = read_files(spark, ledger_dir / segment, new_df.schema.toDDL())
        write_event_log(pending_df, log, f"recovered-{segment}", poll_order())
        ledger_dir.write_text(f"_sent/{segment}", "")
    return read_files(spark, ledger, _RECOVERED_SCHEMA)
