"""Jobs that populate and maintain the speed index. Each job commits a single atomic change.

The jobs are idempotent: rerunning one on the same input leaves the same documents and quarantined records.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, lit, min_by, when

from roadpulse.functions.clock import (
    HOUR_S,
    WINDOW_MINUTES,
    as_utc,
    hour_start,
    timestamp_literal,
    add_seconds,
    utc_date,
)
from roadpulse.operators.documents import (
    SAMPLE_KEY,
    parse_documents,
    filter_valid_documents,
    speed_series,
    unreadable,
)
from roadpulse.operators.events import decode_events
from roadpulse.operators.lateness import live_window_means
from roadpulse.operators.layout import spread
from roadpulse.operators.screening import (
    extract_events,
    extract_faults,
    validate_snapshots,
)
from roadpulse.operators.windows import aggregate_per_window, window_avg_speed
from roadpulse.schemas import RAW_DOCUMENTS
from roadpulse.session import staged
from roadpulse.sources.catalog import load_tmc_catalog
from roadpulse.sources.event_log import read_event_log, sorted_messages
from roadpulse.sources.files import (
    append_missing,
    content_fingerprint,
    read_files,
    spooled,
)
from roadpulse.sources.snapshots import read_flow_payloads
from roadpulse.sources.speed_index import (
    to_index_rows,
    date_partitions_between,
    index_table,
    deduplicate_index_rows,
)
from roadpulse.sources.table import BatchId, Table


def import_documents(
    spark: SparkSession,
    documents: str,
    index: str,
    quarantine: str,
    drop_replays: bool = False,
) -> None:
    """Append text documents from Parquet files to the index and quarantine those that cannot be parsed.

    The index records a checksum of each imported batch, so the same batch is never imported twice.
    """
    raw_df = read_files(spark, documents, RAW_DOCUMENTS)
    table = index_table(spark, index)
    batch_id = BatchId(f"import-{content_fingerprint(raw_df)}", 0)
    if table.has(batch_id):
        return
    with spooled(parse_documents(spread(raw_df, "doc_id"))) as parsed_df:
        append_missing(unreadable(parsed_df), quarantine)
        table.append(
            to_index_rows(
                speed_series(filter_valid_documents(parsed_df))
                if drop_replays
                else filter_valid_documents(parsed_df)
            ),
            batch_id,
        )


def backfill_index(
    spark: SparkSession,
    snapshots: str,
    catalog: str | None,
    index: str,
    quarantine: str,
    minutes: int = WINDOW_MINUTES,
    snapshot_format: str = "parquet",
    dates: Collection[date | str] | None = None,
) -> None:
    """Compute documents directly from archived snapshots and overwrite the affected date partitions of the index.

    A single stale reading is enough to overwrite its partition. Unless the archive is complete, pass the ``dates``
    that it fully covers; all other partitions are then left unchanged.
    """
    snapshots_df = spread(
        read_flow_payloads(spark, snapshots, snapshot_format), "snapshot_id"
    )
    with spooled(
        validate_snapshots(snapshots_df, load_tmc_catalog(spark, catalog)), "is_event"
    ) as validated_df:
        append_missing(extract_faults(validated_df), quarantine)
        # The whole run uses one catalog, so all events for a TMC code have the same coordinates.
        coords = first("lat").alias("lat"), first("lon").alias("lon")
        means_df = aggregate_per_window(
            extract_events(validated_df),
            *coords,
            avg("speed").alias("speed"),
            minutes=minutes,
        )
        documents_df = to_index_rows(means_df, minutes)
        if dates is not None:
            documents_df = documents_df.filter(
                col("index_date").cast("string").isin([str(day) for day in dates])
            )
        index_table(spark, index).replace_partitions(documents_df)


def replay_log(
    spark: SparkSession, log: str, index: str, minutes: int = WINDOW_MINUTES
) -> None:
    """Build a new index with exactly the documents that an event-by-event live run would have stored."""
    table = index_table(spark, index)
    if table.exists:
        raise FileExistsError(
            f"a replay needs a new index, but there is one at {index}"
        )
    events_df = decode_events(read_event_log(spark, log)).drop(
        "mid", "log_partition", "log_offset"
    )
    table.append(
        to_index_rows(
            live_window_means(staged(events_df, "log-events"), "message_id", minutes),
            minutes,
        )
    )


def repair_index(
    spark: SparkSession,
    log: str,
    index: str,
    quarantine: str,
    minutes: int = WINDOW_MINUTES,
) -> None:
    """Recompute every window in the log, including late events, and upsert by TMC code and window end.

    Only the affected date partitions are rewritten, with ``outcome`` set to replaced, inserted or kept.
    A window would be double-counted if :func:`compact_index` has already rolled up its hour for that code. Such
    windows go to the ``windows`` subdirectory of ``quarantine``, and corrupt messages go to ``messages``.
    """
    with sorted_messages(read_event_log(spark, log)) as (events_df, corrupt_df):
        append_missing(corrupt_df, f"{quarantine}/messages")
        updates_df = staged(
            to_index_rows(window_avg_speed(events_df, minutes, "message_id"), minutes),
            "repaired-windows",
        )
    table = index_table(spark, index)
    updates_df = _quarantine_rolled_up_windows(
        updates_df, table, f"{quarantine}/windows"
    )
    existing_df = table.read(table.partitions_of(updates_df))
    unchanged_df = existing_df.join(updates_df, SAMPLE_KEY, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    existing_keys_df = existing_df.select(
        *SAMPLE_KEY, lit(True).alias("was_stored")
    ).distinct()
    outcome = when(col("was_stored"), "replaced").otherwise("inserted")
    upserted_df = (
        updates_df.join(existing_keys_df, SAMPLE_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("was_stored")
    )
    table.replace_partitions(unchanged_df.unionByName(upserted_df))


def compact_index(
    spark: SparkSession,
    index: str,
    hourly_until: datetime | str,
    since: datetime | str | None = None,
) -> None:
    """Deduplicate replayed documents and roll up those ending by ``hourly_until`` into hourly documents.

    ``hourly_until`` must be on the hour. Each hourly document has the mean speed of its windows and the coordinates
    of the earliest one. It also stores its window count, so means stay correct when compacting again with the same
    or a later cutoff. Pass ``since`` for incremental runs to rewrite only the partitions from that date onward.
    """
    if as_utc(hourly_until).timestamp() % HOUR_S:
        raise ValueError(f"{hourly_until} is not a full hour")
    table = index_table(spark, index)
    dates = date_partitions_between(table, since, None)
    latest_df = deduplicate_index_rows(table.read(dates, with_write_id=True))
    should_roll_up = col("window_end") <= timestamp_literal(hourly_until)
    hourly_df = (
        latest_df.filter(should_roll_up)
        .groupBy("tmc_code", _hour_end().alias("window_end"))
        .agg(
            *[min_by(name, "window_end").alias(name) for name in ("lat", "lon")],
            (F.sum(col("speed") * col("n_samples")) / F.sum("n_samples")).alias(
                "speed"
            ),
            F.sum("n_samples").alias("n_samples"),
        )
        .withColumn("span_minutes", lit(60))
    )
    # The last windows of a day roll into the next date, which can leave their original partition empty.
    compacted_df = to_index_rows(
        latest_df.filter(~should_roll_up).unionByName(hourly_df)
    )
    table.replace_partitions(compacted_df, also=dates)


def _hour_end() -> Column:
    return hour_start(add_seconds(col("window_end"), HOUR_S - 1))


def _quarantine_rolled_up_windows(
    windows_df: DataFrame, table: Table, quarantine: str
) -> DataFrame:
    """Quarantine non-hourly windows whose TMC code and hour already have an hourly document, and return the rest."""
    join_keys = ["tmc_code", "hour_end"]
    windows_df = windows_df.withColumn(
        "hour_end", when(col("span_minutes") != 60, _hour_end())
    )
    # The last hour of a day is stored in the next date's partition.
    existing_df = table.read(
        table.partitions_of(
            windows_df.withColumn("index_date", utc_date(col("hour_end")))
        )
    )
    hourly_df = (
        existing_df.filter("span_minutes = 60").select(*SAMPLE_KEY).toDF(*join_keys)
    )
    rejected_df = windows_df.join(hourly_df, join_keys, "left_semi").select(
        *SAMPLE_KEY, "lat", "lon", "speed", "span_minutes"
    )
    # Round the mean because floating-point differences between runs would make the same window look new.
    quarantine_cols = {
        "speed": F.round("speed", 9),
        "reason": lit("its hour is rolled up"),
    }
    append_missing(rejected_df.withColumns(quarantine_cols), quarantine)
    return windows_df.join(hourly_df, join_keys, "left_anti").drop("hour_end")
