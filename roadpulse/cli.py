"""Command-line interface with one subcommand per job."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.clock import MAX_DELAY_S, WINDOW_MINUTES, as_utc
from roadpulse.functions.geo import Box
from roadpulse.functions.geohash import MAX_CHARS
from roadpulse.jobs.catalog import (
    apply_catalog_edits,
    recover_added_locations,
    store_catalog,
)
from roadpulse.jobs.forecast import forecast_from_window, train_forecast_models
from roadpulse.jobs.index import (
    backfill_index,
    compact_index,
    import_documents,
    repair_index,
    replay_log,
)
from roadpulse.jobs.log import archive_log, ingest_until_fault
from roadpulse.operators.documents import to_speed_documents
from roadpulse.operators.events import decode_events, filter_bbox
from roadpulse.operators.tiles import speed_tiles
from roadpulse.plans.registry import all_queries
from roadpulse.session import build_session
from roadpulse.sources.event_log import read_event_log
from roadpulse.sources.exports import write_bulk_files, write_events_tsv
from roadpulse.sources.snapshots import FORMATS
from roadpulse.sources.speed_index import read_speed_index
from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.catch_up import FETCH_BYTES, CatchUpJob
from roadpulse.streaming.chain import run_feed_to_index
from roadpulse.streaming.ingest import IngestJob
from roadpulse.streaming.runner import Run, await_streams
from roadpulse.streaming.watch import (
    APPEND_CONSUMERS,
    TABLE_CONSUMERS,
    start_log_consumer,
)

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def box(text: str) -> str:
    """Validate a bounding box argument and return it unchanged."""
    Box.parse(text)
    return text


def parameter(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_ARGUMENTS = {
    "name": {
        "help": "a name from 'roadpulse list'",
        "metavar": "NAME",
        "choices": all_queries(),
    },
    "view": {
        "help": "what to keep up to date",
        "choices": [*APPEND_CONSUMERS, *TABLE_CONSUMERS],
    },
    "--data": {"help": "folder of the standard tables", "required": True},
    "--set": {
        "help": "parameters of the query",
        "type": parameter,
        "nargs": "+",
        "metavar": "NAME=VALUE",
    },
    "--snapshots": {"help": "folder of feed snapshots", "required": True},
    "--format": {
        "help": "how snapshots are stored",
        "choices": FORMATS,
        "default": "parquet",
    },
    "--catalog": {
        "help": "stored catalog, or entries as *.csv or Parquet; five starter points if left out"
    },
    "--table": {"help": "folder of the stored catalog", "required": True},
    "--edits": {"help": "catalog edits as Parquet", "required": True},
    "--documents": {"help": "text documents as Parquet", "required": True},
    "--log": {
        "help": "event log: a folder, or kafka://brokers/topic",
        "required": True,
    },
    "--index": {"help": "folder of the speed index", "required": True},
    "--archive": {"help": "folder of the event archive", "required": True},
    "--ledger": {
        "help": "folder that records what has been recovered",
        "required": True,
    },
    "--quarantine": {"help": "folder for input that is set aside", "required": True},
    "--on-error": {
        "help": "what bad input does",
        "choices": ("fail", "quarantine"),
        "default": "fail",
    },
    "--state": {
        "help": "folder for the job's checkpoints and quarantine",
        "required": True,
    },
    "--every": {
        "help": "keep running, and look for input this often",
        "type": positive,
        "metavar": "SECONDS",
    },
    "--window": {
        "help": "window length",
        "type": positive,
        "default": WINDOW_MINUTES,
        "metavar": "MINUTES",
    },
    "--max-delay": {
        "help": "tolerated disorder",
        "type": int,
        "default": MAX_DELAY_S,
        "metavar": "SECONDS",
    },
    "--bbox": {"help": "only locations in 'lat,lon;lat,lon'", "type": box},
    "--start": {
        "help": "earliest window end, in ISO form; UTC unless it has an offset",
        "type": as_utc,
    },
    "--end": {"help": "latest window end, included", "type": as_utc},
    "--hourly-until": {
        "help": "full hour up to which windows become hours",
        "type": as_utc,
        "required": True,
    },
    "--model": {"help": "folder of the fitted models", "required": True},
    "--at": {
        "help": "end of the window from which to look ahead",
        "type": as_utc,
        "required": True,
    },
    "--dates": {
        "help": "only these dates of the index",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "--max-files": {"help": "most snapshot files in one micro-batch", "type": positive},
    "--max-log-files": {
        "help": "most files of the log in one micro-batch",
        "type": positive,
    },
    "--fetch-bytes": {
        "help": "most bytes per partition in one fetch",
        "type": positive,
        "default": FETCH_BYTES,
    },
    "--bulk": {
        "help": "folder that also gets each closed window, in bulk-load files for a search index"
    },
    "--state-partitions": {
        "help": "parts of the stream's state, fixed at its first start",
        "type": positive,
    },
    "--since": {"help": "leave alone what is older than this time", "type": as_utc},
    "--chars": {
        "help": "geohash length",
        "type": int,
        "choices": range(1, MAX_CHARS + 1),
        "default": 6,
    },
    "--to": {"help": "folder to write to", "required": True},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are printed"
    },
}
_SNAPSHOT_ARGS = "--snapshots --format --catalog"
_STREAM_ARGS = "--state --on-error --every --state-partitions"
_AGGREGATE_ARGS = "--log --index --window --max-delay --bulk --max-log-files"
_SEARCH_ARGS = "--index --start --end --bbox"

_COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return
    handler, _ = _COMMANDS[args.command]
    result = handler(build_session(f"roadpulse {args.command}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadpulse", description="Road-speed ingestion and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments.split()
        return handler

    return register


@_register_command("query", "name --data --set --output")
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    return all_queries()[args.name](spark, args.data, **dict(args.set or ()))


@_register_command(
    "ingest", f"{_SNAPSHOT_ARGS} --max-files --bbox --log {_STREAM_ARGS}"
)
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream feed snapshots into the event log."""
    await_streams(
        _build_ingest_job(args).start(spark, _build_run_config(args).part("ingest"))
    )


@_register_command("aggregate", f"{_AGGREGATE_ARGS} {_STREAM_ARGS}")
def _aggregate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the event log into the speed index."""
    await_streams(
        _build_aggregate_job(args).start(
            spark, _build_run_config(args).part("aggregate")
        )
    )


@_register_command(
    "live", f"{_SNAPSHOT_ARGS} --max-files --bbox {_AGGREGATE_ARGS} {_STREAM_ARGS}"
)
def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest and aggregate together."""
    run_feed_to_index(
        spark,
        _build_ingest_job(args),
        _build_aggregate_job(args),
        _build_run_config(args),
    )


@_register_command("catch-up", "--log --to --window --fetch-bytes --max-delay")
def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the event log backlog in bounded fetches and write a table of per-window means."""
    CatchUpJob(args.log, args.to, args.window, args.fetch_bytes, args.max_delay).run(
        spark
    )


@_register_command("watch", "view --log --to --state --every --state-partitions")
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the event log into a live view or alert."""
    await_streams(
        [
            start_log_consumer(
                spark,
                args.view,
                args.log,
                args.to,
                _build_run_config(args).part(args.view),
            )
        ]
    )


@_register_command("search", f"{_SEARCH_ARGS} --output")
def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List index documents within a time range."""
    return to_speed_documents(_read_filtered_documents(spark, args))


@_register_command("tile-map", f"{_SEARCH_ARGS} --chars --output")
def _tile_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate index documents within a time range by map tile."""
    return speed_tiles(_read_filtered_documents(spark, args), args.chars)


@_register_command("export-bulk", f"{_SEARCH_ARGS} --to")
def _export_bulk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export index documents as bulk-load files for a search index."""
    write_bulk_files(_read_filtered_documents(spark, args), args.to)


@_register_command("export-tsv", "--log --to")
def _export_tsv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the log's events as tab-separated text."""
    write_events_tsv(decode_events(read_event_log(spark, args.log)), args.to)


@_register_command("import-documents", "--documents --index --quarantine")
def _import_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text documents into the index."""
    import_documents(spark, args.documents, args.index, args.quarantine)


@_register_command(
    "backfill", f"{_SNAPSHOT_ARGS} --index --quarantine --window --dates"
)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the index from archived snapshots, overwriting the affected dates."""
    paths = args.snapshots, args.catalog, args.index, args.quarantine
    backfill_index(spark, *paths, args.window, args.format, args.dates)


@_register_command("replay", "--log --index --window")
def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the log into a new index, simulating an event-by-event streaming run."""
    replay_log(spark, args.log, args.index, args.window)


@_register_command("repair", "--log --index --quarantine --window")
def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert all windows from the log into the index, including late events."""
    repair_index(spark, args.log, args.index, args.quarantine, args.window)


@_register_command("compact", "--index --hourly-until --since")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate replayed index documents and roll up old ones to hourly granularity."""
    compact_index(spark, args.index, args.hourly_until, args.since)


@_register_command("archive", "--log --archive --quarantine --since")
def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode new log messages into a date-partitioned archive."""
    archive_log(spark, args.log, args.archive, args.quarantine, args.since)


@_register_command(
    "ingest-until-fault", f"{_SNAPSHOT_ARGS} --log --quarantine --output"
)
def _ingest_until_fault(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest each feed's archived snapshots up to its first error."""
    return ingest_until_fault(
        spark, args.snapshots, args.catalog, args.log, args.quarantine, args.format
    )


@_register_command("store-catalog", "--catalog --table")
def _store_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store manually maintained entries as a catalog with one row per code."""
    store_catalog(spark, args.catalog, args.table)


@_register_command("merge-edits", "--edits --table --quarantine")
def _merge_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge added and moved locations into the stored catalog."""
    apply_catalog_edits(spark, args.edits, args.table, args.quarantine)


@_register_command("recover", f"{_SNAPSHOT_ARGS} --edits --log --ledger")
def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append archived events for newly added codes to the log. Run this before merge-edits."""
    recover_added_locations(
        spark,
        args.snapshots,
        args.catalog,
        args.edits,
        args.log,
        args.ledger,
        args.format,
    )


@_register_command("train", "--index --start --end --model")
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the short-term speed and congestion models on the index."""
    train_forecast_models(spark, args.index, args.model, args.start, args.end)


@_register_command("forecast", "--index --model --at --output")
def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast each location's speed and congestion risk 15 minutes ahead."""
    return forecast_from_window(spark, args.index, args.model, args.at)


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(f"{args.state}/checkpoints", args.every, args.state_partitions)


def _get_quarantine_path(args: argparse.Namespace, record_type: str) -> str | None:
    return (
        f"{args.state}/quarantine/{record_type}"
        if args.on_error == "quarantine"
        else None
    )


def _build_ingest_job(args: argparse.Namespace) -> IngestJob:
    quarantine = _get_quarantine_path(args, "snapshots")
    return IngestJob(
        args.snapshots,
        args.catalog,
        args.log,
        quarantine,
        args.bbox,
        args.format,
        args.max_files,
    )


def _build_aggregate_job(args: argparse.Namespace) -> AggregateJob:
    quarantine = _get_quarantine_path(args, "messages")
    return AggregateJob(
        args.log,
        args.index,
        quarantine,
        args.window,
        args.max_delay,
        args.bulk,
        args.max_log_files,
    )


def _read_filtered_documents(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    documents = read_speed_index(spark, args.index, args.start, args.end)
    return filter_bbox(documents, args.bbox) if args.bbox else documents
