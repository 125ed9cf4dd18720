"""Helpers for running streaming queries and writing to exactly-once sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.session import default_settings, overridden_settings, scratch_folder
from roadpulse.sources.files import Folder
from roadpulse.sources.table import BatchId, Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_DEFAULTS = {
    # Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions map-side to reduce the data shuffled for high-volume locations.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# The local filesystem has its own checksums, and the default file manager spawns a process for each local rename.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming query.

    The query saves its progress in ``checkpoint`` and resumes from there. If ``every_s`` is set, it triggers at
    that interval until stopped; otherwise, it processes the available input and terminates.

    ``state_partitions`` is fixed for the life of the checkpoint, so size it for the expected peak load. It
    defaults to ``spark.sql.shuffle.partitions``, or to the core count in a local session where that is unset.
    """

    checkpoint: str
    every_s: int | None = None
    state_partitions: int | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def append_to_files(df: DataFrame, path: str, run_config: Run) -> StreamingQuery:
    """Append a stream's finalized rows to a Parquet folder."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        run_config,
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    run_config: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. After a restart, the last batch may be replayed with the same ID."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id, batch_number))

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run_config,
    )


def apply_to_table(
    df: DataFrame,
    open_table: Callable[[SparkSession], Table],
    apply_batch: Callable[[Table, DataFrame, BatchId], None],
    run_config: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to a table idempotently, skipping batches that are already committed."""

    def apply_once(batch_df: DataFrame, batch_id: BatchId) -> None:
        table = open_table(batch_df.sparkSession)
        if table.has(batch_id):
            # Write to the noop sink, because streaming state only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(table, batch_df, batch_id)

    return for_each_batch(df, apply_once, run_config, output_mode)


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_backlog(df: DataFrame, label: str) -> DataFrame:
    """Run a stream over the currently available input, write to a new scratch folder, and read back the output."""
    scratch_dir = scratch_folder(df.sparkSession, label)
    await_streams(
        [append_to_files(df, f"{scratch_dir}/rows", Run(f"{scratch_dir}/checkpoint"))]
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run_config: Run
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if run_config.every_s is None
        else {"processingTime": f"{run_config.every_s} seconds"}
    )
    sc = spark.sparkContext
    local_mode_conf = (
        {_SHUFFLE_PARTITIONS_KEY: str(sc.defaultParallelism)}
        if sc.master.partition("[")[0] == "local"
        else {}
    )
    checkpoint_conf = (
        _LOCAL_DEFAULTS if Folder(spark, run_config.checkpoint).is_local else {}
    )
    overrides = (
        {_SHUFFLE_PARTITIONS_KEY: str(run_config.state_partitions)}
        if run_config.state_partitions
        else {}
    )
    with default_settings(
        spark, _STREAM_DEFAULTS | local_mode_conf | checkpoint_conf
    ), overridden_settings(spark, overrides):
        return (
            writer.option("checkpointLocation", run_config.checkpoint)
            .trigger(**trigger)
            .start()
        )
