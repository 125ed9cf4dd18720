"""Run the ingest and aggregation jobs as one pipeline, as they are deployed."""

from pyspark.sql import SparkSession

from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.ingest import IngestJob
from roadpulse.streaming.runner import Run, await_streams


def run_feed_to_index(
    spark: SparkSession,
    ingest_job: IngestJob,
    aggregate_job: AggregateJob,
    run_config: Run,
) -> None:
    """Run both jobs until they terminate. They share only the log, so each can also be restarted independently.

    Long-running jobs run concurrently. For a backlog, ingestion finishes first so that aggregation sees all of it.
    """
    if ingest_job.log != aggregate_job.log:
        raise ValueError("the two jobs must use the same log")
    ingest_queries = ingest_job.start(spark, run_config.part("ingest"))
    try:
        if run_config.every_s is None:
            await_streams(ingest_queries)
        await_streams(
            [*ingest_queries, *aggregate_job.start(spark, run_config.part("aggregate"))]
        )
    finally:
        for query in ingest_queries:
            query.stop()
