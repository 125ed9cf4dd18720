"""Test helpers for comparing Spark results with reference SQL and with each other."""

import os
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from roadpulse.operators.boxes import MAX_LISTED_POINTS
from roadpulse.operators.layout import BROADCAST_BYTES
from roadpulse.operators.ordering import MIN_CHUNK_ROWS
from roadpulse.plans.registry import expand_sql
from roadpulse.schemas import TABLES

# Force the large-data code paths on small inputs: no broadcasts, no partition coalescing, and low size thresholds.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    MAX_LISTED_POINTS: "2",
    MIN_CHUNK_ROWS: "5",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def require_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``. Skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Expand shared SQL includes and run the query in DuckDB against the tables in ``data_dir`` and ``tables``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(expand_sql(sql)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as the result of ``sql``, and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, run_sql(sql, data_dir))
    return actual.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-7
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert (
            not mismatches.size
        ), f"{name} differs in {mismatches.size} rows, first: {_format_row(actual, mismatches[0])} != {_format_row(expected, mismatches[0])}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first and timestamps as UTC strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(
        *[_cast_timestamp_to_string(column).to_pylist() for column in table.columns]
    )
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


class StageMetrics(NamedTuple):
    """Task, shuffle and input metrics for one Spark stage."""

    n_tasks: int
    rows_fetched: int
    rows_shuffled: int
    bytes_read: int
    rows_read: int


def collect_stage_metrics(spark, action: Callable[[], object]) -> list[StageMetrics]:
    """Run ``action`` and return the metrics of each stage it executed."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    ids = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in sorted(ids)
        if tracker.getStageInfo(n).isDefined()
    ]
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.inputBytes(),
            stage.inputRecords(),
        )
        for stage in stages
        if stage.numCompleteTasks()
    ]


def simulate_executor_loss(spark) -> None:
    """Simulate losing every executor by dropping all cached blocks and unregistering all shuffle outputs."""
    context = spark.sparkContext._jsc
    for rdd in context.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _cast_timestamp_to_string(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("s")).cast(pa.string())
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    non_float_cols = [
        column for column in columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [column for column in columns if pa.types.is_floating(column.type)]
    sort_keys = pa.table(
        non_float_cols + float_cols, names=[str(i) for i in range(len(columns))]
    )
    sorted_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(sorted_indices)


def _format_row(table: pa.Table, row_index: int) -> dict[str, str]:
    return {
        name: table[name][int(row_index)].cast(pa.string()).as_py()
        for name in table.column_names
    }
