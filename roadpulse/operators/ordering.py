"""Running aggregates over ordered rows, for groups of any size.

A window function processes each group in a single task. This module uses sampling to detect oversized groups
and splits them into chunks of consecutive rows. Window functions run within each chunk, and a single value
is carried over from the preceding chunks, so neither step grows with the size of a group.
"""

import json
import operator
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, greatest, lit, when
from pyspark.sql.types import ArrayType, DataType, LongType

MIN_CHUNK_ROWS = "spark.roadpulse.minChunkRows"
_DEFAULT_MIN_CHUNK_ROWS = 1_000
_CHUNKS_PER_PARTITION = 4
# Together, these cap the sample at about 500,000 rows.
_MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 10


class OrderedRows:
    """Running aggregates over ``df``, grouped by ``keys`` and sorted by ``order``.

    ``keys`` and ``order`` must be non-null integer expressions that together uniquely identify a row.
    The methods return columns to select from :attr:`rows`, which is the input with a ``chunk`` column.
    The input is scanned more than once, so it should be materialized or cheap to compute.

    Pass ``n_rows`` to skip the count. Pass ``cuts``, the ascending ``(*keys, *order)`` boundaries at which chunks
    begin, to skip sampling as well. Both affect only how balanced the chunks are, not the results.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[Column],
        order: Sequence[Column],
        n_rows: int | None = None,
        cuts: Sequence[tuple] | None = None,
    ):
        self._keys = list(keys)
        chunk_window = Window.partitionBy("chunk", *keys).orderBy(*order)
        self._earlier = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        sort_cols = [sort_col.cast("bigint") for sort_col in (*keys, *order)]
        if cuts is None:
            cuts = _choose_chunk_boundaries(
                df.select(*sort_cols),
                len(keys),
                df.count() if n_rows is None else n_rows,
            )
        self._cut_groups = [boundary[: len(keys)] for boundary in cuts]
        self._cut_parts = [
            _array_literal([boundary[i] for boundary in cuts], LongType())
            for i in range(len(sort_cols))
        ]
        self.rows = df.withColumn("chunk", lit(0))
        chunk = col("chunk")
        # Binary search for the number of boundaries at or before each row, using one projection per step.
        for bit in reversed(range(len(cuts).bit_length())):
            is_at_or_after = lit(True)
            for sort_col, boundary_col in reversed(
                list(zip(sort_cols, self._cut(chunk + (1 << bit) - 1)))
            ):
                is_at_or_after = (sort_col > boundary_col) | (
                    (sort_col == boundary_col) & is_at_or_after
                )
            self.rows = self.rows.withColumn(
                "chunk", chunk + when(is_at_or_after, 1 << bit).otherwise(0)
            )

    def earlier_max(self, value: Column) -> Column:
        """Return the maximum ``value`` over the group's preceding rows, or null if there are none.

        For a struct whose leading fields are the sort columns, this returns the previous row's value.
        """
        return greatest(
            F.max(value).over(self._earlier), self._inherited(F.max(value), max)
        )

    def earlier_count(self) -> Column:
        """Return the number of preceding rows in the group."""
        return self.earlier_sum(lit(1))

    def earlier_sum(self, value: Column) -> Column:
        """Return the sum of the integer ``value`` over the group's preceding rows, or 0 if there are none."""
        prefix_sum = self._inherited(F.sum(value), operator.add)
        return coalesce(F.sum(value).over(self._earlier), lit(0)) + coalesce(
            prefix_sum, lit(0)
        )

    def _cut(self, chunk_no: Column) -> list[Column]:
        """Return the boundary between chunk ``chunk_no`` and the next, or nulls if there is no next chunk."""
        return [get(values, chunk_no) for values in self._cut_parts]

    def _is_in_group_of_cut(self, chunk_no: Column) -> Column:
        is_same_group = chunk_no.between(0, len(self._cut_groups) - 1)
        for key, boundary_key in zip(self._keys, self._cut(chunk_no)):
            is_same_group &= key == boundary_key
        return is_same_group

    def _inherited(self, aggregate: Column, combine: Callable) -> Column:
        """Compute ``aggregate`` over the rows of the same group in preceding chunks."""
        if not self._cut_groups:
            return lit(None)
        chunk = col("chunk")
        spans_boundary = self._is_in_group_of_cut(chunk).alias("goes_on")
        per_chunk = self.rows.groupBy("chunk", spans_boundary).agg(
            aggregate.alias("total")
        )
        totals = {row.chunk: row.total for row in per_chunk.collect() if row.goes_on}
        running, prefix_totals = {}, []
        for chunk_no, group in enumerate(self._cut_groups):
            total = totals.get(chunk_no)
            if total is not None:
                running[group] = (
                    combine(running[group], total) if group in running else total
                )
            prefix_totals.append(running.get(group))
        values = _array_literal(prefix_totals, per_chunk.schema["total"].dataType)
        return when(self._is_in_group_of_cut(chunk - 1), get(values, chunk - 1))


def chunk_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of chunks for ``n_rows`` ordered rows. A result below 2 means no splitting."""
    return min(
        n_rows // int(spark.conf.get(MIN_CHUNK_ROWS, str(_DEFAULT_MIN_CHUNK_ROWS))),
        _CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )


def _choose_chunk_boundaries(
    sort_keys: DataFrame, n_keys: int, n_rows: int
) -> list[Row]:
    """Return the starting sort key of each chunk after the first, in order. Only large groups are split."""
    n_chunks = chunk_count(sort_keys.sparkSession, n_rows)
    if n_chunks < 2:
        return []
    n_samples = _SAMPLES_PER_CHUNK * n_chunks
    sample = sorted(sort_keys.sample(min(1.0, n_samples / n_rows), seed=0).collect())
    boundaries = sample[_SAMPLES_PER_CHUNK::_SAMPLES_PER_CHUNK]
    boundaries_per_group = Counter(boundary[:n_keys] for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if n_keys == 0 or boundaries_per_group[boundary[:n_keys]] > 1
    ]


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build a constant array from a single JSON literal to avoid one expression per element."""
    json_values = [
        value.asDict(recursive=True) if isinstance(value, Row) else value
        for value in values
    ]
    return from_json(lit(json.dumps(json_values)), ArrayType(element_type))
