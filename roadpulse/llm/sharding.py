"""Build size-limited or evenly sized shards with best-fit-decreasing bin packing, without splitting groups.

Packing runs in two stages so that no machine has to hold all groups. Groups are hash-partitioned into buckets of bounded
size, and each bucket is packed into bundles that are a small fraction of a shard. These fewer, larger bundles are then
packed into shards in the same way.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from roadpulse.llm.best_fit import best_fit_decreasing, pack_multifit
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.ordering import OrderedRows
from roadpulse.session import checkpointed, configure, staged

ITEMS_PER_BUCKET = 50_000
_BUNDLES_PER_SHARD = 512


def with_text_sizes(documents: DataFrame) -> DataFrame:
    """Add ``size`` (the UTF-8 byte length of ``text`` plus a newline) and ``group`` (a hash shared by identical texts).

    Null texts are treated as empty.
    """
    text = coalesce("text", lit(""))
    return documents.withColumns(
        {"size": octet_length(text).cast("bigint") + 1, "group": xxhash64(text)}
    )


def shard_by_capacity(
    df: DataFrame, capacity: int, lane_items: int = ITEMS_PER_BUCKET
) -> DataFrame:
    """Bin-pack rows of ``doc_id, size, group`` into shards of at most ``capacity``, adding ``shard`` and ``slot``.

    Both are zero-based and contiguous, and slots are ordered by a hash of the id. A shard exceeds ``capacity`` only if
    it holds a single oversized group. Duplicate rows and rows with null ids are included. Null sizes count as 0.
    """
    groups = _group_sizes(df)
    group_bundles = _bin_pack_by_bucket(
        groups, max(1, capacity // _BUNDLES_PER_SHARD), lane_items
    )
    packed_df = _bin_pack_by_bucket(_bin_sizes(group_bundles), capacity, lane_items)
    bins = OrderedRows(
        checkpointed(packed_df.select("bin").distinct()), [], [col("bin")]
    )
    shard_ids = prepare_lookup_table(
        bins.rows.select("bin", bins.earlier_count().alias("shard"))
    )
    return _assign_shard_slots(
        df, group_bundles, packed_df.join(shard_ids, "bin").select("item", "shard")
    )


def shard_evenly(
    df: DataFrame, n_shards: int, lane_items: int = ITEMS_PER_BUCKET
) -> DataFrame:
    """Shard like :func:`shard_by_capacity`, using the smallest capacity that needs at most ``n_shards`` shards.

    A group larger than the target shard size gets its own shard, and the rest are balanced across the remaining shards.
    Shards are empty only if there are too few groups. The capacity search runs on the driver over the bundles, of which
    there are at most about 1,000 per shard plus one per bucket.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    groups = _group_sizes(df)
    total_size = groups.agg(F.sum("size")).first()[0] or 0
    largest_sizes = [
        row.size for row in groups.orderBy(desc("size")).take(n_shards - 1)
    ]
    target_size = min(
        (total_size - excluded_size) // (n_shards - n_excluded)
        for n_excluded, excluded_size in enumerate(np.cumsum([0, *largest_sizes]))
    )
    group_bundles = _bin_pack_by_bucket(
        groups, max(1, int(target_size) // _BUNDLES_PER_SHARD), lane_items
    )
    bundles = _bin_sizes(group_bundles).toArrow().sort_by("item")
    bundle_shards = pa.table(
        {
            "item": bundles["item"],
            "shard": pack_multifit(bundles["size"].to_numpy(), n_shards),
        }
    )
    return _assign_shard_slots(
        df,
        group_bundles,
        df.sparkSession.createDataFrame(bundle_shards, "item bigint, shard bigint"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _group_sizes(df: DataFrame) -> DataFrame:
    configure(df.sparkSession)
    size = coalesce(F.sum("size"), lit(0)).cast("bigint")
    return checkpointed(
        df.groupBy(xxhash64("group").alias("item")).agg(size.alias("size"))
    )


def _bin_pack_by_bucket(items: DataFrame, capacity: int, lane_items: int) -> DataFrame:
    """Bin-pack rows of ``item, size`` within hash buckets, adding a ``bin`` identified by its minimum item id."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["item", "size"]).sort_by("item")
        bins = best_fit_decreasing(bucket["size"].to_numpy(), capacity)
        return bucket.append_column(
            "bin", bucket["item"].take(np.unique(bins, return_index=True)[1][bins])
        )

    n_buckets = max(1, math.ceil(items.count() / lane_items))
    buckets = items.withColumn(
        "lane", pmod(xxhash64("item", lit(capacity)), lit(n_buckets))
    ).groupBy("lane")
    return staged(
        buckets.applyInArrow(pack_bucket, "item bigint, size bigint, bin bigint"),
        "bins",
    )


def _bin_sizes(packed_df: DataFrame) -> DataFrame:
    return packed_df.groupBy(col("bin").alias("item")).agg(F.sum("size").alias("size"))


def _assign_shard_slots(
    df: DataFrame, group_bundles: DataFrame, bundle_shards: DataFrame
) -> DataFrame:
    group_shards = group_bundles.join(
        prepare_lookup_table(bundle_shards.toDF("bin", "shard")), "bin"
    ).select("item", "shard")
    keyed_df = df.drop("shard", "slot").select(
        struct("*").alias("row"), xxhash64("group").alias("item")
    )
    sharded_df = staged(
        keyed_df.join(prepare_lookup_table(group_shards), "item").drop("item"),
        "sharded",
    )
    ordered = OrderedRows(
        sharded_df, [col("shard")], [xxhash64("row.doc_id", "row.group")]
    )
    return ordered.rows.select(
        "row.*", col("shard").cast("int"), ordered.earlier_count().alias("slot")
    )
