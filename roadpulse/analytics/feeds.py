"""Feed monitoring: poll health, bounding box coverage and TMC codes missing from the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    last,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    timestamp_millis,
    to_json,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)

from roadpulse.functions.clock import utc_date
from roadpulse.functions.geo import parse_box
from roadpulse.operators.boxes import BLOCK_KEY, cover_boxes
from roadpulse.operators.feed import valid_item_lists
from roadpulse.operators.layout import prepare_lookup_table, with_columns_evaluated_once
from roadpulse.operators.ordering import OrderedRows
from roadpulse.operators.spatial import POINT
from roadpulse.session import checkpointed


def compute_poll_health(snapshots: DataFrame, max_wait_s: int = 120) -> DataFrame:
    """Report polls, empty and unchanged responses, gaps over ``max_wait_s`` and the longest interval per feed and day.

    Response bodies are compared by SHA-256 to avoid parsing or shuffling them. High-volume feed days are
    aggregated in chunks, and the transitions across chunk boundaries are added afterwards.
    """
    group_keys = ["feed_id", "poll_date"]
    with_date = snapshots.withColumn("poll_date", utc_date(col("fetched_at")))
    fetched_us = unix_micros("fetched_at")
    chunks = OrderedRows(
        with_date,
        [col("feed_id"), unix_date("poll_date")],
        [fetched_us, col("snapshot_id")],
    )
    digest = when(octet_length("body") > 0, sha2("body", 256))
    poll = struct(fetched_us.alias("fetched_us"), "snapshot_id", digest.alias("digest"))

    def build_transition_aggs(current_poll: Column) -> dict[str, Column]:
        interval_us = current_poll["fetched_us"] - col("previous.fetched_us")
        return {
            "n_unchanged": count_if(current_poll["digest"] == col("previous.digest")),
            "n_gaps": count_if(interval_us > max_wait_s * 1_000_000),
            "longest_wait_ms": F.max(floor(interval_us / 1000)),
        }

    chunk_stats = (
        chunks.rows.select(*group_keys, "chunk", poll.alias("poll"))
        .withColumn(
            "previous",
            lag("poll").over(Window.partitionBy(*group_keys, "chunk").orderBy("poll")),
        )
        .groupBy(*group_keys, "chunk")
        .agg(
            count("*").alias("n_polls"),
            count_if(col("poll.digest").isNull()).alias("n_empty"),
            *[
                agg_expr.alias(name)
                for name, agg_expr in build_transition_aggs(col("poll")).items()
            ],
            F.min("poll").alias("first"),
            F.max("poll").alias("last"),
        )
    )
    boundary_aggs = build_transition_aggs(col("first"))
    return (
        chunk_stats.withColumn(
            "previous",
            lag("last").over(Window.partitionBy(*group_keys).orderBy("chunk")),
        )
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_polls", "n_empty")],
            *[
                (F.sum(name) + boundary_aggs[name]).alias(name)
                for name in ("n_unchanged", "n_gaps")
            ],
            greatest(F.max("longest_wait_ms"), boundary_aggs["longest_wait_ms"]).alias(
                "longest_wait_ms"
            ),
        )
    )


def compute_staleness(readings: DataFrame, max_age_s: int) -> DataFrame:
    """Report reading age at fetch time and the number of readings older than ``max_age_s``, per feed and day."""
    age_s = (unix_millis("fetched_at") - col("ts_ms")) / 1000
    return readings.groupBy(
        "feed_id", utc_date(col("fetched_at")).alias("poll_date")
    ).agg(
        count("*").alias("n_readings"),
        count_if(age_s > max_age_s).alias("n_stale"),
        avg(age_s).alias("avg_age_s"),
        F.max(age_s).alias("max_age_s"),
    )


def compute_bbox_coverage(feed_boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Validate each feed's bounding box and count the locations it covers and those shared with other feeds.

    Boxes and points are deduplicated before the spatial join.
    """
    feeds = with_columns_evaluated_once(feed_boxes, box=parse_box(col("bbox")))
    boxes = (
        feeds.filter("box IS NOT NULL").groupBy("box").agg(count("*").alias("n_feeds"))
    )
    covering = cover_boxes(
        boxes, checkpointed(points.groupBy(*POINT).agg(count("*").alias("n_codes")))
    )
    blocks = checkpointed(covering.boxes)
    n_covering_feeds = F.sum("n_feeds").over(Window.partitionBy(*POINT))
    sum_exprs = [F.sum(name).alias(name) for name in ("n_locations", "n_shared")]
    block_counts = (
        covering.points.join(
            blocks.groupBy(BLOCK_KEY).agg(F.sum("n_feeds").alias("n_feeds")), BLOCK_KEY
        )
        .withColumns(
            {
                "n_locations": col("n_codes"),
                "n_shared": when(n_covering_feeds > 1, col("n_codes")),
            }
        )
        .groupBy(BLOCK_KEY)
        .agg(*sum_exprs)
    )
    box_counts = (
        blocks.join(prepare_lookup_table(block_counts), BLOCK_KEY)
        .groupBy("box")
        .agg(*sum_exprs)
    )
    is_valid = col("box").isNotNull()
    return feeds.join(prepare_lookup_table(box_counts), "box", "left").select(
        "feed_id",
        is_valid.alias("is_valid"),
        *[
            when(is_valid, coalesce(name, lit(0))).alias(name)
            for name in ("n_locations", "n_shared")
        ],
    )


def find_unknown_codes(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Report reading, snapshot and feed counts and first/last seen times for each raw code missing from the catalog."""
    snapshot_stats = (
        readings.join(
            prepare_lookup_table(points.select("tmc_code")), "tmc_code", "left_anti"
        )
        .groupBy("pc", "feed_id", "snapshot_id")
        .agg(
            count("*").alias("n"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    return snapshot_stats.groupBy("pc").agg(
        F.sum("n").alias("n_readings"),
        count("*").alias("n_snapshots"),
        count_distinct("feed_id").alias("n_feeds"),
        timestamp_millis(F.min("first_ms")).alias("first_seen"),
        timestamp_millis(F.max("last_ms")).alias("last_seen"),
    )


def interpolate_missing_points(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Estimate coordinates for uncatalogued codes that lie between catalogued codes in a roadway's item list.

    Each occurrence is linearly interpolated by list position, and the estimates are averaged. The same lists
    recur across polls, so each distinct list is processed once and weighted by its count.
    """
    code_lists = (
        valid_item_lists(snapshots)
        .groupBy(col("items.tmc_code").alias("codes"))
        .count()
    )
    items = (
        with_columns_evaluated_once(code_lists, list_id=sha2(to_json("codes"), 256))
        .select("list_id", "count", posexplode("codes").alias("place", "tmc_code"))
        .filter("tmc_code IS NOT NULL")
        .join(prepare_lookup_table(points), "tmc_code", "left")
    )
    known_point = when(col("lat").isNotNull(), struct("place", *POINT))
    fill_window = Window.partitionBy("list_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    missing_points = items.withColumns(
        {
            "before": last(known_point, ignorenulls=True).over(
                fill_window.orderBy("place")
            ),
            "after": last(known_point, ignorenulls=True).over(
                fill_window.orderBy(desc("place"))
            ),
        }
    ).filter("lat IS NULL AND before IS NOT NULL AND after IS NOT NULL")

    def estimate_coordinate(name: str) -> Column:
        before, after = col("before"), col("after")
        fraction = (col("place") - before["place"]) / (after["place"] - before["place"])
        estimate = before[name] + fraction * (after[name] - before[name])
        return (F.sum(col("count") * estimate) / F.sum("count")).alias(name)

    return missing_points.groupBy("tmc_code").agg(
        F.sum("count").alias("n_estimates"), *map(estimate_coordinate, POINT)
    )
