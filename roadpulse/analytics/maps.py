"""Map analytics: batched tile requests, speed histograms, per-tile rankings and downsampled point layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    left,
    lit,
    row_number,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from roadpulse.functions.clock import hour_of_day, utc_date
from roadpulse.functions.geo import has_valid_point, parse_box
from roadpulse.functions.geohash import (
    MAX_CHARS,
    parent_tile_key,
    row_tile_key,
    tile_key,
    tile_key_to_geohash,
)
from roadpulse.operators.boxes import BLOCK_KEY, cover_boxes, is_cell, with_point_block
from roadpulse.operators.layout import prepare_lookup_table, with_columns_evaluated_once
from roadpulse.operators.spatial import POINT
from roadpulse.session import checkpointed, staged

_SUMS_KEY = [*BLOCK_KEY, "summed_chars"]
_BIN_WIDTH_KMH = 10
_TOP_BIN_KMH = 130


def serve_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``request_id, geohash, n_docs, avg_speed`` for the tiles of each valid map request.

    Requests for the same view are computed once. Views are joined to pre-aggregated blocks covering their bounding
    box rather than to raw documents: daily aggregates for interior days, and per-window ones for the boundary days.
    """
    start, end = col("from_ts"), col("to_ts")
    valid_requests = checkpointed(
        with_columns_evaluated_once(requests.distinct(), box=parse_box(col("bbox")))
        .filter(col("box").isNotNull() & col("tile_chars").between(1, MAX_CHARS))
        .filter(coalesce(start <= end, lit(True)))
        .select(
            "request_id", struct("box", "from_ts", "to_ts", "tile_chars").alias("view")
        )
    )
    views = checkpointed(
        valid_requests.groupBy("view").agg(F.min("request_id").alias("view_id"))
    )
    blocks, daily_totals, window_totals = _aggregate_blocks(
        views.select("view_id", "view.*"), documents
    )
    interior_days = (
        blocks.join(daily_totals, _SUMS_KEY)
        .filter(start.isNull() | (col("day") > utc_date(start)))
        .filter(end.isNull() | (col("day") < utc_date(end)))
    )
    boundary_days = (
        blocks.withColumn(
            "day", explode(array_distinct(array(utc_date(start), utc_date(end))))
        )
        .join(window_totals, [*_SUMS_KEY, "day"])
        .filter(start.isNull() | (col("window_end") >= start))
        .filter(end.isNull() | (col("window_end") <= end))
    )
    tiles = (
        interior_days.unionByName(boundary_days.drop("window_end"))
        .groupBy(
            "view_id", parent_tile_key(col("tile"), col("tile_chars")).alias("tile")
        )
        .agg(
            F.sum("n").alias("n_docs"), (F.sum("total") / F.sum("n")).alias("avg_speed")
        )
    )
    request_views = valid_requests.join(views, "view").select(
        "request_id", "view_id", "view.tile_chars"
    )
    geohash = left(
        tile_key_to_geohash(col("tile"), MAX_CHARS), col("tile_chars")
    ).alias("geohash")
    return (
        checkpointed(tiles)
        .join(request_views, "view_id")
        .select("request_id", geohash, "n_docs", "avg_speed")
    )


def compute_speed_histogram(events: DataFrame, chars: int) -> DataFrame:
    """Count events per tile, hour of day and 10 km/h speed bin, with each bin's ``share`` of its tile and hour.

    All negative speeds fall in bin -10, and all speeds of 130 or more fall in bin 130.
    """
    speed = col("speed")
    speed_bin = floor(least(speed, lit(_TOP_BIN_KMH)) / _BIN_WIDTH_KMH) * _BIN_WIDTH_KMH
    counts = (
        events.filter(has_valid_point())
        .groupBy(
            row_tile_key(chars),
            hour_of_day(timestamp_millis("ts_ms")).alias("hour_of_day"),
            when(speed < 0, -_BIN_WIDTH_KMH)
            .otherwise(speed_bin)
            .cast("int")
            .alias("speed_band"),
        )
        .agg(count("*").alias("n_events"))
    )
    share = col("n_events") / F.sum("n_events").over(
        Window.partitionBy("tile", "hour_of_day")
    )
    geohash = tile_key_to_geohash(col("tile"), chars)
    return counts.select(
        geohash, "hour_of_day", "speed_band", "n_events", share.alias("share")
    )


def find_slowest_locations(
    series: DataFrame, chars: int, top_n: int, min_samples: int
) -> DataFrame:
    """Return the ``top_n`` locations with the lowest mean speed for each tile and day.

    Means are ranked at six decimal places so that summation order cannot affect ties, which go to the smaller
    TMC code. Spark keeps only ``top_n`` rows per tile and day in each task before the ranking shuffle.
    """
    avg_speeds = (
        series.groupBy(
            row_tile_key(chars),
            utc_date(col("window_end")).alias("speed_date"),
            "tmc_code",
        )
        .agg(count("*").alias("n_samples"), avg("speed").alias("avg_speed"))
        .filter(col("n_samples") >= min_samples)
    )
    rank_window = Window.partitionBy("tile", "speed_date").orderBy(
        F.round("avg_speed", 6), "tmc_code"
    )
    ranked = avg_speeds.withColumn("slow_rank", row_number().over(rank_window)).filter(
        col("slow_rank") <= top_n
    )
    geohash = tile_key_to_geohash(col("tile"), chars)
    return ranked.select(
        geohash, "speed_date", "slow_rank", "tmc_code", "n_samples", "avg_speed"
    )


def sample_per_tile(
    documents: DataFrame, chars: int, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` documents per tile and add each document's sampling ``weight``.

    The smallest ``doc_id`` hashes are selected, so the sample depends on ``seed`` but not on input order or
    partitioning. Each task emits at most ``size`` documents per tile.
    """
    tiled_docs = staged(
        documents.select(row_tile_key(chars), "doc_id", "speed"), "tiled-documents"
    )
    hash_window = Window.partitionBy("tile").orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    )
    sampled_docs = tiled_docs.withColumn(
        "pick_no", row_number().over(hash_window)
    ).filter(col("pick_no") <= size)
    weight = col("count") / least("count", lit(size))
    return sampled_docs.join(tiled_docs.groupBy("tile").count(), "tile").select(
        tile_key_to_geohash(col("tile"), chars),
        "pick_no",
        weight.alias("weight"),
        "doc_id",
        "speed",
    )


def _aggregate_blocks(
    views: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each view's blocks, and the daily and per-window document aggregates by block and tile.

    Single-point aggregates are reused at every zoom level. Cell aggregates are computed per requested zoom level.
    """
    sum_exprs = F.sum("n").alias("n"), F.sum("total").alias("total")
    window_totals = documents.groupBy(*POINT, "window_end").agg(
        count("*").alias("n"), F.sum("speed").alias("total")
    )
    window_totals = staged(
        window_totals.withColumn("day", utc_date(col("window_end"))), "point-windows"
    )
    daily_totals = checkpointed(window_totals.groupBy(*POINT, "day").agg(*sum_exprs))
    covering = cover_boxes(views, checkpointed(daily_totals.select(*POINT).distinct()))
    agg_precision = when(is_cell(), col("tile_chars")).otherwise(MAX_CHARS)
    blocks = checkpointed(
        covering.boxes.drop("box").withColumn("summed_chars", agg_precision)
    )
    cells = blocks.filter(is_cell()).select(*_SUMS_KEY)
    cell_points = (
        None
        if cells.isEmpty()
        else prepare_lookup_table(covering.points.join(cells.distinct(), BLOCK_KEY))
    )
    tile = tile_key(col("lat"), col("lon"), col("summed_chars")).alias("tile")

    def roll_up_to_blocks(point_totals: DataFrame, *time_cols: str) -> DataFrame:
        point_blocks = with_point_block(point_totals).withColumn(
            "summed_chars", lit(MAX_CHARS)
        )
        point_blocks = point_blocks.select(*_SUMS_KEY, tile, *time_cols, "n", "total")
        if cell_points is None:
            return point_blocks
        return point_blocks.union(
            point_totals.join(cell_points, POINT)
            .groupBy(*_SUMS_KEY, tile, *time_cols)
            .agg(*sum_exprs)
        )

    return (
        blocks,
        roll_up_to_blocks(daily_totals, "day"),
        roll_up_to_blocks(window_totals, "day", "window_end"),
    )
