"""Spatial range queries over many bounding boxes, without materializing every box-point pair.

Each box is covered by *blocks*. A block is either a single point or a dense grid cell whose points all lie in the
box. Sums are pre-aggregated per block, so a dense area inside thousands of boxes is aggregated only once, and a box
is joined to individual points only along its edges and in sparse areas.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    when,
)

from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed

# Cell size and grid position. A single-point block has size 0 and uses its coordinates as the position.
BLOCK_KEY = ["block_degrees", "block_row", "block_column"]

MAX_LISTED_POINTS = "spark.roadpulse.maxListedPoints"
_DEFAULT_MAX_LISTED_POINTS = 256

# About 10 cm. Every cell size is this value times a power of four.
_MIN_CELL_DEGREES = 2.0**-20


class BoxCover(NamedTuple):
    """Two DataFrames that, joined on :data:`BLOCK_KEY`, pair each box with each point inside it exactly once."""

    boxes: DataFrame
    points: DataFrame


def with_point_block(df: DataFrame) -> DataFrame:
    """Set the :data:`BLOCK_KEY` columns to the single-point block for each row's ``lat`` and ``lon``."""
    return df.withColumns(dict(zip(BLOCK_KEY, [lit(0.0), col("lat"), col("lon")])))


def is_cell() -> Column:
    """Return whether a row's block is a grid cell rather than a single point."""
    return col("block_degrees") > 0


def cover_boxes(boxes: DataFrame, points: DataFrame) -> BoxCover:
    """Cover each row's ``box`` struct, edges included, with blocks. Expects valid boxes and distinct ``points``.

    Each box starts at the grid level where it spans at most 5x5 cells. Dense cells that cross the box boundary
    are repeatedly split into 16 subcells. ``points`` is rescanned on every iteration.
    """
    cell_size = col("block_degrees")
    extent = greatest(
        col("box.north") - col("box.south"), col("box.east") - col("box.west")
    )
    level = floor(log(4.0, greatest(extent / _MIN_CELL_DEGREES, lit(1.0))))
    areas = boxes.select("*", "box.*").withColumn(
        "block_degrees", _MIN_CELL_DEGREES * F.pow(4.0, level)
    )
    is_inside = expr(
        "south >= box.south AND north <= box.north AND west >= box.west AND east <= box.east"
    )
    action = (
        when(is_inside, "take")
        .when(~is_inside & (cell_size > _MIN_CELL_DEGREES), "split")
        .otherwise("list")
    )

    columns = [*boxes.columns, *BLOCK_KEY]
    contained_dfs = []
    sparse_dfs = []
    all_cell_sizes = set()
    dense_cell_sizes = set()
    while True:
        cell_sizes = {
            degrees for (degrees,) in areas.select(cell_size).distinct().collect()
        }
        all_cell_sizes |= cell_sizes
        cells = _explode_to_cells(areas).select(columns)
        dense_cells = _find_dense_cells(points, cell_sizes)
        if dense_cells.isEmpty():
            break
        dense_cell_sizes |= cell_sizes
        classified = checkpointed(
            cells.join(prepare_lookup_table(dense_cells), BLOCK_KEY, "left").withColumn(
                "action", action
            )
        )
        contained_dfs.append(classified.filter("action = 'take'").select(columns))
        sparse_dfs.append(classified.filter("action = 'list'").select(columns))
        areas = _clip_cells_to_box(classified.filter("action = 'split'")).withColumn(
            "block_degrees", cell_size / 4
        )

    matched_points = (
        reduce(DataFrame.union, sparse_dfs, cells)
        .join(
            _assign_grid_cells(points.select("lat", "lon"), all_cell_sizes), BLOCK_KEY
        )
        .filter(
            "lat BETWEEN box.south AND box.north AND lon BETWEEN box.west AND box.east"
        )
    )
    return BoxCover(
        boxes=reduce(
            DataFrame.union,
            contained_dfs,
            with_point_block(matched_points).select(columns),
        ),
        points=with_point_block(points).unionByName(
            _assign_grid_cells(points, dense_cell_sizes)
        ),
    )


def _line(coordinate: str) -> Column:
    return floor(col(coordinate) / col("block_degrees"))


def _assign_grid_cells(points: DataFrame, cell_sizes: set[float]) -> DataFrame:
    exploded = points.withColumn(
        "block_degrees", explode(lit(sorted(cell_sizes)).cast("array<double>"))
    )
    return exploded.withColumns(
        {"block_row": _line("lat"), "block_column": _line("lon")}
    )


def _find_dense_cells(points: DataFrame, cell_sizes: set[float]) -> DataFrame:
    """Return cells whose point count exceeds the configured limit, with the bounding box of their points."""
    max_points = int(
        points.sparkSession.conf.get(MAX_LISTED_POINTS, str(_DEFAULT_MAX_LISTED_POINTS))
    )
    bounds = {
        "south": F.min("lat"),
        "north": F.max("lat"),
        "west": F.min("lon"),
        "east": F.max("lon"),
    }
    return (
        _assign_grid_cells(points, cell_sizes)
        .groupBy(BLOCK_KEY)
        .agg(
            count("*").alias("n_points"),
            *[bound.alias(name) for name, bound in bounds.items()],
        )
        .filter(col("n_points") > max_points)
    )


def _explode_to_cells(areas: DataFrame) -> DataFrame:
    """Explode each ``south, north, west, east`` rectangle into the cells of size ``block_degrees`` it intersects."""
    grid_rows = areas.withColumn(
        "block_row", explode(sequence(_line("south"), _line("north")))
    )
    return grid_rows.withColumn(
        "block_column", explode(sequence(_line("west"), _line("east")))
    )


def _clip_cells_to_box(cells: DataFrame) -> DataFrame:
    """Clip each cell's bounding rectangle to the box, dropping cells with an empty intersection."""
    lower = {edge: greatest(edge, f"box.{edge}") for edge in ("south", "west")}
    upper = {edge: least(edge, f"box.{edge}") for edge in ("north", "east")}
    return cells.withColumns(lower | upper).filter("south <= north AND west <= east")
