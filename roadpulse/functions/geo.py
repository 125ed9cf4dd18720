"""Coordinate validation, bounding boxes and distances on a spherical Earth model."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    get,
    greatest,
    least,
    lit,
    radians,
    sin,
    split,
    sqrt,
    struct,
    when,
)

from roadpulse.functions.text import NUMBER_PATTERN, is_full_match

EARTH_RADIUS_M = 6_371_000.0

_CORNER_PATTERN = rf" *({NUMBER_PATTERN}) *, *({NUMBER_PATTERN}) *"
_BBOX_PATTERN = f"{_CORNER_PATTERN};{_CORNER_PATTERN}"


class Box(NamedTuple):
    """A bounding box with inclusive bounds. It never crosses the antimeridian."""

    south: float
    west: float
    north: float
    east: float

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse ``"lat,lon;lat,lon"`` as two opposite corners in any order."""
        match = re.fullmatch(_BBOX_PATTERN, text or "")
        if not match:
            raise ValueError(f"a box is written as 'lat,lon;lat,lon', not {text!r}")
        lat1, lon1, lat2, lon2 = map(float, match.groups())
        if max(abs(lat1), abs(lat2)) > 90 or max(abs(lon1), abs(lon2)) > 180:
            raise ValueError(f"the box {text!r} has a corner that is not on the map")
        return cls(min(lat1, lat2), min(lon1, lon2), max(lat1, lat2), max(lon1, lon2))

    def contains(self, lat: Column, lon: Column) -> Column:
        """Check whether the point is in the box, using comparisons that support Parquet predicate pushdown."""
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)


def parse_box(text: Column) -> Column:
    """Parse a column like :meth:`Box.parse`, returning a struct of the :class:`Box` fields or null if invalid."""
    coords = split(text, "[,;]")
    lat1, lon1, lat2, lon2 = (get(coords, i).try_cast("double") for i in range(4))
    bounds = (
        least(lat1, lat2),
        least(lon1, lon2),
        greatest(lat1, lat2),
        greatest(lon1, lon2),
    )
    is_valid = (
        is_full_match(text, _BBOX_PATTERN)
        & is_valid_point(lat1, lon1)
        & is_valid_point(lat2, lon2)
    )
    return when(
        is_valid,
        struct(*[bound.alias(name) for bound, name in zip(bounds, Box._fields)]),
    )


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )


def has_valid_point() -> Column:
    """Apply :func:`is_valid_point` to the ``lat`` and ``lon`` columns."""
    return is_valid_point(col("lat"), col("lon"))


def point_validation_error(lat: Column, lon: Column) -> Column:
    """Return the validation error for a point, or null if it is valid."""
    return (
        when(lat.isNull() | lon.isNull(), "coordinate missing")
        .when(~lat.between(-90, 90), "latitude out of range")
        .when(~lon.between(-180, 180), "longitude out of range")
    )


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to ECEF coordinates in metres. An ECEF grid has no antimeridian or polar edge cases."""
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }
