"""Geohash tiles as built-in expressions.

Jobs group and shuffle on a *tile key*, one long that holds a tile's column and row, and spell the geohash
only for the rows of the result. The key of a coarser tile is the key of a finer one under a mask.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    floor,
    least,
    lit,
    shiftleft,
    shiftright,
    substring,
)

MAX_CHARS = 12

_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
_AXIS_BITS = 5 * MAX_CHARS // 2

# A character interleaves three bits of one axis with two of the other. This is the alphabet as indexed by
# those three bits followed by those two.
_BASE32_BY_AXIS_BITS = "".join(
    _BASE32[
        (wide & 4) << 2
        | (narrow & 2) << 2
        | (wide & 2) << 1
        | (narrow & 1) << 1
        | wide & 1
    ]
    for wide in range(8)
    for narrow in range(4)
)


def tile_key(lat: Column, lon: Column, chars: int | Column) -> Column:
    """The key of the tile that holds a valid point. Borders belong to the tile north or east of them."""
    return parent_tile_key(
        shiftleft(_cell_index(lon, 360), _AXIS_BITS) + _cell_index(lat, 180), chars
    )


def row_tile_key(chars: int) -> Column:
    """:func:`tile_key` of a row's own ``lat`` and ``lon``, named ``tile``."""
    return tile_key(col("lat"), col("lon"), chars).alias("tile")


def parent_tile_key(key: Column, chars: int | Column) -> Column:
    """The key of the tile of ``chars`` characters that contains the tile ``key``."""
    if isinstance(chars, Column):
        return key.bitwiseAND(
            element_at(lit([_prefix_mask(n) for n in range(1, MAX_CHARS + 1)]), chars)
        )
    return key.bitwiseAND(_prefix_mask(chars))


def tile_key_to_geohash(key: Column, chars: int) -> Column:
    """The first ``chars`` characters of the geohash of a tile key."""
    unread = {"lon": 2 * _AXIS_BITS, "lat": _AXIS_BITS}
    letters = []
    for place in range(chars):
        wide, narrow = ("lat", "lon") if place % 2 else ("lon", "lat")
        unread[wide] -= 3
        unread[narrow] -= 2
        three = shiftright(key, unread[wide]).bitwiseAND(7)
        two = shiftright(key, unread[narrow]).bitwiseAND(3)
        letters.append(
            substring(lit(_BASE32_BY_AXIS_BITS), (three * 4 + two + 1).cast("int"), 1)
        )
    return concat(*letters).alias("geohash")


def _cell_index(degrees: Column, span: int) -> Column:
    # Dividing before shifting the origin keeps a point one ulp below a border on its own side.
    cells = 1 << _AXIS_BITS
    return least(floor(degrees / (span / cells)) + cells // 2, lit(cells - 1))


def _prefix_mask(chars: int) -> int:
    if not 1 <= chars <= MAX_CHARS:
        raise ValueError(f"a geohash has 1 to {MAX_CHARS} characters, not {chars}")
    lat_bits = 5 * chars // 2
    lon, lat = (
        ((1 << bits) - 1) << (_AXIS_BITS - bits)
        for bits in (5 * chars - lat_bits, lat_bits)
    )
    return lon << _AXIS_BITS | lat
