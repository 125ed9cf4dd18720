"""Tests for text, time and geospatial column expressions."""

import math
import random
import struct
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis

from roadpulse.functions import clock
from roadpulse.functions.geo import Box, distance_m, parse_box
from roadpulse.functions.geohash import (
    parent_tile_key,
    row_tile_key,
    tile_key_to_geohash,
)
from roadpulse.functions.text import (
    parse_code,
    parse_number,
    parse_timestamp,
    print_double,
)
from tests.builders import at, frame, ms

VALID_BOXES = {
    "48.17,11.54;48.15,11.57": (48.15, 11.54, 48.17, 11.57),
    " 48.15 , 11.57 ; 48.17 , 11.54 ": (48.15, 11.54, 48.17, 11.57),
    "+9e1,180;-90,-1.8E2": (-90, -180, 90, 180),
}
INVALID_BOXES = [
    None,
    "",
    "1,2",
    "1;2;3;4",
    "1,2;3,east",
    "90.1,0;0,0",
    "0,0;0,-181",
    "1,2;3,4\n",
    "1e999,0;0,0",
]


def apply_column_function(spark, data_type, values, func) -> list:
    return [
        value
        for (value,) in frame(spark, f"x {data_type}", zip(values))
        .select(func(F.col("x")))
        .collect()
    ]


def test_parse_number_is_strict(spark):
    valid = {"5": 5.0, "-0.25": -0.25, "+1e2": 100.0, "007.50E-1": 0.75}
    invalid = [
        None,
        "",
        " 5",
        "5 ",
        "5\n",
        "5.",
        ".5",
        "1,5",
        "5d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "٥",
    ]
    assert apply_column_function(spark, "string", [*valid, *invalid], parse_number) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_timestamp_requires_valid_date_and_utc_offset(spark):
    valid = [
        "10:01:00Z",
        "12:01:00+02",
        "11:01:00+0100",
        "04:31:00-05:30",
        "10:01:00-00:00",
    ]
    invalid = [
        "10:01:00",
        "10:01:00.5Z",
        "10:01Z",
        "24:00:00Z",
        "23:59:60Z",
        "10:01:00+18:01",
        "10:01:00+01:",
        "10:01:00z",
    ]
    inputs = [f"2024-01-01T{time}" for time in valid + invalid] + [
        "2023-02-29T10:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    parsed = apply_column_function(
        spark, "string", inputs, lambda col: unix_millis(parse_timestamp(col))
    )
    assert parsed == [ms("10:01")] * len(valid) + [None] * (len(invalid) + 2)


def test_parse_code_accepts_only_canonical_integer_strings(spark):
    inputs = [
        "123",
        "-5",
        "0",
        str(2**63 - 1),
        "0123",
        "123 ",
        "+123",
        "123.0",
        "-0",
        str(2**63),
        "n/a",
        None,
    ]
    assert (
        apply_column_function(spark, "string", inputs, parse_code)
        == [123, -5, 0, 2**63 - 1] + [None] * 8
    )


def test_print_double_uses_documented_format(spark):
    expected = [
        "7.0",
        "48.1598",
        "-0.0",
        "0.001",
        "5.0E-4",
        "9999999.0",
        "1.0E7",
        "-1.25E7",
        "2.0E23",
        "1.0E100",
    ]
    assert (
        apply_column_function(spark, "double", map(float, expected), print_double)
        == expected
    )


def count_significant_digits(text: str) -> int:
    return len(Decimal(text).normalize().as_tuple().digits)


def test_print_double_uses_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [
        float(
            f"{rng.randrange(1, 10 ** rng.randrange(1, 18))}e{rng.randrange(-30, 30)}"
        )
        for _ in range(3000)
    ]
    values += [
        value
        for value in struct.unpack("<1000d", rng.randbytes(8000))
        if 1e-300 < abs(value) < math.inf
    ]
    for value, text in zip(
        values, apply_column_function(spark, "double", values, print_double)
    ):
        assert float(text) == value
        assert count_significant_digits(text) == count_significant_digits(repr(value))


def test_calendar_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        at(text)
        for text in (
            "2025-03-09 02:30:07",
            "2025-03-10 00:00",
            "1969-12-31 23:59:59",
            "0001-01-01",
        )
    ]

    def extract_calendar_fields(col):
        return F.struct(
            clock.format_timestamp(col), clock.hour_of_day(col), clock.is_weekend(col)
        )

    expected = [
        (ts.isoformat().replace("+00:00", "+0000"), ts.hour, ts.weekday() >= 5)
        for ts in timestamps
    ]
    assert (
        apply_column_function(spark, "timestamp", timestamps, extract_calendar_fields)
        == expected
    )


def test_window_end_is_exclusive_before_and_after_epoch(spark):
    window_ends = apply_column_function(
        spark,
        "bigint",
        [-300_001, -300_000, -1, 0, 299_999, 300_000],
        clock.window_end_ms,
    )
    assert window_ends == [-300_000, 0, 0, 300_000, 300_000, 600_000]


def test_python_and_column_bbox_parsers_agree(spark):
    assert [Box.parse(text) for text in VALID_BOXES] == list(VALID_BOXES.values())
    for text in INVALID_BOXES:
        with pytest.raises(ValueError):
            Box.parse(text)
    parsed = apply_column_function(
        spark, "string", [*VALID_BOXES, *INVALID_BOXES], parse_box
    )
    assert parsed == [*VALID_BOXES.values(), *[None] * len(INVALID_BOXES)]


def test_computes_great_circle_distance(spark):
    coordinates = [(0, 179.5, 0, -179.5), (90, 0, -90, 7), (5, 5, 5, 5)]
    pairs_df = frame(spark, "a double, b double, c double, d double", coordinates)
    distances = [
        row[0] for row in pairs_df.select(distance_m(*map(F.col, "abcd"))).collect()
    ]
    assert distances == pytest.approx(
        [6_371_000 * math.pi / 180, 6_371_000 * math.pi, 0]
    )


def compute_reference_geohash(lat: float, lon: float) -> str:
    normalized_coords = (Fraction(lon) + 180) / 360, (Fraction(lat) + 90) / 180
    x, y = (min(int(coord * 2**30), 2**30 - 1) for coord in normalized_coords)
    bits = "".join(
        lon_bit + lat_bit for lon_bit, lat_bit in zip(f"{x:030b}", f"{y:030b}")
    )
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)]
        for i in range(0, 60, 5)
    )


def test_geohashes_are_exact_on_and_near_tile_boundaries(spark):
    rng = random.Random(2)
    boundaries = [
        (180 * rng.randrange(2**n) / 2**n - 90, 360 * rng.randrange(2**n) / 2**n - 180)
        for n in range(1, 31)
    ]
    points = [
        (57.64911, 10.40744),
        (0.0, 0.0),
        (-90.0, -180.0),
        (90.0, 180.0),
        (-5e-324, -1e-17),
        *boundaries,
    ]
    points += [
        (math.nextafter(lat, -90), math.nextafter(lon, -180)) for lat, lon in boundaries
    ]
    tiles_df = frame(spark, "lat double, lon double", points).select(row_tile_key(12))
    geohashes = tiles_df.select(
        tile_key_to_geohash(F.col("tile"), 12),
        tile_key_to_geohash(parent_tile_key(F.col("tile"), lit(5)), 12),
    ).collect()
    assert [geohash[:11] for geohash, _ in geohashes[:4]] == [
        "u4pruydqqvj",
        "s" + "0" * 10,
        "0" * 11,
        "z" * 11,
    ]
    assert geohashes == [
        (geohash, geohash[:5] + "0" * 7)
        for geohash in (compute_reference_geohash(*point) for point in points)
    ]


@pytest.mark.parametrize("chars", [0, 13])
def test_rejects_geohash_precision_outside_1_to_12(spark, chars):
    with pytest.raises(ValueError):
        row_tile_key(chars)
