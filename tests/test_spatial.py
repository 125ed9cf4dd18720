"""Compare spatial joins with brute force in dense and sparse regions, at the poles and on the antimeridian."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from roadpulse.analytics.neighbours import impute_missing_speeds
from roadpulse.functions.geo import Box, parse_box
from roadpulse.operators.boxes import BLOCK_KEY, cover_boxes
from tests.brute_force import great_circle_distance_m
from tests.builders import POINTS_SCHEMA, SERIES_SCHEMA, at, frame
from tests.support import rows


@pytest.fixture(scope="module")
def places() -> dict[int, tuple[float, float]]:
    rng = random.Random(6)
    coords = [(90 - rng.uniform(0, 0.03), rng.uniform(-180, 180)) for _ in range(50)]
    for lat, lon, jitter, n in [
        (48, 11, 0.04, 150),
        (48, 11, 1e-3, 60),
        (48, 11, 1e-6, 20),
        (-17, 180, 0.02, 60),
    ]:
        cluster = [
            (lat + rng.uniform(-jitter, jitter), lon + rng.uniform(-jitter, jitter))
            for _ in range(n)
        ]
        coords += [(y, (x + 180) % 360 - 180) for y, x in cluster]
    coords += [coords[60]] * 12 + [(-90.0, 0.0), (0.0, 0.0)]
    return dict(enumerate(rng.sample(coords, len(coords))))


@pytest.fixture
def points(large_spark, places):
    return frame(
        large_spark,
        "node bigint, lat double, lon double",
        [(n, *point) for n, point in places.items()],
    )


def find_pairs_within_radius(coords, radius_m):
    return [
        (a, b)
        for a, b in product(coords, repeat=2)
        if great_circle_distance_m(coords[a], coords[b]) <= radius_m
    ]


def test_bounding_box_join_matches_brute_force_across_box_sizes(
    large_spark, points, places
):
    rng = random.Random(7)
    box_strings = {
        "{},{};{},{}".format(*rng.choice(places), *rng.choice(places))
        for _ in range(150)
    }
    box_strings |= {"-90,-180;90,180", "0,0;0,0", "48,-180;48.0000001,180"}
    boxes_df = frame(large_spark, "text string", zip(box_strings)).withColumn(
        "box", parse_box(col("text"))
    )
    expected = [
        (text, node)
        for text, box in sorted((text, Box.parse(text)) for text in box_strings)
        for node, (lat, lon) in places.items()
        if box.south <= lat <= box.north and box.west <= lon <= box.east
    ]
    covering = cover_boxes(boxes_df, points.select("lat", "lon").distinct())
    assert (
        rows(
            covering.boxes.join(covering.points, BLOCK_KEY).join(
                points, ["lat", "lon"]
            ),
            "text",
            "node",
        )
        == expected
    )
    assert covering.boxes.count() < len(expected) / 2


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_imputation_spans_spatial_partitions_and_distinguishes_colocated_codes(
    request, monkeypatch, places, session
):
    monkeypatch.setattr("roadpulse.analytics.neighbours._DISTRICT_CODES", 40)
    spark = request.getfixturevalue(session)
    rng = random.Random(8)
    # Synthetic samples, including duplicates, a null code and a code missing from the catalog.
    readings = [
        (code, minute)
        for code in places
        for minute in (0, 5, 10)
        if rng.random() < 0.2 + minute / 10
    ]
    readings = [
        (code, minute, float(rng.randrange(100)))
        for code, minute in [*readings, (None, 0), (-1, 0)]
    ]
    readings += readings[::3]
    coords_by_code = places | {None: places[0]}
    series_df = frame(
        spark,
        SERIES_SCHEMA,
        [(code, at(f"10:{n:02d}"), 0.0, 0.0, speed) for code, n, speed in readings],
    )
    catalog_df = frame(
        spark, POINTS_SCHEMA, [(code, *point) for code, point in coords_by_code.items()]
    )

    expected = {}
    for (code, point), minute in product(coords_by_code.items(), (0, 5, 10)):
        observed = [
            (other, speed)
            for other, n, speed in readings
            if n == minute and other in places
        ]
        neighbours = [
            (dist_m, speed)
            for other, speed in observed
            if (dist_m := great_circle_distance_m(point, places[other])) <= 1_000
        ]
        if neighbours and code not in dict(observed):
            weighted_sum = sum(
                speed / max(dist_m, 10) ** 2 for dist_m, speed in neighbours
            )
            weighted_mean = weighted_sum / sum(
                1 / max(dist_m, 10) ** 2 for dist_m, _ in neighbours
            )
            expected[code, f"2024-01-01 10:{minute:02d}:00"] = (
                len(neighbours),
                pytest.approx(weighted_mean),
            )
    actual = rows(impute_missing_speeds(series_df, catalog_df, 1_000))
    assert len(actual) == len(expected)
    assert {
        (code, end): (n_sources, speed) for code, end, n_sources, speed in actual
    } == expected
