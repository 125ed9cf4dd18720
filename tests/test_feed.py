"""Tests for snapshot parsing and validation. The malformed payloads are synthetic."""

import json
import math

from roadpulse.operators.catalog import filter_known_tmc
from roadpulse.operators.events import dedup_events, filter_bbox
from roadpulse.operators.feed import valid_readings
from roadpulse.operators.screening import (
    extract_events,
    extract_faults,
    validate_snapshots,
)
from roadpulse.schemas import EVENT_FIELDS, SNAPSHOTS
from roadpulse.sources.catalog import load_tmc_catalog
from tests.builders import at, body, frame, item, ms, make_roadway
from tests.support import rows

TIME = "2024-01-01T10:01:00Z"
KNOWN, UNKNOWN = 27944, 27999


def snapshots(spark, payloads):
    return frame(
        spark,
        SNAPSHOTS,
        [(i, 1, at("10:05"), payload) for i, payload in enumerate(payloads)],
    )


def screen_bodies(spark, payloads):
    return validate_snapshots(snapshots(spark, payloads), load_tmc_catalog(spark))


def test_emits_one_event_per_reading_with_known_tmc_code(spark):
    first = make_roadway("m1", TIME, item(KNOWN, 30.0, 50), item(UNKNOWN, 99.0))
    first["FIS"].append({"FI": [item("27945", "20.5") | {"extra": 1}]})
    second = make_roadway(
        "m2",
        "2024-01-01T12:04:59+02:00",
        item(KNOWN, 25.0),
        item(27960),
        {"TMC": {"PC": "027944"}},
    )
    third = make_roadway("m3", "2024-01-01T11:05:00+0100", item(KNOWN, -1.0))
    payload = json.dumps({"RWS": [{"RW": [first, second]}, {"RW": [third]}]})

    validated_df = screen_bodies(spark, [payload])
    assert rows(extract_events(validated_df), *EVENT_FIELDS) == [
        ("m1", ms("10:01"), 11.56305, 48.1598, 30.0, KNOWN),
        ("m1", ms("10:01"), 11.56305, 48.1598, 50.0, KNOWN),
        ("m1", ms("10:01"), 11.5676, 48.1766, 20.5, 27945),
        ("m2", ms("10:04:59"), 11.56305, 48.1598, 25.0, KNOWN),
        ("m3", ms("10:05"), 11.56305, 48.1598, -1.0, KNOWN),
    ]
    assert extract_faults(validated_df).isEmpty()
    assert rows(dedup_events(extract_events(validated_df)), "speed", "n_copies") == [
        (-1, 1),
        (20.5, 1),
        (25, 1),
        (30, 2),
    ]
    assert (
        filter_known_tmc(
            valid_readings(snapshots(spark, [payload])), load_tmc_catalog(spark)
        ).count()
        == 5
    )


def test_reports_each_fault_once_at_outermost_json_path(spark):
    road_path = "$.RWS[0].RW[0]"
    valid_item = item(KNOWN, 1, 2)
    cases = [
        *[
            (payload, [("$", "RWS")])
            for payload in (
                None,
                "",
                "{bad",
                "{}",
                "[]",
                '{"rws":[]}',
                '{"RWS":[]}}',
                "{'RWS':[]}",
            )
        ],
        *[
            (body(make_roadway("m", TIME, valid_item)) + suffix, [("$", "RWS")])
            for suffix in (",1]junk", ',{"END":""}]', ",null]")
        ],
        ('{"RWS":[]}', []),
        ('{"RWS":[{"RW":[]},7,{"RW":{}}]}', [("$.RWS[1]", "RW"), ("$.RWS[2]", "RW")]),
        (body("road"), [(road_path, "mid")]),
        (
            body(make_roadway(True, "never", valid_item, item(KNOWN, "fast"))),
            [(road_path, "mid")],
        ),
        (
            body(make_roadway("true", TIME[:-1], valid_item, valid_item)),
            [(road_path, "PBT")],
        ),
        (body({"mid": 1, "PBT": TIME}), [(road_path, "FIS")]),
        (
            body({"mid": 1, "PBT": TIME, "FIS": [{"FI": []}, None]}),
            [(f"{road_path}.FIS[1]", "FI")],
        ),
        (
            body(make_roadway("m", TIME, valid_item, {"TMC": KNOWN})),
            [(f"{road_path}.FIS[0].FI[1]", "TMC")],
        ),
        (
            body(make_roadway("m", TIME, item([KNOWN], 1, 2))),
            [(f"{road_path}.FIS[0].FI[0]", "PC")],
        ),
        (
            body(make_roadway("m", TIME, {"TMC": {"PC": KNOWN}})),
            [(f"{road_path}.FIS[0].FI[0]", "CF")],
        ),
        (
            body(make_roadway("m", TIME, item(KNOWN, 1, None))),
            [(f"{road_path}.FIS[0].FI[0].CF[1]", "SP")],
        ),
        (
            body(
                make_roadway("m", TIME, {"TMC": {"PC": UNKNOWN}}, item("abc", "fast"))
            ),
            [],
        ),
    ]
    faults_df = extract_faults(screen_bodies(spark, [payload for payload, _ in cases]))
    expected = [
        (i, *fault)
        for i, (_, expected_faults) in enumerate(cases)
        for fault in expected_faults
    ]
    assert rows(faults_df, "snapshot_id", "path", "field") == expected


def test_fault_drops_only_readings_under_invalid_element(spark):
    payload = body(
        5,
        make_roadway("lost", None, item(KNOWN, 1)),
        make_roadway("kept", TIME, "junk", item(KNOWN, "fast", 2)),
    )
    assert rows(extract_events(screen_bodies(spark, [payload])), "mid", "speed") == [
        ("kept", 2.0)
    ]


def test_preserves_original_text_of_numeric_literals(spark):
    template = body(make_roadway("MID", TIME, item("CODE", "SPEED")))
    literals = [
        "27944.0",
        "2.7944e4",
        "1.50",
        "-0",
        "-7",
        "0",
        "9.223372036854776e+18",
        "1" * 50,
    ]
    payloads = [
        template.replace('"MID"', n).replace('"CODE"', n).replace('"SPEED"', "-0.0")
        for n in literals
    ]
    readings = (
        valid_readings(snapshots(spark, payloads)).orderBy("snapshot_id").collect()
    )
    assert [(row.mid, row.pc) for row in readings] == list(zip(literals, literals))
    assert [row.tmc_code for row in readings] == [
        None,
        None,
        None,
        None,
        -7,
        0,
        None,
        None,
    ]
    assert {math.copysign(1, row.speed) for row in readings} == {-1}


def test_parses_json_keys_with_unicode_escapes(spark):
    payload = (
        body(make_roadway("MID", TIME, item("CODE", 7)))
        .replace('"MID"', "1.50")
        .replace('"CODE"', "2.50")
    )
    escaped = payload.replace('"mid"', r'"\u006Did"').replace('"PC"', r'"\u0050\u0043"')
    assert rows(valid_readings(snapshots(spark, [escaped])), "mid", "pc") == [
        ("1.50", "2.50")
    ]


def test_handles_json_like_strings_and_duplicate_keys(spark):
    json_like_mid = '"PC": 1.50, {"mid":2e3}'
    payload = body(make_roadway(json_like_mid, TIME, item(KNOWN, 7))).replace(
        '"SP": 7', '"SP": "old", "SP": 7'
    )
    assert rows(valid_readings(snapshots(spark, [payload])), "mid", "speed") == [
        (json_like_mid, 7.0)
    ]


def test_bbox_filter_includes_boundary_points(spark):
    points_df = load_tmc_catalog(spark)
    assert rows(
        filter_bbox(points_df, "48.1598,11.5474;48.1595,11.56305"), "tmc_code"
    ) == [(27944,), (27960,)]
    assert filter_bbox(points_df, "48.1597,11.5475;48.1596,11.563").isEmpty()
