"""Generate a small edge-case dataset. All records, including the corrupted ones, are synthetic.

Covers locations on the antimeridian, at a pole and on the equator; TMC codes with identical coordinates; skewed
keys (one code, feed and timestamp each account for about a third of their table); timestamps before 1970 or not
aligned to five minutes; ties in every sort order; and every kind of malformed snapshot, message, document and
bounding box.
"""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

from tests.builders import (
    at,
    item,
    ms,
    payload,
    make_roadway,
    varint,
    write_data_folder,
)

HOT_CODE = 7
_TOWN_COORDINATES = [(46.35, -0.82), (-12.0, 179.999), (89.996, 30.0), (0.0, 0.0)]
_MIDS = ["a", "A", "a ", "", "é", "é", "tab\there", "line\nbreak", "🚧" * 40, "12"]
_INVALID_POINTS = [(None, 1.0), (1.0, None), (90.5, 0.0), (0.0, -180.5)]
_WRONG_TYPE_VALUES = [None, True, 5, "text", [], [3], {}]
_INVALID_TIMESTAMPS = [
    "2025-03-21T08:00:00",
    "2025-03-21T08:00:00.5Z",
    "2025-02-30T08:00:00Z",
    "2025-03-21T24:00:00Z",
    "2025-03-21T08:00:00+18:01",
    "2025-03-21T08:00:00Z\n",
    " 2025-03-21T08:00:00Z",
]
_INVALID_NUMBERS = ["fast", "1,5", " 5", "5.", ".5", "1e999", "NaN", "5d", "٥", ""]
_INVALID_BOXES = [
    None,
    "",
    "1,2",
    "1;2;3;4",
    "1,2;3,east",
    "91,0;0,0",
    "0,0;0,181",
    "1,2;3,4;5,6",
    "1,2;3,\t4",
]


def write_edge_case_folder(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    locations = _generate_locations(rng)
    return write_data_folder(
        data_dir,
        tmc_catalog=_generate_catalog(rng, locations),
        tmc_edits=_generate_edits(rng, locations),
        feed_boxes=enumerate(_generate_boxes(rng, locations)),
        flow_snapshots=_generate_snapshots(rng, locations),
        event_log=_generate_messages(rng, locations),
        speed_events=_generate_events(rng, locations, "2025-03-19"),
        speed_docs=_generate_documents(rng, locations),
        map_requests=_generate_requests(rng, locations),
        city_docs=_generate_documents(rng, locations),
        **generate_city_tables(rng),
    )


def generate_city_tables(rng: random.Random, side: int = 6) -> dict[str, list[tuple]]:
    """Generate a grid with missing, one-way, duplicate and invalid links, and adjacent, overlapping or invalid reports."""
    node_pairs = [
        (a, a + step)
        for a in range(side * side)
        for step in (1, side)
        if (a + step) % side or step > 1
    ]
    links = [
        (*endpoints, rng.choice([80.0, 100.0, 900.0]), 50.0)
        for a, b in node_pairs
        for endpoints in ((a, b), (b, a))
    ]
    links = rng.choices(links, k=int(1.6 * len(links)))
    links += [
        (7, 7, 1.0, 50.0),
        (7, 30, 0.0, 50.0),
        (7, 30, 1.0, -5.0),
        (7, None, 1.0, 50.0),
        (30, 7, None, 50.0),
    ]
    times = [
        at("2025-03-03 10:00") + timedelta(minutes=10 * step) for step in range(12)
    ]
    start_indices = [rng.randrange(10) for _ in range(side * side)]
    reports = [
        (rng.randrange(side * side), times[i], times[i + rng.randrange(3)], "closure")
        for i in start_indices
    ]
    reports += [
        (8, times[0], times[11], report_type)
        for report_type in ("accident", "Closure", None)
    ]
    reports += [
        reports[0],
        (9, times[5], times[1], "closure"),
        (9, None, times[9], "closure"),
        (999, *reports[0][1:]),
    ]
    report_rows = [(report_id, *report) for report_id, report in enumerate(reports)]
    return {
        "city_links": [(i, *link) for i, link in enumerate(links)],
        "city_reports": report_rows + report_rows[:3],
    }


def _generate_locations(rng: random.Random) -> dict[int, tuple[float, float]]:
    locations = {}
    for code in range(-4, 28):
        lat, lon = _TOWN_COORDINATES[(code + 4) // 8]
        lon += rng.uniform(-150, 150) if lat > 89 else rng.uniform(-0.006, 0.006)
        locations[code] = round(lat + rng.uniform(-0.004, 0.004), 5), round(
            (lon + 180) % 360 - 180, 5
        )
    locations |= dict.fromkeys(range(30, 36), locations[0])
    return locations | {
        40: (90.0, 180.0),
        41: (-90.0, -180.0),
        42: (0.0005, -1e-17),
        2**63 - 1: (45.0, 90.0),
    }


def _generate_catalog(rng: random.Random, locations: dict) -> list[tuple]:
    known_codes = [code for code in locations if code % 9 != 3]
    entries = [(code, 10.0, 10.0) for code in rng.sample(known_codes, 8)] + [
        (code, *locations[code]) for code in known_codes
    ]
    entries += [
        (rng.choice(list(locations)), *point) for point in _INVALID_POINTS * 3
    ] + [(0, *locations[0])]
    return _shuffled(
        rng, [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    )


def _generate_edits(rng: random.Random, locations: dict) -> list[tuple]:
    edits = []
    for edit_id in range(150):
        code = _sample_tmc_code(rng, locations)
        point = rng.choice(
            [
                locations[code],
                locations[code],
                (1.0, 2.0),
                (1.0, 3.0),
                rng.choice(_INVALID_POINTS),
            ]
        )
        offset_minutes = rng.choice(
            [rng.randrange(-30, 40), rng.randrange(-3000, 3000)]
        )
        edits.append(
            (
                edit_id,
                at("2025-03-19 08:00") + timedelta(minutes=offset_minutes),
                code,
                *point,
            )
        )
    return _shuffled(rng, edits + rng.sample(edits, 20))


def _generate_boxes(rng: random.Random, locations: dict) -> list[str | None]:
    points = list(locations.values())
    boxes = ["-90,-180;90,180", " 1e1 , +10 ; -0.0 , 2E1 ", *_INVALID_BOXES]
    for _ in range(25):
        corner_index = rng.randrange(len(points) - 3)
        boxes.append(
            "{},{};{},{}".format(
                *points[corner_index], *points[corner_index + rng.randrange(4)]
            )
        )
    return boxes + boxes[-3:]


def _generate_requests(rng: random.Random, locations: dict) -> list[tuple]:
    def sample_time_bound():
        offset = timedelta(days=rng.randrange(15), minutes=5 * rng.randrange(-6, 6))
        return rng.choice([None, at("2025-03-03") + offset])

    map_views = [
        (
            box,
            sample_time_bound(),
            sample_time_bound(),
            rng.choice([None, 0, 13, *range(1, 13)]),
        )
        for box in _generate_boxes(rng, locations) * 3
    ]
    requests = [
        (request_id, *map_view)
        for request_id, map_view in enumerate(map_views + map_views[:30])
    ]
    return requests + requests[:10]


def _generate_snapshots(rng: random.Random, locations: dict) -> list[tuple]:
    roads = [
        (mid, [rng.randrange(-4, 12) for _ in range(rng.randrange(2, 7))])
        for mid in _MIDS
    ]
    roads += [
        ("ring", [-4, -3, -2, -1, 0, 30, 31, 1, 2, -4]),
        (12, [0, 3, 99, 1, 2**63 - 1]),
        ("none", []),
    ]
    snapshots, body = [], None
    for snapshot_id in rng.sample(range(160), 160):
        fetched_at = at("2025-03-21 23:40") + timedelta(
            minutes=rng.randrange(40), microseconds=rng.choice([0, 1, 999])
        )
        if rng.random() > 0.15:
            roadways = [
                _generate_roadway(rng, mid, codes, fetched_at)
                for mid, codes in rng.sample(roads, 3)
            ]
            body = _generate_body(
                rng,
                {
                    "RWS": [
                        {"RW": roadways[:2]},
                        {"RW": roadways[2:], "note": '"PC": 1.50'},
                    ]
                },
            )
        snapshots.append(
            (
                snapshot_id,
                rng.choice([1, rng.randrange(30), rng.randrange(30)]),
                fetched_at,
                body,
            )
        )
    return snapshots


def _generate_roadway(rng: random.Random, mid, codes: list[int], fetched_at) -> dict:
    def sample_raw_code(code: int):
        malformed_codes = [f"0{code}", f"{code} ", f"+{code}", "n/a", float(code % 100)]
        return rng.choice([code] * 12 + [str(code)] * 2 + malformed_codes)

    def sample_raw_speed():
        return rng.choice(
            [_sample_speed(rng)] * 12
            + [str(_sample_speed(rng)), "+1e1", 25, rng.choice(_INVALID_NUMBERS)]
        )

    timestamp = _format_timestamp_randomly(
        rng,
        fetched_at.replace(microsecond=0)
        - timedelta(seconds=rng.choice([0, 1, 59, 4000])),
    )
    items = [
        item(
            sample_raw_code(code),
            *[sample_raw_speed() for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))],
        )
        for code in codes
    ]
    return make_roadway(
        mid,
        timestamp if rng.random() > 0.04 else rng.choice(_INVALID_TIMESTAMPS),
        *items,
    )


def _generate_body(rng: random.Random, root: dict) -> str | None:
    for _ in range(rng.choice([0, 0, 1, 3])):
        parent, key = root, "RWS"
        while key in _keys(parent) and _keys(parent[key]) and rng.random() > 0.12:
            parent, key = parent[key], rng.choice(_keys(parent[key]))
        parent[key] = rng.choice(json.loads(json.dumps(_WRONG_TYPE_VALUES)))
        if isinstance(parent, dict) and rng.random() < 0.3:
            parent[key.swapcase()] = parent.pop(key)
    body = json.dumps(
        root, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [
        None,
        "",
        body[:-7],
        body + " x",
        body + body,
        f"[{body}]",
        "null",
        "<html>",
        body.replace('"', "'"),
    ]
    return body if rng.random() > 0.12 else rng.choice(malformed_bodies)


def _keys(node) -> list:
    return (
        list(node)
        if isinstance(node, dict)
        else list(range(len(node))) if isinstance(node, list) else []
    )


def _generate_events(
    rng: random.Random, locations: dict, start_date: str
) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(-100, 2900), 3000):
        base_time = at(start_date) + timedelta(minutes=rng.choice([490, 990, 1930]))
        arrived_at = base_time + timedelta(
            seconds=rng.choice(
                [0, 30 * rng.randrange(-40, 41), rng.randrange(-1200, 1200)]
            )
        )
        ts_ms = ms(arrived_at) - 1000 * rng.choice(
            [0, 0, 0, 30, 60, 60, 120, 300, 360, 900, 4000]
        )
        if rng.random() < 0.02:
            ts_ms = rng.choice(
                [0, -1000, -300_000, -421_000, ms("0001-01-01"), ms("1582-10-10")]
            )
        code = _sample_tmc_code(rng, locations)
        lat, lon = rng.choice(
            [locations[code]] * 8 + [(1.0, 2.0), (123.0, 1.25e7), (2e23, -5e-4)]
        )
        mid = (
            rng.choice(_MIDS)
            if code == HOT_CODE
            else f"road {(code + rng.randrange(2) * (code < 20)) // 2}"
        )
        events.append(
            (event_id, arrived_at, mid, ts_ms, lon, lat, _sample_speed(rng), code)
        )
    # The final watermark falls exactly on the end of a window.
    last_event_time = at(start_date) + timedelta(minutes=1951)
    return [
        *events,
        (5000, last_event_time, "last", ms(last_event_time), 1.0, 1.0, 99.0, 500),
    ]


def _generate_messages(rng: random.Random, locations: dict) -> list[tuple]:
    messages, offsets = [], {0: -70, 1: 0, 2: 2**40}
    for message_id, arrived_at, mid, ts_ms, lon, lat, speed, code in _generate_events(
        rng, locations, "2025-03-17"
    ):
        valid_payload = payload(mid, ts_ms, lon, lat, speed, code)
        corrupted_payloads = [
            None,
            b"",
            valid_payload[: rng.randrange(len(valid_payload))],
            valid_payload + b"\xff\x00",
            varint(-3) + valid_payload[1:],
            varint(2**62) + valid_payload[1:],
            b"\x04\xc3\x28" + payload("", ts_ms, lon, lat, speed, code)[1:],
            payload(mid, ts_ms, lon, lat, speed, 0)[:-1] + b"\xff" * 9 + b"\x02",
            payload(mid, ts_ms, lon, float("nan"), speed, code),
            payload(mid, ts_ms, lon, lat, float("-inf"), code),
            payload(
                mid, rng.choice([2**62, ms("0001-01-01") - 1]), lon, lat, speed, code
            ),
            payload(mid, ts_ms + 999, lon, lat, speed, code),
        ]
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [0, 2, 64, 200])
        message_payload = (
            valid_payload
            if rng.random() > 0.08 or mid == "last"
            else rng.choice(corrupted_payloads)
        )
        messages.append(
            (message_id, partition, offsets[partition], arrived_at, message_payload)
        )
    return messages


def _generate_documents(rng: random.Random, locations: dict) -> list[tuple]:
    documents = []
    start_times = [
        at("2025-03-02 23:20") + timedelta(days=day) for day in range(14)
    ] + [at("2025-03-17 07:40")]
    for code in [HOT_CODE, 0, 30, *rng.sample(list(locations), 18)]:
        speed = 50.0
        for start in rng.sample(start_times, rng.choice([1, 8, 15])) + [
            at("1969-12-31 23:30")
        ] * (code == 0):
            for step in range(320 if code == HOT_CODE and start.day < 6 else 16):
                speed = (
                    33.3
                    if code == 30
                    else rng.choice(
                        [speed, speed, _sample_speed(rng), round(speed * 0.9 + 1, 3)]
                    )
                )
                window_end = start + timedelta(
                    minutes=5 * step, seconds=rng.choice([0] * 30 + [1, 150])
                )
                for copy_index in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    point = locations[code] if rng.random() > 0.03 else locations[1]
                    documents.append(
                        [
                            code,
                            "{},{}".format(*point),
                            speed + copy_index // 2,
                            _format_timestamp_randomly(rng, window_end),
                        ]
                    )
    invalid_values_by_column = [
        [None],
        [None, "1.0", "1,2,3", "1, 2", "91,0", "1,east", "NaN,1"],
        [None],
        [None, *_INVALID_TIMESTAMPS],
    ]
    for document in rng.sample(documents, 80):
        column_index = rng.randrange(4)
        document[column_index] = rng.choice(invalid_values_by_column[column_index])
    documents += [
        [600, None, 1.0, "2025-03-05T00:00:00Z"],
        [-(2**63), "90,180", 5.0, "9999-12-31T23:59:59Z"],
        [-(2**63), "-0.0,-0.0", 1e15, "0001-01-01T00:00:00Z"],
    ]
    return _shuffled(
        rng, [(doc_id, *document) for doc_id, document in enumerate(documents)]
    )


def _sample_tmc_code(rng: random.Random, locations: dict) -> int:
    return HOT_CODE if rng.random() < 0.34 else rng.choice(list(locations))


def _sample_speed(rng: random.Random) -> float:
    typical_speeds = [
        round(rng.uniform(0, 20), 2),
        round(rng.uniform(20, 140), 2),
        round(rng.uniform(20, 140), 2),
    ]
    return rng.choice(typical_speeds * 3 + [-1.0, 0.0, 20.0, 130.0, 0.0004])


def _format_timestamp_randomly(rng: random.Random, timestamp) -> str:
    iso_text = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([0, 0, 120, -330, 1080])))
    ).isoformat()
    return rng.choice(
        [
            iso_text,
            iso_text[:-3] + iso_text[-2:],
            iso_text.removesuffix(":00"),
            iso_text.replace("+00:00", "Z"),
        ]
    )


def _shuffled(rng: random.Random, records: list) -> list:
    return rng.sample(records, len(records))
