"""Builders for small test inputs: snapshots, messages, events, time series and complete data folders."""

import json
import struct
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.clock import as_utc
from roadpulse.schemas import TABLES

SERIES_SCHEMA = (
    "tmc_code bigint, window_end timestamp, lat double, lon double, speed double"
)
POINTS_SCHEMA = "tmc_code bigint, lat double, lon double"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 1 January 2024."""
    return as_utc(text if "-" in text else f"2024-01-01 {text}")


def ms(time: str | datetime) -> int:
    """Convert a timestamp to epoch milliseconds."""
    return (
        (at(time) if isinstance(time, str) else time) - at("1970-01-01")
    ) // timedelta(milliseconds=1)


def make_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    pa_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, record, strict=True)) for record in records],
        pa_schema,
    )


def frame(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet_file(path: Path, schema: str, records: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all standard tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def item(code, *speeds) -> dict:
    return {"TMC": {"PC": code}, "CF": [{"SP": speed} for speed in speeds]}


def make_roadway(mid, time, *items) -> dict:
    return {"mid": mid, "PBT": time, "FIS": [{"FI": list(items)}]}


def body(*roadways) -> str:
    return json.dumps({"RWS": [{"RW": list(roadways)}]})


def varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def payload(
    mid: str, ts_ms: int, lon: float, lat: float, speed: float, tmc_code: int
) -> bytes:
    """Serialize an event to a binary message payload, field by field."""
    mid_bytes = mid.encode()
    return (
        varint(len(mid_bytes))
        + mid_bytes
        + varint(ts_ms)
        + struct.pack("<3d", lon, lat, speed)
        + varint(tmc_code)
    )


def event(
    event_id: int,
    time: str,
    speed: float,
    code: int = 1,
    mid: str = "m",
    point=(48.0, 11.0),
) -> tuple:
    """Build an event table row. ``event_id`` determines the arrival order."""
    arrived_at = at("12:00") + timedelta(seconds=event_id)
    return event_id, arrived_at, mid, ms(time), point[1], point[0], float(speed), code


def message(row: tuple) -> tuple:
    """Convert a row from :func:`event` to an event log row."""
    event_id, arrived_at, *fields = row
    return event_id, 0, event_id, arrived_at, payload(*fields)


def samples(
    code: int, first_window_end: str, speeds: Iterable[float | None], point=(48.0, 11.0)
) -> list[tuple]:
    """Build :data:`SERIES_SCHEMA` rows at five-minute intervals. A speed of None marks a missing window."""
    windows = (
        (at(first_window_end) + timedelta(minutes=5 * step), speed)
        for step, speed in enumerate(speeds)
    )
    return [
        (code, window_end, *point, float(speed))
        for window_end, speed in windows
        if speed is not None
    ]


def documents(series: Iterable[tuple]) -> list[tuple]:
    """Convert :data:`SERIES_SCHEMA` rows to text documents."""
    return [
        (doc_id, code, f"{lat},{lon}", speed, window_end.isoformat())
        for doc_id, (code, window_end, lat, lon, speed) in enumerate(series)
    ]


# The third event is older than the watermark but its window is still open; the fifth arrives after its window closes.
OUT_OF_ORDER_EVENTS = [
    event(1, "10:01", 10),
    event(2, "10:05:30", 40),
    event(3, "10:02", 20),
    event(4, "10:06", 50, code=2),
    event(5, "10:03", 90),
    event(6, "10:11", 60, code=2),
]
