"""Tests for the binary wire format. The corrupt messages used here are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from roadpulse.functions.wire import pack_batch, unpack_batch
from roadpulse.operators.events import (
    decode_events,
    decode_messages,
    encode_events,
    events_to_tsv,
)
from roadpulse.schemas import EVENT_FIELDS
from tests.builders import make_arrow_table, frame, ms, payload, varint
from tests.support import rows

EVENT_SCHEMA = (
    "mid string, ts_ms bigint, lon double, lat double, speed double, tmc_code bigint"
)
SAMPLE_EVENT = ("m1", 1704103260000, 11.56305, 48.1598, 30.0, 27944)

# Events mapped to the hex bytes produced by the Apache Avro reference encoder.
EXPECTED_HEX_ENCODINGS = {
    SAMPLE_EVENT: "046d31c0bdc1c798638e06f016482027404df38e53741448400000000000003e40d0b403",
    ("", 0, 0.0, 0.0, 0.0, 0): "00" * 27,
    (
        "ü",
        -1,
        -0.5,
        1.0,
        -1.0,
        -1,
    ): "04c3bc01000000000000e0bf000000000000f03f000000000000f0bf01",
}

longs = st.integers(-(2**63), 2**63 - 1)
doubles = st.floats(allow_nan=False)
event_lists = st.lists(
    st.tuples(st.text(max_size=200), longs, doubles, doubles, doubles, longs)
)


def test_events_encode_to_expected_bytes_and_round_trip(spark):
    encoded_df = encode_events(frame(spark, EVENT_SCHEMA, EXPECTED_HEX_ENCODINGS))
    assert [row.payload.hex() for row in encoded_df.collect()] == list(
        EXPECTED_HEX_ENCODINGS.values()
    )
    assert rows(decode_events(encoded_df)) == sorted(EXPECTED_HEX_ENCODINGS)


@settings(deadline=None)
@given(event_lists)
def test_batch_encoding_matches_per_event_encoding(events):
    assert pack_batch(
        *[c.combine_chunks() for c in make_arrow_table(EVENT_SCHEMA, events)]
    ).to_pylist() == [payload(*event) for event in events]


@settings(deadline=None)
@given(event_lists, st.binary(max_size=5))
def test_decoding_inverts_encoding_and_ignores_trailing_bytes(events, trailing_bytes):
    messages = [payload(*event) + trailing_bytes for event in events]
    sliced = pa.array([b"another batch", *messages], pa.binary())[1:]
    for event, message, decoded in zip(
        events, messages, unpack_batch(sliced).to_pylist(), strict=True
    ):
        decoded["mid"] = message[decoded["mid_start"] :][
            : decoded["mid_length"]
        ].decode()
        assert (
            decoded["framing_fault"],
            *[decoded[name] for name in EVENT_FIELDS],
        ) == (0, *event)


@settings(deadline=None)
@given(st.lists(st.none() | st.binary(max_size=60)))
def test_framing_fault_is_independent_of_other_messages_in_batch(messages):
    expected = [
        unpack_batch(pa.array([message], pa.binary())).field("framing_fault")[0].as_py()
        for message in messages
    ]
    assert (
        unpack_batch(pa.array(messages, pa.binary())).field("framing_fault").to_pylist()
        == expected
    )


def test_decoding_reports_reason_for_each_corruption_type(spark):
    valid_payload = payload(*SAMPLE_EVENT)
    cases = [
        (valid_payload[:length], "ends early") for length in range(len(valid_payload))
    ] + [
        (None, "no payload"),
        (varint(-1) + valid_payload[3:], "negative length"),
        (varint(2**63 - 1) + valid_payload[1:], "ends early"),
        (valid_payload[:-3] + b"\x80" * 9 + b"\x02", "varint beyond 64 bits"),
        (valid_payload[:-3] + b"\x80" * 10 + b"\x00", "varint beyond 64 bits"),
        (b"\x06\xed\xa0\x80" + valid_payload[3:], "invalid UTF-8"),
        (b"\x04\xc0\xaf" + valid_payload[3:], "invalid UTF-8"),
        (payload("m", 0, float("nan"), 0, 0, 1), "double not finite"),
        (payload("m", 0, 0, 0, float("-inf"), 1), "double not finite"),
        (
            payload("m", ms("0001-01-01") - 1, 0, 0, 0, 1),
            "time outside the years 1 to 9999",
        ),
        (
            payload("m", ms("9999-12-31 23:59:59.999") + 1, 0, 0, 0, 1),
            "time outside the years 1 to 9999",
        ),
        (payload("m", ms("9999-12-31 23:59:59.999"), 500, -500, 1e300, -(2**63)), None),
    ]
    for row in decode_messages(
        frame(spark, "payload binary, expected string", cases)
    ).collect():
        assert row.reason == row.expected
        assert {row[name] is None for name in EVENT_FIELDS} == {
            row.expected is not None
        }


def test_strict_decoding_fails_on_a_corrupt_message(spark):
    log_df = frame(
        spark,
        "message_id bigint, payload binary",
        [(1, payload(*SAMPLE_EVENT)), (2, payload(*SAMPLE_EVENT)[:10])],
    )
    assert decode_events(log_df).count() == 1
    with pytest.raises(PySparkException, match="message 2 is corrupt: ends early"):
        decode_events(log_df, strict=True).count()


def test_encoding_rejects_event_with_null_field():
    with pytest.raises(ValueError, match="null field"):
        pack_batch(
            *[
                c.combine_chunks()
                for c in make_arrow_table(EVENT_SCHEMA, [("m", 0, 0.0, None, 0.0, 1)])
            ]
        )


def test_tsv_line_has_fields_in_wire_order(spark):
    lines_df = events_to_tsv(frame(spark, EVENT_SCHEMA, [SAMPLE_EVENT]))
    assert rows(lines_df) == [("m1\t1704103260000\t11.56305\t48.1598\t30.0\t27944",)]
