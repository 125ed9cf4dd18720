"""Wire format of the event log: one headerless Avro record per event.

A message contains ``mid``, ``ts_ms``, ``lon``, ``lat``, ``speed`` and ``tmc_code``. Integers are zigzag varints,
doubles are 8 little-endian bytes, and the string is UTF-8 prefixed with its byte length. Encoding and decoding
are vectorized over Arrow batches, so they need no connector and never loop over rows in Python.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Message framing errors. ``unpack_event`` reports each as a 1-based index into this tuple.
FRAMING_ERRORS = ("ends early", "varint beyond 64 bits", "negative length")
_ENDS_EARLY = 1
_VARINT_TOO_LONG = 2
_NEGATIVE_LENGTH = 3

_MAX_VARINT_BYTES = 10
_DOUBLES_BYTES = 3 * 8
_UNPACKED_FIELDS = {
    "framing_fault": "tinyint",
    "mid_start": "int",
    "mid_length": "int",
    "ts_ms": "bigint",
    "lon": "double",
    "lat": "double",
    "speed": "double",
    "tmc_code": "bigint",
}


def pack_event(
    mid: Column,
    ts_ms: Column,
    lon: Column,
    lat: Column,
    speed: Column,
    tmc_code: Column,
) -> Column:
    """Encode an event as a binary message. All fields must be non-null."""
    doubles = [field.cast("double") for field in (lon, lat, speed)]
    return arrow_udf(pack_batch, "binary")(
        mid, ts_ms.cast("bigint"), *doubles, tmc_code.cast("bigint")
    )


def unpack_event(payload: Column) -> Column:
    """Decode a message into a struct of its numeric fields and the byte offset and length of ``mid``.

    The ``mid`` string is left for the JVM to extract. Decoded fields are valid only if ``framing_fault`` is 0.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _UNPACKED_FIELDS.items()
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every pushed-down filter.
    return arrow_udf(unpack_batch, schema).asNondeterministic()(payload)


def pack_batch(
    mid: pa.Array,
    ts_ms: pa.Array,
    lon: pa.Array,
    lat: pa.Array,
    speed: pa.Array,
    tmc_code: pa.Array,
) -> pa.Array:
    """Encode one Arrow batch of events for :func:`pack_event`."""
    if any(field.null_count for field in (mid, ts_ms, lon, lat, speed, tmc_code)):
        raise ValueError("an event with a null field cannot be encoded")
    mid_bytes = mid.cast(pa.binary())
    doubles = np.column_stack([lon, lat, speed]).astype("<f8").view(np.uint8).ravel()
    return pc.binary_join_element_wise(
        _encode_varints(pc.binary_length(mid_bytes)),
        mid_bytes,
        _encode_varints(ts_ms),
        _to_binary_array(doubles, np.full(len(mid), _DOUBLES_BYTES)),
        _encode_varints(tmc_code),
        b"",
    )


def unpack_batch(payloads: pa.Array) -> pa.Array:
    """Decode one Arrow batch of messages for :func:`unpack_event`."""
    cursor = _BatchCursor(payloads)
    mid_length = cursor.integers()
    cursor.reject(mid_length < 0, _NEGATIVE_LENGTH)
    mid_start = cursor.skip(mid_length) - cursor.start
    ts_ms = cursor.integers()
    lon, lat, speed = cursor.three_doubles()
    tmc_code = cursor.integers()
    mid_span = (mid_start.astype(np.int32), mid_length.astype(np.int32))
    fields = (cursor.fault, *mid_span, ts_ms, lon, lat, speed, tmc_code)
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields], names=list(_UNPACKED_FIELDS)
    )


class _BatchCursor:
    """Tracks a read offset for each message in a batch. An offset stops advancing at its message's first error."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad the buffer so reads of malformed messages at the end of the batch stay in bounds.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(_DOUBLES_BYTES, np.uint8)]
        )
        self.start = offsets[:-1]
        self.position = offsets[:-1]
        self.end = offsets[1:]
        self.fault = np.zeros(len(payloads), np.int8)

    def reject(self, is_invalid: np.ndarray, error_code: int) -> None:
        self.fault[is_invalid & (self.fault == 0)] = error_code

    def skip(self, n_bytes: np.ndarray | int) -> np.ndarray:
        """Advance by ``n_bytes`` and return the previous offsets."""
        self.reject(n_bytes > self.end - self.position, _ENDS_EARLY)
        prev_position = self.position
        self.position = prev_position + np.where(self.fault == 0, n_bytes, 0)
        return prev_position

    def integers(self) -> np.ndarray:
        zigzag = np.zeros(len(self.fault), np.uint64)
        has_more = self.fault == 0
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[self.skip(has_more)] * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << (7 * byte_index)
            if byte_index == _MAX_VARINT_BYTES - 1:
                self.reject(byte > 1, _VARINT_TOO_LONG)
            has_more = (byte > 0x7F) & (self.fault == 0)
            if not has_more.any():
                break
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def three_doubles(self) -> np.ndarray:
        byte_windows = np.lib.stride_tricks.sliding_window_view(
            self.data, _DOUBLES_BYTES
        )
        return byte_windows[self.skip(_DOUBLES_BYTES)].view("<f8").T


def _encode_varints(integers: pa.Array) -> pa.Array:
    values = integers.to_numpy().astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    encoded = (shifted.astype(np.uint8) & 0x7F) | ((shifted > 0x7F).view(np.uint8) << 7)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return _to_binary_array(encoded[byte_mask], byte_mask.sum(axis=1))


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
