"""Strict string parsing and formatting.

Spark's casts trim whitespace and accept ``NaN``, ``1d`` or a timestamp without an offset. That is too lenient
for feed and index data, so each parser validates the format and returns null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    lower,
    regexp_replace,
    substring,
    timestamp_seconds,
    when,
)

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Fast path for the common case: any number matching this pattern is finite.
_SHORT_NUMBER_PATTERN = r"[0-9]{1,18}(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?::?\d\d)?)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent into a finite double."""
    value = text.try_cast("double")
    is_finite = F.abs(value) < float("inf")
    return when(
        is_full_match(text, _SHORT_NUMBER_PATTERN)
        | (is_full_match(text, NUMBER_PATTERN) & is_finite),
        value,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a signed ``hh``, ``hhmm`` or ``hh:mm`` offset."""
    # Offset parsing dominates the cost of a cast, so skip it for the common UTC suffixes.
    since_epoch = substring(text, 1, 19).try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    utc_ts = timestamp_seconds(since_epoch.cast("bigint"))
    parsed_ts = when(text.endswith("+0000") | text.endswith("Z"), utc_ts).otherwise(
        text.try_cast("timestamp")
    )
    return when(is_full_match(text, TIMESTAMP_PATTERN), parsed_ts)


def parse_code(text: Column) -> Column:
    """Parse a 64-bit integer that round-trips to exactly ``text``; ``"0123"`` and ``"123 "`` return null."""
    code = text.try_cast("bigint")
    return when(code.cast("string") == text, code)


def print_double(value: Column) -> Column:
    """Format ``value`` as the shortest decimal that round-trips: ``7.0``, ``46.3529``, ``5.0E-4``, ``1.25E7``.

    Before Java 19, a cast emits extra digits for some values in scientific notation (2e23 becomes
    ``1.9999999999999998E23``), so shorter representations are tried first in that range.
    """
    is_fixed_notation = (value == 0) | ((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7))
    candidates = [
        format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16, 17)
    ]
    shortest = coalesce(
        *[
            when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        ]
    )
    trimmed = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
    return when(is_fixed_notation, value.cast("string")).otherwise(trimmed)


def format_hex(payload: Column) -> Column:
    """Format bytes as a lowercase hex string."""
    return lower(F.hex(payload))
