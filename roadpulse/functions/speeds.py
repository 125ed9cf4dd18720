"""Slow-traffic and travel time expressions for speeds in km/h."""

from pyspark.sql import Column

SLOW_KMH = 20


def is_slow(speed: Column) -> Column:
    """Check whether traffic is stopped or slow. Negative speeds mark missing measurements and are not slow."""
    return (speed >= 0) & (speed < SLOW_KMH)


def travel_seconds(length_m: Column, speed: Column) -> Column:
    """Return the travel time in seconds over ``length_m``. The speed must be positive."""
    return 3.6 * length_m / speed
