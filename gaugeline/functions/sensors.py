"""Column expressions for sensor ids and temperatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    pmod,
    regexp_extract_all,
)

from gaugeline.functions.columns import ColumnLike, as_column
from gaugeline.functions.text import format_double
from gaugeline.functions.time import floor_div

# Sensor number = gateway number * SLOTS_PER_GATEWAY + slot.
SLOTS_PER_GATEWAY = 10

# Format string for a reading: sensor id, timestamp and temperature.
READING_FORMAT = "SensorReading{id='%s', timestamp=%s, temperature=%s}"


def to_celsius(fahrenheit: ColumnLike = "temperature") -> Column:
    """Convert Fahrenheit to Celsius."""
    return (as_column(fahrenheit) - 32.0) * (5.0 / 9.0)


def abs_change(value: ColumnLike, previous: ColumnLike) -> Column:
    """Return the absolute difference between two values."""
    return F.abs(as_column(value) - as_column(previous))


def sensor_number(sensor_id: ColumnLike = "sensor_id") -> Column:
    """Parse the id's second `_`-separated field as a 32-bit integer; null if missing or invalid."""
    matches = regexp_extract_all(sensor_id, lit(r"\A[^_]*_([+-]?[0-9]+)(?:_|\z)"))
    return get(matches, 0).try_cast("int")


def sensor_bucket(num_buckets: int, sensor_id: ColumnLike = "sensor_id") -> Column:
    """Return the sensor number modulo `num_buckets`, or 0 if the id has no number."""
    return pmod(coalesce(sensor_number(sensor_id), lit(0)), lit(num_buckets))


def gateway_number(sensor_id: ColumnLike = "sensor_id") -> Column:
    """Return the sensor's gateway number, or null if the id has no number."""
    return floor_div(sensor_number(sensor_id), SLOTS_PER_GATEWAY).cast("int")


def format_reading(
    sensor_id: ColumnLike = "sensor_id",
    time_ms: ColumnLike = "event_ms",
    temperature: ColumnLike = "temperature",
) -> Column:
    """Format a reading as a string. Missing values are rendered as `null`."""
    return format_string(READING_FORMAT, sensor_id, time_ms, format_double(temperature))
