"""Pure-Python readers and reference implementations for queries that SQL cannot express."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from operator import attrgetter
from typing import NamedTuple

import pyarrow.parquet as pq

from gaugeline.sources.tables import EVENT_ORDER, READINGS


class Reading(NamedTuple):
    """One row of the readings table."""

    seq: int
    sensor_id: str | None
    event_ms: int | None
    temperature: float | None
    arrival_ms: int

    @property
    def celsius(self) -> float:
        """The temperature in Celsius."""
        return (self.temperature - 32) * (5.0 / 9.0)


def all_readings(data_dir: str) -> list[Reading]:
    """Return all readings in arrival order."""
    return sorted(
        Reading(**row) for row in pq.read_table(READINGS.location(data_dir)).to_pylist()
    )


def readings(data_dir: str) -> list[Reading]:
    """Return the valid readings (no nulls, finite temperature) in arrival order."""
    return [
        r
        for r in all_readings(data_dir)
        if None not in r and math.isfinite(r.temperature)
    ]


def readings_by_sensor(
    data_dir: str, order_by: Sequence[str] = EVENT_ORDER
) -> dict[str, list[Reading]]:
    """Return the valid readings grouped by sensor and sorted by `order_by`."""
    by_sensor = defaultdict(list)
    for reading in sorted(readings(data_dir), key=attrgetter(*order_by)):
        by_sensor[reading.sensor_id].append(reading)
    return by_sensor


def end_of_window(time_ms: int, size_ms: int) -> int:
    """Return the exclusive end of the epoch-aligned window containing `time_ms`."""
    return (time_ms // size_ms + 1) * size_ms


def smoothed(history: Sequence[Reading]) -> Iterator[tuple]:
    """Yield the exponentially smoothed time and temperature for each of one sensor's readings."""
    time_ms = celsius = None
    for reading in history:
        if time_ms is None:
            time_ms = reading.event_ms
            celsius = reading.celsius
        else:
            time_ms = math.trunc(Fraction(time_ms + reading.event_ms, 2))
            celsius = (celsius + reading.celsius) / 2
        yield reading.seq, reading.sensor_id, time_ms, celsius


def followed(history: Sequence[Reading]) -> Iterator[tuple]:
    """Yield the slew-rate-limited temperature for each of one sensor's readings."""
    limited_temp = history[0].temperature
    for reading in history:
        limited_temp = sorted(
            [limited_temp - 1.5, reading.temperature, limited_temp + 1.5]
        )[1]
        yield reading.seq, reading.sensor_id, limited_temp
