"""Tests for parsing and formatting. The malformed lines and payloads are synthetic."""

import math
import random
import struct
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from gaugeline.functions.sensors import gateway_number, sensor_bucket, sensor_number
from gaugeline.functions.time import floor_div, utc_day, window_end
from gaugeline.operators.frames import from_rows
from gaugeline.plans.ingest.storage import export_printed_readings
from gaugeline.sources.csv import scan_csv
from gaugeline.sources.lines import parse_code_lines
from gaugeline.sources.tables import TOPIC_RECORDS
from tests.brute_force import all_readings
from tests.compare import assert_same_rows
from tests.made_up import write_tables


def printed(number):
    """Format a float with the fewest digits that round-trip, in decimal or scientific notation."""
    if number is None or not math.isfinite(number):
        return {"None": "null", "nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[
            str(number)
        ]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"


def test_export_formats_readings_as_text(spark, awkward_dir):
    def format_reading(reading):
        sensor_id, timestamp = (
            "null" if field is None else field for field in reading[1:3]
        )
        temperature = printed(reading.temperature)
        return (
            f"SensorReading{{id='{sensor_id}', timestamp={timestamp}, temperature={temperature}}}",
        )

    result = export_printed_readings(spark, awkward_dir)
    assert_same_rows(result, map(format_reading, all_readings(awkward_dir)))


def test_sensor_id_parsing(spark):
    cases = [
        ("sensor_37", 37, 1, 3),
        ("sensor_-7_annex", -7, 1, -1),
        ("_+010", 10, 2, 1),
        ("sensor_2147483648", None, 0, None),
        ("sensor_7 ", None, 0, None),
        ("sensor_7\n", None, 0, None),
        ("sensor__7", None, 0, None),
        ("7", None, 0, None),
    ]
    ids_df = from_rows(spark, [case[:1] for case in cases], "sensor_id string")
    result = ids_df.select(
        "sensor_id", sensor_number(), sensor_bucket(4), gateway_number()
    )
    assert_same_rows(result, cases)


def test_time_functions_floor_pre_epoch_timestamps(spark):
    cases = [(-1, 0, -1, date(1969, 12, 31)), (0, 30_000, 0, date(1970, 1, 1))]
    times_df = from_rows(spark, [case[:1] for case in cases], "ms bigint")
    result = times_df.select(
        "ms", window_end("ms", 30_000), floor_div("ms", 30_000), utc_day("ms")
    )
    assert_same_rows(result, cases)


def test_code_line_parsing(spark):
    cases = [
        ("a|1000", "ok", "a", 1000),
        ("a|-07||", "ok", "a", -7),
        ("|1000", "ok", "", 1000),
        ("a|1000||x", "extra_fields", "a", 1000),
        ("a", "invalid", None, None),
        ("a| 1000", "invalid", None, None),
    ]
    lines_df = from_rows(spark, [case[:1] for case in cases], "raw_line string")
    parsed_df = parse_code_lines(lines_df).select(
        "raw_line", "status", "code", "event_ms"
    )
    assert_same_rows(parsed_df, cases)
    assert parse_code_lines(lines_df.limit(4), strict=True).count() == 4
    with pytest.raises(PySparkException, match="invalid code line: a"):
        parse_code_lines(lines_df, strict=True).count()


def test_scan_csv_flags_bad_values_and_malformed_lines(spark, tmp_path):
    lines = ["id,name,price", '1,"a, ""b""",2.5', "", '2,"",', '3,c,"17,37"', "4,d"]
    (tmp_path / "prices.csv").write_bytes("\r\n".join(lines).encode())
    df = scan_csv(spark, str(tmp_path), "id int, name string, price decimal(6,2)")
    assert_same_rows(
        df.select("id", "name", "price", "problem"),
        [
            (1, 'a, "b"', Decimal("2.5"), None),
            (2, None, None, None),
            (3, "c", None, "bad_value"),
            (None, None, None, "malformed_line"),
        ],
    )
