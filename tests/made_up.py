"""Test input rows. All data is synthetic, including the corrupt lines and payloads."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.sources.tables import (
    CODE_LINES,
    INSPECTIONS,
    ORDER_LINES,
    ORDERS,
    RATES,
    READINGS,
    RULE_UPDATES,
    THRESHOLDS,
    TOPIC_RECORDS,
    Table,
)

Rows = Mapping[Table, Sequence[tuple]]

TABLES = (
    READINGS,
    THRESHOLDS,
    RULE_UPDATES,
    INSPECTIONS,
    CODE_LINES,
    TOPIC_RECORDS,
    RATES,
    ORDERS,
    ORDER_LINES,
)

# The baseline rows span midnight, which is also the history cutoff.
BASELINE_START_MS = HISTORY_END_MS - 100_000
BASELINE_END_MS = HISTORY_END_MS + 80_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def to_utc_datetime(time_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=time_ms)


def to_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of `table`."""
    fields = (field.split() for field in table.schema.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, *datasets: Rows, base: str | None = None) -> str:
    """Write all input tables to `data_dir`, prepending rows from the `base` directory if given."""
    for table in TABLES:
        rows = to_arrow_table(
            table, [row for dataset in datasets for row in dataset.get(table, ())]
        )
        if base is not None:
            rows = pa.concat_tables(
                [pq.read_table(table.location(base)).cast(rows.schema), rows]
            )
        pq.write_table(rows, table.location(str(data_dir)))
    return str(data_dir)


def add_row_numbers(rows: Sequence[tuple], first: int = 1) -> list[tuple]:
    """Prepend a sequence number to each row, starting at `first`."""
    return [(seq, *row) for seq, row in enumerate(rows, first)]


def baseline_rows() -> Rows:
    """Generate three minutes of feed data, each row arriving within 400 ms of its event time."""
    rng = random.Random(7)
    sensors = ["sensor_1"] * 8 + [
        "sensor_2",
        "sensor_3",
        "sensor_11",
        "sensor_12",
        "probe",
    ]

    def sample_times(count: int) -> list[int]:
        return sorted(
            rng.randrange(BASELINE_START_MS, BASELINE_END_MS, 50) for _ in range(count)
        )

    def simulate_arrivals(rows: list[tuple]) -> list[tuple]:
        rows_with_arrival = [(*row, row[1] + rng.randrange(0, 400, 50)) for row in rows]
        return add_row_numbers(sorted(rows_with_arrival, key=lambda row: row[-1]))

    def sample_temperature(time_ms: int) -> float:
        spike = rng.choice([0] * 30 + [12, -12])
        return round(48 + 12 * math.sin(time_ms / 7000) + rng.gauss(0, 1) + spike, 3)

    def make_payload(time_ms: int) -> str:
        timestamp = to_utc_datetime(time_ms).isoformat().replace("+00:00", "Z")
        text = rng.choice(["hello", "", None])
        return json.dumps(
            {"timestamp": timestamp, "user": rng.randrange(9), "message": text}
        )

    readings = [
        (rng.choice(sensors), ms, sample_temperature(ms)) for ms in sample_times(2600)
    ]
    readings += [("sensor_21", ms, sample_temperature(ms)) for ms in sample_times(6)]
    thresholds = [
        (rng.choice(sensors), ms, rng.choice([0.0, 8.0, 12.5]))
        for ms in sample_times(150)
    ]
    updates = [
        (rng.choice(sensors), rng.choice([0.0, -1.0, 1.0, 3.0]), ms)
        for ms in sample_times(60)
    ]
    five_hours = range(BASELINE_START_MS, BASELINE_START_MS + 18_000_000, 30_000)
    codes = [
        (f"{rng.choice('AAABC')}|{ms}",)
        for ms in sorted(rng.choices(five_hours, k=200))
    ]
    records = [
        (i, i % 2, to_utc_datetime(ms), make_payload(ms))
        for i, ms in enumerate(sample_times(200))
    ]
    currencies = ["Test Crown", "Test Crown", "Test Mark"]
    orders = [
        (
            i % 3,
            f"Shop {i % 3}",
            rng.choice(["FRANCE", "TALMIRA", None]),
            Decimal(i) / 8,
        )
        + (rng.choice(currencies), to_utc_datetime(ms))
        for i, ms in enumerate(sample_times(200))
    ]
    rates = [
        (rng.choice(currencies), rng.randrange(1, 500), to_utc_datetime(ms))
        for ms in sample_times(20)
    ]
    return {
        READINGS: simulate_arrivals(readings + rng.sample(readings, 40)),
        THRESHOLDS: simulate_arrivals(thresholds),
        RULE_UPDATES: add_row_numbers([("sensor_2", 2.0, None), *updates]),
        CODE_LINES: add_row_numbers(codes),
        TOPIC_RECORDS: sorted(records + records[::7]),
        ORDERS: add_row_numbers(orders),
        RATES: add_row_numbers(rates, first=10**6),
    }


def edge_case_rows() -> Rows:
    """Generate nulls, ties, boundary values, pre-epoch times, unusual IDs and many duplicates."""
    rng = random.Random(11)
    now = BASELINE_START_MS
    ids = [
        "",
        "Sensor_1",
        "sensor_1 ",
        "sensor_-7",
        "sensor_+12",
        "sensor_012_b",
        "sensor_",
        "é_3",
    ]
    ids += ["sensor_2147483648", "sensor_١", "～_5", "\U0001f321_5", "x" * 400, None]
    times = [
        -60_001,
        -30_001,
        -1_001,
        -1,
        0,
        1,
        999,
        1_000,
        2_000,
        3_001,
        33_001,
        63_002,
        None,
    ]
    values = [
        math.nan,
        math.inf,
        -math.inf,
        None,
        -999.0,
        -0.0,
        0.0,
        5.0,
        20.0,
        40.0,
        50.0,
        77.0,
    ]

    readings = [
        (s, ms, rng.choice(values), rng.choice([now, 5_000]))
        for s in ids
        for ms in times
    ]
    readings += [("sensor_1", ms, value, now) for ms in times for value in values]
    readings += [("sensor_1", now + 50_000, 77.0, now + 50_001)] * 4000
    readings += [("sensor_4", now + 1_000 * step, 60.0, now) for step in range(300)]
    readings += [
        ("sensor_5", now + 4_000_000 * step, 60.0 + step, now) for step in range(3)
    ]
    readings += [("sensor_6", -62_135_596_800_001, 1.0, now)]
    rng.shuffle(readings)

    thresholds = [
        (s, ms, rng.choice(values)) for s in [*ids, "unheard"] for ms in times[::2] * 2
    ]
    timestamps = [
        "1000",
        "+1000",
        "-1",
        "-3600001",
        "0",
        "3600000",
        "3601000",
        "3601001",
        "001",
    ]
    timestamps += [
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        " 1",
        "1 ",
        "1.0",
        "x",
        "",
        "١",
    ]
    lines = [f"{code}|{ts}" for code in ["", "a", "A", "é", "é"] for ts in timestamps]
    lines += ["", "a", "|", "||", "a|5|", "a|5|||", "a|5|x", "a|5||7", "a||5", "a|5\r"]
    lines += ["\ufeffa|1", "B\nC|2", "D|3\nE|4", "%0A%25|5"]
    return {
        READINGS: add_row_numbers(readings, first=-(10**6)),
        THRESHOLDS: add_row_numbers(
            [(*row, rng.choice([now, 5_000])) for row in thresholds], first=-999
        ),
        RULE_UPDATES: add_row_numbers(
            [(s, value, ms) for s, ms, value in thresholds], first=-999
        ),
        CODE_LINES: add_row_numbers([(line,) for line in lines], first=-999),
        TOPIC_RECORDS: [
            (offset, 99, to_utc_datetime(now), payload)
            for offset, payload in zip(
                [*range(-3, 9), *range(61, 70), *range(127, 999)], _PAYLOADS
            )
        ]
        * 2,
        RATES: [
            (-3, "Test Crown", 7, to_utc_datetime(now)),
            (-3, "Test Crown", 7, to_utc_datetime(now)),
            (-4, "Test Crown", 8, to_utc_datetime(now)),
            (-5, "Test Crown", None, to_utc_datetime(now + 1)),
            (-6, None, 9, to_utc_datetime(now)),
            (-7, "Huge", 2**63 - 1, to_utc_datetime(-1)),
        ],
        ORDERS: [
            (-1, None, None, "FRANCE", None, None, None),
            (-2, 5, "Nulls", "FRANCE", None, "Test Crown", to_utc_datetime(now)),
            (
                -3,
                6,
                "Edge",
                "FRANCE",
                Decimal("-1.0001"),
                "Test Crown",
                to_utc_datetime(now),
            ),
            (
                -4,
                6,
                "edge",
                "FRANCE ",
                Decimal(1),
                "Test Crown",
                to_utc_datetime(now - 1),
            ),
            (
                -5,
                7,
                "Big",
                "FRANCE",
                Decimal("99999999999999.9999"),
                "Huge",
                to_utc_datetime(0),
            ),
        ],
        ORDER_LINES: add_row_numbers(
            [("odd file.csv", line) for line in _ORDER_LINES], first=-999
        ),
    }


_PAYLOADS = [
    None,
    "",
    "null",
    "9",
    "[]",
    '[{"user":1}]',
    "{}",
    ' {"user":1}\n',
    '{"user":1} trailing',
    '{"user":1},{"user":2}',
    '{"user":1}]',
    "{'user':1}",
    '{"user":"1"}',
    '{"user":1.0}',
    '{"user":true}',
    '{"user":9223372036854775808}',
    '{"user":-9223372036854775808,"User":"x"}',
    '{"timestamp":1709683200000}',
    '{"timestamp":""}',
    '{"timestamp":"2024-02-30T00:00:00Z"}',
    '{"timestamp":"2024-03-04T24:00:00Z"}',
    '{"timestamp":"2024-03-04 05:06:07"}',
    '{"timestamp":"2024-03-04T05:06:07+01:00"}',
    '{"timestamp":"1969-12-31T23:59:59.999Z","user":3,"message":""}',
    '{"timestamp":"2024-03-04T05:06:59.999999999Z","user":3}',
    '{"timestamp":null,"user":null,"message":null}',
    '{"message":{"b": [1, "é"], "a": null}}',
    '{"message":"line\\nbreak \\u00e9 \\"quoted\\""}',
]

_ORDER_LINES = [
    "order_id,c_id,c_name,c_country,revenue,currency,ordered_at",
    "",
    "-1,,,,,,",
    '-3,"7","A ""B"", C",""," 1",x,',
    '"-3","7","A ""B"", C","","+1.5",x,"1969-12-31 23:59:59"',
    "-4,1, padded ,FRANCE,.5,x,2024-03-09 00:00:00",
    "-4,1,later,FRANCE,5.,x,2024-02-29 00:00:00",
    '-20,1,stray"quote,FRANCE,1,x,',
    '-21,1,"unclosed,FRANCE,1,x,',
    '-22,1,"closed"early,FRANCE,1,x,',
    '-23,1,a,b,"17,37",x,',
    "-24,1,a,b,1.23456,x,",
    "-25,1,a,b,123456789012345,x,",
    "-26,1,a,b,1e3,x,",
    "-27,1,a,b,1,x,2023-02-29 00:00:00",
    "-28,1,a,b,1,x,2024-03-04",
    "-29,9223372036854775808,a,b,1,x,",
    "-30,1,a,b,1,x",
    "-31,1,a,b,1,x,,",
    '-33,7,"two\nlines",FRANCE,1,x,',
    ",1,a,b,1,x,",
    '-32,1,"' + 'long "" name ' * 3000 + '",b,99999999999999.9999,x,',
]
