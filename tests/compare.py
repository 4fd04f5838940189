"""Helpers for comparing results regardless of row order, with a tolerance for floats."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Expected tuples must follow the column order of `actual_df`.
    """
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert_same_tables(actual, expected)


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, TOLERANCE, TOLERANCE, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, expected.cast(actual.type), err_msg=name)
