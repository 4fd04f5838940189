"""Helpers for processing Arrow record batches in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_list(array: pa.Array) -> list:
    """Convert an Arrow array to a Python list, using NumPy as a fast path for primitive types."""
    dtype = array.type
    is_primitive = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_boolean(dtype)
    )
    if pa.types.is_string(dtype) or (is_primitive and not array.null_count):
        return array.to_numpy(zero_copy_only=False).tolist()
    if is_primitive:
        values = np.full(len(array), None)
        values[array.is_valid().to_numpy(zero_copy_only=False)] = to_list(
            array.drop_null()
        )
        return values.tolist()
    return array.to_pylist()


def rows_to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples whose values follow the field order of `schema`."""
    if not rows:
        return schema.empty_table()
    columns = zip(zip(*rows, strict=True), schema, strict=True)
    return pa.table(
        [pa.array(values, field.type) for values, field in columns], schema=schema
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert an iterable of tuples to Arrow batches of at most `_BATCH_ROWS` rows."""
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, _BATCH_ROWS)):
        yield from rows_to_arrow_table(chunk, schema).to_batches()


def iter_key_groups(
    batch: pa.RecordBatch, key_cols: Sequence[str], value_cols: Sequence[str]
) -> Iterator[tuple[tuple, list[list]]]:
    """Yield the key and `value_cols`, as lists, for each run of rows with the same key."""
    columns = [to_list(batch[name]) for name in value_cols]
    for key, span in key_runs(batch, key_cols):
        yield key, [column[span] for column in columns]


def key_runs(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, slice]]:
    """Yield the key and row range of each run of equal keys, using null-safe equality."""
    num_rows = batch.num_rows
    if not num_rows:
        return
    key_changed = np.zeros(num_rows - 1, dtype=bool)
    for name in key_cols:
        previous = batch[name][:-1]
        current = batch[name][1:]
        differs = pc.fill_null(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        key_changed |= differs.to_numpy(zero_copy_only=False)
    starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
    keys = [to_list(batch[name].take(starts)) for name in key_cols]
    for start, stop, *values in zip(starts, [*starts[1:], num_rows], *keys):
        yield tuple(values), slice(start, stop)
