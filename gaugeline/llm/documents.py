"""Shared helpers for text operators: tokenisation, document keys, and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeline.functions.columns import ColumnLike
from gaugeline.llm.arrays import bounded_slices
from gaugeline.operators.batches import arrow_schema

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# IDs may be null or duplicated, so documents are keyed by ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Maximum bytes of text processed at a time in Python, unless a single text is larger.
SLICE_BYTES = 2 * 2**20


def sanitized_text() -> Column:
    """Return `text`, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_hash() -> Column:
    """Hash the sanitized text to distinguish documents that share an ID."""
    return xxhash64(sanitized_text())


def words(text: ColumnLike) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and the sanitized `text`."""
    return docs.select(
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        sanitized_text().alias("text"),
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = _unused_column_name(df)
    nested = df.withColumn(temp_name, struct_col)
    field_names = nested.schema[temp_name].dataType.names
    return nested.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with working columns."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *working_cols)


def pack_row_for_rewrite(docs: DataFrame) -> DataFrame:
    """Call `pack_row` with `doc_id` and `text`, blanking `row.text` to avoid a second copy."""
    packed = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    return packed.withColumn("row", col("row").withField("text", lit("")))


def unpack_row(df: DataFrame, *outputs: ColumnLike) -> DataFrame:
    """Reverse `pack_row`, keeping `outputs` and dropping the other working columns."""
    temp_name = _unused_column_name(df.select("row.*"))
    with_outputs = df.select("row", struct(*outputs).alias(temp_name))
    return with_fields(with_outputs.select("row.*", temp_name), col(temp_name)).drop(
        temp_name
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_fields: Callable[[Column], Column] = lambda result: result.dropFields(
        *DOCUMENT_KEY
    ),
    how: str = "left",
) -> DataFrame:
    """Join `results` (one row per `DOCUMENT_KEY`) and add the fields returned by `derive_fields`.

    Both sides are shuffled only for this join, so Spark can split partitions skewed by a heavily
    duplicated document.
    """
    temp_name = _unused_column_name(docs)
    result = col(temp_name)
    same_id = col("doc_id").cast("long").eqNullSafe(result["doc_id"])
    packed_results = results.select(struct("*").alias(temp_name))
    joined = docs.join(
        packed_results, same_id & (text_hash() == result["text_hash"]), how
    )
    return with_fields(joined, derive_fields(result)).drop(temp_name)


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `limit` bytes for texts, or elements for lists."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return bounded_slices(length_fn(values).to_numpy(), limit)


def sliced_udf(
    func: Callable[..., Sequence[pa.Array | np.ndarray | Sequence]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function from Arrow arrays to the columns of `schema` as a UDF that returns a struct.

    Batches are sliced by the size of the first argument, so long rows do not inflate each call.
    """
    fields = list(arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for chunk in slice_by_size(arguments[0], limit):
                results = func(*(argument[chunk] for argument in arguments))
                columns = [
                    pa.array(r, f.type) for r, f in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_batches, StructType.fromDDL(schema)).asNondeterministic()
    return lambda *arguments: udf(struct(*arguments))


def _unused_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_work{n}") not in existing
    )
