"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from gaugeline.operators.batches import arrow_schema, rows_to_arrow_table

# Maximum number of hashes that is safe to broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_HASHES = 1_000_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow to avoid a Python task."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        rows_to_arrow_table(list(rows), arrow_schema(fields)), fields
    )


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a `literal_table` with a `seq` column recording each row's position in the input."""
    indexed_rows = ((index, *row) for index, row in enumerate(rows))
    return literal_table(spark, indexed_rows, f"seq bigint, {schema}")


def broadcast_if_small(hashes: DataFrame) -> DataFrame:
    """Count a narrow table of hashes and, if small, add a broadcast hint to avoid a shuffle."""
    return broadcast(hashes) if hashes.count() <= MAX_BROADCAST_HASHES else hashes
