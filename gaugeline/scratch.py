"""Intermediate tables in the shared directory for multi-pass jobs.

Unlike a checkpoint, a Parquet table supports column pruning and provides accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.files import SharedPath
from gaugeline.session import new_scratch_path

Store = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table that persists in the application's shared directory."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "tables")

    def write_temp_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return _write_and_read(
            df, f"{scratch_dir}/{uuid.uuid4().hex[:12]}", partition_by
        )

    try:
        yield write_temp_table
    finally:
        SharedPath(spark, scratch_dir).remove()


def _write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Shuffle files are not needed after the write, so Spark is allowed to clean them up immediately.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return spark.read.schema(df.schema).parquet(path)
