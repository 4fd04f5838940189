"""Write DataFrames to directories without overwriting existing data."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.files import SharedPath

log = logging.getLogger(__name__)


@contextmanager
def staged(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden staging path next to `target` and rename it to `target` on success.

    Readers never see partial output. Like Spark's own checkpoints, this relies on the file
    system's atomic rename.
    """
    staging_path = target.parent / f"_staging-{uuid.uuid4().hex}"
    yield staging_path
    staging_path.rename(target)


def write_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Atomically write `df` as Parquet, unless `folder` already exists from an earlier attempt."""
    target = SharedPath(df.sparkSession, folder)
    if target.exists():
        log.warning("%s has been written before; skipping it", folder)
        return
    with staged(target) as staging_path:
        df.write.partitionBy(*partition_by).parquet(str(staging_path))


def write_parquet_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def report_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, object]
) -> None:
    """Log a job's measurements and keep them in `folder/metrics.json`."""
    log.info("%s: %s", folder, metrics)
    SharedPath(spark, f"{folder}/metrics.json").write_text(json.dumps(metrics))
