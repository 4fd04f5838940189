"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch generates the same classes, more than the default codegen cache holds. These
    # two settings avoid recompiling them, even across query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but narrow rows are ten times larger in memory. These
# limits cap the input size of tasks that buffer their rows.
SMALL_SCAN_LIMITS = {"spark.sql.files.maxPartitionBytes": 16 * 2**20}
SMALL_SHUFFLE_LIMITS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20}
# AQE coalesces small shuffle partitions up to the advisory size, but does not split large ones.
_INITIAL_PARTITIONS = 1024

_SETTINGS_LOCK = threading.RLock()


def build_session(
    name: str = "gaugeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, overridden by `settings`.

    The library also works with an externally created session: no result depends on these settings.
    """
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def applied_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply `settings`, plus any `defaults` that the session has not set.

    The settings lock is held throughout, so use this only for short blocks.
    """
    with _SETTINGS_LOCK, tuned(spark, settings, defaults):
        yield


@contextmanager
def tuned(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Like `applied_settings`, but for long-running blocks.

    The lock is released while the block runs, so other threads can proceed and see the overrides.
    """
    with _SETTINGS_LOCK:
        missing_defaults = {
            k: v for k, v in (defaults or {}).items() if spark.conf.get(k, None) is None
        }
        overrides = missing_defaults | {
            k: v for k, v in settings.items() if spark.conf.get(k, None) != v
        }
        previous_values = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_capped_size_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, str]:
    """Return overrides that cap size settings at `limits` (bytes), omitting any already lower."""

    def get_size_bytes(name: str) -> int:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or "b")

    return {
        name: str(limit)
        for name, limit in limits.items()
        if get_size_bytes(name) >= limit
    }


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    A local session that names no such folder gets a temporary one. A cluster must name it,
    because what is stored there has to outlive any executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gaugeline-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize a high-cardinality aggregate using small partitions.

    Use this when there may be nearly as many groups as input rows.
    """
    spark = df.sparkSession
    num_partitions = str(max(_INITIAL_PARTITIONS, get_shuffle_partitions(spark)))
    defaults = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
    }
    with tuned(
        spark,
        get_capped_size_settings(spark, SMALL_SCAN_LIMITS | SMALL_SHUFFLE_LIMITS),
        defaults,
    ):
        return materialize(df)


def run_concurrently(actions: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first error."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    for future in futures:
        future.result()
