"""A versioned Parquet table with atomic commits, so readers never see a partial update."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from gaugeline.files import SharedPath
from gaugeline.operators.frames import union_all
from gaugeline.operators.versions import latest_per_key
from gaugeline.sinks.folders import staged

log = logging.getLogger(__name__)

# Number of versions kept readable, for slow readers and for micro-batch retries.
RETAINED_VERSIONS = 3

_MANIFEST = "_manifest.json"
_VERSION_PREFIX = "version="
_DAY_COLUMN = "day"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version. `homes` maps each day partition to the versions with its files.

    If `key` is set, a row overrides any row with the same key in an older version.
    """

    schema: dict = field(default_factory=dict)
    homes: dict[str, list[int]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    loads: list[str] = field(default_factory=list)
    last_delivery: int = -1

    def folders(self, days: Collection[str] | None = None) -> list[str]:
        """Return the data directories, oldest first within each day partition."""
        return [
            f"{_VERSION_PREFIX}{version}" + (f"/{_DAY_COLUMN}={day}" if day else "")
            for day, versions in self.homes.items()
            for version in versions
            if days is None or day in days
        ]


class VersionedTable:
    """A table stored as `folder/version=N`, optionally partitioned into `day=...` directories.

    An update writes only the changed data and references existing files for the rest. `day` is the
    partition expression. Assumes a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, day: Column | None = None
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._day = (
            None if day is None else coalesce(day.cast("string"), lit("undated"))
        )
        self._written: dict[int, _Manifest] = {}

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest version (below `before`, if given), or None if there is none."""
        return max(
            (v for v in self._versions() if before is None or v < before), default=None
        )

    def days(self) -> list[str]:
        """Return the day partitions that have data files."""
        return list(self._manifest().homes)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partitions in `df`. Dates are few enough to collect safely."""
        if self._day is None:
            return [_UNPARTITIONED]
        return [day for (day,) in df.select(self._day).distinct().collect()]

    def read(
        self,
        *,
        days: Collection[str] | None = None,
        before: int | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest version (below `before`, if given), optionally pruned to `days`.

        If there is no such version, return an empty DataFrame with the schema of `like`.
        """
        manifest = self._manifest(before)
        if manifest.schema:
            return _drop_tombstones(
                self._read(manifest, manifest.folders(days)), manifest.key
            )
        if like is None:
            raise FileNotFoundError(f"no table at {self._root}")
        return like.limit(0)

    def replace(
        self,
        df: DataFrame,
        *,
        days: Collection[str] | None = None,
        version: int | None = None,
        load: str | None = None,
    ) -> None:
        """Overwrite the partitions in `days`, or the whole table, with `df`.

        This is a no-op if the given `version` or `load` ID is already committed.
        """
        if not self._has(version, load):
            current = self._manifest()
            unchanged = (
                {}
                if days is None
                else {d: v for d, v in current.homes.items() if d not in days}
            )
            loads = current.loads if load is None else [*current.loads, load]
            self._commit(df, replace(current, homes=unchanged, loads=loads), version)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        load: str,
    ) -> None:
        """Rewrite affected partitions by applying `combine` to their union with `changes`."""
        if not self._has(None, load):
            days = self.days_of(changes)
            existing_df = self.read(days=days, like=changes)
            self.replace(
                combine(existing_df.unionByName(changes)), days=days, load=load
            )

    def append(self, df: DataFrame, *, delivery: int) -> None:
        """Append a micro-batch as new files, unless batch ID `delivery` is already committed."""
        current = self._manifest()
        if delivery > current.last_delivery:
            self._commit(df, replace(current, last_delivery=delivery), None)

    def upsert(self, changes: DataFrame, key: Sequence[str], *, version: int) -> None:
        """Upsert `changes` by `key`, or append them if `key` is empty. Unpartitioned tables only.

        A row whose non-key columns are all null is a tombstone and deletes its key. Older files are
        compacted only once newer ones reach their size, keeping the directory count logarithmic.
        """
        if self._has(version, None):
            return
        current = self._manifest()
        folders = current.folders()
        sizes = [(self._root / folder).size() for folder in folders]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if folders[compact_from:]:
            changes = _merge_layers(
                [self._read(current, folders[compact_from:]), changes], key
            )
        if not compact_from:
            changes = _drop_tombstones(changes, key)
        partition_versions = {
            _UNPARTITIONED: current.homes.get(_UNPARTITIONED, [])[:compact_from]
        }
        self._commit(
            changes, replace(current, homes=partition_versions, key=list(key)), version
        )

    def superseded(self, retained: int = RETAINED_VERSIONS) -> list[str]:
        """Return deletable subdirectories: those unreferenced by the last `retained` versions."""
        return self._superseded(self._versions(), retained)

    def remove_superseded(self, retained: int = RETAINED_VERSIONS) -> None:
        """Delete the `superseded` directories that were written by this instance."""
        for folder in self._superseded(list(self._written), retained):
            (self._root / folder).remove()
        self._written = {
            v: self._written[v] for v in self._versions() if v in self._written
        }

    def _superseded(self, versions: list[int], retained: int) -> list[str]:
        recent_versions = self._versions()[-retained:]
        expired_dirs = [
            f"{_VERSION_PREFIX}{version}"
            for version in versions
            if version not in recent_versions
        ]
        live_dirs = {
            f
            for version in recent_versions
            if expired_dirs
            for f in self._manifest(version + 1).folders()
        }
        live_version_dirs = {folder.partition("/")[0] for folder in live_dirs}
        partition_dirs = [
            f"{folder}/{_DAY_COLUMN}={day}"
            for folder in live_version_dirs.intersection(expired_dirs) - live_dirs
            for day in _list_day_partitions(self._root / folder)
        ]
        return sorted({*expired_dirs, *partition_dirs} - live_version_dirs - live_dirs)

    def _versions(self) -> list[int]:
        names = self._root.names()
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _has(self, version: int | None, load: str | None) -> bool:
        if version is not None and (latest := self.latest_version()) is not None:
            return version <= latest
        if load is not None and load in self._manifest().loads:
            log.warning("%s has the load %r already; skipping it", self._root, load)
            return True
        return False

    def _manifest(self, before: int | None = None) -> _Manifest:
        version = self.latest_version(before)
        if version is None:
            return _Manifest()
        if version in self._written:
            return self._written[version]
        return _Manifest(
            **json.loads(
                (self._root / f"{_VERSION_PREFIX}{version}/{_MANIFEST}").read_text()
            )
        )

    def _read(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        paths = [f"{self._root}/{folder}" for folder in folders]
        if not manifest.key or len(paths) < 2:
            return reader.parquet(*paths)
        return _merge_layers([reader.parquet(path) for path in paths], manifest.key)

    def _commit(self, df: DataFrame, base: _Manifest, version: int | None) -> None:
        """Commit a version containing `df` plus the files referenced by the `base` manifest."""
        if version is None:
            version = max(self._versions(), default=-1) + 1
        with staged(self._root / f"{_VERSION_PREFIX}{version}") as staging_dir:
            added = {
                day: [*base.homes.get(day, []), version]
                for day in self._write(df, staging_dir)
            }
            manifest = replace(
                base, schema=df.schema.jsonValue(), homes=base.homes | added
            )
            (staging_dir / _MANIFEST).write_text(json.dumps(asdict(manifest)))
        self._written[version] = manifest
        self.remove_superseded()

    def _write(self, df: DataFrame, folder: SharedPath) -> list[str]:
        """Write `df` as Parquet and return the day partitions written."""
        if self._day is None:
            df.write.parquet(str(folder))
            return [_UNPARTITIONED]
        df.withColumn(_DAY_COLUMN, self._day).write.partitionBy(_DAY_COLUMN).parquet(
            str(folder)
        )
        return _list_day_partitions(folder)


def _list_day_partitions(version: SharedPath) -> list[str]:
    prefix = f"{_DAY_COLUMN}="
    return [
        name.removeprefix(prefix) for name in version.names() if name.startswith(prefix)
    ]


def _merge_layers(layers: list[DataFrame], key: Sequence[str]) -> DataFrame:
    union_df = union_all(
        *(df.withColumn("_layer", lit(i)) for i, df in enumerate(layers))
    )
    return (latest_per_key(union_df, key, ["_layer"]) if key else union_df).drop(
        "_layer"
    )


def _drop_tombstones(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.dropna("all", subset=df.drop(*key).columns) if key else df
