"""Helpers for feeding streaming jobs one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.tables import Table
from gaugeline.streaming.run import Run
from tests.made_up import to_arrow_table


class Inbox:
    """A landing directory for the files of one input table."""

    def __init__(self, spark: SparkSession, table: Table, parent_dir: Path) -> None:
        self._spark = spark
        self._table = table
        self.folder = parent_dir / f"inbox-{table.name}"
        self.folder.mkdir()

    def deliver(self, rows: Sequence[tuple], **options: str) -> DataFrame:
        """Write `rows`, if any, to a new file and return a stream that reads the directory."""
        if rows:
            staging_path = self.folder / "_arriving"
            pq.write_table(to_arrow_table(self._table, rows), staging_path)
            staging_path.rename(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            )
        return self._table.stream_path(self._spark, str(self.folder), **options)


def delete_last_commit(run: Run) -> None:
    """Delete the checkpoint's last commit to simulate a crash, so Spark replays that batch."""
    commits_dir = Path(run.path("checkpoint")) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
