"""Replay captured tables as streaming sources, without adding, changing or dropping rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gaugeline.files import SharedPath
from gaugeline.session import new_scratch_path
from gaugeline.sources.lines import scan_text
from gaugeline.sources.tables import Table
from gaugeline.streaming.run import Mode, Run

# Embedded line feeds and a leading byte order mark need escaping to survive a text file round trip.
_ESCAPES = {"%": "%25", "\n": "%0A", "\ufeff": "%EF%BB%BF"}


def replay_in_deliveries(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    run: Run,
    *,
    deliveries: int,
    by: str = "seq",
) -> Iterator[tuple[DataFrame, Run]]:
    """Replay a table as `deliveries` micro-batches of roughly equal size, ordered by column `by`.

    Each iteration moves one batch into an input directory and yields that directory's stream and
    the run to start on it. The job therefore stops after every batch and resumes from its
    checkpoint. Only the last iteration uses the mode of `run`.
    """
    df = table.read(spark, data_dir)
    bounds = df.approxQuantile(by, [i / deliveries for i in range(1, deliveries)], 0.01)
    batch_id_expr = sum(((col(by) > bound).cast("int") for bound in bounds), lit(0))

    scratch_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    batched_df = df.withColumn("part", coalesce(batch_id_expr, lit(0)))
    batched_df.write.partitionBy("part").parquet(str(staging_dir))
    df.limit(0).write.parquet(str(input_dir))

    for batch_id in range(deliveries):
        batch_dir = staging_dir / f"part={batch_id}"
        if batch_dir.exists():
            batch_dir.rename(input_dir / f"delivery-{batch_id}")
        mode = run.mode if batch_id == deliveries - 1 else Mode.CATCH_UP
        yield table.stream_path(spark, str(input_dir)), replace(run, mode=mode)
    scratch_dir.remove()


def replay_as_text(lines: DataFrame) -> DataFrame:
    """Write captured `raw_line` values to text files and stream them back unchanged.

    If there is a `file_name` column, the files are partitioned by it and preserve line order.
    """
    escaped = unescaped = col("raw_line")
    for char, escape_sequence in _ESCAPES.items():
        escaped = F.replace(escaped, lit(char), lit(escape_sequence))
    for char, escape_sequence in reversed(_ESCAPES.items()):
        unescaped = F.replace(unescaped, lit(escape_sequence), lit(char))

    scratch_dir = new_scratch_path(lines.sparkSession, "lines")
    if "file_name" in lines.columns:
        sorted_df = lines.sort("file_name", "seq").select("file_name", escaped)
        sorted_df.write.partitionBy("file_name").text(scratch_dir)
    else:
        lines.select(escaped).write.text(scratch_dir)
    stream = scan_text(lines.sparkSession, scratch_dir, streaming=True, lineSep="\n")
    return stream.withColumn("raw_line", unescaped)
