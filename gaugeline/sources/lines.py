"""Line-oriented text sources and a parser for the `CODE|TIMESTAMP` format."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from gaugeline.functions.text import parse_integer
from gaugeline.operators.running import running_sum
from gaugeline.operators.timeline import scan
from gaugeline.session import materialize
from gaugeline.sources.tables import CODE_LINES, stream_files
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery

OK = "ok"
EXTRA_FIELDS = "extra_fields"
INVALID = "invalid"


def parse_socket_options(source: str) -> dict[str, str] | None:
    """Return the host and port of a `socket://host:port` source, or None for other sources."""
    url = urlsplit(source)
    if url.scheme != "socket":
        return None
    if not url.hostname or not url.port:
        raise ValueError(f"expected socket://host:port, got {source!r}")
    return {"host": url.hostname, "port": str(url.port)}


def scan_text(
    spark: SparkSession, path: str, *, streaming: bool = False, **options: str
) -> DataFrame:
    """Read text files as `file_name` and `raw_line`, in batch or streaming mode.

    Splits on any line ending unless the `lineSep` option is set. `block_start` is the offset of
    the file split that the line was read from.
    """
    if streaming:
        lines = stream_files(
            spark, spark.readStream.format("text").options(**options), path
        )
    else:
        lines = (
            spark.read.options(recursiveFileLookup="true", **options)
            .format("text")
            .load(path)
        )
    metadata_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
    )
    return lines.selectExpr(*metadata_exprs, "value AS raw_line")


def stream_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream `raw_line` from `socket://host:port`, from captured `*.parquet`, or from text files.

    Only captured lines have a `seq` column; use `number_lines` to add it to the others. The socket
    source cannot be replayed after a failure and is intended for testing.
    """
    if socket_options := parse_socket_options(source):
        lines = (
            spark.readStream.format("socket")
            .options(**socket_options)
            .load()
            .toDF("raw_line")
        )
        return lines.withColumns({"file_name": lit(source), "block_start": lit(0)})
    if source.rstrip("/").endswith(".parquet"):
        return CODE_LINES.stream_path(spark, source, **options)
    return scan_text(spark, source, streaming=True, **options)


def number_lines(delivery: Delivery, lines: DataFrame) -> DataFrame:
    """Add `seq`, a job-wide line number, to a `stream_lines` micro-batch if it is missing.

    Lines are ordered by file name and position, so a retried micro-batch gets the same numbers.
    """
    if "seq" in lines.columns:
        return lines
    indexed_df = materialize(lines.withColumn("_place", monotonically_increasing_id()))
    counts = delivery.resume("lines_read", indexed_df.groupBy().count())
    delivery.carry("lines_read", counts.agg(F.sum("count").alias("count")))
    seq_offset = counts.select(
        F.sum(when(col(IS_NEW_COLUMN), 0).otherwise(col("count")))
    ).scalar()
    numbered_df = scan(
        indexed_df, (), ("file_name", "block_start", "_place"), seq=running_sum(lit(1))
    )
    return numbered_df.withColumn("seq", col("seq") + seq_offset).drop("_place")


def parse_code_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse `CODE|TIMESTAMP` lines, adding `status`, `code` and `event_ms`.

    A line is invalid, with null code and time, unless its second field is a 64-bit integer.
    Extra fields are allowed and flagged in `status`; trailing empty fields are ignored. Whitespace
    is not trimmed. With `strict`, an invalid line fails the query.
    """
    fields = split("raw_line", r"\|", 3)
    parsed_df = lines.withColumn("event_ms", parse_integer(get(fields, 1)))
    is_valid = col("event_ms").isNotNull()
    if strict:
        error_message = concat(lit("invalid code line: "), "raw_line")
        parsed_df = parsed_df.where(assert_true(is_valid, error_message).isNull())
    has_extra_fields = get(fields, 2).rlike(r"[^|]")
    status = when(~is_valid, INVALID).when(has_extra_fields, EXTRA_FIELDS).otherwise(OK)
    return parsed_df.withColumns(
        {"status": status, "code": when(is_valid, get(fields, 0))}
    )
