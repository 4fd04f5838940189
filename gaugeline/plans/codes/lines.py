"""Validation and ingestion of code lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, encode, timestamp_millis

from gaugeline.functions.columns import clamp
from gaugeline.functions.time import CALENDAR_END_MS, CALENDAR_START_MS, SECOND
from gaugeline.sources.lines import EXTRA_FIELDS, INVALID, parse_code_lines
from gaugeline.sources.replay import replay_as_text
from gaugeline.sources.tables import CODE_LINES
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run


def check_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Classify each stored line as valid, invalid or having extra fields.

    If `strict` is true, an invalid line fails the query.
    """
    return parse_code_lines(lines, strict=strict).select(
        "seq", "status", "code", "event_ms"
    )


def ingest_lines(lines: DataFrame, run: Run, *, delay_ms: int = 10 * SECOND) -> None:
    """Append valid lines to `records`, with their event time and the UTF-8 encoded code as `payload`.

    Each micro-batch is range-partitioned and sorted by code and time, so a frequent code spans
    several files. Invalid lines go to `quarantine`, and lines with extra fields are also written to
    `extra_fields`. The watermark is only reported in the query progress; late records are not
    dropped.
    """

    def process_batch(delivery: Delivery) -> None:
        parsed = delivery["lines"]
        status = col("status")
        payload = encode("code", "UTF-8").alias("payload")
        records = parsed.where(status != INVALID).select(
            "code", "event_ms", "event_time", payload
        )
        delivery.append("records", records.sort("code", "event_ms"))
        delivery.append(
            "quarantine", parsed.where(status == INVALID).select("raw_line")
        )
        delivery.append(
            "extra_fields", parsed.where(status == EXTRA_FIELDS).select("raw_line")
        )

    event_time = timestamp_millis(clamp("event_ms", CALENDAR_START_MS, CALENDAR_END_MS))
    timestamped = parse_code_lines(lines).withColumn("event_time", event_time)
    watermarked = timestamped.withWatermark("event_time", f"{delay_ms} milliseconds")
    for_each_delivery({"lines": watermarked}, run, process_batch)


def classify_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, code and event time of each stored line."""
    return check_lines(CODE_LINES.read(spark, data_dir))


def code_line_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines as a text stream and return the records with hex-encoded payloads."""
    run = Run.in_scratch(spark, "code-records")
    ingest_lines(replay_as_text(CODE_LINES.read(spark, data_dir)), run)
    return run.read(spark, "records").selectExpr(
        "code", "event_ms", "hex(payload) AS payload_hex"
    )
