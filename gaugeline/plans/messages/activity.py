"""User activity on the message topic, aggregated by event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_estimate,
    timestamp_millis,
    unix_millis,
)

from gaugeline.functions.sketches import distinct_sketch
from gaugeline.functions.time import HOUR, MINUTE
from gaugeline.operators.groups import deduplicate_within_batches
from gaugeline.sources.tables import TOPIC_RECORDS
from gaugeline.sources.topic import RECORD_KEY, decode_messages
from gaugeline.streaming.event_time import (
    WATERMARK_COLUMN,
    aggregate_windows,
    assign_windows,
    with_event_time,
)
from gaugeline.streaming.run import Run


def publish_message_counts(
    records: DataFrame, run: Run, *, size_ms: int = MINUTE, delay_ms: int = MINUTE
) -> None:
    """Append message counts per user and window to `counts`, deduplicating redelivered records.

    The window is part of the deduplication key, so both deduplication and aggregation state are
    evicted when the window closes.
    """
    messages = _filter_valid_messages(records).selectExpr(
        *RECORD_KEY, "user_id", "event_ms", "message IS NULL AS without_message"
    )
    watermarked = with_event_time(
        deduplicate_within_batches(messages), "event_ms", delay_ms, run
    )
    counts = aggregate_windows(
        assign_windows(watermarked, "event_ms", size_ms).dropDuplicates(
            [*RECORD_KEY, WATERMARK_COLUMN]
        ),
        ["user_id"],
        n_records=count("*"),
        n_without_message=count_if("without_message"),
    )
    run.append(
        counts.select(
            "user_id", _window_end_timestamp(), "n_records", "n_without_message"
        ),
        "counts",
    )


def publish_active_users(
    records: DataFrame, run: Run, *, size_ms: int = HOUR, delay_ms: int = MINUTE
) -> None:
    """Append approximate distinct user counts to `users`, using one HLL sketch per window."""
    watermarked = with_event_time(
        _filter_valid_messages(records), "event_ms", delay_ms, run
    )
    estimate = hll_sketch_estimate(distinct_sketch("user_id"))
    users = aggregate_windows(
        assign_windows(watermarked, "event_ms", size_ms), (), n_users=estimate
    )
    run.append(users.select(_window_end_timestamp(), "n_users"), "users")


def _filter_valid_messages(records: DataFrame) -> DataFrame:
    """Return well-formed messages with a non-null `user_id` and `rowtime`, adding `event_ms`."""
    messages = decode_messages(records).dropna(subset=["user_id", "rowtime"])
    return messages.withColumn("event_ms", unix_millis("rowtime"))


def _window_end_timestamp() -> Column:
    return timestamp_millis("window_end_ms").alias("window_end")


def stream_user_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's messages per minute."""
    run = Run.in_scratch(spark, "message-counts")
    publish_message_counts(TOPIC_RECORDS.stream(spark, data_dir), run)
    return run.read(spark, "counts")


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per hour."""
    run = Run.in_scratch(spark, "active-users")
    publish_active_users(TOPIC_RECORDS.stream(spark, data_dir), run)
    return run.read(spark, "users")
