"""Streaming self-join of lines that share a code and are close in event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from gaugeline.functions.columns import saturating_add
from gaugeline.functions.time import HOUR, SECOND, floor_div
from gaugeline.operators.joins import combine_pairs, interval_join
from gaugeline.sources.lines import INVALID, number_lines, parse_code_lines
from gaugeline.sources.tables import CODE_LINES
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.reorder import buffer_on_time_rows
from gaugeline.streaming.run import Run

PAIR_SCHEMA = (
    "join_kind string, left_seq bigint, right_seq bigint, code string, left_ms bigint, "
    "right_ms bigint"
)


def publish_code_pairs(
    lines: DataFrame, run: Run, *, span_ms: int = HOUR, delay_ms: int = 10 * SECOND
) -> None:
    """Self-join a stream of lines and append the matches to `pairs`, partitioned by `join_kind`.

    `interval` pairs are at most `span_ms` apart, and `window` pairs share a tumbling window of
    that size. Window pairs are a subset of interval pairs, so one join finds both. Self-pairs and
    both orderings are included. A line stays in state until the watermark is `span_ms` past it.
    Invalid lines go to `quarantine` and late lines to `late`.
    """

    def build_pair_columns(left: Column, right: Column) -> dict[str, Column]:
        is_same_window = floor_div(left.event_ms, span_ms) == floor_div(
            right.event_ms, span_ms
        )
        join_kinds = when(is_same_window, lit(["interval", "window"])).otherwise(
            lit(["interval"])
        )
        return {
            "left_seq": left.seq,
            "right_seq": right.seq,
            "left_ms": left.event_ms,
            "right_ms": right.event_ms,
            "join_kind": explode(join_kinds),
        }

    def join_within_span(left: DataFrame, right: DataFrame) -> DataFrame:
        return interval_join(left, right, ["code"], "event_ms", -span_ms, span_ms)

    def process_batch(delivery: Delivery) -> None:
        parsed = number_lines(delivery, delivery["lines"])
        is_invalid = col("status") == INVALID
        delivery.append(
            "quarantine", parsed.where(is_invalid).select("seq", "raw_line")
        )

        valid_lines = parsed.where(~is_invalid).select("seq", "code", "event_ms")
        buffered, watermark = buffer_on_time_rows(
            delivery, valid_lines, "event_ms", delay_ms
        )
        new = buffered.where(IS_NEW_COLUMN)
        existing = buffered.where(~col(IS_NEW_COLUMN))
        pairs = (
            join_within_span(new, buffered).unionByName(join_within_span(existing, new))
            if delivery.number
            else join_within_span(new, new)
        )
        delivery.append(
            "pairs",
            combine_pairs(pairs, build_pair_columns),
            partition_by=["join_kind"],
        )
        can_still_match = watermark.is_open(saturating_add("event_ms", span_ms))
        delivery.carry("waiting", buffered.where(can_still_match))

    for_each_delivery({"lines": parse_code_lines(lines)}, run, process_batch)


def code_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of lines that share a code and are within an hour or in the same clock hour."""
    run = Run.in_scratch(spark, "code-pairs")
    publish_code_pairs(CODE_LINES.stream(spark, data_dir), run)
    return run.read(spark, "pairs", PAIR_SCHEMA)
