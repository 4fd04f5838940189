"""Reading counts per window, with early results emitted while the window is still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from gaugeline.functions.columns import MIN_LONG
from gaugeline.functions.time import SECOND, floor_div, window_end, window_start
from gaugeline.operators.lateness import is_late, with_max_event_time
from gaugeline.operators.windows import early_counts
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.event_time import (
    WATERMARK_COLUMN,
    aggregate_windows,
    assign_windows,
    with_event_time,
)
from gaugeline.streaming.reorder import route_late_rows
from gaugeline.streaming.run import Run

WINDOW_KEY = (*SENSOR_KEY, "window_end_ms")


def maintain_window_counts(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Upsert changed window counts into the `counts` table after each micro-batch.

    The watermark evicts the state of closed windows and drops late readings for them.
    """
    watermarked = with_event_time(usable_readings(readings), "event_ms", delay_ms)
    counts = aggregate_windows(
        assign_windows(watermarked, "event_ms", size_ms), SENSOR_KEY, n=count("*")
    )

    def process_batch(delivery: Delivery) -> None:
        delivery.update("counts", delivery.consume("counts"), WINDOW_KEY)

    for_each_delivery(
        {"counts": counts.drop(WATERMARK_COLUMN)},
        run,
        process_batch,
        output_mode="update",
    )


def publish_early_counts(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    every_ms: int = SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append each window's count before a tick to `counts` when the watermark reaches that tick.

    Ticks are `every_ms` apart. A late reading counts towards its window's remaining ticks; if there
    are none, it goes to the `late` output. State holds one count per sensor and tick for the open
    windows.
    """
    window_max_ms = window_end("event_ms", size_ms) - 1

    def process_batch(delivery: Delivery) -> None:
        on_time_readings, watermark = route_late_rows(
            delivery,
            delivery["readings"],
            window_max_ms,
            delay_ms,
            clocks_ms=["event_ms"],
        )
        tick_start = window_start("event_ms", every_ms).alias("start_ms")
        partial_counts = delivery.resume(
            "open", on_time_readings.select(*SENSOR_KEY, tick_start, expr("1L AS n"))
        )

        counts = early_counts(
            partial_counts, SENSOR_KEY, "start_ms", "n", size_ms, every_ms
        )
        delivery.append("counts", counts.where(watermark.is_due(col("eval_ms") - 1)))
        open_counts = partial_counts.where(
            watermark.is_open(window_end("start_ms", size_ms) - 1)
        )
        delivery.carry(
            "open",
            open_counts.groupBy(*SENSOR_KEY, "start_ms").agg(F.sum("n").alias("n")),
        )

    for_each_delivery(
        {"readings": usable_readings(readings)}, run, process_batch, holds_rows=True
    )


def publish_live_firings(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    every_ms: int = SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append every open window's count to `firings` whenever the watermark passes a tick.

    Unlike an early count, a firing includes every reading received so far, even those ahead of the
    watermark, and ticks that the watermark jumps over are skipped. The watermark advances per
    reading, so results do not depend on micro-batch boundaries. A window's last firing has
    `is_final` set; if triggered by the end of input, it uses the window end as its watermark.
    Readings that arrive after the final firing go to the `late` output.
    """

    def process_batch(delivery: Delivery) -> None:
        partial_counts = delivery.resume(
            "open", delivery["readings"].withColumn("n", expr("1L"))
        )
        partial_counts = partial_counts.withColumn(
            "window_end_ms", window_end("event_ms", size_ms)
        )
        if delivery.is_last:
            final_firing_exprs = (
                "window_end_ms AS watermark_ms",
                "n",
                "true AS is_final",
            )
            delivery.append(
                "firings", partial_counts.selectExpr(*WINDOW_KEY, *final_firing_exprs)
            )
            return

        with_max_time = delivery.cache(
            with_max_event_time(partial_counts, "event_ms", (IS_NEW_COLUMN, "seq"))
        )
        is_late_row = is_late("event_ms", size_ms, delay_ms)
        delivery.append(
            "firings",
            _compute_early_firings(
                with_max_time.where(~is_late_row), size_ms, every_ms, delay_ms
            ),
        )
        delivery.append(
            "late",
            with_max_time.where(is_late_row).select(delivery["readings"].columns),
        )

        watermark = partial_counts.select(F.max("event_ms") - delay_ms).scalar()
        open_windows = partial_counts.where(col("window_end_ms") > watermark).groupBy(
            *WINDOW_KEY
        )
        state_aggs = [F.max(name).alias(name) for name in ("seq", "event_ms")] + [
            F.sum("n").alias("n")
        ]
        delivery.carry("open", open_windows.agg(*state_aggs).drop("window_end_ms"))

    stream = usable_readings(readings).select("seq", *SENSOR_KEY, "event_ms")
    for_each_delivery({"readings": stream}, run, process_batch, holds_rows=True)


def _compute_early_firings(
    df: DataFrame, size_ms: int, every_ms: int, delay_ms: int
) -> DataFrame:
    """Join each watermark advance in `df` that crosses a tick to the windows open at that time.

    A window stays open for at most `size_ms + delay_ms` of watermark progress, which bounds its
    number of ticks.
    """
    prev_watermark = col("frontier_ms") - delay_ms
    next_watermark = col("event_ms") - delay_ms
    df = df.withColumn(
        "last_tick", coalesce(floor_div(prev_watermark, every_ms), lit(MIN_LONG))
    )
    window_spec = Window.partitionBy(*WINDOW_KEY).orderBy("last_tick")
    running_counts = (
        df.groupBy(*WINDOW_KEY, "last_tick")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n": F.sum("n").over(window_spec),
                "until_tick": lead("last_tick").over(window_spec),
            }
        )
    )

    open_window_ends = sequence(
        window_end(prev_watermark, size_ms),
        window_end("frontier_ms", size_ms),
        lit(size_ms),
    )
    row_window_end = array("window_end_ms")
    watermarks = (
        df.where(
            col(IS_NEW_COLUMN)
            & (floor_div(next_watermark, every_ms) > col("last_tick"))
        )
        .withColumn(
            "window_end_ms",
            explode(
                coalesce(array_union(open_window_ends, row_window_end), row_window_end)
            ),
        )
        .groupBy("window_end_ms")
        .agg(collect_list(next_watermark).alias("watermarks"))
    )

    tick = floor_div("watermark_ms", every_ms)
    return (
        running_counts.join(watermarks, "window_end_ms")
        .withColumn("watermark_ms", explode("watermarks"))
        .where((tick > col("last_tick")) & (tick <= coalesce("until_tick", tick)))
        .selectExpr(
            *WINDOW_KEY,
            "watermark_ms",
            "n",
            "watermark_ms >= window_end_ms AS is_final",
        )
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings in four batches, restarting after each, and return the 30-second counts."""
    run = Run.in_scratch(spark, "window-counts")
    for readings, batch_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=4
    ):
        maintain_window_counts(readings, batch_run)
    return run.table(spark, "counts").read()


def early_window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings per 30-second window, with an early result every second."""
    run = Run.in_scratch(spark, "early-counts")
    publish_early_counts(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "counts")


def live_early_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open 30-second windows' counts each time the watermark passes a one-second tick."""
    run = Run.in_scratch(spark, "live-firings")
    publish_live_firings(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "firings")
