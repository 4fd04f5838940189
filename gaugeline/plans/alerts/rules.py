"""Jump alerts whose limit comes from a per-sensor rule that can be created, updated and deleted.

An update with a threshold of zero deletes the rule. The previous temperature is tracked whether or
not a rule is active, and a sensor's first reading never raises an alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when

from gaugeline.functions.sensors import abs_change
from gaugeline.operators.changes import with_change
from gaugeline.operators.frames import from_rows
from gaugeline.operators.running import previous
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.versions import asof_join, latest_per_key
from gaugeline.plans.settings.rules import (
    ACTIVE_RULE_CONDITION,
    ISSUE_ORDER,
    compact_rule_updates,
)
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    RECEIPT_ORDER,
    RULE_UPDATES,
    SENSOR_KEY,
    usable_readings,
    usable_settings,
)
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.run import Run

# Example rule updates as (sensor ID, maximum allowed change), in the order they are applied.
EXAMPLE_RULES = (
    ("sensor_1", 5.0),
    ("sensor_2", 0.9),
    ("sensor_3", 0.5),
    ("sensor_1", 1.2),
    ("sensor_3", 0.0),
)

_RULE_VIOLATION_CONDITION = "diff > threshold"


def publish_rule_jumps(readings: DataFrame, rules: DataFrame, run: Run) -> None:
    """Check each reading against the rule in effect when it arrives and append jumps to `alerts`.

    A future-dated update stays in state and takes effect once readings reach its timestamp. The
    full rule history is retained, so a reading matches the right version however late it is
    delivered.
    """

    def process_batch(delivery: Delivery) -> None:
        new_readings = delivery["readings"]
        rows = delivery.resume("last_readings", new_readings)
        # Null the arrival time of readings restored from state so they always sort before new ones.
        rows = rows.withColumn(
            "arrival_ms", when(col(IS_NEW_COLUMN), col("arrival_ms"))
        )
        rule_history = delivery.resume("rules", delivery["rules"])
        alerts = (
            _join_active_rules(rows, rule_history, RECEIPT_ORDER)
            .where(IS_NEW_COLUMN)
            .where(_RULE_VIOLATION_CONDITION)
        )
        delivery.append(
            "alerts", alerts.select("seq", *SENSOR_KEY, "temperature", "diff")
        )
        delivery.update(
            "last_readings",
            latest_per_key(new_readings, SENSOR_KEY, RECEIPT_ORDER),
            SENSOR_KEY,
        )
        delivery.update("rules", delivery["rules"])

    stream = usable_readings(readings).drop("event_ms")
    for_each_delivery(
        {"readings": stream, "rules": usable_settings(rules)}, run, process_batch
    )


def rule_jumps(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return historical readings that violate the rule in effect at their event time."""
    readings_with_rules = _join_active_rules(
        usable_readings(readings), usable_settings(rules), EVENT_ORDER
    )
    alerts = readings_with_rules.where(_RULE_VIOLATION_CONDITION)
    return alerts.select(
        "seq", *SENSOR_KEY, "event_ms", "temperature", "diff", "threshold"
    )


def report_rule_versions(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the readings evaluated and the alerts raised by each rule version."""
    updates = usable_settings(rules)
    counts = (
        _join_active_rules(usable_readings(readings), updates, EVENT_ORDER)
        .groupBy("update_seq")
        .agg(
            count("*").alias("n_readings"),
            count_if(expr(_RULE_VIOLATION_CONDITION)).alias("n_alerts"),
        )
    )
    versions = updates.where(ACTIVE_RULE_CONDITION).selectExpr(
        "seq AS update_seq", *SENSOR_KEY, "threshold"
    )
    return versions.join(counts, "update_seq", "left").fillna(
        0, ["n_readings", "n_alerts"]
    )


def listed_rule_jumps(
    readings: DataFrame, *, rule_list: Sequence[tuple[str, float]] = EXAMPLE_RULES
) -> DataFrame:
    """Detect historical jumps using a short list of rule updates, all applied before any reading."""
    updates = from_rows(
        readings.sparkSession, rule_list, "sensor_id string, threshold double"
    )
    rules = compact_rule_updates(usable_settings(updates), ARRIVAL_ORDER).drop("seq")
    # The join implies this filter, but stating it enables predicate pushdown and shrinks the shuffle.
    filtered_readings = usable_readings(readings).where(
        col("sensor_id").isin([sensor_id for sensor_id, _ in rule_list])
    )
    changes = with_change(
        Timeline.of(filtered_readings, SENSOR_KEY, EVENT_ORDER), "temperature"
    )
    alerts = changes.join(broadcast(rules), list(SENSOR_KEY)).where(
        _RULE_VIOLATION_CONDITION
    )
    return alerts.select("seq", *SENSOR_KEY, "temperature", "diff", "threshold")


def _join_active_rules(
    readings: DataFrame, updates: DataFrame, order: tuple[str, str]
) -> DataFrame:
    """Return readings with an active rule, adding `diff` and the rule's `threshold` and `update_seq`.

    Deletes are included in the as-of join and filtered out afterwards. Otherwise, readings after a
    delete would match an older version of the rule.
    """
    rule_history = updates.withColumn("update_seq", col("seq"))
    rule_cols = ["threshold", "update_seq"]
    joined = asof_join(
        readings,
        rule_history,
        SENSOR_KEY,
        order,
        ISSUE_ORDER,
        rule_cols,
        before=previous("temperature"),
    ).rows
    return joined.where(ACTIVE_RULE_CONDITION).withColumn(
        "diff", abs_change("temperature", "before")
    )


def rule_jump_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job in arrival order and return its rule-based jump alerts."""
    run = Run.in_scratch(spark, "rule-jumps")
    publish_rule_jumps(
        READINGS.stream(spark, data_dir), RULE_UPDATES.stream(spark, data_dir), run
    )
    return run.read(spark, "alerts")


def history_rule_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rule-based jump alerts from historical readings in event-time order."""
    return rule_jumps(
        READINGS.read(spark, data_dir), RULE_UPDATES.read(spark, data_dir)
    )


def rule_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every jump rule version with its reading and alert counts."""
    return report_rule_versions(
        READINGS.read(spark, data_dir), RULE_UPDATES.read(spark, data_dir)
    )


def literal_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jump alerts raised by `EXAMPLE_RULES`."""
    return listed_rule_jumps(READINGS.read(spark, data_dir))
