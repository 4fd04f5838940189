"""Jump rule changelog: a nonzero threshold upserts a sensor's rule, and zero deletes it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from gaugeline.operators.versions import latest_per_key
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import RULE_UPDATES, SENSOR_KEY, usable_settings
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run

# Updates with a null issue time apply from the beginning and sort first.
ISSUE_ORDER = ("issued_ms", "seq")
ACTIVE_RULE_CONDITION = "threshold != 0"


def compact_rule_updates(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep each sensor's latest update according to `order_by`, unless it is a delete."""
    return latest_per_key(updates, SENSOR_KEY, order_by).where(ACTIVE_RULE_CONDITION)


def rules_in_force(rules: DataFrame) -> DataFrame:
    """Compact the stored changelog by issue time and return the active rules."""
    return compact_rule_updates(usable_settings(rules), ISSUE_ORDER).select(
        *SENSOR_KEY, "threshold"
    )


def maintain_rule_table(rules: DataFrame, run: Run) -> None:
    """Apply updates to the `rules` table in arrival order, atomically per micro-batch."""

    def process_batch(delivery: Delivery) -> None:
        latest_updates = latest_per_key(delivery["updates"], SENSOR_KEY, ["update_seq"])
        value_columns = {
            name: when(expr(ACTIVE_RULE_CONDITION), col(name))
            for name in ("threshold", "update_seq")
        }
        delivery.update("rules", latest_updates.withColumns(value_columns), SENSOR_KEY)

    updates = usable_settings(rules).selectExpr(
        *SENSOR_KEY, "threshold", "seq AS update_seq"
    )
    for_each_delivery({"updates": updates}, run, process_batch, cache_inputs=False)


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently active jump rules."""
    return rules_in_force(RULE_UPDATES.read(spark, data_dir))


def rule_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay updates in three batches, restarting after each, and return the rule table."""
    run = Run.in_scratch(spark, "rule-table")
    for rules, batch_run in replay_in_deliveries(
        spark, RULE_UPDATES, data_dir, run, deliveries=3
    ):
        maintain_rule_table(rules, batch_run)
    return run.table(spark, "rules").read()
