"""Load and merge CSV files of new and corrected orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, unix_millis, when
from pyspark.sql.types import StructType

from gaugeline.functions.time import utc_day
from gaugeline.operators.versions import latest_per_key
from gaugeline.session import materialize, run_concurrently, new_scratch_path
from gaugeline.sinks.folders import write_once
from gaugeline.sinks.versioned import VersionedTable
from gaugeline.sources.csv import parse_csv_lines
from gaugeline.sources.replay import replay_as_text
from gaugeline.sources.tables import ORDER_LINES, ORDERS
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run


def parse_order_lines(order_lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed order columns, with any rejection reason in `problem`."""
    missing_id_error = when(col("order_id").isNull(), "no_order_id")
    parsed = parse_csv_lines(order_lines, ORDERS.schema)
    return parsed.withColumn("problem", coalesce("problem", missing_id_error))


def load_order_files(order_files: DataFrame, run: Run) -> None:
    """Append valid CSV lines to `orders` and rejected lines to `quarantine`.

    The run's mode determines whether the folder is loaded once or watched for new files.
    """

    def process_batch(delivery: Delivery) -> None:
        parsed = delivery["lines"]
        delivery.append(
            "orders", _select_order_columns(parsed.where("problem IS NULL"))
        )
        delivery.append("quarantine", _select_rejected_lines(parsed))

    for_each_delivery({"lines": parse_order_lines(order_files)}, run, process_batch)


def order_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned orders table in `folder`, partitioned by UTC order date."""
    return VersionedTable(spark, f"{folder}/orders", utc_day(unix_millis("ordered_at")))


def create_order_table(orders: DataFrame, folder: str) -> None:
    """Write the initial version of the `order_table`; an existing table is left unchanged."""
    order_table(orders.sparkSession, folder).replace(orders, version=0)


def merge_order_lines(order_lines: DataFrame, folder: str, *, load: str) -> None:
    """Atomically upsert the latest valid line for each order into the `order_table`.

    Only the affected day partitions are rewritten. Rejected lines are written to
    `folder/quarantine`. Each input needs a unique `load` name, because a previously loaded
    name is skipped with a warning.
    """
    table = order_table(order_lines.sparkSession, folder)
    parsed = materialize(parse_order_lines(order_lines))
    valid_lines = parsed.where("problem IS NULL")
    upserts = _select_order_columns(latest_per_key(valid_lines, ["order_id"], ["seq"]))

    matched_orders = table.read().join(upserts, "order_id", "left_semi")
    affected_days = table.days_of(matched_orders.unionByName(upserts))
    unchanged_orders = table.read(days=affected_days).join(
        upserts, "order_id", "left_anti"
    )
    writes = [
        partial(
            table.replace,
            unchanged_orders.unionByName(upserts),
            days=affected_days,
            load=load,
        ),
        partial(
            write_once,
            _select_rejected_lines(parsed),
            f"{folder}/quarantine/load={load}",
        ),
    ]
    run_concurrently(writes)


def _select_order_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select(*StructType.fromDDL(ORDERS.schema).names)


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("problem IS NOT NULL").select(
        "file_name", "raw_line", "problem"
    )


def csv_order_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured order lines as a folder of CSV files and return the loaded orders."""
    run = Run.in_scratch(spark, "order-load")
    load_order_files(replay_as_text(ORDER_LINES.read(spark, data_dir)), run)
    return run.read(spark, "orders", ORDERS.schema)


def merge_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV lines into a stored copy of the orders table and return the result."""
    folder = new_scratch_path(spark, "order-merge")
    create_order_table(ORDERS.read(spark, data_dir), folder)
    merge_order_lines(ORDER_LINES.read(spark, data_dir), folder, load="initial")
    return order_table(spark, folder).read()
