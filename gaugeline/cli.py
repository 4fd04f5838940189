"""The command line: one command per job, with options taken from the job's parameters.

The exit status is 0 on success, 1 if the job failed and 2 for wrong arguments.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.alerts import danger, expiry, jumps, triage
from gaugeline.plans.alerts import rules as rule_alerts
from gaugeline.plans.codes import lines, pairs
from gaugeline.plans.custom import functions, processes
from gaugeline.plans.index import named_queries
from gaugeline.plans.ingest import retention, routing, storage, upkeep
from gaugeline.plans.learning import (
    anomalies,
    baselines,
    change_points,
    clusters,
    faults,
    forecast,
    tuning,
)
from gaugeline.plans.messages import activity, topic
from gaugeline.plans.orders import files, rates, revenue
from gaugeline.plans.quality import estimates, health, lateness
from gaugeline.plans.rolling import counts as rolling_counts
from gaugeline.plans.rolling import smoothing
from gaugeline.plans.settings import coverage, rules, thresholds
from gaugeline.plans.windows import (
    averages,
    batches,
    comparisons,
    counts,
    rollups,
    sessions,
)
from gaugeline.session import build_session
from gaugeline.sources import tables
from gaugeline.sources.lines import scan_text, parse_socket_options, stream_lines
from gaugeline.sources.topic import kafka_options, stream_topic
from gaugeline.streaming.run import Mode, Run

log = logging.getLogger(__name__)

JOBS: tuple[Callable, ...] = (
    averages.publish_averages,
    averages.publish_sliding_averages,
    averages.publish_fleet_summary,
    averages.window_averages,
    counts.maintain_window_counts,
    counts.publish_early_counts,
    counts.publish_live_firings,
    batches.publish_arrival_batches,
    batches.publish_wall_clock_batches,
    batches.publish_wall_clock_bundles,
    sessions.publish_sessions,
    rollups.rollups,
    rollups.load_minute_rollup,
    rollups.resample_readings,
    comparisons.readings_beside_thresholds,
    comparisons.compare_siblings,
    danger.publish_danger_alerts,
    danger.danger_alerts,
    danger.damped_danger_alerts,
    danger.episodes_of_danger,
    jumps.publish_jumps,
    jumps.publish_reordered_jumps,
    jumps.jumps_per_sensor,
    jumps.jumps_across_fleet,
    jumps.reconcile_alerts,
    expiry.publish_expiring_jumps,
    expiry.publish_alert_feed,
    expiry.expiring_jumps,
    expiry.expiries,
    rule_alerts.publish_rule_jumps,
    rule_alerts.rule_jumps,
    rule_alerts.listed_rule_jumps,
    rule_alerts.report_rule_versions,
    triage.jumps_in_context,
    triage.notifications,
    triage.rank_alerting_sensors,
    triage.group_by_shared_jumps,
    functions.publish_followers,
    functions.publish_window_medians,
    functions.publish_threshold_backtests,
    functions.window_medians,
    functions.window_trends,
    processes.publish_heat_alarms,
    processes.publish_danger_changes,
    processes.publish_silence_alarms,
    rules.maintain_rule_table,
    rules.rules_in_force,
    thresholds.validity_periods,
    thresholds.snapshots_by_day,
    coverage.report_coverage,
    smoothing.publish_smoothed,
    smoothing.smooth_readings,
    smoothing.smoother_state,
    rolling_counts.publish_high_counts,
    rolling_counts.publish_bucket_counts,
    rolling_counts.running_counts,
    storage.load_readings,
    storage.archive_readings,
    storage.export_readings,
    routing.route_readings,
    routing.select_readings,
    upkeep.maintain_latest_readings,
    upkeep.drop_resends,
    retention.maintain_reading_store,
    retention.superseded_folders,
    lateness.find_late_readings,
    lateness.on_time_averages,
    lateness.compare_delays,
    lateness.trace_watermark,
    health.report_health,
    estimates.temperature_quantiles,
    estimates.arrival_delays,
    estimates.hourly_sensor_sketches,
    estimates.active_sensors,
    estimates.chatty_sensors,
    lines.ingest_lines,
    lines.check_lines,
    pairs.publish_code_pairs,
    topic.publish_messages,
    topic.publish_typed_records,
    topic.audit_offsets,
    activity.publish_message_counts,
    activity.publish_active_users,
    files.load_order_files,
    files.create_order_table,
    files.merge_order_lines,
    rates.look_up_rates,
    rates.convert_orders,
    rates.publish_order_quotes,
    revenue.catalog_revenue,
    revenue.base_revenue_by_customer,
    revenue.maintain_country_revenue,
    baselines.clipped_baselines,
    baselines.fit_drift,
    tuning.learn_limits,
    tuning.tune_weights,
    change_points.level_segments,
    forecast.train_forecaster,
    forecast.forecast,
    clusters.cluster_sensors,
    faults.score_fleet,
    anomalies.score_readings,
)


class _Source(NamedTuple):
    """Batch and streaming readers for an input source."""

    read: Callable[[SparkSession, str], DataFrame]
    stream: Callable[..., DataFrame] | None = None


def _table(
    table: tables.Table, stream: Callable[..., DataFrame] | None = None
) -> _Source:
    return _Source(partial(table.read_path, verify=True), stream or table.stream_path)


# Readers keyed by DataFrame parameter name. Unlisted inputs are Parquet output from another job.
_SOURCES = {
    "readings": _table(tables.READINGS),
    "thresholds": _table(tables.THRESHOLDS),
    "rules": _table(tables.RULE_UPDATES),
    "inspections": _table(tables.INSPECTIONS),
    "lines": _table(tables.CODE_LINES, stream_lines),
    "records": _table(tables.TOPIC_RECORDS, stream_topic),
    "orders": _table(tables.ORDERS),
    "rates": _table(tables.RATES),
    "order_lines": _table(tables.ORDER_LINES),
    "order_files": _Source(scan_text, partial(scan_text, streaming=True)),
}
_PARQUET_SOURCE = _Source(lambda spark, path: spark.read.parquet(path))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = _run(
            spark or build_session(f"gaugeline {args.command}", dict(args.conf)), args
        )
        if result is not None and args.output:
            result.write.format(args.format).option("header", "true").save(args.output)
        elif result is not None:
            result.show(truncate=False)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=named_queries())
    query_parser.add_argument("--data-dir", required=True)
    _add_output_options(query_parser)

    for job in JOBS:
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_option(job_parser, parameter)
        if signature.return_annotation == "DataFrame":
            _add_output_options(job_parser)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if parameter.annotation == "SparkSession":
        return
    if parameter.annotation == "Run":
        _add_run_options(parser)
    elif parameter.annotation.startswith("DataFrame"):
        parser.add_argument(
            flag, required=default is not None, type=_location, metavar="SOURCE"
        )
    elif default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **default_kwargs
        )
    elif isinstance(default, tuple):
        item_type = _rule if isinstance(default[0], tuple) else type(default[0])
        parser.add_argument(flag, nargs="+", type=item_type, **default_kwargs)
    else:
        parser.add_argument(flag, type=type(default), **default_kwargs)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running the stream")
    group.add_argument(
        "--folder", required=True, help="holds checkpoint, state and outputs"
    )
    group.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.LIVE.value
    )
    group.add_argument("--interval-s", type=float, default=Run.interval_s)
    group.add_argument("--retries", type=int, default=3)
    group.add_argument("--retry-pause-s", type=float, default=Run.retry_pause_s)
    group.add_argument(
        "--console", action="store_true", help="print outputs instead of storing"
    )
    group.add_argument(
        "--source-option",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="for example maxFilesPerTrigger=100",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder; without it, the first rows are printed"
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "query":
        return named_queries()[args.name](spark, args.data_dir)
    parameters = inspect.signature(args.job).parameters
    return args.job(
        **{name: _value(spark, args, param) for name, param in parameters.items()}
    )


def _value(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.annotation == "SparkSession":
        return spark
    if parameter.annotation == "Run":
        options = {
            field.name: getattr(args, field.name) for field in dataclasses.fields(Run)
        }
        return Run(**options | {"mode": Mode(args.mode)})
    value = getattr(args, parameter.name)
    if value is None or not parameter.annotation.startswith("DataFrame"):
        return value
    source = _SOURCES.get(parameter.name, _PARQUET_SOURCE)
    if "mode" in args and source.stream:
        return source.stream(spark, value, **dict(args.source_option))
    return source.read(spark, value)


def _location(text: str) -> str:
    """Validate a Kafka broker or socket address before starting Spark."""
    try:
        parse_socket_options(text)
        kafka_options(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _rule(text: str) -> tuple[str, float]:
    sensor_id, threshold = _pair(text)
    return sensor_id, float(threshold)
