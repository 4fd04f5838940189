"""Tests for job output on disk: layouts, quarantines, atomic updates and idempotent loads."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, regexp_extract, right

from gaugeline import session
from gaugeline.functions.time import DAY
from gaugeline.operators.frames import literal_table
from gaugeline.plans.codes.lines import check_lines, ingest_lines
from gaugeline.plans.ingest.retention import (
    ReadingStore,
    maintain_reading_store,
    reading_store_upkeep_job,
    superseded_folders,
)
from gaugeline.plans.ingest.routing import route_readings
from gaugeline.plans.ingest.storage import (
    archive_readings,
    export_readings,
    fetch_sensor,
    load_readings,
    read_archive,
    sensor_keyed_archive,
)
from gaugeline.plans.orders.files import (
    create_order_table,
    load_order_files,
    merge_order_lines,
    order_table,
)
from gaugeline.plans.orders.rates import register_rates
from gaugeline.plans.windows.rollups import MinuteRollup, load_minute_rollup
from gaugeline.sinks.versioned import RETAINED_VERSIONS, VersionedTable
from gaugeline.sources.lines import scan_text
from gaugeline.sources.tables import (
    CODE_LINES,
    ORDER_LINES,
    ORDERS,
    RATES,
    READINGS,
    TOPIC_RECORDS,
)
from gaugeline.streaming.run import Run
from tests import brute_force
from tests.compare import assert_same_rows
from tests.feeds import Inbox, delete_last_commit
from tests.made_up import to_arrow_table, to_utc_datetime, add_row_numbers


def make_df(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows))


def folders(root, pattern):
    return sorted(str(path.relative_to(root)) for path in Path(root).glob(pattern))


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_table_instance_deletes_only_old_versions_it_wrote(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for num_rows in range(RETAINED_VERSIONS + 1):
        table.replace(spark.range(num_rows))
    assert folders(tmp_path, "*") == [
        "version=0",
        "version=2",
        "version=3",
        "version=4",
    ]
    assert_same_rows(
        superseded_folders(spark, str(tmp_path)), [(f"{tmp_path}/version=0",)]
    )


def test_upserts_do_not_rewrite_unchanged_rows(spark, tmp_path):
    table, expected = VersionedTable(spark, str(tmp_path)), {
        n: n for n in range(20_000)
    }
    table.upsert(spark.range(20_000).selectExpr("id", "id AS value"), ["id"], version=0)
    for version in range(1, 10):
        changes = {
            version % 3: -version,
            5 + version % 4: None,
            6 + version % 4: version,
        }
        expected |= changes
        changes_df = literal_table(spark, changes.items(), "id bigint, value bigint")
        table.upsert(changes_df, ["id"], version=version)
    assert_same_rows(
        table.read(), [row for row in expected.items() if row[1] is not None]
    )
    version_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "version=0" in version_dirs and len(version_dirs) <= 5


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    assert spark.conf.get(session.CHECKPOINT_SETTING) in session.new_scratch_path(
        spark, "trial"
    )
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.gaugeline.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_folder(spark)


def test_rollup_rewrites_only_affected_partitions_and_skips_completed_loads(
    spark, tmp_path
):
    rows = [("a", 0, 50.0, 0), ("a", DAY, 50.0, DAY), ("a", DAY + 1, 68.0, 2 * DAY)]
    load_minute_rollup(
        make_df(spark, READINGS, add_row_numbers(rows[:2])), str(tmp_path)
    )
    load_minute_rollup(make_df(spark, READINGS, add_row_numbers(rows)), str(tmp_path))
    assert folders(tmp_path, "*/day=*") == [
        "version=0/day=1970-01-01",
        "version=1/day=1970-01-02",
        "version=2/day=1970-01-02",
    ]
    expected = [
        ("a", 60_000, 1, 10.0, 10.0, 10.0),
        ("a", DAY + 60_000, 2, 10.0, 20.0, 15.0),
    ]
    assert_same_rows(MinuteRollup(spark, str(tmp_path)).read(), expected)


def test_merge_moves_order_between_partitions_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path)
    initial_rows = [
        (order_id, 7, "A", "B", Decimal(1), "C", to_utc_datetime(order_id * DAY))
        for order_id in (0, 1)
    ]
    lines = [
        ("a.csv", "1,7,A,B,2,C,"),
        ("a.csv", "1,,,,3,,1970-01-09 00:00:00"),
        ("b.csv", "1,x"),
    ]
    create_order_table(make_df(spark, ORDERS, initial_rows), folder)
    pre_merge_df = order_table(spark, folder).read()
    for _ in range(2):
        merge_order_lines(
            make_df(spark, ORDER_LINES, add_row_numbers(lines)), folder, load="monday"
        )

    moved_row = (1, None, None, None, Decimal(3), None, to_utc_datetime(8 * DAY))
    assert_same_rows(order_table(spark, folder).read(), [initial_rows[0], moved_row])
    assert_same_rows(pre_merge_df, initial_rows)
    assert folders(tmp_path / "orders", "version=[12]/day=*") == [
        "version=1/day=1970-01-09"
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine").drop("load")
    assert_same_rows(quarantine_df, [("b.csv", "1,x", "malformed_line")])


def test_order_files_are_loaded_incrementally(spark, tmp_path):
    run = Run(str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    header = "order_id,c_id,c_name,c_country,revenue,currency,ordered_at"
    for order_id in (1, 2):
        (input_dir / f"{order_id}.csv").write_text(
            f"{header}\n{order_id},,,,,,\n\n,,,,,,\n"
        )
        load_order_files(scan_text(spark, str(input_dir), streaming=True), run)
    assert_same_rows(run.read(spark, "orders").select("order_id"), [(1,), (2,)])
    quarantine_df = run.read(spark, "quarantine").select(
        right("file_name", lit(5)), "problem"
    )
    assert_same_rows(
        quarantine_df, [("1.csv", "no_order_id"), ("2.csv", "no_order_id")]
    )


def test_load_partitions_by_day_quarantines_raw_rejects_and_is_idempotent(
    spark, tmp_path, caplog
):
    rows = add_row_numbers([("a", -1, 1.0, 0), ("a", 0, 1.0, 0), ("a", 2**62, 1.0, 0)])
    for _ in range(2):
        load_readings(make_df(spark, READINGS, rows), str(tmp_path), load="monday")
    assert "load=monday has been written before" in caplog.text
    partitions = [path.name for path in sorted(tmp_path.glob("table/*/event_day=*"))]
    assert partitions == ["event_day=1969-12-31", "event_day=1970-01-01"]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("load")
    assert_same_rows(quarantine_df, [(*rows[2], "bad_time")])

    load_readings(make_df(spark, READINGS, rows[:1]), str(tmp_path), load="tuesday")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_maintenance_compacts_and_deletes_expired_and_superseded_files(
    spark, awkward_dir
):
    result_df = reading_store_upkeep_job(spark, awkward_dir)
    rows = [
        (*r[:4], brute_force.end_of_window(r.event_ms, DAY))
        for r in brute_force.readings(awkward_dir)
    ]
    assert_same_rows(
        result_df.drop("stored_file"), [r for r in rows if r[4] > 1_709_596_800_000]
    )
    days, files = zip(
        *result_df.select("day_end_ms", "stored_file").distinct().collect()
    )
    table_dir = Path(urlsplit(files[0]).path).parents[2]
    assert (
        len(days)
        == len(set(days))
        == len(set(files))
        == len(list(table_dir.rglob("*.parquet")))
    )


def test_maintenance_skips_compact_partitions_and_is_idempotent(spark, tmp_path):
    run = Run(str(tmp_path / "job"))
    inbox = Inbox(spark, READINGS, tmp_path)
    rows = add_row_numbers([("a", ms, 1.0, 0) for ms in (0, DAY, DAY + 1, -1)])
    for batch in (rows[:2], rows[2:], []):
        maintain_reading_store(inbox.deliver(batch), run, every=1, cutoff_ms=0)
        delete_last_commit(run)
    store = ReadingStore(spark, run.path("readings"))
    version_col = regexp_extract("stored_file", r"version=(\d+)", 1)
    assert_same_rows(
        store.read().select("seq", version_col), [(1, "0"), (2, "2"), (3, "2")]
    )
    assert store.table.latest_version() == 2


def test_archive_preserves_all_rows_and_assigns_each_sensor_to_one_shard(
    spark, awkward_dir
):
    archive_df = sensor_keyed_archive(spark, awkward_dir)
    assert_same_rows(
        archive_df.drop("shard"), [r[:3] for r in brute_force.all_readings(awkward_dir)]
    )
    sensor_shards = archive_df.select("sensor_id", "shard").distinct().collect()
    assert len(sensor_shards) == len(dict(sensor_shards)) and {
        shard for _, shard in sensor_shards
    } == set(range(8))


def test_fetch_sensor_returns_matching_archive_rows(spark, awkward_dir, tmp_path):
    readings_df = READINGS.read(spark, awkward_dir)
    folder = str(tmp_path / "archive")
    archive_readings(readings_df, folder)
    for sensor_id in ("sensor_1", None):
        sensor_df = fetch_sensor(read_archive(spark, folder), sensor_id).drop("shard")
        assert_same_rows(
            sensor_df, readings_df.where(col("sensor_id").eqNullSafe(sensor_id))
        )


def test_export_writes_utf8_text(spark, tmp_path):
    export_readings(
        make_df(spark, READINGS, [(1, "é", 5, 68.0, 5)]), str(tmp_path / "out")
    )
    text = "".join(path.read_text("utf-8") for path in tmp_path.glob("out/part-*"))
    assert text == "SensorReading{id='é', timestamp=5, temperature=68.0}\n"


def test_routed_readings_are_partitioned_by_tag(spark, tmp_path, busy_dir):
    run = Run(str(tmp_path))
    route_readings(READINGS.stream(spark, busy_dir), run)
    readings = brute_force.readings(busy_dir)
    for tag, is_cold in {
        "cold": True,
        "low": True,
        "hot": False,
        "high": False,
    }.items():
        routed_df = spark.read.parquet(run.path(f"routed/tag={tag}")).select("seq")
        assert_same_rows(
            routed_df, [(r.seq,) for r in readings if (r.temperature < 40) == is_cold]
        )


def test_ingested_and_quarantined_counts_reconcile_with_input(
    spark, tmp_path, awkward_dir
):
    run = Run(str(tmp_path))
    ingest_lines(CODE_LINES.stream(spark, awkward_dir), run)
    counts = dict(
        check_lines(CODE_LINES.read(spark, awkward_dir))
        .groupBy("status")
        .count()
        .collect()
    )
    records_df = run.read(spark, "records")
    assert (
        records_df.where("decode(payload, 'UTF-8') = code").count()
        == counts["ok"] + counts["extra_fields"]
    )
    assert run.read(spark, "quarantine").count() == counts["invalid"]
    assert run.read(spark, "extra_fields").count() == counts["extra_fields"]


def test_sql_supports_point_in_time_rate_lookups(spark):
    rows = [
        ("x", 1, to_utc_datetime(1_000)),
        ("y", 2, to_utc_datetime(2_000)),
        ("x", 3, to_utc_datetime(3_000)),
    ]
    register_rates(make_df(spark, RATES, add_row_numbers(rows)))
    for as_of_ms, expected in {
        999: [],
        2_000: [("x", 1), ("y", 2)],
        3_000: [("x", 3), ("y", 2)],
    }.items():
        lookup_sql = (
            f"SELECT r_currency, r_rate FROM rates_at(timestamp_millis({as_of_ms}))"
        )
        assert_same_rows(spark.sql(lookup_sql), expected)
