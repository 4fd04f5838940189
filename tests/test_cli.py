"""Test CLI options, outputs and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

import gaugeline
from gaugeline.cli import main
from gaugeline.plans.index import named_queries
from gaugeline.plans.windows.averages import window_averages
from gaugeline.sources.tables import ORDERS, READINGS, RULE_UPDATES
from tests.compare import assert_same_rows


def test_streaming_job_with_options(spark, tmp_path, busy_dir):
    arguments = ["--readings", READINGS.location(busy_dir), "--folder", str(tmp_path)]
    assert (
        main(["publish-averages", *arguments, "--mode=drain", "--size-ms=7000"], spark)
        == 0
    )
    expected = window_averages(READINGS.read(spark, busy_dir), size_ms=7_000)
    assert_same_rows(spark.read.parquet(str(tmp_path / "averages")), expected)


def test_rule_list_and_csv_output(spark, tmp_path, busy_dir):
    output = str(tmp_path / "alerts")
    arguments = [
        "--readings",
        READINGS.location(busy_dir),
        "--output",
        output,
        "--format=csv",
    ]
    rules = ["--rule-list", "probe=1", "sensor_1=1", "sensor_1=0"]
    assert main(["listed-rule-jumps", *arguments, *rules], spark) == 0
    alerts = spark.read.csv(output, header=True)
    assert_same_rows(alerts.select("sensor_id").distinct(), [("probe",)])


def test_named_query_prints_first_rows(spark, busy_dir, capsys):
    assert main(["query", "current_rules", "--data-dir", busy_dir], spark) == 0
    assert "|sensor_id|threshold|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [["load-readings", "--load=monday"], ["publish-averages", "--mode=drain"]],
)
def test_job_fails_on_schema_mismatch(spark, tmp_path, busy_dir, caplog, command):
    arguments = [
        "--readings",
        RULE_UPDATES.location(busy_dir),
        "--folder",
        str(tmp_path),
    ]
    assert main([*command, *arguments], spark) == 1
    assert "lacks the columns ['arrival_ms', 'event_ms', 'temperature']" in caplog.text


def test_failed_stream_returns_exit_code_one(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "part-0.parquet").write_text("made up: not a Parquet file")
    arguments = [
        "--readings",
        str(tmp_path / "inbox"),
        "--folder",
        str(tmp_path / "job"),
    ]
    assert main(["publish-jumps", *arguments, "--retry-pause-s=0"], spark) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["ingest-lines", "--folder=job"],
        ["load-readings", "--folder=table", "--readings=inbox"],
        ["merge-order-lines", "--folder=table", "--order-lines=inbox"],
        ["ingest-lines", "--folder=job", "--lines=socket://feed.example"],
        ["publish-code-pairs", "--folder=job", "--lines=socket://feed.example:port"],
        ["publish-code-pairs", "--folder=job", "--lines=inbox", "--span-ms=long"],
        ["publish-messages", "--folder=job", "--records=kafka://broker.example:9092"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_package_runs_as_main_module():
    root = Path(gaugeline.__file__).parent.parent
    command = [sys.executable, "-m", "gaugeline", "--help"]
    assert "publish-averages" in subprocess.check_output(command, cwd=root, text=True)


def test_every_named_query_is_documented():
    text = (Path(gaugeline.__file__).parent.parent / "docs" / "queries.md").read_text(
        "utf-8"
    )
    assert [name for name in named_queries() if f"| `{name}` |" not in text] == []
