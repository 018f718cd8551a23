"""Tests for CLI commands and their exit codes."""

import json
import os

import pytest

from meterbook import catalog
from meterbook.cli import main
from tests.builders import (
    NOW,
    mark,
    make_metric_pull,
    make_subscription_plan,
    span,
    stored,
    make_status_row,
)


@pytest.fixture
def run(spark, landing, settings):
    common_args = [
        "--data",
        landing.path,
        "--warehouse",
        settings.warehouse,
        "--now",
        NOW.isoformat(),
    ]
    return lambda command, *args: main([command, *common_args, *args])


def test_no_command_lists_all_jobs_with_descriptions(capsys):
    assert main([]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(catalog.jobs())
    assert all(line.endswith(".") for line in lines)


def test_usage_error_has_distinct_exit_code():
    with pytest.raises(SystemExit) as exit_info:
        main(["report", "--data", "anywhere", "--group", "user"])
    assert exit_info.value.code == os.EX_USAGE


def test_exit_codes_from_fresh_install_to_expired_heartbeat(run, landing):
    landing.add(
        subscription_plans=[make_subscription_plan(1)],
        metric_pulls=[make_metric_pull(1, http_status=500)],
    )
    assert run("watchdog") == 3
    assert run("cycle", "--sources", "subscription", "--verify") == 0
    assert run("watchdog") == 0
    assert run("cycle", "--sources", "litellm") == 2
    assert run("cycle", "--sources", "typo") == 1
    assert run("watchdog", "--now", "2024-03-15T01:00") == 2


def test_watchdog_prints_escaped_json_and_ignores_paused_sources(run, landing, capsys):
    message = 'a "b" | c:\\d é'
    status_rows = [
        make_status_row("lab", "stale", message=message),
        make_status_row("__heartbeat__"),
    ]
    landing.add(watchdog_status=status_rows)
    assert run("watchdog", "--json") == 1
    summary = json.loads(capsys.readouterr().out)
    assert (summary["stale_count"], summary["rows"][0]["message"]) == (1, message)

    assert run("watch", "lab", "--pause", "moving house") == 0
    assert run("watchdog") == 0


def test_verify_fails_until_migration_removes_duplicates(run, landing):
    landing.add(token_usage=[stored(1), stored(2)])
    assert run("verify") == 1
    assert run("run", "fact_table_migration") == 0
    assert run("verify") == 0


def test_report_accepts_endpoint_parameters(run, landing, capsys):
    rows = [
        stored(1, "2024-02-01"),
        stored(2, "2024-02-02"),
        stored(3, "2024-02-01", provider="x"),
    ]
    landing.add(token_usage=rows)
    report_args = [
        "--from",
        "2024-02-01",
        "--to",
        "2024-02-02",
        "--group",
        "day",
        "--provider",
        "acme",
    ]
    assert run("report", *report_args) == 0
    [daily_row] = json.loads(capsys.readouterr().out)["rows"]
    assert (daily_row["group_key"], daily_row["input_tokens"]) == (
        "2024-02-01T00:00:00.000Z",
        100,
    )


def test_ad_hoc_sql_writes_its_result(spark, run, landing, tmp_path):
    landing.add(token_usage=[stored(1)])
    query = "SELECT threshold_seconds FROM token_usage JOIN watchdog_status USING (source_system)"
    assert run("sql", query, "--output", str(tmp_path / "result")) == 0
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(1800,)]


def test_streaming_and_maintenance_commands(run, landing, capsys):
    landing.add(trace_spans=[span("a")], rollup_watermark=[mark("ada", "12:00")])
    assert run("stream", "span_rollup") == 0
    for hour in (11, 10):
        assert run("rewind", "--to", f"2024-03-14T{hour}:00") == 0
    assert run("superseded", "rollup_watermark", "--keep", "1") == 0
    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert os.path.isdir(superseded_dir)
