"""Tests for the collection cycle, custom sources and the end-of-cycle freshness check."""

from dataclasses import replace

import pytest

from meterbook import Settings, Workspace
from meterbook.functions.clock import DAY, HOUR, MINUTE, SECOND
from meterbook.operators import freshness
from meterbook.plans import cycle, monitoring
from meterbook.sources.manual import ManualFiles
from tests.builders import (
    NOW,
    make_instant_result,
    make_metric_pull,
    make_subscription_plan,
    span,
    stored,
    make_status_row,
)
from tests.custom_sources import FailingSource, SpanEstimateSource
from tests.support import collect_sorted_rows, stopped_before

OUTCOME_COLUMNS = (
    "source_system",
    "inputs",
    "failed_inputs",
    "rows_upserted",
    "status",
    "exit_code",
)


def read_source_statuses(workspace: Workspace) -> dict[str, str]:
    return dict(collect_sorted_rows(workspace.status.read(), "source_system", "status"))


def test_source_failures_are_isolated(spark, landing, settings):
    data_dir = landing.add(
        metric_pulls=[
            make_metric_pull(1, make_instant_result("5")),
            make_metric_pull(2, http_status=500),
        ],
        subscription_plans=[make_subscription_plan(1), make_subscription_plan(2, None)],
        trace_spans=[span("1", "23:30")],
    )
    enabled_sources = ["litellm", "copilot", "subscription", "exploding"]

    report_df = cycle.collection_cycle(
        spark, data_dir, settings, enabled_sources, [FailingSource()]
    )

    assert collect_sorted_rows(report_df, *OUTCOME_COLUMNS) == [
        ("copilot", 0, 0, 0, "error", 2),
        ("exploding", 0, 0, 0, "error", 2),
        ("litellm", 2, 1, 1, "error", 2),
        ("subscription", 2, 0, 1, "ok", 2),
    ]
    workspace = Workspace(spark, data_dir, settings)
    assert collect_sorted_rows(workspace.facts.read(), "source_system") == [
        ("litellm",),
        ("subscription",),
    ]
    expected = {"litellm": "ok", "copilot": "never_seen", "__heartbeat__": "ok"}
    assert expected.items() <= read_source_statuses(workspace).items()


def test_enforces_capabilities_and_table_constraints_on_custom_source(
    spark, landing, settings
):
    spans = [
        span("1", "23:10", model="m", input_tokens=1),
        span("2", "23:20", model="m", input_tokens=2),
        span("3", "23:30", model=None, input_tokens=3),
        span("4", "22:59", model="m", input_tokens=4),
    ]
    data_dir = landing.add(trace_spans=spans)
    workspace = Workspace(spark, data_dir, settings)

    for _ in range(2):
        report_df = cycle.collection_cycle(
            spark, data_dir, settings, ["requests"], [SpanEstimateSource()]
        )

    assert collect_sorted_rows(report_df, *OUTCOME_COLUMNS) == [
        ("requests", 3, 0, 1, "ok", 0)
    ]
    usage_columns = ("input_tokens", "cached_read_tokens", "measurement_basis")
    assert collect_sorted_rows(workspace.facts.read(), *usage_columns) == [
        (2, None, "derived_estimate")
    ]
    assert collect_sorted_rows(workspace.quarantine.read(), "input_id", "reason") == [
        (3, "model missing")
    ]
    with pytest.raises(ValueError, match="can't collect past windows"):
        cycle.custom_source_ingest(spark, data_dir, settings, [SpanEstimateSource()])


def test_cycle_does_not_rewrite_partitions_of_other_sources(spark, landing, settings):
    rows = [
        stored(1),
        stored(2, source_system="manual"),
        stored(3, source_system="lab"),
    ]
    data_dir = landing.add(
        token_usage=rows, metric_pulls=[make_metric_pull(1, make_instant_result("5"))]
    )
    fact_table = Workspace(spark, data_dir, settings).facts
    fact_table.create()
    files_before = set(fact_table.read().inputFiles())
    cycle.collection_cycle(spark, data_dir, settings, ["litellm"])
    [rewritten_file] = files_before - set(fact_table.read().inputFiles())
    assert "part=2024-03-14_litellm" in rewritten_file


def test_warehouse_setting_requires_explicit_now():
    with pytest.raises(ValueError, match="needs now to be stated"):
        Settings(warehouse="anywhere")
    assert Settings(now=None, warehouse="anywhere").now is None
    assert Settings().storing_in("anywhere").now == NOW


def test_rejects_unknown_and_duplicate_source_names(spark, landing):
    with pytest.raises(ValueError, match="unknown sources"):
        cycle.collection_cycle(spark, landing.path, enabled=["typo"])
    with pytest.raises(ValueError, match="already registered"):
        cycle.collection_cycle(spark, landing.path, custom=[ManualFiles()])


def test_heartbeat_is_written_even_if_upsert_fails(spark, landing, settings):
    data_dir = landing.add(
        subscription_plans=[make_subscription_plan(1)],
        watchdog_status=[make_status_row("subscription")],
    )
    with stopped_before("token_usage"):
        cycle.collection_cycle(spark, data_dir, settings, ["subscription"])
    workspace = Workspace(spark, data_dir, settings)
    assert read_source_statuses(workspace) == {
        "subscription": "never_seen",
        "__heartbeat__": "ok",
    }


def test_unreadable_status_table_does_not_fail_cycle(spark, landing, settings, caplog):
    landing.add_text("watchdog_status.parquet", "made-up text instead of Parquet")
    data_dir = landing.add(subscription_plans=[make_subscription_plan(1)])
    report_df = cycle.collection_cycle(spark, data_dir, settings, ["subscription"])
    assert collect_sorted_rows(report_df, *OUTCOME_COLUMNS) == [
        ("subscription", 1, 0, 1, "ok", 0)
    ]
    assert "the freshness check failed" in caplog.text


def test_incremental_freshness_check_matches_full_check(spark, landing, settings):
    data_dir = landing.add(
        token_usage=[
            stored(1, updated_at=NOW),
            stored(2, source_system="lab", updated_at=NOW),
        ],
        subscription_plans=[make_subscription_plan(1)],
        watchdog_status=[make_status_row("litellm"), make_status_row("subscription")],
    )
    workspace = Workspace(spark, data_dir, settings)
    for hours in range(3):
        cycle_settings = replace(settings, now=NOW + hours * HOUR)
        cycle.collection_cycle(spark, data_dir, cycle_settings, ["subscription"])
        if hours == 0:
            monitoring.watch_source(workspace, "lab", DAY)

    incremental_rows = collect_sorted_rows(workspace.status.read())
    assert [
        source
        for source, status in read_source_statuses(workspace).items()
        if status != "ok"
    ] == ["litellm"]
    assert incremental_rows == collect_sorted_rows(
        monitoring.freshness_check(spark, data_dir, cycle_settings)
    )


def test_source_is_stale_after_threshold_unless_paused(spark, landing, settings):
    age_by_source = {"at_budget": 1800, "over_budget": 1801, "resting": 5000}
    rows = [
        stored(age, source_system=source, updated_at=NOW - age * SECOND)
        for source, age in age_by_source.items()
    ]
    data_dir = landing.add(
        token_usage=rows,
        watchdog_status=[make_status_row(source) for source in age_by_source],
    )
    workspace = Workspace(spark, data_dir, settings)
    monitoring.watch_source(workspace, "resting", paused="no key yet")

    status_df = monitoring.freshness_check(spark, data_dir, settings).filter(
        "stale_seconds > 0"
    )

    assert collect_sorted_rows(status_df, "source_system", "status", "message") == [
        ("at_budget", "ok", "last ingest 1800s ago (threshold 1800s)"),
        ("over_budget", "stale", "1801s since last ingest exceeds threshold 1800s"),
        ("resting", "paused", "no key yet"),
    ]


@pytest.mark.parametrize(
    ("heartbeat_age", "source_states", "exit_code"),
    [
        (30 * MINUTE, ["ok", "paused", "never_seen"], 0),
        (MINUTE, ["stale"], 1),
        (31 * MINUTE, ["stale"], 2),
        (None, ["stale"], 1),
        (None, ["ok"], 2),
        (None, [], 2),
    ],
)
def test_health_exit_code_precedence(
    spark, landing, heartbeat_age, source_states, exit_code
):
    rows = [make_status_row(state, state) for state in source_states]
    if heartbeat_age:
        rows.append(make_status_row("__heartbeat__", last_check_at=NOW - heartbeat_age))
    status_df = Workspace(spark, landing.add(watchdog_status=rows)).recorded_status()
    assert freshness.evaluate_health(status_df, [NOW]).first().exit_code == exit_code
