"""Test catch-up after missed cycles, request retries and deployment acceptance checks.

The failed and malformed responses are synthetic.
"""

import json
from dataclasses import replace

from meterbook import Workspace
from meterbook.functions.clock import DAY, HOUR, MINUTE, SECOND
from meterbook.plans import acceptance, cycle, ingest, payloads
from meterbook.schema import USAGE_COLUMNS
from tests.builders import (
    HORIZON,
    YESTERDAY,
    at,
    make_copilot_report,
    make_instant_result,
    mark,
    make_metric_pull,
    make_subscription_plan,
    sample,
    span,
    stored,
    make_vendor_pull,
    make_status_row,
)
from tests.custom_sources import FailingSource, SpanEstimateSource
from tests.support import collect_sorted_rows, stopped_before


def make_hourly_pull(pull_id: int, end: str, **overrides) -> dict:
    timestamps = {
        "range_start": at(end) - HOUR,
        "range_end": at(end),
        "fetched_at": at(end) + MINUTE,
    }
    return make_metric_pull(
        pull_id, make_instant_result(str(pull_id)), **timestamps | overrides
    )


def test_catch_up_after_skipped_cycles_matches_uninterrupted_run(
    spark, landing, settings
):
    data_dir = landing.add(
        metric_pulls=[make_hourly_pull(hour, f"{hour}:00") for hour in (10, 11, 12, 13)]
    )
    baseline_settings = replace(settings, warehouse=f"{settings.warehouse}-unbroken")
    for hours, run_settings in (
        ((10, 11, 12), baseline_settings),
        ((10, 12), settings),
    ):
        for hour in hours:
            cycle.collection_cycle(
                spark,
                data_dir,
                replace(run_settings, now=at(f"{hour}:18")),
                ["litellm"],
            )
    catch_up_settings = replace(settings, now=at("12:30"))

    with stopped_before("token_usage"):
        cycle.collection_catch_up(spark, data_dir, catch_up_settings, ["litellm"])
    first_run_df, second_run_df = (
        cycle.collection_catch_up(spark, data_dir, catch_up_settings, ["litellm"])
        for _ in range(2)
    )

    loaded_rows = collect_sorted_rows(
        first_run_df, "window_start", "last_collected", "load_reason"
    )
    assert (loaded_rows, second_run_df.count()) == (
        [(at("10:00"), at("12:00"), "gap")],
        0,
    )
    workspace, baseline_workspace = (
        Workspace(spark, data_dir, run_settings)
        for run_settings in (settings, baseline_settings)
    )
    assert collect_sorted_rows(
        workspace.usage(), *USAGE_COLUMNS
    ) == collect_sorted_rows(baseline_workspace.usage(), *USAGE_COLUMNS)
    assert set(collect_sorted_rows(workspace.status.read(), "last_check_at")) == {
        (at("12:30"),)
    }


def test_catch_up_replaces_stored_rows_only_with_newer_fetches(
    spark, landing, settings
):
    data_dir = landing.add(
        token_usage=[
            stored(1, "09:00", updated_at=at("10:01")),
            stored(2, "10:00", updated_at=at("11:01") - SECOND),
        ],
        metric_pulls=[
            make_hourly_pull(1, "10:00"),
            make_hourly_pull(2, "11:00"),
            make_hourly_pull(3, "12:00", http_status=500),
        ],
    )

    def run_catch_up() -> list[tuple]:
        loaded_df = cycle.collection_catch_up(spark, data_dir, settings, ["litellm"])
        return collect_sorted_rows(loaded_df, "input_tokens", "load_reason")

    assert run_catch_up() == [(2, "refetched")]
    landing.add(metric_pulls=[make_hourly_pull(4, "12:00")])
    assert run_catch_up() == [(4, "resumed")]
    workspace = Workspace(spark, data_dir, settings)
    assert collect_sorted_rows(workspace.usage(), "input_tokens") == [
        (2,),
        (4,),
        (100,),
    ]
    assert collect_sorted_rows(workspace.quarantine.read(), "input_id") == [(3,)]


def test_catch_up_loads_custom_sources_and_quarantines_source_errors(
    spark, landing, settings
):
    data_dir = landing.add(trace_spans=[span("1", "23:10", model="m", input_tokens=1)])
    source_names = ["requests", "exploding"]
    custom_sources = [SpanEstimateSource(), FailingSource()]
    loaded_df = cycle.collection_catch_up(
        spark, data_dir, settings, source_names, custom_sources
    )
    assert collect_sorted_rows(loaded_df, "source_system", "last_collected") == [
        ("requests", None)
    ]
    quarantine_df = Workspace(spark, data_dir, settings).quarantine.read()
    assert collect_sorted_rows(quarantine_df, "feed", "reason") == [
        ("exploding", "source_error")
    ]


def test_retries_only_latest_attempt_of_unresolved_request(spark, landing, settings):
    run_fields = {"run_at": HORIZON}
    data_dir = landing.add(
        metric_pulls=[make_metric_pull(1), make_metric_pull(2, http_status=401)],
        vendor_pulls=[
            make_vendor_pull(1, "openai", [], user_id=None, http_status=404),
            make_vendor_pull(2, "openai", [], user_id=None, cost_body="{"),
        ],
        copilot_reports=[
            make_copilot_report(
                1, [], (YESTERDAY - DAY).date(), http_status=404, **run_fields
            ),
            make_copilot_report(2, None, http_status=403, **run_fields),
            make_copilot_report(3, "<html>", http_status=404),
        ],
    )
    workspace = Workspace(spark, data_dir, settings)

    assert collect_sorted_rows(
        payloads.raw_fetch_intake(spark, data_dir, settings)
    ) == [
        ("copilot_reports", 1, 404, "refused", True),
        ("copilot_reports", 2, 403, "refused", False),
        ("copilot_reports", 3, 404, "quiet", False),
        ("metric_pulls", 1, 200, "ok", False),
        ("metric_pulls", 2, 401, "refused", False),
        ("vendor_pulls", 1, 404, "failed", False),
        ("vendor_pulls", 2, 200, "failed", True),
    ]
    landing.add(vendor_pulls=[make_vendor_pull(3, "openai", [], user_id=None)])
    payloads.raw_fetch_intake(spark, data_dir, settings)
    ingest.openai_ingest(spark, data_dir, settings)
    retries_df = workspace.table("fetches_to_retry").read()
    assert collect_sorted_rows(retries_df, "feed", "org") == [
        ("copilot_reports", "north")
    ]
    assert workspace.quarantine.read().count() == 5


def test_landed_404_marks_day_complete_and_401_invalidates_run(spark, landing):
    def write_report_file(
        run_offset: int, day: int, filename: str, content: str
    ) -> None:
        partition_dir = f"org=north/run_at={int(HORIZON.timestamp()) + run_offset}/report_day=2024-03-{day}"
        landing.add_text(f"copilot_reports/{partition_dir}/{filename}", content)

    report = json.dumps([{"lines_accepted": 1}])
    write_report_file(1, 10, "report.json", report)
    write_report_file(1, 11, "status.txt", "404\n")
    write_report_file(1, 12, "status.txt", "none")
    write_report_file(2, 13, "report.json", report)
    write_report_file(2, 14, "status.txt", "401")
    data_dir = landing.add(metric_pulls=[], vendor_pulls=[])

    fetches = collect_sorted_rows(payloads.raw_fetch_intake(spark, data_dir))
    assert [row[2:] for row in fetches] == [
        (200, "ok", False),
        (404, "quiet", False),
        (None, "failed", True),
        (200, "refused", True),
        (401, "refused", True),
    ]
    missing_days_df = payloads.copilot_missing_days(spark, data_dir).selectExpr(
        "day(report_day)"
    )
    assert collect_sorted_rows(missing_days_df) == [(12,), (13,), (14,)]
    assert collect_sorted_rows(
        ingest.copilot_ingest(spark, data_dir), "window_start"
    ) == [(at("2024-03-10"),)]


def test_acceptance_runs_all_checks_without_repairing_data(spark, landing):
    cache_violation_row = stored(3, source_system="copilot", cached_read_tokens=0)
    data_dir = landing.add(
        token_usage=[stored(1), stored(2), cache_violation_row],
        rollup_watermark=[mark("ada", "23:00"), mark("ada", "23:01", "lab")],
        watchdog_status=[make_status_row("litellm"), make_status_row("copilot")],
        counter_samples=[sample("22:00", 1), sample("23:05", 5)],
        metric_pulls=[
            make_metric_pull(1, make_instant_result("7")),
            make_metric_pull(2, http_status=500),
        ],
        subscription_plans=[make_subscription_plan(1)],
    )
    assert collect_sorted_rows(acceptance.deployment_acceptance(spark, data_dir)) == [
        ("cache_nulls", 5, 1, False),
        ("dashboard", 6, 0, True),
        ("rerun", 5, 0, True),
        ("sources", 6, 3, False),
        ("unique_keys", 5, 0, True),
        ("watchdog", 3, 1, False),
        ("watermarks", 2, 1, False),
    ]
