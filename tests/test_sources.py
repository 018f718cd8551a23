"""Test each source end to end, from landed inputs to stored and quarantined rows.

The failed responses and malformed files are synthetic.
"""

import json
from dataclasses import replace
from datetime import date

from meterbook import Workspace
from meterbook.functions.clock import DAY, HOUR
from meterbook.plans import ingest, payloads
from meterbook.schema import FACT_COLUMNS, USAGE_COLUMNS
from tests import awkward
from tests.awkward import COMPLETION, PROMPT
from tests.builders import (
    HORIZON,
    NOW,
    YESTERDAY,
    make_metrics_response,
    at,
    make_vendor_report,
    make_copilot_report,
    make_instant_result,
    make_metric_pull,
    money,
    make_subscription_plan,
    price,
    make_range_result,
    span,
    make_upload,
    make_vendor_pull,
)
from tests.support import collect_sorted_rows, stopped_before

TOKEN_COUNT_COLUMNS = (
    "input_tokens",
    "output_tokens",
    "cached_read_tokens",
    "cached_write_tokens",
)
WINDOW = ("window_start", "window_end")


def collect_quarantine_entries(spark, data_dir, settings) -> list[tuple]:
    quarantine_df = Workspace(spark, data_dir, settings).quarantine.read()
    return collect_sorted_rows(quarantine_df, "input_id", "record_no", "reason")


def test_hourly_ingest_sums_and_prices_series_from_latest_valid_pull(
    spark, landing, settings
):
    pulls = [
        make_metric_pull(1, make_instant_result("5")),
        make_metric_pull(
            2,
            make_instant_result("600000.25", user="a"),
            make_instant_result("399999.25", user="b"),
            make_instant_result("NaN"),
            output_body=make_metrics_response(
                make_instant_result("500000"), make_instant_result("3", "lark", "box-2")
            ),
            cached_body=make_metrics_response(
                make_instant_result("200000"), make_instant_result("9", "idle", "idle")
            ),
        ),
        make_metric_pull(
            3, make_instant_result("7"), cached_body=make_metrics_response()[:-2]
        ),
        make_metric_pull(4, make_instant_result("7"), http_status=503),
    ]
    data_dir = landing.add(metric_pulls=pulls, model_prices=[price("wren", 3, 15, 0.3)])

    usage_df = ingest.proxy_hourly_ingest(spark, data_dir, settings)

    assert collect_sorted_rows(
        usage_df, "provider", *WINDOW, *TOKEN_COUNT_COLUMNS, "cost_usd"
    ) == [
        ("box", HORIZON - HOUR, HORIZON, 0, 3, None, None, None),
        (
            "wren",
            HORIZON - HOUR,
            HORIZON,
            1_000_000,
            500_000,
            200_000,
            None,
            money("10.56"),
        ),
    ]
    assert collect_sorted_rows(
        Workspace(spark, data_dir, settings).facts.read(), *USAGE_COLUMNS
    ) == collect_sorted_rows(usage_df)
    assert collect_quarantine_entries(spark, data_dir, settings) == [
        (3, 0, "body_failure"),
        (4, 0, "http_failure"),
    ]


def test_overlapping_range_pulls_are_deduplicated_per_window(spark, landing):
    pulls = [
        make_metric_pull(
            1, make_range_result({"10:15": "1", "10:30": "2"}), query_kind="range"
        ),
        make_metric_pull(
            2, make_range_result({"10:30": "20", "10:45": "30"}), query_kind="range"
        ),
    ]
    usage_df = ingest.proxy_range_ingest(spark, landing.add(metric_pulls=pulls))
    assert collect_sorted_rows(usage_df, *WINDOW, "input_tokens") == [
        (at("10:00"), at("10:15"), 1),
        (at("10:15"), at("10:30"), 20),
        (at("10:30"), at("10:45"), 30),
    ]


def test_vendor_ingest_matches_cost_by_day_and_includes_cached_tokens_in_input(
    spark, landing
):
    usage = {
        "model": "m",
        "uncached_input_tokens": 10,
        "cache_read_input_tokens": 5,
        "cache_creation": {
            "ephemeral_5m_input_tokens": 2,
            "ephemeral_1h_input_tokens": 3.0,
        },
        "output_tokens": 7,
    }
    days = (YESTERDAY - DAY, YESTERDAY)
    costs = {
        day: [{"model": "m", "cost": cost}] for cost, day in enumerate(days, start=1)
    }
    bodies = {
        "usage_body": make_vendor_report("anthropic", dict.fromkeys(days, [usage])),
        "cost_body": make_vendor_report("anthropic", costs),
    }
    data_dir = landing.add(
        vendor_pulls=[make_vendor_pull(1, "anthropic", [], **bodies)]
    )
    assert collect_sorted_rows(
        ingest.anthropic_ingest(spark, data_dir),
        "window_start",
        *TOKEN_COUNT_COLUMNS,
        "cost_usd",
    ) == [
        (days[0], 20, 7, 5, 5, 1),
        (days[1], 20, 7, 5, 5, 2),
    ]


def test_refetching_partial_day_upserts_stored_row(spark, landing, settings):
    def add_vendor_pull(pull_id: int, tokens: int, costs: list[dict]) -> str:
        usage = [{"model": "m", "input_tokens": tokens}]
        return landing.add(
            vendor_pulls=[make_vendor_pull(pull_id, "openai", usage, costs)]
        )

    ingest.openai_ingest(
        spark, add_vendor_pull(1, 10, [{"model": "m", "cost": 1}]), settings
    )
    ingest.openai_ingest(
        spark, add_vendor_pull(2, 25, []), replace(settings, now=NOW + HOUR)
    )

    facts_df = Workspace(spark, landing.path, settings).facts.read()
    assert collect_sorted_rows(
        facts_df, *TOKEN_COUNT_COLUMNS, "cost_usd", "created_at", "updated_at"
    ) == [(25, 0, None, None, None, NOW, NOW + HOUR)]


def test_copilot_token_counts_use_first_matching_rule(spark, landing):
    records = [
        {
            "total_tokens_prompted": 100,
            "total_tokens_generated": 0,
            "lines_accepted": 9,
        },
        {
            "total_tokens_prompted": 1,
            "total_prompt_tokens": 7,
            "total_completion_tokens": 3,
        },
        {"lines_accepted": 10},
        {"lines_accepted": None, "lines_suggested": 4},
        {"lines_accepted": 0, "lines_suggested": 4},
        {"total_tokens_prompted": 5},
        {"total_tokens_prompted": 0, "total_tokens_generated": 0, "lines_accepted": 9},
    ]
    data_dir = landing.add(
        copilot_reports=[make_copilot_report(1, {"models": records})]
    )
    normalized_df = payloads.copilot_normalize(spark, data_dir)
    assert collect_sorted_rows(
        normalized_df, "record_no", *TOKEN_COUNT_COLUMNS[:2], "measurement_basis"
    ) == [
        (1, 100, 0, "provider_aggregate"),
        (2, 7, 3, "provider_aggregate"),
        (3, 180, 150, "derived_estimate"),
        (4, 72, 60, "derived_estimate"),
    ]


def test_copilot_ingest_sums_orgs_and_skips_runs_with_auth_failures(
    spark, landing, settings
):
    reported_tokens = {"total_prompt_tokens": 2, "total_completion_tokens": 5}
    download_link = {"download_url": "https://reports.invalid/1"}
    reports = [
        make_copilot_report(
            1, download_link, download_body='{"lines_accepted":1}\n\n{"cut'
        ),
        make_copilot_report(2, [reported_tokens], org="south"),
        make_copilot_report(3, [{"lines_accepted": 500}], run_at=NOW),
        make_copilot_report(4, None, date(2024, 3, 13), run_at=NOW, http_status=403),
        make_copilot_report(5, [reported_tokens], HORIZON.date()),
        make_copilot_report(6, None, date(2024, 3, 12), http_status=404),
    ]
    data_dir = landing.add(copilot_reports=reports)
    usage_df = ingest.copilot_ingest(spark, data_dir, settings)
    assert collect_sorted_rows(
        usage_df, "window_start", *TOKEN_COUNT_COLUMNS, "measurement_basis", "user_id"
    ) == [(YESTERDAY, 20, 20, None, None, "derived_estimate", None)]
    assert collect_quarantine_entries(spark, data_dir, settings) == [
        (1, 2, "malformed_line"),
        (4, 0, "auth_failure"),
    ]
    assert collect_sorted_rows(payloads.copilot_missing_days(spark, data_dir)) == [
        ("north", date(2024, 3, 13), 1, NOW)
    ]


def test_billing_periods_clamp_to_month_end_without_gaps(spark, landing, settings):
    plans = [
        make_subscription_plan(1, billing_day=31),
        make_subscription_plan(2, "mid", billing_day=15),
        make_subscription_plan(3, None),
    ]
    data_dir = landing.add(subscription_plans=plans)
    renewals = [
        at(day) for day in ("2023-12-31", "2024-01-31", "2024-02-29", "2024-03-31")
    ]

    history_df = ingest.subscription_backfill(spark, data_dir).filter("model = 'pro'")
    current_df = ingest.subscription_billing(spark, data_dir, settings)

    assert collect_sorted_rows(history_df, *WINDOW) == list(
        zip(renewals, renewals[1:], strict=False)
    )
    assert collect_sorted_rows(current_df, *WINDOW, "input_tokens", "cost_usd") == [
        (*renewals[2:], None, 20),
        (HORIZON, at("2024-04-15"), None, 20),
    ]
    assert collect_quarantine_entries(spark, data_dir, settings) == [(3, 1, "no_name")]


def test_manual_import_loads_valid_records_and_quarantines_invalid_ones_once(
    spark, landing, settings
):
    csv_text = (
        "model,date,window_start,granularity,input_tokens,cached_read_tokens,measurement_basis\n"
        "a,2024-01-15,,,abc,5,exact\nb,,2024-01-15T10:00:00Z,Hour,2.5\nundated\n"
    )
    resubmitted_json = (
        '[{"model": "x", "model": "a", "date": "2024-01-15", "input_tokens": 9}]'
    )
    data_dir = landing.add(
        manual_files=[
            make_upload(1, csv_text),
            make_upload(2, resubmitted_json, "json"),
            make_upload(3, None),
        ]
    )

    for _ in range(2):
        usage_df = ingest.manual_import(spark, data_dir, settings)

    assert collect_sorted_rows(
        usage_df, "model_id", *WINDOW, *TOKEN_COUNT_COLUMNS[:3], "measurement_basis"
    ) == [
        ("a", at("2024-01-15"), at("2024-01-16"), 9, 0, None, "derived_estimate"),
        (
            "b",
            at("2024-01-15 10:00"),
            at("2024-01-15 11:00"),
            3,
            0,
            None,
            "derived_estimate",
        ),
    ]
    assert collect_quarantine_entries(spark, data_dir, settings) == [
        (1, 3, "no_date"),
        (3, 0, "bad_file"),
    ]
    entry = (
        Workspace(spark, data_dir, settings)
        .quarantine.read()
        .filter("reason = 'no_date'")
        .first()
    )
    assert json.loads(entry.raw)["model"] == "undated"


def test_manual_import_without_files_returns_empty_result_with_usage_columns(
    spark, landing
):
    usage_df = ingest.manual_import(spark, landing.path)
    assert (tuple(usage_df.columns), usage_df.count()) == (USAGE_COLUMNS, 0)


def test_spans_of_both_schemas_are_deduplicated_and_assigned_to_default_user(
    spark, landing, settings
):
    current_span = span(
        "new", model="m", input_tokens=1, output_tokens=2, cached_tokens=3, user_id=None
    )
    legacy_span = span(
        "old", attributes={"gen_ai.request.model": "m", PROMPT: "10", COMPLETION: 20}
    )
    data_dir = landing.add(
        trace_spans=[
            current_span,
            current_span,
            legacy_span,
            span("broken", attributes="{"),
        ]
    )
    usage_df = ingest.trace_span_ingest(
        spark, data_dir, replace(settings, default_user="ada")
    )
    assert collect_sorted_rows(
        usage_df, "user_id", "model", "window_start", *TOKEN_COUNT_COLUMNS
    ) == [("ada", "m", at("10:00"), 11, 22, 3, None)]


def test_full_load_is_idempotent_after_interruption(spark, landing, settings):
    data_dir = landing.add(**awkward.EDGE_CASE_TABLES)
    workspace = Workspace(spark, data_dir, settings)
    with stopped_before("quarantine"):
        ingest.all_sources_load(spark, data_dir, settings)
    initial_rows = collect_sorted_rows(workspace.facts.read(), *FACT_COLUMNS)

    assert (
        collect_sorted_rows(ingest.all_sources_load(spark, data_dir, settings))
        == initial_rows
    )
    assert workspace.quarantine.read().select("feed").distinct().count() == 6


def test_all_sources_reject_json_with_trailing_content(spark, landing, settings):
    # This synthetic suffix would parse as extra members if the text were embedded in a JSON object.
    suffix = ',"note":"x"'
    pull = make_vendor_pull(1, "openai", [{"input_tokens": 5}])
    download_link = {"download_url": "https://reports.invalid/2"}
    data_dir = landing.add(
        metric_pulls=[
            make_metric_pull(
                1, input_body=make_metrics_response(make_instant_result("5")) + suffix
            )
        ],
        vendor_pulls=[pull | {"usage_body": pull["usage_body"] + suffix}],
        copilot_reports=[
            make_copilot_report(1, '[{"lines_accepted":5}]' + suffix),
            make_copilot_report(
                2, download_link, download_body='{"lines_accepted":5}' + suffix
            ),
        ],
        manual_files=[
            make_upload(1, '[{"date":"2024-03-01","input_tokens":5}]' + suffix, "json")
        ],
        trace_spans=[span("a", attributes='{"gen_ai.usage.prompt_tokens":5}' + suffix)],
    )
    assert ingest.all_sources_load(spark, data_dir, settings).count() == 0
    assert ingest.trace_span_ingest(spark, data_dir, settings).count() == 0
    reasons = collect_sorted_rows(
        Workspace(spark, data_dir, settings).quarantine.read(), "reason"
    )
    assert reasons == [("bad_file",), *[("body_failure",)] * 3, ("malformed_line",)]


def test_overflowing_token_count_defaults_to_zero(spark, landing):
    csv_text = f"date,input_tokens,output_tokens\n2024-03-01,{2**63},{2**62}"
    usage_df = ingest.manual_import(
        spark, landing.add(manual_files=[make_upload(1, csv_text)])
    )
    assert collect_sorted_rows(usage_df, "input_tokens", "output_tokens") == [
        (0, 2**62)
    ]
