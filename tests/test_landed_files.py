"""Test inputs that land as raw files or text-format tables instead of Parquet."""

import json

import pytest

from meterbook.plans import ingest, payloads
from meterbook.sources.landed import LandingZone
from tests.builders import (
    HORIZON,
    YESTERDAY,
    make_metrics_response,
    at,
    make_vendor_report,
    make_instant_result,
    make_range_result,
)
from tests.support import collect_sorted_rows

RANGE_PARTITION_PATH = (
    f"range_start={int(YESTERDAY.timestamp())}/range_end={int(HORIZON.timestamp())}"
)


def test_reads_instant_and_range_responses_and_applies_csv_prices(spark, landing):
    results = {
        "instant": make_instant_result("2e6"),
        "range": make_range_result({"10:15": "3"}),
    }
    for query_kind, result in results.items():
        bodies = {
            "input": make_metrics_response(result),
            "output": make_metrics_response(),
            "cached": make_metrics_response(),
        }
        partition_dir = (
            f"metric_pulls/user_id=a b/query_kind={query_kind}/{RANGE_PARTITION_PATH}"
        )
        for name, body in bodies.items():
            landing.add_text(f"{partition_dir}/{name}.json", body)
    incomplete_pull_path = (
        f"metric_pulls/query_kind=instant/{RANGE_PARTITION_PATH}/input.json"
    )
    landing.add_text(
        incomplete_pull_path, make_metrics_response(make_instant_result("9"))
    )
    header = "model,input_per_million,output_per_million,cache_read_per_million"
    data_dir = landing.add_text("model_prices.csv", f"{header}\nwren,1.5,2,\n")

    points_df = payloads.metric_response_points(spark, data_dir)

    assert collect_sorted_rows(points_df, "user_id", "point_ts", "tokens") == [
        ("a b", at("10:15"), 3),
        ("a b", HORIZON, 2e6),
    ]
    assert collect_sorted_rows(
        ingest.proxy_hourly_ingest(spark, data_dir), "cost_usd"
    ) == [(3,)]


def test_uses_most_recently_saved_vendor_report(spark, landing):
    for fetch_name, tokens in (("z", 1), ("a", 2)):
        fetch_dir = (
            f"vendor_pulls/source_system=openai_api/{RANGE_PARTITION_PATH}/{fetch_name}"
        )
        usage_body = make_vendor_report(
            "openai", {YESTERDAY: [{"input_tokens": tokens}]}
        )
        landing.add_text(f"{fetch_dir}/usage.json", usage_body)
        landing.add_text(f"{fetch_dir}/cost.json", "{}")
    usage_df = ingest.openai_ingest(spark, landing.path)
    assert collect_sorted_rows(usage_df, "user_id", "input_tokens") == [(None, 2)]


def test_reads_copilot_reports_partitioned_by_day(spark, landing):
    first_day_dir, second_day_dir = (
        f"copilot_reports/org=north/report_day=2024-03-0{day}" for day in (1, 2)
    )
    landing.add_text(
        f"{first_day_dir}/report.json", json.dumps([{"lines_accepted": 1}], indent=2)
    )
    landing.add_text(
        f"{second_day_dir}/report.json", '{"download_url": "https://reports.invalid/2"}'
    )
    data_dir = landing.add_text(
        f"{second_day_dir}/download.ndjson", '{"lines_accepted": 2}\nmade-up junk\n'
    )

    records_df = payloads.copilot_report_records(spark, data_dir).selectExpr(
        "org", "day(report_day)", "record_no", "is_malformed", "lines_accepted"
    )

    assert collect_sorted_rows(records_df) == [
        ("north", 1, 1, False, 1),
        ("north", 2, 1, False, 2),
        ("north", 2, 2, True, None),
    ]


def test_reads_each_manual_file_with_its_own_header_and_format(spark, landing):
    landing.add_text("manual_files/one.csv", "model,date\na,2024-01-01\n")
    landing.add_text("manual_files/user_id=bo/two.txt", "date,model\n2024-01-02,b\n")
    data_dir = landing.add_text(
        "manual_files/three.JSON", '[{"date": "2024-01-03", "model": "c"}]'
    )
    assert collect_sorted_rows(
        ingest.manual_import(spark, data_dir), "model", "window_start", "user_id"
    ) == [
        ("a", at("2024-01-01"), None),
        ("b", at("2024-01-02"), "bo"),
        ("c", at("2024-01-03"), None),
    ]


def test_reads_subscription_plans_from_json_lines(spark, landing):
    plan = {"plan_id": 1, "plan_name": "p", "enabled": True, "provider": "x"}
    data_dir = landing.add_text(
        "subscription_plans.jsonl", json.dumps(plan | {"monthly_cost_usd": 5})
    )
    assert collect_sorted_rows(
        ingest.subscription_billing(spark, data_dir), "cost_usd"
    ) == [(5,)]


def test_missing_input_error_includes_table_name(spark, landing):
    with pytest.raises(FileNotFoundError, match="vendor_pulls"):
        LandingZone(spark, landing.path).read("vendor_pulls")
