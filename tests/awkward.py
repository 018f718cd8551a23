"""Small input tables covering edge cases. The malformed payloads are synthetic and intentional."""

import json
from datetime import date

from meterbook.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    WEEK,
)
from tests.builders import (
    HORIZON,
    NOW,
    YESTERDAY,
    make_metrics_response,
    make_vendor_report,
    make_copilot_report,
    make_instant_result,
    mark,
    make_metric_pull,
    make_subscription_plan,
    price,
    make_range_result,
    sample,
    span,
    stored,
    make_upload,
    make_vendor_pull,
    make_status_row,
    write,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PROMPT = "gen_ai.usage.prompt_tokens"
COMPLETION = "gen_ai.usage.completion_tokens"

EDGE_CASE_TABLES = {
    "counter_samples": [
        sample("2024-03-12 23:59:59.999999", 5),
        sample("10:00", 100),
        sample("10:00", " 1.2e2 "),
        sample("10:14:59.999999", "150.5", delay=5 * MINUTE + MICROSECOND),
        sample("10:15", 20, delay=20 * MINUTE + MICROSECOND),
        sample("10:16", "NaN"),
        sample("10:17", "12d"),
        sample("10:18", "0x1p3"),
        sample("10:19", "1e999"),
        sample("10:20", None),
        sample("10:31", -4),
        sample("23:59", 50),
        sample(HORIZON, 60),
        sample("10:01", 0, "cached"),
        sample("10:02", 9, "cached", model="only-cached"),
        sample("10:03", 7, "output", model="Wren"),
        sample("10:03", 8, user=None),
        sample("10:03", 9, user=""),
        sample("10:04", 3, model=None, model_id=None, job=None),
        sample("10:04", 4, model="", model_id=None),
        sample("10:05", 5, model="CLAUDE-x-20240101", model_id="-x"),
        sample("10:05", 6, model="o3-mini-202401011", model_id="Box-7", job="other"),
        sample("10:05", 6, "cached", model="gpt-20240101", model_id="g"),
        sample("10:05", 7, model="gpt-20240101", model_id="g"),
        sample("10:06", 1, "requests_total", user="only-other-metric"),
        sample("10:07", 2, user="stored-only"),
    ],
    "metric_pulls": [
        make_metric_pull(
            1, make_instant_result("0.25"), make_instant_result("0.25", user="k")
        ),
        make_metric_pull(
            2,
            make_instant_result("0"),
            cached_body=make_metrics_response(make_instant_result("5")),
        ),
        make_metric_pull(
            3,
            make_instant_result("7", "a"),
            make_instant_result("8", "b"),
            user_id=None,
        ),
        make_metric_pull(
            4,
            make_instant_result("-3", None, None),
            make_instant_result("+Inf"),
            {"metric": {}},
        ),
        make_metric_pull(
            5,
            make_instant_result("9"),
            cached_body=make_metrics_response() + " trailing",
        ),
        make_metric_pull(
            6, make_instant_result("9"), output_body=make_metrics_response()[:-1]
        ),
        make_metric_pull(7, make_instant_result("9"), output_body='{"status":"error"}'),
        make_metric_pull(
            8, make_instant_result("9"), output_body="{'status':'success'}"
        ),
        make_metric_pull(9, make_instant_result("9"), http_status=None),
        make_metric_pull(10, make_instant_result("9"), http_status=403),
        make_metric_pull(
            11, {"value": [1.5, "2.5"]}, output_body='{"status":"success"}'
        ),
        make_metric_pull(
            12,
            make_range_result({"10:15": "1", "10:30": None, "10:45": "3"}),
            query_kind="range",
        ),
        make_metric_pull(
            13, make_range_result({"10:15": "0", "10:45": "4.5"}), query_kind="range"
        ),
    ],
    "vendor_pulls": [
        make_vendor_pull(
            1,
            "openai",
            [
                {"model": "a", "input_tokens": 1},
                {"model": "a", "output_tokens": 2},
                {"model": "a"},
            ],
            [
                {"model": "a", "cost": 0.0000004},
                {"model": "a", "cost": 0.0000001},
                {"cost": 3},
            ],
        ),
        make_vendor_pull(
            2, "openai", [{"model": "", "input_tokens": 5}], [{"cost": 1}, {"cost": -1}]
        ),
        make_vendor_pull(
            3,
            "openai",
            [{"model": "b", "input_tokens": 5}],
            [{"model": "b", "cost": 1e6}],
        ),
        make_vendor_pull(
            4, "openai", [{"model": "b", "input_tokens": 6}], cost_body=""
        ),
        make_vendor_pull(
            5, "openai", [], usage_body="{}", cost_body='{"data":null}', user_id=None
        ),
        make_vendor_pull(
            6,
            "anthropic",
            [{"model": "c", "cache_creation": {"ephemeral_1h_input_tokens": 3}}],
            cost_body=json.dumps(
                {
                    "data": [
                        {
                            "start_time": "2024-03-14T00:00:00.000Z",
                            "end_time": "2024-03-15T00:00:00.000Z",
                            "results": [
                                {"model": "c", "cost": -2.5},
                                {"model": "c", "cost": None},
                            ],
                        }
                    ]
                }
            ),
        ),
        make_vendor_pull(
            7,
            "anthropic",
            [],
            usage_body=make_vendor_report(
                "anthropic", {YESTERDAY - DAY: [{"output_tokens": 1}], HORIZON: []}
            ),
            range_start=YESTERDAY - DAY,
        ),
        make_vendor_pull(
            8, "anthropic", [{"model": "c", "output_tokens": 9}], http_status=401
        ),
    ],
    "copilot_reports": [
        make_copilot_report(
            1, [{"lines_accepted": 0, "lines_suggested": 4}, {"lines_suggested": 4}, {}]
        ),
        make_copilot_report(
            2,
            {
                "download_url": "https://reports.invalid/2",
                "models": [{"lines_accepted": 1}],
            },
            download_body=' {"model":"","lines_accepted":2}\r\n \r\n[]\nnull\n{"a":1} x\n{"a":\n7',
            org="south",
        ),
        make_copilot_report(
            3,
            {
                "download_url": "",
                "models": "none",
                "data": [
                    {
                        "total_tokens_prompted": 5,
                        "total_tokens_generated": 0,
                        "lines_accepted": 2,
                    },
                    {
                        "model_version": "v",
                        "total_prompt_tokens": 0,
                        "total_completion_tokens": 0,
                    },
                ],
            },
            org="east",
        ),
        make_copilot_report(
            4, {"models": [], "data": [{"lines_accepted": 1}]}, date(2024, 3, 10)
        ),
        make_copilot_report(
            5, {"download_url": "https://reports.invalid/5"}, date(2024, 3, 11)
        ),
        make_copilot_report(6, "<html>", date(2024, 3, 12), http_status=404),
        make_copilot_report(7, [{"lines_accepted": 9}], run_at=NOW),
        make_copilot_report(8, None, date(2024, 3, 13), run_at=NOW, http_status=401),
        make_copilot_report(9, [{"lines_accepted": 1}], HORIZON.date(), org="west"),
        make_copilot_report(10, '[{"lines_accepted":1}', org="west"),
        make_copilot_report(
            11, {"data": {"rows": [{"lines_accepted": 1}]}}, org="other"
        ),
    ],
    "manual_files": [
        make_upload(1, None),
        make_upload(2, ""),
        make_upload(3, "date,model\n"),
        make_upload(
            4,
            f'{BYTE_ORDER_MARK}\r\n "date" ,model,model, notes,input_tokens,cost_usd\r\n'
            '2024-01-01,x, " a ""b"", c " ,"",2.5,0.0000005,surplus\r\n  \r\n'
            "2023-12-31T23:59:59.9999Z,x,early\n"
            "2024-03-15T01:30:00+02:00,x,zoned,,1e30,1e6\n"
            "2024-02-30,x,impossible\n2024-02-03T24:00:00,x,late\n2024-02-03Z\n,,\n"
            '2024-02-04,x,numbers,"unclosed, quote\n2024-02-05,x,numbers,,"12,400",$4.10',
            None,
        ),
        make_upload(
            5,
            "granularity,window_start,window_end,date,user_id,output_tokens\n"
            "HOUR,2024-02-01 10:07:00,,,bo,-2.5\nhour,,,2024-02-02\n"
            "15min,2024-02-03T10:00:00Z,2024-02-03T10:15:00Z\nmonth,2024-02-04T10:00:00Z\n"
            "day,2024-02-05T10:00:00Z,2024-02-01,2024-02-06\nweek,2024-02-07\nweek,2024-02-07,tbd",
        ),
        make_upload(6, '{"date":"2024-02-01"}', "JSON"),
        make_upload(7, '[{"date":"2024-02-01"}] trailing', "json"),
        make_upload(
            8,
            json.dumps(
                [
                    {
                        "date": "2024-02-02",
                        "granularity": "hour",
                        "input_tokens": " 7 ",
                    },
                    json.dumps({"date": "2024-02-09"}),
                    None,
                    [{"date": "2024-02-09"}],
                    {"date": " 2024-02-09"},
                    {
                        "date": "2024-02-09",
                        "model": 5,
                        "provider": True,
                        "notes": {"a": ["b"]},
                    },
                    {
                        "date": "2024-02-10",
                        "model": "true",
                        "notes": 'say ": "',
                        "cost_usd": 0,
                    },
                ]
            ),
            "Json",
        ),
        make_upload(9, " [ ] ", "json"),
    ],
    "trace_spans": [
        span("twice", model="wren", input_tokens=1, cached_tokens=0),
        span("twice", model="wren", input_tokens=1, cached_tokens=0),
        span(
            "both",
            attributes={PROMPT: 5, COMPLETION: "007"},
            model="wren",
            input_tokens=0,
        ),
        span(
            "signed",
            "11:00",
            {PROMPT: -5, COMPLETION: "-5", "gen_ai.request.model": "old"},
        ),
        span("odd", "12:00", {PROMPT: 1.5, COMPLETION: " 5"}, model=""),
        span("cut", "12:59:59.999999", f'{{"{PROMPT}":5,"x', user_id=None),
        span("nested", "13:00", {"gen_ai": {"usage": {"prompt_tokens": 5}}}),
        span("array", "13:00", [{PROMPT: 5}]),
    ],
    "subscription_plans": [
        make_subscription_plan(1, billing_day=31),
        make_subscription_plan(2, enabled=False),
        make_subscription_plan(3, cost=0),
        make_subscription_plan(4, billing_day=15, user_id=None, plan_title=""),
        make_subscription_plan(5, "Pro", billing_day=0, plan_title="Pro Max"),
        make_subscription_plan(6, "late", billing_day=2**31 - 1),
        make_subscription_plan(7, "unset", billing_day=None),
        make_subscription_plan(8, "unset", 30, billing_day=16),
        make_subscription_plan(9, None),
        make_subscription_plan(10, "orphan", provider=None),
        make_subscription_plan(11, "maybe", enabled=None),
    ],
    "model_prices": [
        price("wren", 3, 15, 0.3),
        price("wren-1", 1, 1, None),
        price("g", None, None, None),
        price("tiny", 0.5, 0, 0),
    ],
    "token_usage": [
        stored(1, user_id=None, updated_at=NOW - 1800 * SECOND - SECOND + MICROSECOND),
        stored(2, user_id=None, provider="openai", cost_usd=None, cached_read_tokens=0),
        stored(
            3, user_id="", model="other", cached_read_tokens=200, cached_write_tokens=0
        ),
        stored(
            4, "00:00", DAY, granularity="day", input_tokens=None, provider="anthropic"
        ),
        stored(5, "10:30", cost_usd=0, input_tokens=-7),
        stored(6, "12:00", -HOUR, model="tiny", input_tokens=1),
        stored(7, "2024-03-10 10:07:30", 3 * QUARTER_HOUR, created_at=NOW - 5 * MINUTE),
        stored(
            8, "2024-03-10 11:15:01", QUARTER_HOUR, granularity="15min", created_at=NOW
        ),
        stored(9, NOW, model_id="", model="unlisted-20240101"),
        stored(10, NOW - WEEK, input_tokens=10**12),
        stored(11, NOW + DAY, created_at=NOW + 3 * MINUTE, source_system="manual"),
        stored(
            12,
            "2023-12-20 00:00",
            31 * DAY,
            source_system="subscription",
            granularity="month",
            measurement_basis="derived_estimate",
            input_tokens=None,
            output_tokens=None,
            created_at=NOW - 26 * HOUR + 3 * MINUTE,
        ),
        stored(
            13,
            source_system="copilot",
            cached_read_tokens=0,
            input_tokens=0,
            provider="zero",
        ),
        stored(14, source_system="openai_api", provider="openai", user_id=None),
        stored(15, "2024-01-31 23:30", source_system="opencode", user_id="bo"),
        stored(16, "09:01", user_id="stored-only"),
    ],
    "usage_writes": [
        write(1, user_id=None, provider="openai", cost_usd=None, cached_read_tokens=0),
        write(2, user_id=None, input_tokens=None, measurement_basis="derived_estimate"),
        write(3, user_id=None, granularity="Hour", provider=None, batch_id=2),
        write(4, "15:00", batch_id=2, written_at=NOW),
        write(5, "15:00", batch_id=3, written_at=YESTERDAY),
        write(6, window_end=None, measurement_basis=" exact", batch_id=3),
        write(7, source_system="copilot", written_at=NOW + SECOND, batch_id=4),
        write(8, source_system="unwatched", model="", batch_id=4),
        write(9, source_system=None, batch_id=4),
    ],
    "rollup_watermark": [
        mark("ada", "10:00:00.000001", notes="off the grid"),
        mark(None, "2024-02-01 00:00"),
        mark("ahead", NOW + HOUR),
        mark("quiet", "23:45"),
        mark("", "09:00", "opencode"),
    ],
    "watchdog_status": [
        make_status_row("litellm", "stale", message='a "b" | c:\\d'),
        make_status_row("copilot", "paused", message="away"),
        make_status_row("manual", "stale", last_check_at=NOW - SECOND / 2),
        make_status_row("Zed", "unknown", last_check_at=NOW + SECOND / 2),
        make_status_row("lab", "never_seen"),
        make_status_row(
            "__heartbeat__",
            "paused",
            60,
            last_check_at=NOW - 60.5 * SECOND + MICROSECOND,
        ),
    ],
}
