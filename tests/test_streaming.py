"""Test that streaming results are independent of batch boundaries, arrival order and restarts.

The malformed input files are synthetic.
"""

import json
import os
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest

from meterbook import Workspace
from meterbook.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    floor_datetime,
)
from meterbook.schema import LANDED_SCHEMAS
from meterbook.streaming.collection import (
    CollectionDaemon,
    ManualImportStream,
    stream_collection_daemon,
    stream_manual_import,
)
from meterbook.streaming.counters import ClosedWindowStream, CounterRollupStream
from meterbook.streaming.replay import replay
from meterbook.streaming.spans import SpanRollupStream
from meterbook.streaming.writes import (
    CostBurnStream,
    FreshnessStream,
    UsageUpsertStream,
)
from tests.builders import (
    NOW,
    at,
    make_copilot_report,
    make_instant_result,
    make_metric_pull,
    make_subscription_plan,
    sample,
    span,
    stored,
    make_upload,
    make_vendor_pull,
    make_status_row,
    write,
)
from tests.counter_walk import generate_random_samples, compute_expected_window_totals
from tests.support import collect_sorted_rows, stopped_before

WINDOW_TOKEN_COLUMNS = ("user_id", "window_start", "input_tokens")
SPAN_COLUMNS = [
    column.split()[0] for column in LANDED_SCHEMAS["trace_spans"].split(",")
]


@pytest.fixture
def workspace(spark, landing, settings) -> Workspace:
    return Workspace(spark, landing.path, settings)


@pytest.fixture
def drain(spark, landing, settings):
    """Return a function that runs a job as if in a new process and returns its result."""

    def run_job(job_class, now=NOW):
        job = job_class(Workspace(spark, landing.path, replace(settings, now=now)))
        job.drain()
        return job.result()

    return run_job


def test_late_write_does_not_overwrite_newer_write(landing, drain, workspace):
    landing.add(token_usage=[stored(1, user_id="old", created_at=NOW)])
    landing.add(
        usage_writes=[write(5, input_tokens=5), write(6, user_id="old", input_tokens=6)]
    )
    drain(UsageUpsertStream)
    landing.add(usage_writes=[write(1), write(2, user_id="old"), write(7, model=None)])
    with stopped_before("token_usage"):
        drain(UsageUpsertStream)

    facts_df = drain(UsageUpsertStream)

    assert collect_sorted_rows(
        facts_df, "user_id", "input_tokens", "created_at", "updated_at"
    ) == [
        ("ada", 5, at("12:00:01"), at("12:00:05")),
        ("old", 6, NOW, at("12:00:06")),
    ]
    assert collect_sorted_rows(workspace.quarantine.read(), "input_id") == [(7,)]


def test_cost_burn_retracts_cost_of_replaced_row(landing, drain):
    landing.add(
        usage_writes=[write(2, cost_usd=5), write(3, "2024-03-01 08:00", cost_usd=3)]
    )
    drain(CostBurnStream)
    landing.add(
        usage_writes=[
            write(4, measurement_basis="derived_estimate"),
            write(1, cost_usd=9),
        ]
    )
    with stopped_before("live_cost_burn"):
        drain(CostBurnStream)
    assert collect_sorted_rows(
        drain(CostBurnStream), "hour_start", "measurement_basis", "cost_usd"
    ) == [
        (at("2024-03-01 08:00"), "exact", 3),
        (at("10:00"), "derived_estimate", 1),
    ]


def test_interrupted_replay_counts_each_write_exactly_once(landing, workspace):
    write_log = [
        write(write_id, written_at=NOW - write_id * SECOND) for write_id in range(1, 31)
    ]
    landing.add(watchdog_status=[make_status_row("litellm"), make_status_row("lab")])
    landing.add_whole(usage_writes=write_log)
    with stopped_before("watchdog_status", version=2):
        replay(FreshnessStream(workspace), batches=4)

    status_df = replay(FreshnessStream(workspace), batches=4)

    assert collect_sorted_rows(
        status_df, "source_system", "status", "writes", "stale_seconds"
    ) == [
        ("lab", "never_seen", 0, None),
        ("litellm", "ok", 30, 1),
    ]


def test_idle_source_becomes_stale_while_heartbeat_stays_ok(landing, drain, workspace):
    landing.add(
        usage_writes=[write(1, written_at=NOW)],
        watchdog_status=[make_status_row("litellm")],
    )
    drain(FreshnessStream)
    drain(FreshnessStream, NOW + HOUR)
    assert collect_sorted_rows(
        workspace.status.read(), "source_system", "status", "last_check_at"
    ) == [
        ("__heartbeat__", "ok", NOW + HOUR),
        ("litellm", "stale", NOW + HOUR),
    ]


def test_span_rollup_deduplicates_across_batches(landing, drain):
    duplicate_span = span("a", "2024-01-05 10:10", input_tokens=1)
    landing.add(trace_spans=[duplicate_span, span("b", input_tokens=10)])
    drain(SpanRollupStream)
    landing.add(
        trace_spans=[duplicate_span, span("c", "2024-01-05 10:50", input_tokens=100)]
    )
    with stopped_before("hourly_span_totals"):
        drain(SpanRollupStream)
    assert collect_sorted_rows(drain(SpanRollupStream), "spans", "input_tokens") == [
        (1, 10),
        (2, 101),
    ]


def test_manual_import_ingests_files_incrementally(landing, drain, workspace):
    landing.add_text(
        "manual_files/a.csv", "date,input_tokens\n2024-02-01,1\n2024-02-02,2\nsoon,3"
    )
    landing.add_text("manual_files/b.json", "[cut")
    with stopped_before("token_usage"):
        drain(ManualImportStream)
    landing.add_text(
        "manual_files/c.json", '[{"date": "2024-02-02", "input_tokens": 20}]'
    )
    landing.add_text("manual_files/moved-in.csv", "date,input_tokens\n2024-02-03,30")
    os.utime(f"{landing.path}/manual_files/moved-in.csv", (NOW.timestamp(),) * 2)

    assert collect_sorted_rows(drain(ManualImportStream), "input_tokens") == [
        (1,),
        (20,),
        (30,),
    ]
    assert collect_sorted_rows(workspace.quarantine.read(), "reason") == [
        ("bad_file",),
        ("bad_time",),
    ]


def test_daemon_keeps_latest_successful_fetch_across_batches(landing, drain, workspace):
    def make_report(report_id: int, org: str, lines_accepted: int) -> dict:
        return make_copilot_report(
            report_id, [{"lines_accepted": lines_accepted}], org=org
        )

    landing.add(
        metric_pulls=[make_metric_pull(2, make_instant_result("2"))],
        vendor_pulls=[make_vendor_pull(1, "openai", [{"input_tokens": 1}])],
        copilot_reports=[make_report(3, "north", 1), make_report(2, "south", 10)],
        subscription_plans=[make_subscription_plan(1)],
    )
    drain(CollectionDaemon)
    landing.add(
        metric_pulls=[
            make_metric_pull(1, make_instant_result("1")),
            make_metric_pull(3, http_status=500),
        ],
        vendor_pulls=[make_vendor_pull(2, "openai", [{"input_tokens": 7}])],
        copilot_reports=[make_report(1, "north", 1000), make_report(4, "south", 100)],
    )

    assert collect_sorted_rows(
        drain(CollectionDaemon), "source_system", "input_tokens"
    ) == [
        ("copilot", 101 * 18),
        ("litellm", 2),
        ("openai_api", 7),
        ("subscription", None),
    ]
    assert collect_sorted_rows(workspace.quarantine.read(), "input_id") == [(3,)]
    drain(CollectionDaemon, NOW + HOUR)
    assert set(collect_sorted_rows(workspace.status.read(), "last_check_at")) == {
        (NOW + HOUR,)
    }


def test_daemon_defers_report_until_its_day_closes(landing, drain):
    current_day_report = make_copilot_report(1, [{"lines_accepted": 1}], NOW.date())
    landing.add(metric_pulls=[], vendor_pulls=[], copilot_reports=[current_day_report])
    assert drain(CollectionDaemon).count() == 0
    assert collect_sorted_rows(drain(CollectionDaemon, NOW + DAY), "input_tokens") == [
        (18,)
    ]


def test_manual_import_defers_record_until_its_hour_closes(landing, drain, workspace):
    landing.add_text(
        "manual_files/a.csv", "date,input_tokens\n2024-03-14,1\n2024-03-15,2"
    )
    assert drain(ManualImportStream).count() == 1
    drain(ManualImportStream, NOW + HOUR)
    facts_df = workspace.facts.read()
    assert collect_sorted_rows(facts_df, "input_tokens", "updated_at") == [
        (1, NOW),
        (2, NOW + HOUR),
    ]


def test_late_sample_reassigns_tokens_across_days(landing, drain):
    landing.add(counter_samples=[sample("2024-03-10 08:00", 10), sample("10:00", 50)])
    drain(CounterRollupStream)
    landing.add(counter_samples=[sample("2024-03-12 09:00", 50, delay=2 * DAY)])
    assert collect_sorted_rows(
        drain(CounterRollupStream), "window_start", "input_tokens"
    ) == [
        (at("2024-03-10 08:00"), 10),
        (at("2024-03-12 09:00"), 40),
    ]


@pytest.mark.parametrize("table", ["segments", "series_days", "counter_totals"])
def test_rollup_matches_reference_with_out_of_order_input_and_restart(
    landing, drain, table
):
    samples = sorted(generate_random_samples(5, 400), key=lambda row: row["ts"])
    shuffled = random.Random(5).sample(samples[:300], 300)
    landing.add(counter_samples=shuffled[:150])
    drain(CounterRollupStream)
    landing.add(counter_samples=shuffled[150:])
    with stopped_before(table):
        drain(CounterRollupStream)
    landing.add(counter_samples=samples[300:])

    assert Counter(
        collect_sorted_rows(drain(CounterRollupStream), *WINDOW_TOKEN_COLUMNS)
    ) == compute_expected_window_totals(samples)


@pytest.mark.parametrize("table", ["closed_windows", "state"])
def test_closed_windows_are_emitted_exactly_once_across_restart(
    landing, workspace, table
):
    samples = generate_random_samples(6, 400)
    on_time_samples = [
        row
        for row in samples
        if row["landed_at"] <= floor_datetime(row["ts"], QUARTER_HOUR) + 20 * MINUTE
    ]
    landing.add_whole(counter_samples=samples)
    with stopped_before(table, version=2):
        replay(ClosedWindowStream(workspace))

    windows_df = replay(ClosedWindowStream(workspace))

    assert Counter(
        collect_sorted_rows(windows_df, *WINDOW_TOKEN_COLUMNS)
    ) == compute_expected_window_totals(on_time_samples)
    assert workspace.table("late_samples").read().count() == len(samples) - len(
        on_time_samples
    )


def test_window_closes_after_allowed_lateness_and_is_immutable(
    landing, drain, workspace
):
    landing.add(counter_samples=[sample("10:01", 10)])
    assert drain(ClosedWindowStream, at("10:19")).count() == 0
    landing.add(counter_samples=[sample("10:14", 15, delay=6 * MINUTE)])
    drain(ClosedWindowStream, at("10:21"))
    landing.add(
        counter_samples=[sample("10:14:30", 18, delay=8 * MINUTE), sample("11:00", 20)]
    )

    windows_df = drain(ClosedWindowStream, at("11:20"))

    assert collect_sorted_rows(windows_df, "window_start", "input_tokens") == [
        (at("10:00"), 15),
        (at("11:00"), 5),
    ]
    assert collect_sorted_rows(workspace.table("late_samples").read(), "raw_value") == [
        ("18",)
    ]


def test_follow_processes_new_files_until_stopped(landing, workspace):
    stop_event = Event()
    pending_spans = [span("later")]

    class SelfStoppingStream(SpanRollupStream):
        def caught_up(self) -> None:
            if pending_spans:
                landing.add(trace_spans=[pending_spans.pop()])
            else:
                stop_event.set()

    landing.add(trace_spans=[span("first")])
    job = SelfStoppingStream(workspace)
    job.follow(SECOND / 100, stop_event)
    assert collect_sorted_rows(job.result(), "spans") == [(2,)]


@pytest.mark.parametrize("ending", ["parquet", "jsonl", "csv"])
def test_stream_ingests_new_file_with_old_modification_time(landing, drain, ending):
    def write_span_file(name: str) -> None:
        row = dict.fromkeys(SPAN_COLUMNS, "") | {
            "span_id": name,
            "started_at": NOW.isoformat(),
        }
        if ending == "parquet":
            landing.add(trace_spans=[span(name)])
        elif ending == "csv":
            csv_text = f"{','.join(row)}\n{','.join(row.values())}"
            landing.add_text(f"trace_spans.csv/{name}.csv", csv_text)
        else:
            non_empty_fields = {key: value for key, value in row.items() if value}
            landing.add_text(
                f"trace_spans.jsonl/{name}.jsonl", json.dumps(non_empty_fields)
            )

    write_span_file("first")
    drain(SpanRollupStream)
    write_span_file("new")
    write_span_file("restored")
    latest_file = max(Path(landing.path).glob("*/*"), key=os.path.getmtime)
    os.utime(latest_file, (NOW.timestamp(),) * 2)
    assert collect_sorted_rows(drain(SpanRollupStream), "spans") == [(3,)]


def test_replays_start_from_empty_fact_table_in_configured_warehouse(
    spark, landing, settings, workspace
):
    data_dir = landing.add(
        token_usage=[stored(1)],
        manual_files=[make_upload(1, "date,input_tokens\n2024-03-01,1")],
        metric_pulls=[make_metric_pull(1, make_instant_result("2"))],
        vendor_pulls=[],
        copilot_reports=[],
    )
    workspace.facts.create()
    for job, expected_tokens in (
        (stream_manual_import, 1),
        (stream_collection_daemon, 2),
    ):
        with stopped_before("token_usage"):
            job(spark, data_dir, settings)
        assert collect_sorted_rows(job(spark, data_dir, settings), "input_tokens") == [
            (expected_tokens,)
        ]
    assert collect_sorted_rows(workspace.usage(), "input_tokens") == [(100,)]


def test_replay_reads_directory_in_place_in_bounded_batches_and_resumes(
    landing, workspace
):
    for write_id in range(3):
        landing.add(usage_writes=[write(write_id, user_id=str(write_id))])
    job = UsageUpsertStream(workspace)
    job.batch_bytes = 1

    with stopped_before("token_usage", version=2):
        replay(job)
    assert workspace.facts.read().count() == 1

    assert collect_sorted_rows(replay(job), "user_id") == [("0",), ("1",), ("2",)]
    assert os.listdir(job.folder) == ["checkpoint"]


def test_replay_batches_unordered_files_by_arrival_for_order_sensitive_job(
    landing, workspace
):
    samples = [sample("2024-03-14 10:00", 30), sample("2024-03-13 10:00", 10)]
    for row in samples:
        landing.add(counter_samples=[row])
    job = ClosedWindowStream(workspace)
    job.batch_bytes = workspace.landing.size("counter_samples") - 1
    assert Counter(
        collect_sorted_rows(replay(job), *WINDOW_TOKEN_COLUMNS)
    ) == compute_expected_window_totals(samples)


def test_late_sample_rewrites_only_partitions_with_changed_totals(
    landing, drain, workspace
):
    landing.add(
        counter_samples=[sample(f"2024-03-{day} 10:00", day) for day in range(10, 15)]
    )
    drain(CounterRollupStream)
    landing.add(
        counter_samples=[sample("2024-03-10 23:00", 11), sample("2024-03-13 10:01", 13)]
    )

    totals_df = drain(CounterRollupStream).selectExpr(
        "day(window_start)", "input_tokens"
    )

    assert collect_sorted_rows(totals_df) == [
        (10, 1),
        (10, 10),
        (12, 1),
        (13, 1),
        (14, 1),
    ]
    changed_partitions = workspace.table("counter_totals").version().changed_since(1)
    assert sorted(changed_partitions) == ["2024-03-10", "2024-03-11"]
