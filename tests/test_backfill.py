"""Tests for planning, running, resuming and rerunning watermark-driven backfills."""

import time
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from meterbook import Settings, Workspace
from meterbook.functions.clock import DAY, HOUR, MINUTE
from meterbook.plans import backfill
from meterbook.session import run_concurrently
from meterbook.sinks.files import Folder
from meterbook.sinks.lease import lease
from meterbook.sinks.versions import Version, VersionLog
from tests.builders import HORIZON, NOW, at, mark, sample, stored, make_status_row
from tests.counter_walk import generate_random_samples, compute_expected_window_totals
from tests.support import collect_sorted_rows, stopped_before


def read_watermarks(workspace: Workspace) -> list[tuple]:
    return collect_sorted_rows(
        workspace.watermarks.read(), "user_id", "last_processed_end"
    )


@pytest.mark.parametrize(
    ("cap", "starts"),
    [(DAY, ["10:00", "10:15", "10:30", "10:45"]), (30 * MINUTE, ["10:00", "10:15"])],
)
def test_plans_oldest_closed_windows_first(spark, landing, cap, starts):
    data_dir = landing.add(
        rollup_watermark=[mark("ada", "09:47:26")],
        counter_samples=[sample("08:00", 1)],
        token_usage=[],
    )
    windows_df = backfill.backfill_windows(
        spark, data_dir, Settings(now=at("11:07"), backfill_cap=cap)
    )
    assert collect_sorted_rows(windows_df, "window_no", "window_start") == list(
        enumerate(map(at, starts), 1)
    )


def test_resume_point_prefers_watermark_then_last_row_then_default(spark, landing):
    data_dir = landing.add(
        rollup_watermark=[mark("marked", "07:00")],
        counter_samples=[sample("07:50", 1, user=user) for user in ("stored", None)],
        token_usage=[
            stored(1, user_id="stored"),
            stored(2, user_id="marked"),
            stored(3),
        ],
    )
    ranges_df = backfill.backfill_ranges(
        spark, data_dir, Settings(history_start=at("06:00"))
    )
    assert collect_sorted_rows(
        ranges_df, "user_id", "mark_origin", "range_start", "lost_windows"
    ) == [
        ("marked", "watermark", at("08:00"), 4),
        ("stored", "stored", at("11:00"), 0),
        (None, "default", at("08:00"), 8),
    ]


@pytest.mark.parametrize("table", ["token_usage", "rollup_watermark"])
def test_retry_after_crash_skips_no_windows(spark, landing, settings, caplog, table):
    watermarks = [mark("ada", "09:59"), mark("quiet", "2024-03-13 00:00")]
    samples = [sample("01:00", 100), sample("10:05", 130)]
    data_dir = landing.add(rollup_watermark=watermarks, counter_samples=samples)
    workspace = Workspace(spark, data_dir, settings)
    watermarks_before = read_watermarks(workspace)

    with stopped_before(table):
        backfill.watermark_backfill(spark, data_dir, settings)
    assert read_watermarks(workspace) == watermarks_before
    backfill.watermark_backfill(spark, data_dir, settings)

    assert collect_sorted_rows(
        workspace.facts.read(), "window_start", "input_tokens"
    ) == [(at("10:00"), 30)]
    assert read_watermarks(workspace) == [("ada", HORIZON), ("quiet", HORIZON)]
    assert "1 off-grid marks" in caplog.text
    assert "100 windows of 1 users" in caplog.text


def test_catch_up_resumes_after_last_completed_cycle(spark, landing, settings):
    samples = [sample(HORIZON - 3 * DAY, 1), *generate_random_samples(4)]
    data_dir = landing.add(counter_samples=samples)
    workspace = Workspace(spark, data_dir, settings)

    with stopped_before("token_usage", version=2):
        backfill.backfill_catch_up(spark, data_dir, settings)
    assert {end for _, end in read_watermarks(workspace)} == {HORIZON - 2 * DAY}
    cycles_df = backfill.backfill_catch_up(spark, data_dir, settings)

    assert set(collect_sorted_rows(cycles_df, "cycle_no", "range_end")) == {
        (1, HORIZON - DAY),
        (2, HORIZON),
    }
    written_rows = collect_sorted_rows(
        workspace.facts.read(), "user_id", "window_start", "input_tokens"
    )
    assert Counter(written_rows) == compute_expected_window_totals(samples)


def test_catch_up_rewrites_only_partitions_with_updated_rows(spark, landing, settings):
    first_ts = at("2024-03-13 10:00")
    second_ts = at("2024-03-14 10:00")
    samples = [
        sample(first_ts, 7, user="bo"),
        sample(second_ts, 9, user="bo"),
        sample(second_ts, 30),
    ]
    data_dir = landing.add(counter_samples=samples)
    backfill.backfill_catch_up(spark, data_dir, settings)
    workspace = Workspace(spark, data_dir, settings)
    fact_table = workspace.facts
    partitions = ("2024-03-13_litellm", "2024-03-14_litellm")
    files_before = [
        set(fact_table.read([partition]).inputFiles()) for partition in partitions
    ]
    ids_before = collect_sorted_rows(fact_table.read(), "user_id", "window_start", "id")
    landing.add(counter_samples=[sample(first_ts, 10)])
    backfill.rewind_watermarks(workspace, first_ts, ["ada"])

    backfill.backfill_catch_up(spark, data_dir, replace(settings, backfill_cap=2 * DAY))

    assert collect_sorted_rows(
        fact_table.read(), "user_id", "window_start", "input_tokens"
    ) == [
        ("ada", first_ts, 10),
        ("ada", second_ts, 20),
        ("bo", first_ts, 7),
        ("bo", second_ts, 2),
    ]
    assert set(ids_before) < set(
        collect_sorted_rows(fact_table.read(), "user_id", "window_start", "id")
    )
    assert [
        bool(partition_files & set(fact_table.read().inputFiles()))
        for partition_files in files_before
    ] == [True, False]


def test_incremental_cycles_scan_only_new_samples_without_data_loss(
    spark, landing, settings
):
    def run_cycle(now: str) -> list[tuple]:
        usage_df = backfill.watermark_backfill(
            spark, landing.path, replace(settings, now=at(now))
        )
        return collect_sorted_rows(usage_df, "user_id", "window_start", "input_tokens")

    landing.add(counter_samples=[sample("08:00", 100), sample("08:00", 10, user="bo")])
    run_cycle("10:05")
    late_samples = [
        sample("09:00", 15, user=user, delay=2 * HOUR) for user in ("bo", "newcomer")
    ]
    landing.add(
        counter_samples=[
            *late_samples,
            sample("10:30", 130),
            sample("10:30", 16, user="bo"),
        ]
    )
    workspace = Workspace(spark, landing.path, settings)

    assert workspace.baselines.uncovered(workspace.read("counter_samples")).count() == 4
    assert run_cycle("11:05") == [
        ("ada", at("10:30"), 30),
        ("bo", at("10:30"), 1),
        ("newcomer", at("09:00"), 15),
    ]
    backfill.rewind_watermarks(workspace, at("09:00"), ["bo"])
    assert run_cycle("11:05") == [("bo", at("09:00"), 5), ("bo", at("10:30"), 1)]


def test_rewind_affects_only_selected_proxy_watermarks_and_never_advances(
    spark, landing, settings
):
    watermarks = [
        mark("a", "12:00"),
        mark("b", "08:00"),
        mark("c", "12:00"),
        mark("a", "13:00", "x"),
    ]
    workspace = Workspace(spark, landing.add(rollup_watermark=watermarks), settings)
    backfill.rewind_watermarks(workspace, at("10:00"), ["a", "b"])
    assert read_watermarks(workspace) == [
        ("a", at("10:00")),
        ("a", at("13:00")),
        ("b", at("08:00")),
        ("c", at("12:00")),
    ]


def test_concurrent_ticks_backfill_once_and_both_update_heartbeat(
    spark, landing, settings
):
    data_dir = landing.add(
        rollup_watermark=[mark("ada", "23:00"), mark("quiet", "23:00")],
        counter_samples=[sample("22:00", 1), sample("23:05", 5)],
        watchdog_status=[make_status_row("litellm", "stale")],
        token_usage=[stored(1)],
    )

    def run_tick(now=NOW) -> list[tuple]:
        status_df = backfill.backfill_tick(spark, data_dir, replace(settings, now=now))
        count_columns = ("rows_upserted", "fact_rows", "marks_advanced")
        return collect_sorted_rows(
            status_df, "source_system", "status", "last_ingest_at", *count_columns
        )

    assert sorted(run_concurrently(spark, run_tick, run_tick)) == [
        [("__heartbeat__", "ok", NOW, 0, 0, 0), ("litellm", "ok", NOW, 0, 2, 0)],
        [("__heartbeat__", "ok", NOW, 0, 0, 0), ("litellm", "ok", NOW, 1, 2, 2)],
    ]
    assert run_tick(NOW + HOUR) == [
        ("__heartbeat__", "ok", NOW + HOUR, 0, 0, 0),
        ("litellm", "stale", NOW, 0, 2, 2),
    ]


def test_lease_is_renewed_while_held_and_taken_over_after_expiry(spark, tmp_path):
    abandoned_lease = Version(1, marks={"held_until_seconds": int(time.time()) + 1})
    VersionLog(Folder(spark, str(tmp_path))).publish(abandoned_lease)
    events = []

    def hold_lease(worker_name: str) -> None:
        with lease(spark, str(tmp_path), seconds=2):
            events.append(worker_name)
            time.sleep(2.5 if len(events) == 1 else 0)
            events.append(worker_name)

    run_concurrently(spark, partial(hold_lease, "a"), partial(hold_lease, "b"))
    assert "".join(events) in ("aabb", "bbaa")
