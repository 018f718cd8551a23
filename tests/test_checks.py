"""Tests for data quality checks on inputs, watermarks and stored rows.

Expected values are computed by hand. The malformed responses and files are synthetic.
"""

from datetime import date

from meterbook.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
)
from meterbook.plans import backfill, counters, monitoring, payloads, quality, writes
from tests.builders import (
    HORIZON,
    NOW,
    YESTERDAY,
    at,
    make_copilot_report,
    mark,
    make_metric_pull,
    sample,
    stored,
    make_upload,
    make_vendor_pull,
    make_status_row,
    write,
)
from tests.support import collect_sorted_rows

MARCH_14 = date(2024, 3, 14)
MARCH_15 = date(2024, 3, 15)


def test_each_failed_input_has_exactly_one_cause(spark, landing):
    data_dir = landing.add(
        metric_pulls=[
            make_metric_pull(1),
            make_metric_pull(2, http_status=403, input_body="no"),
            make_metric_pull(3, http_status=None),
            make_metric_pull(4, cached_body='{"status": "error"}'),
        ],
        vendor_pulls=[make_vendor_pull(1, "openai", [], http_status=404)],
        copilot_reports=[
            make_copilot_report(1, "gone", http_status=404),
            make_copilot_report(2, {"download_url": "https://reports.invalid/2"}),
        ],
        manual_files=[
            make_upload(1, "date\nnever"),
            make_upload(2, "{}", "JSON"),
            make_upload(3, None),
        ],
    )
    assert collect_sorted_rows(payloads.source_failure_report(spark, data_dir)) == [
        ("copilot", MARCH_15, 2, 0, 0, 1, HORIZON + SECOND),
        ("litellm", MARCH_15, 4, 1, 1, 1, HORIZON + SECOND),
        ("manual", MARCH_14, 3, 0, 0, 2, YESTERDAY + SECOND),
        ("openai_api", MARCH_15, 1, 0, 1, 0, None),
    ]


def test_sample_can_count_as_duplicate_invalid_and_late(spark, landing):
    samples = [
        sample("10:00", 1, delay=20 * MINUTE),
        sample("10:00", "NaN", delay=20 * MINUTE + MICROSECOND),
        sample("10:01", -1, user=None),
        sample("10:02", None),
        sample(HORIZON, "-Inf", job=None),
    ]
    audit_df = counters.counter_sample_audit(
        spark, landing.add(counter_samples=samples)
    )
    assert collect_sorted_rows(audit_df.drop("metric")) == [
        ("", MARCH_15, 1, 1, 1, 0, 0, 0),
        ("litellm", MARCH_14, 4, 2, 2, 1, 1, 1),
    ]


def test_watermarks_advance_by_at_most_a_day_and_never_move_back(spark, landing):
    data_dir = landing.add(
        rollup_watermark=[
            mark("behind", "2024-03-12 00:07", notes="kept"),
            mark("ahead", NOW + DAY),
            mark("behind", "08:00", "manual"),
        ],
        counter_samples=[sample("2024-03-10 00:00", 1, user=None)],
        token_usage=[],
    )
    assert collect_sorted_rows(backfill.watermark_advance(spark, data_dir)) == [
        ("litellm", "ahead", NOW + DAY, YESTERDAY, None, False),
        ("litellm", "behind", at("2024-03-13 00:15"), NOW, "kept", True),
        ("litellm", None, at("2024-03-11 00:00"), NOW, None, True),
        ("manual", "behind", at("08:00"), YESTERDAY, None, False),
    ]


def test_watermark_rounds_up_to_window_boundary_unless_aligned(spark, landing):
    watermarks = [
        mark("a", "14:42:26"),
        mark("b", "14:45", "lab"),
        mark(None, "14:45:00.000001"),
    ]
    alignment_df = backfill.watermark_alignment(
        spark, landing.add(rollup_watermark=watermarks)
    )
    assert collect_sorted_rows(
        alignment_df, "user_id", "snapped_end", "was_misaligned", "skipped_micros"
    ) == [
        ("a", at("14:45"), True, 154_000_000),
        ("b", at("14:45"), False, 0),
        (None, at("15:00"), True, 899_999_999),
    ]


def test_collection_resumes_after_latest_window_even_if_future_dated(spark, landing):
    rows = [
        stored(1),
        *(stored(n, "23:00:00.5") for n in (2, 3)),
        stored(4, NOW, user_id=None),
    ]
    assert collect_sorted_rows(
        backfill.last_collected_windows(spark, landing.add(token_usage=rows))
    ) == [
        ("litellm", "wren-1", "ada", HORIZON + SECOND / 2, HORIZON + 13 * MINUTE, 779),
        ("litellm", "wren-1", None, NOW + HOUR, HORIZON + 13 * MINUTE, 0),
    ]


def test_upsert_replay_is_idempotent(spark, landing):
    data_dir = landing.add(
        token_usage=[
            stored(1, user_id=None, input_tokens=999),
            stored(2, user_id=None),
        ],
        usage_writes=[
            write(1, user_id=None, input_tokens=5),
            write(2, user_id=None, input_tokens=7, cost_usd=None),
            write(3, user_id=None, granularity="week"),
            write(4, source_system="lab", cached_read_tokens=0),
        ],
    )
    assert collect_sorted_rows(writes.upsert_replay_check(spark, data_dir)) == [
        (0, "litellm", 1, 1, 100, 10, None, 1),
        (1, "lab", 1, 0, 100, 10, 0, 1),
        (1, "litellm", 1, 1, 7, 10, None, None),
        (2, "lab", 1, 0, 100, 10, 0, 1),
        (2, "litellm", 1, 1, 7, 10, None, None),
    ]


def test_flags_collector_that_only_replays_old_rows(spark, landing):
    threshold_ts = NOW - 1800.9 * SECOND
    data_dir = landing.add(
        watchdog_status=[make_status_row("litellm"), make_status_row("lab", "paused")],
        token_usage=[
            stored(1, updated_at=threshold_ts, created_at=threshold_ts),
            stored(2, user_id="bo", updated_at=NOW),
            stored(3, user_id=None, updated_at=NOW - 1801 * SECOND),
            stored(4, source_system="lab", updated_at=NOW - HOUR),
            stored(5, source_system="unwatched"),
        ],
    )
    assert collect_sorted_rows(monitoring.user_freshness(spark, data_dir)) == [
        ("lab", "ada", 1800, NOW - HOUR, 3600, "paused", False),
        ("litellm", "ada", 1800, threshold_ts, 1800, "ok", False),
        ("litellm", "bo", 1800, NOW, 0, "ok", True),
        ("litellm", None, 1800, NOW - 1801 * SECOND, 1801, "stale", False),
    ]


def test_outage_detection_ignores_invalid_and_future_writes(spark, landing):
    write_times = [
        at("10:00"),
        at("10:30:00.9"),
        at("12:00"),
        at("12:00"),
        NOW + SECOND,
    ]
    write_log = [
        write(write_id, written_at=ts) for write_id, ts in enumerate(write_times)
    ]
    write_log += [
        write(8, written_at=at("11:00"), model=None),
        write(9, source_system="lab"),
    ]
    status_rows = [make_status_row("litellm"), make_status_row("lab", "paused")]
    data_dir = landing.add(usage_writes=write_log, watchdog_status=status_rows)
    assert collect_sorted_rows(monitoring.ingest_outages(spark, data_dir)) == [
        ("litellm", at("10:30:00.9"), at("12:00"), 5399, 1800),
        ("litellm", at("12:00"), None, 12 * 3600 + 18 * 60, 1800),
    ]


def test_counts_all_but_latest_row_per_org_key_as_duplicates(spark, landing):
    rows = [
        stored(1, user_id=None, cost_usd=2),
        stored(2, user_id=None, input_tokens=None, cost_usd=None),
        stored(3, user_id=None, input_tokens=999, cost_usd=999),
        stored(4, "11:00", user_id=None),
        stored(5, user_id=None, source_system="lab"),
        stored(6, source_system="manual"),
        stored(7, source_system="manual"),
    ]
    assert collect_sorted_rows(
        quality.org_duplicate_inflation(spark, landing.add(token_usage=rows))
    ) == [
        ("lab", 1, 0, 0, 0, 0),
        ("litellm", 4, 1, 2, 120, 2),
    ]


def test_flags_windows_with_misaligned_start_or_wrong_length(spark, landing):
    rows = [
        stored(1, "10:15", QUARTER_HOUR, granularity="15min"),
        stored(2, "10:15"),
        stored(3, "10:00:00.000001", QUARTER_HOUR, granularity="15min"),
        stored(4, "10:00", -HOUR),
        stored(5, "01:00", HOUR, granularity="day"),
        stored(6, "00:00", 28 * DAY, granularity="month"),
        stored(7, "00:00", 31 * DAY + MICROSECOND, granularity="month"),
    ]
    flagged_df = quality.offgrid_windows(spark, landing.add(token_usage=rows))
    assert collect_sorted_rows(flagged_df, "id", "off_grid", "wrong_length") == [
        (2, True, False),
        (3, True, False),
        (4, False, True),
        (5, True, True),
        (7, False, True),
    ]


def test_uncovered_window_is_idle_before_watermark_and_missing_after(spark, landing):
    data_dir = landing.add(
        rollup_watermark=[mark(None, "12:07"), mark("ada", "12:00", "lab")],
        token_usage=[
            stored(1, "10:00", user_id=None),
            stored(2, "10:30", user_id=None, model_id="wren-2"),
            stored(3, "12:00", 20 * MINUTE, user_id=None),
            stored(4, "13:00"),
        ],
    )
    daily_coverage = collect_sorted_rows(quality.missing_windows(spark, data_dir))
    assert len(daily_coverage) == 15
    assert daily_coverage[0] == (None, date(2024, 2, 29), 0, 94, 0, None)
    assert daily_coverage[-1] == (None, MARCH_14, 7, 42, 47, at("12:15"))
