"""Tests for counter arithmetic against worked examples and a Python reference implementation."""

from collections import Counter
from dataclasses import replace

import pytest

from meterbook import Settings, Workspace
from meterbook.functions.clock import DAY, HOUR, QUARTER_HOUR
from meterbook.plans import counters
from tests.builders import HORIZON, LandingZoneBuilder, at, sample
from tests.counter_walk import (
    get_latest_samples_per_hour,
    generate_random_samples,
    compute_expected_increases,
    compute_expected_window_totals,
)
from tests.support import collect_sorted_rows


def test_deltas_use_new_value_after_reset_and_ignore_label_order(spark, landing):
    values_by_ts = {"09:00": 100, "10:00": 150, "10:01": 20, "2024-03-15 00:10": 50}
    samples = [sample(ts, value) for ts, value in values_by_ts.items()]
    samples[1]["label_set"].reverse()
    deltas_df = counters.counter_deltas(spark, landing.add(counter_samples=samples))
    ordered_deltas = [
        row[1:]
        for row in collect_sorted_rows(deltas_df, "ts", "token_delta", "had_reset")
    ]
    assert ordered_deltas == [(100, False), (50, False), (20, True), (30, False)]


def test_delimiters_in_labels_do_not_cause_series_key_collisions(spark, landing):
    samples = [sample("10:00", 5, a="1,b=2"), sample("10:01", 7, a="1", b="2")]
    data_dir = landing.add(counter_samples=samples)
    assert collect_sorted_rows(
        counters.counter_rollup(spark, data_dir), "input_tokens"
    ) == [(12,)]
    labels_df = counters.counter_deltas(spark, data_dir).selectExpr(
        "split_part(series_labels, ',job', 1)"
    )
    assert collect_sorted_rows(labels_df) == [("a=1,b=2",), (r"a=1\,b\=2",)]


def test_deltas_match_reference_for_skewed_series(spark, landing):
    samples = generate_random_samples(1)
    deltas_df = counters.counter_deltas(spark, landing.add(counter_samples=samples))
    assert Counter(
        collect_sorted_rows(deltas_df, "user_id", "ts", "token_delta")
    ) == Counter(compute_expected_increases(samples))


@pytest.mark.parametrize(
    ("width", "granularity"), [(QUARTER_HOUR, "15min"), (HOUR, "hour")]
)
def test_rollup_matches_reference_for_each_window_width(
    spark, landing, width, granularity
):
    samples = generate_random_samples(2)
    data_dir = landing.add(counter_samples=[*samples, sample(HORIZON, 10**6)])
    rollup_df = counters.counter_rollup(spark, data_dir, Settings(window_width=width))
    totals = collect_sorted_rows(rollup_df, "user_id", "window_start", "input_tokens")
    assert Counter(totals) == compute_expected_window_totals(samples, width)
    assert set(collect_sorted_rows(rollup_df, "granularity")) == {(granularity,)}


def test_series_state_is_unaffected_by_replays_and_sample_expiry(
    spark, tmp_path, settings
):
    samples = generate_random_samples(3)
    initial_samples = [row for row in samples if row["ts"] < HORIZON - DAY]
    retained_samples = [row for row in samples if row["ts"] >= HORIZON - 2 * DAY]
    data_dirs = [
        LandingZoneBuilder(tmp_path / name).add(counter_samples=rows)
        for name, rows in {
            "all": samples,
            "first": initial_samples,
            "kept": retained_samples,
        }.items()
    ]
    expected = collect_sorted_rows(counters.counter_series_state(spark, data_dirs[0]))

    counters.counter_series_state(spark, data_dirs[1], settings)

    for _ in range(2):
        assert (
            collect_sorted_rows(
                counters.counter_series_state(spark, data_dirs[2], settings)
            )
            == expected
        )


def test_snapshot_ingest_resumes_from_stored_counter_value(spark, tmp_path, settings):
    morning_samples = [
        sample("09:10", 900),
        sample("09:50", 100),
        sample("09:55", 7, job="other"),
    ]
    data_dir = LandingZoneBuilder(tmp_path / "morning").add(
        counter_samples=morning_samples
    )
    counters.counter_snapshot_ingest(
        spark, data_dir, replace(settings, now=at("10:05"))
    )
    data_dir = LandingZoneBuilder(tmp_path / "noon").add(
        counter_samples=[sample("12:30", 130)]
    )

    for _ in range(2):
        counters.counter_snapshot_ingest(spark, data_dir, settings)

    facts_df = Workspace(spark, data_dir, settings).facts.read()
    assert collect_sorted_rows(facts_df, "window_start", "input_tokens") == [
        (at("09:00"), 100),
        (at("12:00"), 30),
    ]


def test_late_series_adds_to_stored_hourly_total(spark, landing, settings):
    for instance, value in (("a", 1000), ("b", 7)):
        data_dir = landing.add(
            counter_samples=[sample("10:30", value, instance=instance)]
        )
        counters.counter_snapshot_ingest(spark, data_dir, settings)
    assert collect_sorted_rows(
        Workspace(spark, data_dir, settings).usage(), "input_tokens"
    ) == [(1007,)]
    assert counters.counter_snapshot_ingest(spark, data_dir, settings).count() == 0


def test_removes_hourly_row_when_late_sample_reattributes_its_tokens(
    spark, landing, settings
):
    for ts in ("12:30", "2024-03-12 11:30"):
        data_dir = landing.add(counter_samples=[sample(ts, 50)])
        counters.counter_snapshot_ingest(spark, data_dir, settings)
    usage_rows = collect_sorted_rows(
        Workspace(spark, data_dir, settings).usage(), "window_start", "input_tokens"
    )
    assert usage_rows == [(at("2024-03-12 11:00"), 50)]


def test_series_state_includes_out_of_order_sample(spark, landing, settings):
    for batch in ([sample("10:00", 100), sample("12:00", 150)], [sample("11:00", 500)]):
        state_df = counters.counter_series_state(
            spark, landing.add(counter_samples=batch), settings
        )
    assert collect_sorted_rows(state_df, "samples", "resets", "total_increase") == [
        (3, 1, 650)
    ]


def test_out_of_order_samples_across_runs_match_reference(spark, tmp_path, settings):
    samples = generate_random_samples(7, 600)
    for batch_id, batch in enumerate((samples[:300], samples[250:590], samples[590:])):
        data_dir = LandingZoneBuilder(tmp_path / str(batch_id)).add(
            counter_samples=batch
        )
        counters.counter_snapshot_ingest(spark, data_dir, settings)
        state_df = counters.counter_series_state(spark, data_dir, settings)

    facts_df = Workspace(spark, data_dir, settings).usage()
    hourly_totals = Counter(
        collect_sorted_rows(facts_df, "user_id", "window_start", "input_tokens")
    )
    assert hourly_totals == compute_expected_window_totals(
        get_latest_samples_per_hour(samples), HOUR
    )
    expected_increases = [
        increase for _, _, increase in compute_expected_increases(samples)
    ]
    totals_df = state_df.selectExpr("sum(samples)", "sum(total_increase)")
    assert collect_sorted_rows(totals_df) == [
        (len(expected_increases), sum(expected_increases))
    ]
    full_data_dir = LandingZoneBuilder(tmp_path / "all").add(counter_samples=samples)
    assert collect_sorted_rows(state_df) == collect_sorted_rows(
        counters.counter_series_state(spark, full_data_dir)
    )
