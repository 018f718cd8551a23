"""Test the token and cache usage reports against hand-calculated results."""

from pytest import approx

from meterbook.functions.clock import DAY, HOUR, MICROSECOND, QUARTER_HOUR, WEEK
from meterbook.plans import estimates, reports
from tests.builders import (
    HORIZON,
    NOW,
    YESTERDAY,
    at,
    make_copilot_report,
    money,
    stored,
)
from tests.support import collect_rows_in_order, collect_sorted_rows

FLAT_PLAN = {
    "source_system": "subscription",
    "input_tokens": None,
    "output_tokens": None,
}
NEW_YEAR = at("2024-01-01")


def test_usage_by_source_preserves_null_tokens_and_uses_half_open_range(spark, landing):
    rows = [
        stored(1, NEW_YEAR, cached_read_tokens=4),
        stored(2, NEW_YEAR),
        stored(3, NOW - MICROSECOND, model_id="wren-2", cost_usd=None),
        stored(4, NOW),
        stored(5, NEW_YEAR - MICROSECOND),
        stored(6, cost_usd=20, **FLAT_PLAN),
    ]
    assert collect_rows_in_order(
        reports.usage_by_source(spark, landing.add(token_usage=rows))
    ) == [
        ("subscription", None, None, 0, 20, 1, at("10:00"), at("11:00")),
        ("litellm", 300, 30, 4, 2, 2, NEW_YEAR, NOW + HOUR - MICROSECOND),
    ]


def test_usage_by_day_groups_by_utc_start_date(spark, landing):
    rows = [
        stored(1, "23:59:59", 3 * DAY),
        stored(2, "00:00"),
        stored(3, HORIZON, cost_usd=5),
    ]
    assert collect_rows_in_order(
        reports.usage_by_day(spark, landing.add(token_usage=rows))
    ) == [
        (HORIZON, 100, 10, 0, 5, 1, HORIZON, HORIZON + HOUR),
        (YESTERDAY, 200, 20, 0, 2, 1, YESTERDAY, at("2024-03-17 23:59:59")),
    ]


def test_drilldown_filters_by_provider_source_and_last_week(spark, landing):
    rows = [
        stored(1, NOW - WEEK, provider="anthropic"),
        stored(2, NOW - WEEK - MICROSECOND, provider="anthropic"),
        stored(3, provider="anthropic", model_id="lark-1", cost_usd=2),
        stored(4, provider="Anthropic"),
        stored(5, provider="anthropic", source_system="manual"),
    ]
    assert collect_rows_in_order(
        reports.usage_drilldown(spark, landing.add(token_usage=rows))
    ) == [
        ("lark-1", 100, 10, 0, 2, 1, at("10:00"), at("11:00")),
        ("wren-1", 100, 10, 0, 1, 1, NOW - WEEK, NOW - WEEK + HOUR),
    ]


def test_tokens_over_time_includes_now_and_omits_empty_buckets(spark, landing):
    rows = [
        stored(1, NOW),
        stored(2, NOW + MICROSECOND),
        stored(3, "10:59:59", DAY),
        stored(4, output_tokens=None),
        stored(5, NEW_YEAR, **FLAT_PLAN),
    ]
    assert collect_rows_in_order(
        reports.tokens_over_time(spark, landing.add(token_usage=rows))
    ) == [
        (NEW_YEAR, "subscription", None, None),
        (at("10:00"), "litellm", 200, 10),
        (HORIZON, "litellm", 100, 10),
    ]


def test_source_ranking_sums_only_rows_with_both_token_counts(spark, landing):
    rows = [
        stored(1),
        stored(2, input_tokens=999, output_tokens=None),
        stored(3, source_system="manual", input_tokens=200),
        stored(4, **FLAT_PLAN),
    ]
    ranking_df = reports.tokens_by_source(spark, landing.add(token_usage=rows))
    assert collect_rows_in_order(ranking_df) == [
        ("subscription", None),
        ("manual", 210),
        ("litellm", 110),
    ]


def test_cache_rates_exclude_rows_with_null_cached_tokens(spark, landing):
    def make_row(
        row_id: int,
        name: str,
        cached_tokens: int | None,
        input_tokens: int | None,
        start=NOW,
    ) -> dict:
        dimensions = {"provider": name, "source_system": name}
        return stored(
            row_id,
            start,
            cached_read_tokens=cached_tokens,
            input_tokens=input_tokens,
            **dimensions
        )

    rows = [
        make_row(1, "a", 1, 400),
        make_row(2, "a", 0, 400, NOW - WEEK),
        make_row(3, "a", None, 10**6),
        make_row(4, "b", 3, 2),
        make_row(5, "c", 5, 0),
        make_row(6, "d", None, 7),
        make_row(7, "old", 1, 2, NOW - WEEK - MICROSECOND),
    ]
    data_dir = landing.add(token_usage=rows)
    assert collect_rows_in_order(reports.cache_hit_by_provider(spark, data_dir)) == [
        ("b", 150, 3, 2),
        ("a", money("0.13"), 1, 800),
        ("c", None, 5, 0),
    ]
    assert collect_rows_in_order(
        reports.cache_efficiency_by_source(spark, data_dir)
    ) == [
        ("b", 3, 2, 150),
        ("old", 1, 2, 50),
        ("a", 1, 800, 0.125),
        ("c", 5, 0, None),
    ]


def test_recent_day_summary_has_no_upper_bound_and_rounds_cost_after_summing(
    spark, landing
):
    rows = [
        stored(1, NOW - DAY, cost_usd="0.000025"),
        stored(2, NOW + WEEK, cost_usd="0.000025", cached_read_tokens=3),
        stored(3, NOW - DAY - MICROSECOND),
        stored(4, cost_usd=None, **FLAT_PLAN),
    ]
    assert collect_rows_in_order(
        reports.recent_day_summary(spark, landing.add(token_usage=rows))
    ) == [
        ("litellm", "acme", 200, 20, 3, money("0.0001")),
        ("subscription", "acme", None, None, 0, 0),
    ]


def test_grain_rollup_excludes_coarser_rows_and_uses_least_precise_basis(
    spark, landing
):
    rows = [
        stored(1, input_tokens=999),
        stored(2),
        stored(3, "10:45", QUARTER_HOUR, granularity="15min", model_id="wren-2"),
        stored(
            4, "00:00", DAY, granularity="day", measurement_basis="provider_aggregate"
        ),
        stored(
            5, "2024-03-09", granularity="month", measurement_basis="derived_estimate"
        ),
    ]
    rows[3]["cached_read_tokens"] = 0
    rollup_df = reports.usage_grain_rollup(spark, landing.add(token_usage=rows))
    assert collect_sorted_rows(rollup_df.drop("source_system", "provider")) == [
        ("day", YESTERDAY, "provider_aggregate", 3, 2, 300, 30, 0, None, 3),
        ("hour", at("10:00"), "exact", 2, 2, 200, 20, None, None, 2),
        ("month", at("2024-03-01"), "derived_estimate", 4, 2, 400, 40, 0, None, 4),
    ]


def test_tokens_per_line_fit_uses_zero_intercept_and_only_reported_counts(
    spark, landing
):
    def make_record(
        lines_accepted: int | None, input_tokens: int, output_tokens: int
    ) -> dict:
        counts = {
            "total_tokens_prompted": input_tokens,
            "total_tokens_generated": output_tokens,
        }
        return {"model": "m", "lines_accepted": lines_accepted} | counts

    records = [
        make_record(1, 20, 10),
        make_record(2, 30, 40),
        make_record(0, 9, 9),
        make_record(None, 9, 9),
    ]
    report = make_copilot_report(
        1, [*records, {"model": "estimated", "lines_accepted": 5}]
    )
    factors_df = estimates.tokens_per_line_fit(
        spark, landing.add(copilot_reports=[report])
    )
    assert collect_sorted_rows(factors_df) == [
        ("m", 2, approx(80 / 5), approx(90 / 5), approx((5 + 10) / 2))
    ]
