"""Tests for cost and pricing jobs, with hand-computed expected values."""

from datetime import date

from pytest import approx

from meterbook.functions.clock import DAY, HOUR
from meterbook.plans import costs, payloads
from tests.builders import YESTERDAY, at, money, price, stored, make_vendor_pull
from tests.support import collect_sorted_rows

MARCH_14 = date(2024, 3, 14)


def tokens(
    input_tokens: int | None,
    output_tokens: int | None,
    cached_tokens: int | None = None,
) -> dict:
    return {
        "input_tokens": input_tokens,
        "output_tokens": output_tokens,
        "cached_read_tokens": cached_tokens,
    }


def test_repricing_prefers_model_name_over_id_and_rounds_once(spark, landing):
    data_dir = landing.add(
        model_prices=[
            price("wren", 3, 15, "0.30"),
            price("wren-1", 100, 100, 100),
            price("tiny", "0.25", "0.25", None),
        ],
        token_usage=[
            stored(1, cost_usd=10, **tokens(1_000_000, 500_000, 200_000)),
            stored(2, model="Wren", cost_usd=None, **tokens(None, 10)),
            stored(3, model="tiny", **tokens(1, 1, 999)),
            stored(4, model="tiny", **tokens(1, 0)),
            stored(5, model="wren ", model_id="other"),
            stored(6, **tokens(10**12, 0)),
        ],
    )
    assert collect_sorted_rows(costs.usage_reprice(spark, data_dir)) == [
        (1, "wren", money("10.560000"), 10, money("0.56")),
        (2, "wren-1", money("0.001"), None, None),
        (3, "tiny", money("0.000001"), 1, money("-0.999999")),
        (4, "tiny", None, 1, None),
        (5, None, None, 1, None),
        (6, "wren", None, 1, None),
    ]


def test_cache_savings_require_both_rates_and_cached_token_count(spark, landing):
    data_dir = landing.add(
        model_prices=[price("wren", 3, 15, "0.25"), price("lark", 1, 1, None)],
        token_usage=[
            stored(1, **tokens(5, 0, 1)),
            stored(2, **tokens(None, 0, 1)),
            stored(3, **tokens(7, 0, 0)),
            stored(4, **tokens(1000, 0, None)),
            stored(5, model="lark", **tokens(9, 0, 4)),
        ],
    )
    assert collect_sorted_rows(costs.cache_savings(spark, data_dir)) == [
        (MARCH_14, "acme", "lark", 4, 9, 0, None),
        (MARCH_14, "acme", "wren", 2, 12, 3, money("0.000006")),
    ]


def test_amortizes_cost_across_days_in_window(spark, landing):
    rows = [
        stored(1, "2024-03-13 18:00", DAY, cost_usd=999),
        stored(2, "2024-03-13 18:00", DAY, cost_usd=8),
        stored(3, "2024-03-14 00:00", 4 * DAY, cost_usd=20),
        stored(4, "2023-12-31 12:00", DAY, cost_usd=3),
        stored(5, "2024-02-01 00:00", DAY, cost_usd=7),
        stored(6, "2024-02-05 00:00", -HOUR),
        stored(7, "2024-02-06 00:00", cost_usd=None),
    ]
    daily_cost_df = costs.daily_amortized_cost(spark, landing.add(token_usage=rows))
    assert collect_sorted_rows(
        daily_cost_df, "usage_date", "row_count", "amortized_cost_usd"
    ) == [
        (date(2024, 1, 1), 1, approx(1.5)),
        (date(2024, 2, 1), 1, approx(7)),
        (date(2024, 3, 13), 1, approx(2)),
        (MARCH_14, 2, approx(6 + 5)),
    ]


def test_vendor_cost_uses_latest_pull_with_costs_per_model(spark, landing):
    def make_cost_items(model: str | None, *amounts: float | None) -> list[dict]:
        return [{"model": model, "cost": amount} for amount in amounts]

    pulls = [
        make_vendor_pull(
            1,
            "openai",
            [{"model": "a"}],
            make_cost_items("a", 9) + make_cost_items("b", 1.0000005),
        ),
        make_vendor_pull(
            2, "openai", [{"model": "b"}], make_cost_items("a", 2.5, -2.5, None)
        ),
        make_vendor_pull(3, "openai", [], make_cost_items("a", 100), http_status=500),
        make_vendor_pull(
            4,
            "anthropic",
            [{"model": "", "output_tokens": 0}],
            make_cost_items(None, 4),
        ),
        make_vendor_pull(
            5, "anthropic", [], make_cost_items("c", 1), user_id=None, usage_body="{}"
        ),
    ]
    assert collect_sorted_rows(
        payloads.vendor_cost_by_model(spark, landing.add(vendor_pulls=pulls))
    ) == [
        ("anthropic_api", "ada", YESTERDAY, "unknown", 4, 1, 4, True),
        ("anthropic_api", None, YESTERDAY, "c", 5, 1, 1, False),
        ("openai_api", "ada", YESTERDAY, "a", 2, 3, 0, False),
        ("openai_api", "ada", YESTERDAY, "b", 1, 1, money("1.000001"), False),
    ]


def test_reports_estimated_and_measured_costs_separately(spark, landing):
    rows = [
        stored(1, cost_usd=2),
        stored(2, cost_usd=3, measurement_basis="provider_aggregate"),
        stored(3, cost_usd=None, measurement_basis="derived_estimate"),
        stored(
            4, "2024-03-13 23:59:59", cost_usd=7, measurement_basis="derived_estimate"
        ),
        stored(5, provider="Acme", cost_usd=None),
    ]
    assert collect_sorted_rows(
        costs.cost_by_confidence(spark, landing.add(token_usage=rows))
    ) == [
        (date(2024, 3, 13), "acme", 0, 7, True, 0),
        (MARCH_14, "Acme", 0, 0, False, 1),
        (MARCH_14, "acme", 5, 0, True, 1),
    ]


def test_reconciliation_uses_null_for_unmatched_side_and_zero_for_missing_values(
    spark, landing
):
    vendor_fields = {"provider": "openai", "source_system": "openai_api"}
    rows = [
        stored(1, provider="openai", user_id=None, input_tokens=999),
        stored(2, provider="openai", user_id=None),
        stored(3, user_id=None, cost_usd=None, **tokens(150, None), **vendor_fields),
        stored(4, provider="anthropic"),
        stored(5, user_id="bo", **vendor_fields),
        stored(6, provider="openai", source_system="manual"),
        stored(7, "11:00"),
    ]
    assert collect_sorted_rows(
        costs.proxy_vendor_reconciliation(spark, landing.add(token_usage=rows))
    ) == [
        (MARCH_14, "anthropic", "ada", "proxy_only", 110, None, None, 1, None),
        (MARCH_14, "openai", "bo", "vendor_only", None, 110, None, None, 1),
        (MARCH_14, "openai", None, "both", 110, 150, 40, 1, 0),
    ]


def test_model_comparison_groups_dated_versions_and_excludes_estimates(spark, landing):
    rows = [
        stored(
            1, "01:00", model="wren-20240101", cost_usd=1, **tokens(400_000, 100_000)
        ),
        stored(2, "02:00", model="wren", cost_usd=2, **tokens(500_000, 0)),
        stored(3, "03:00", model="wren-2024010", cost_usd=1, **tokens(0, 0)),
        stored(4, "04:00", measurement_basis="derived_estimate"),
        stored(5, "05:00", output_tokens=None),
        stored(6, "06:00", provider="free", cost_usd=0),
    ]
    assert collect_sorted_rows(
        costs.model_cost_comparison(spark, landing.add(token_usage=rows))
    ) == [
        ("acme", "wren", 1_000_000, 3, approx(3), approx(75)),
        ("acme", "wren-2024010", 0, 1, None, approx(25)),
        ("free", "wren", 110, 0, 0, None),
    ]


def test_model_is_unpriced_only_if_price_entry_and_cost_are_missing(spark, landing):
    data_dir = landing.add(
        model_prices=[price("listed", None, None, None)],
        token_usage=[
            stored(1, cost_usd=None),
            stored(
                2,
                "12:00",
                cost_usd=None,
                model_id="wren-2",
                user_id=None,
                **tokens(None, 5),
            ),
            stored(3, cost_usd=None, model_id="listed"),
            stored(4, cost_usd=None, **tokens(0, None)),
            stored(5, cost_usd=0),
            stored(6, cost_usd=None, model="Listed"),
        ],
    )
    assert collect_sorted_rows(costs.unpriced_models(spark, data_dir)) == [
        ("litellm", "acme", "Listed", 1, 1, 1, 110, at("11:00")),
        ("litellm", "acme", "wren", 2, 2, 1, 115, at("13:00")),
    ]
