"""Test sketches against exact results, and fitted models against known rates and held-out rows."""

import os
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from meterbook import Workspace
from meterbook.functions.clock import DAY, HOUR
from meterbook.operators.sketches import estimate_distinct_counts
from meterbook.plans import estimates
from tests.builders import HORIZON, at, span, stored
from tests.support import connect_duckdb, collect_sorted_rows


def test_distinct_estimates_are_within_tolerance_and_merge_across_days(
    spark, landing, settings
):
    rows = [
        stored(
            day * 10_000 + user,
            HORIZON - day * DAY,
            user_id=str(user),
            model_id=str(user % 50),
        )
        for day in (1, 2, 3)
        for user in range(day * 1000, day * 1000 + 4000)
    ]
    rows += [
        stored(row_id, source_system="org", user_id=None, model_id="")
        for row_id in (1, 2)
    ]
    data_dir = landing.add(token_usage=rows)

    *proxy_rows, org_day, org_overall = collect_sorted_rows(
        estimates.approx_distinct_usage(spark, data_dir, settings)
    )

    assert [row[2:4] for row in proxy_rows] == [(4000, 50)] * 3 + [(12_000, 50)]
    assert [row[4] for row in proxy_rows] == pytest.approx(
        [4000, 4000, 4000, 6000], rel=0.05
    )
    assert org_day[2:] == org_overall[2:] == (2, 1, 0)
    sketches_df = Workspace(spark, data_dir, settings).table("distinct_sketches").read()
    two_day_counts_df = estimate_distinct_counts(
        sketches_df.filter("usage_date < '2024-03-14'")
    )
    assert two_day_counts_df.first().approx_users == pytest.approx(5000, rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, landing):
    rng = random.Random(1)
    sizes = sorted(1 + int(rng.lognormvariate(6, 2)) for _ in range(20_000))
    spans = [span(str(index), input_tokens=size) for index, size in enumerate(sizes)]
    edge_cases = [
        span("idle", model="idle"),
        span("lone", model="lone", input_tokens=-1, output_tokens=4),
    ]
    data_dir = landing.add(trace_spans=spans + spans[-5000:] + edge_cases)

    single_request_row, (_, count, *quantiles, max_size) = collect_sorted_rows(
        estimates.approx_request_quantiles(spark, data_dir)
    )

    assert single_request_row == ("lone", 1, 3, 3, 3, 3)
    assert (count, max_size) == (len(sizes), sizes[-1])
    for probability, size in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.005 * count <= probability * count <= max_rank + 0.005 * count
        )


def make_billed_rows(
    first_id: int, count: int, start, ratio=None, **overrides
) -> list[dict]:
    """Build vendor rows priced at exactly $3 per million input and $15 per million output tokens."""
    rng, rows = random.Random(first_id), []
    for index in range(count):
        output_tokens = rng.randrange(1, 50_000)
        input_tokens = output_tokens * ratio if ratio else rng.randrange(200_000)
        fields = {
            "input_tokens": input_tokens,
            "output_tokens": output_tokens,
            "source_system": "openai_api",
        }
        fields["cost_usd"] = (3 * input_tokens + 15 * output_tokens) / 1e6
        rows.append(
            stored(first_id + index, start + index * HOUR, **fields | overrides)
        )
    return rows


def test_back_calculation_recovers_rates_or_returns_null_when_collinear(spark, landing):
    start = at("2024-02-01")
    rows = make_billed_rows(0, 10, start) + make_billed_rows(
        100, 9, start, model="rare"
    )
    data_dir = landing.add(
        token_usage=rows
        + make_billed_rows(200, 12, start, ratio=4, model="fixed-ratio")
    )
    assert collect_sorted_rows(
        estimates.price_back_calculation(spark, data_dir).drop("source_system")
    ) == [
        ("fixed-ratio", 12, None, None),
        ("wren", 10, pytest.approx(3), pytest.approx(15)),
    ]


def test_estimates_ignore_recent_costs_and_fall_back_for_new_models(spark, landing):
    tokens = {"input_tokens": 10**6, "output_tokens": 10**6}
    recent_rows = [
        stored(101, cost_usd=99_999, **tokens),
        stored(102, cost_usd=None, model="new", **tokens),
        stored(103, cost_usd=None, model="new", provider="new", **tokens),
        stored(104, input_tokens=-1),
        stored(105, input_tokens=0, output_tokens=0),
    ]
    data_dir = landing.add(
        token_usage=make_billed_rows(0, 30, at("2024-02-01")) + recent_rows
    )
    estimates_df = estimates.missing_cost_estimate(spark, data_dir).drop(
        "measurement_basis"
    )
    assert collect_sorted_rows(estimates_df) == [
        (101, 99_999, pytest.approx(18)),
        (102, None, pytest.approx(18)),
        (103, None, pytest.approx(18)),
    ]


def test_estimate_is_zero_without_training_rows(spark, landing):
    estimates_df = estimates.missing_cost_estimate(
        spark, landing.add(token_usage=[stored(1)])
    )
    assert collect_sorted_rows(estimates_df, "estimated_cost_usd") == [(0,)]


def test_held_out_error_is_under_half_of_flat_rate_baseline(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "estimated", estimates.missing_cost_estimate(spark, data_dir).toArrow()
        )
        [(count, model_error, baseline_error)] = connection.sql("""
            WITH usable AS (
                SELECT *, input_tokens + output_tokens AS tokens FROM token_usage
                WHERE input_tokens >= 0 AND output_tokens >= 0 AND tokens > 0 AND cost_usd > 0
            ), training AS (SELECT * FROM usable WHERE window_start < '2024-03-08')
            SELECT count(*), median(abs(estimated_cost_usd - usable.cost_usd)), median(abs(
                tokens * (SELECT sum(cost_usd) / sum(tokens) FROM training) - usable.cost_usd))
            FROM usable JOIN estimated USING (id) WHERE model IN (SELECT model FROM training)
            """).fetchall()
    assert count > 1000
    assert model_error < baseline_error / 2


def test_forecast_matches_least_squares_over_all_days(spark, landing):
    rng, start = random.Random(2), at("2024-01-01")
    costs_by_provider = {
        "rising": [rng.choice([0, day + rng.randrange(20)]) for day in range(74)],
        "fading": [max(60 - 2 * day, 0) for day in range(74)],
    }
    rows = [
        stored(
            day + 100 * index,
            start + day * DAY,
            cost_usd=cost,
            provider=provider,
            model_id=provider,
        )
        for index, (provider, daily_costs) in enumerate(costs_by_provider.items())
        for day, cost in enumerate(daily_costs)
        if cost
    ]
    design_matrix = np.array([[1, day, day % 7 >= 5] for day in range(81)], dtype=float)

    forecast = collect_sorted_rows(
        estimates.cost_burn_forecast(spark, landing.add(token_usage=rows))
    )

    for provider, daily_costs in costs_by_provider.items():
        expected = (
            design_matrix[74:]
            @ np.linalg.lstsq(design_matrix[:74], np.array(daily_costs))[0]
        )
        assert [row[2] for row in forecast if row[0] == provider] == pytest.approx(
            expected.clip(0)
        )
