"""Test the side outputs and window computations of reports and data quality checks."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from meterbook import Workspace
from meterbook.functions.clock import HOUR, WEEK
from meterbook.operators.ordered import (
    with_previous,
    with_running_aggregate,
    with_slices,
)
from meterbook.plans import costs, quality, reports
from tests.builders import NOW, at, stored
from tests.support import collect_sorted_rows, stopped_before


@pytest.mark.parametrize(("only_hot", "whole_teams"), [([], 0), (["team"], 50)])
def test_sliced_windows_match_native_windows_and_split_skewed_group(
    spark, only_hot, whole_teams
):
    skewed_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, id % 50, NULL) AS team",
        "IF(id = 0, -1000000000000, id * id) AS place",
        "pmod(hash(id), 1000) AS score",
    )
    team_window = Window.partitionBy("team").orderBy("place")
    preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)

    sliced_df = with_slices(skewed_df, col("place"), only_hot=only_hot)

    assert (
        sliced_df.filter("slice_no IS NULL").select("team").distinct().count()
        == whole_teams
    )
    assert (
        sliced_df.groupBy("team", "slice_no").count().agg(F.max("count")).first()[0]
        < 6000 / 12
    )
    assert collect_sorted_rows(
        with_previous(sliced_df, ["team"], "place", "score", "before")
    ) == collect_sorted_rows(
        skewed_df.withColumn("before", lag("score").over(team_window))
    )
    assert collect_sorted_rows(
        with_running_aggregate(sliced_df, ["team"], ["place"], F.sum, "score", "before")
    ) == collect_sorted_rows(
        skewed_df.withColumn("before", F.sum("score").over(preceding_window))
    )


def test_nested_windows_are_reported_as_overlaps_not_gaps(spark, landing):
    nested_rows = [stored(hour, f"{hour:02}:00") for hour in (2, 4, 6)]
    later_rows = [stored(10, "10:00"), stored(11, "10:00"), stored(13, "13:00")]
    data_dir = landing.add(
        token_usage=[stored(0, "00:00", 10 * HOUR), *nested_rows, *later_rows]
    )
    assert collect_sorted_rows(
        quality.window_overlaps(spark, data_dir), "window_start", "covered_until"
    ) == [(row["window_start"], at("10:00")) for row in nested_rows]
    gaps_df = quality.window_gaps(spark, data_dir)
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == [
        (at("11:00"), at("13:00"))
    ]


def test_users_with_equal_cost_share_a_rank(spark, landing):
    rng = random.Random(1)
    cost_by_user = {
        str(user): rng.choice([0, rng.randrange(-5, 100)]) for user in range(300)
    }
    rows = [
        stored(int(user), user_id=user, cost_usd=cost)
        for user, cost in cost_by_user.items()
    ]
    ranks_df = costs.monthly_user_cost(spark, landing.add(token_usage=rows))
    assert dict(collect_sorted_rows(ranks_df, "user_id", "cost_rank")) == {
        user: 1 + sum(other_cost > cost for other_cost in cost_by_user.values())
        for user, cost in cost_by_user.items()
    }


def read_report_output(settings, section: str) -> list[dict]:
    files = sorted(Path(settings.warehouse).glob(f"usage_report/*/{section}/*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_usage_report_writes_rows_and_summary_as_json(spark, landing, settings):
    rows = [stored(1), stored(2, provider="flat", cost_usd=20, input_tokens=None)]
    reports.usage_report(spark, landing.add(token_usage=rows), settings)

    groups = [
        (row["group_key"], row["input_tokens"])
        for row in read_report_output(settings, "rows")
    ]
    assert groups == [("flat", None), ("acme", 100)]
    expected_summary = {"input_tokens": 100, "output_tokens": 20, "cost_usd": 21}
    assert read_report_output(settings, "summary") == [expected_summary]


def test_large_report_keeps_output_layout_and_includes_all_groups(
    spark, landing, settings
):
    rows = [
        stored(index, model_id=str(index), cost_usd=index) for index in range(10_050)
    ]
    reports.usage_report(spark, landing.add(token_usage=rows), settings, group="model")
    costs_in_order = [row["cost_usd"] for row in read_report_output(settings, "rows")]
    assert costs_in_order == list(range(10_050))[::-1]
    assert [row["cost_usd"] for row in read_report_output(settings, "summary")] == [
        sum(range(10_050))
    ]


def test_rejects_unknown_groups_and_measurement_bases(spark, landing):
    data_dir = landing.add(token_usage=[])
    with pytest.raises(ValueError, match="group must be one of"):
        reports.usage_report(spark, data_dir, group="user_id")
    with pytest.raises(ValueError, match="unknown measurement bases"):
        costs.cost_burn_hourly(spark, data_dir, bases=["guess"])


def test_dashboard_refresh_replaces_panels_atomically(spark, landing, settings):
    data_dir = landing.add(token_usage=[stored(1, cached_read_tokens=25)])
    dashboard = Workspace(spark, data_dir, settings).table("dashboard")
    initial_rows = collect_sorted_rows(
        reports.dashboard_refresh(spark, data_dir, settings)
    )
    next_week_settings = replace(settings, now=NOW + WEEK)
    assert len(initial_rows) == len(dashboard.version().folders) == 3

    with stopped_before("dashboard"):
        reports.dashboard_refresh(spark, data_dir, next_week_settings)
    assert collect_sorted_rows(dashboard.read()) == initial_rows
    reports.dashboard_refresh(spark, data_dir, next_week_settings)
    assert dashboard.read().count() == 0


def test_other_checks_write_findings_when_one_check_raises(spark, landing, settings):
    data_dir = landing.add(
        token_usage=[stored(1, source_system="copilot", cached_write_tokens=0)] * 2
    )
    with stopped_before("table_extent"):
        quality.verification_run(spark, data_dir, settings)
    workspace = Workspace(spark, data_dir, settings)
    expected = {
        "ingest_age": 1,
        "cache_violations": 2,
        "duplicate_keys": 1,
        "basis_counts": 3,
        "last_day_totals": 1,
    }
    for check, row_count in expected.items():
        assert workspace.table(f"verification/{check}").read().count() == row_count
