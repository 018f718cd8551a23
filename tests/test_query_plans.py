"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from meterbook import Workspace, catalog
from meterbook.functions.clock import QUARTER_HOUR
from meterbook.operators import counters, fitting
from meterbook.operators.ordered import salted_join
from meterbook.session import clone_session
from meterbook.sinks.quarantine import extract_rejections
from meterbook.sources import copilot, manual
from tests.support import collect_sorted_rows

JOBS = catalog.jobs()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["usage_drilldown"](spark, sample_dir))
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert "GreaterThanOrEqual(window_start" in pushed_filters
    assert "EqualTo(source_system,litellm)" in pushed_filters
    assert "user_id" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "counter_deltas",
        "missing_windows",
        "daily_amortized_cost",
        "cost_burn_forecast",
        "copilot_missing_days",
        "backfill_ranges",
        "basis_distribution",
        "manual_file_records",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_each_response_body_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(JOBS["metric_response_points"](spark, sample_dir)).count("from_json(")
        == 3
    )
    assert (
        plan_of(JOBS["vendor_cost_by_model"](spark, sample_dir)).count("from_json(")
        == 2 * 2
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample_dir, plan_of):
    read_table = Workspace(spark, sample_dir).read
    token_counts_df = copilot.with_token_counts(
        copilot.explode_report_records(read_table("copilot_reports"))
    )
    rejected_df = extract_rejections(
        manual.validate_records(read_table("manual_files")), "manual"
    )
    for df in (fitting.tokens_per_line(token_counts_df, 15), rejected_df):
        assert not re.search("Condition.*from_json", plan_of(df))


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["latest_write_per_key"](spark, sample_dir))
    assert "partial_max(" in plan
    assert plan.count("hashpartitioning(") == 1


def test_rollup_shuffles_samples_once(spark, sample_dir, plan_of):
    readings_df = counters.readings(
        Workspace(spark, sample_dir).read("counter_samples")
    )
    totals_df = counters.window_totals(
        counters.window_segments(readings_df, QUARTER_HOUR), QUARTER_HOUR
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(totals_df))
    assert [" ts#" in columns for columns in exchange_inputs] == [True, False, False]


def test_salted_join_spreads_hot_key_across_partitions_without_broadcast(spark):
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = clone_session(spark, config)
    skewed_df = session.range(4000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 100) AS user_id"
    )
    ranges_df = (
        skewed_df.select("user_id")
        .distinct()
        .selectExpr("*", "coalesce(user_id, -1) AS start")
    )

    joined_df = salted_join(skewed_df, ranges_df, ["user_id"], ["id"])

    assignments = collect_sorted_rows(
        joined_df.selectExpr("start", "spark_partition_id()")
    )
    assert len(assignments) == 4000
    assert len({partition_id for start, partition_id in assignments if start == -1}) > 2
    assert len({partition_id for start, partition_id in assignments if start == 1}) == 1
