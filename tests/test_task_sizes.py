"""Test that task count, not task size, grows with counter samples and results stay correct."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pytest

from meterbook.functions.clock import HOUR
from meterbook.operators import sizing
from meterbook.plans import counters
from tests.counter_walk import (
    get_latest_samples_per_hour,
    generate_random_samples,
    compute_expected_increases,
    compute_expected_window_totals,
)
from tests.support import assert_matches_sql, collect_sorted_rows, get_reference_sql

ROWS_PER_TASK = 100


@pytest.fixture
def most_tasks(spark, monkeypatch) -> Iterator[Callable[[], int]]:
    """Lower the rows per task and yield a function returning the test's max tasks per stage."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_max_tasks_per_stage() -> int:
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_tasks_per_stage
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_audit_task_count_scales_with_samples(spark, landing, most_tasks):
    samples = generate_random_samples(11)
    data_dir = landing.add(counter_samples=samples)
    audit_df = counters.counter_sample_audit(spark, data_dir)
    assert_matches_sql(
        audit_df, data_dir, get_reference_sql(counters.counter_sample_audit)
    )
    assert most_tasks() >= len(samples) / ROWS_PER_TASK


def test_delta_task_count_scales_with_samples(spark, landing, most_tasks):
    base_samples = generate_random_samples(12, 800)
    samples = [*base_samples, *(row | {"raw_value": "500"} for row in base_samples)]
    deltas_df = counters.counter_deltas(spark, landing.add(counter_samples=samples))
    assert Counter(
        collect_sorted_rows(deltas_df, "user_id", "ts", "token_delta")
    ) == Counter(compute_expected_increases(samples))
    assert most_tasks() >= len(samples) / ROWS_PER_TASK


def test_snapshot_task_count_scales_with_samples(spark, landing, settings, most_tasks):
    samples = generate_random_samples(13, 3000)
    usage_df = counters.counter_snapshot_ingest(
        spark, landing.add(counter_samples=samples), settings
    )
    actual = Counter(
        collect_sorted_rows(usage_df, "user_id", "window_start", "input_tokens")
    )
    assert actual == compute_expected_window_totals(
        get_latest_samples_per_hour(samples), HOUR
    )
    assert most_tasks() >= len(samples) / ROWS_PER_TASK


@pytest.mark.parametrize(
    "job", [counters.counter_rollup, counters.counter_series_state]
)
def test_segment_task_count_scales_with_samples(spark, landing, most_tasks, job):
    samples = generate_random_samples(14, 3000)
    data_dir = landing.add(counter_samples=samples, model_prices=[])
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))
    assert most_tasks() >= len(samples) / ROWS_PER_TASK
