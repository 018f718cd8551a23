"""Jobs that backfill missed proxy windows from each user's watermark.

Rows are always written before the watermark advances. If a run fails in between, the next run
reprocesses those windows instead of skipping them, which is safe because upserts are idempotent.
Runs are serialized by a lock, and each ends with a freshness check and a heartbeat.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from meterbook.functions.clock import from_micros
from meterbook.operators import counters, watermarks
from meterbook.operators.frames import empty_frame, null_safe_join, union_all
from meterbook.operators.ordered import salted_join
from meterbook.operators.sizing import task_count
from meterbook.operators.upsert import with_audit_columns
from meterbook.operators.usage import sums
from meterbook.plans.loading import run_source, ingest
from meterbook.plans.monitoring import finish_cycle
from meterbook.schema import HEARTBEAT, LANDED_SCHEMAS, PROXY
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.lease import lease
from meterbook.sinks.table import Table
from meterbook.sources.counters import CounterRollup
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)


def backfill_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan each user's next backfill range and count the windows that are past retention."""
    return _next_ranges(Workspace(spark, data_dir, settings))


def backfill_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every window that the next backfill cycle will process for each user, in order."""
    ranges = backfill_ranges(spark, data_dir, settings)
    windows = watermarks.split_ranges(ranges, settings.window_width, "window_no")
    return windows.withColumnsRenamed(
        {"range_start": "window_start", "range_end": "window_end"}
    )


def watermark_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one capped backfill cycle and return the usage rows that it wrote."""
    return _run_backfill_cycle(Workspace(spark, data_dir, settings))[0]


def backfill_tick(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one capped backfill cycle and return each monitored source's status and run metrics."""
    workspace = Workspace(spark, data_dir, settings)
    written, ranges = _run_backfill_cycle(workspace)
    advanced = ranges.filter("range_start < range_end").withColumn(
        "source_system", lit(PROXY)
    )
    facts = workspace.facts.read()
    metric_dfs = {
        "rows_upserted": written,
        "fact_rows": facts,
        "marks_advanced": advanced,
    }
    indicators = union_all(
        df.selectExpr("source_system", f"1 AS {name}")
        for name, df in metric_dfs.items()
    )
    by_source = indicators.filter(col("source_system") != HEARTBEAT).groupBy(
        "source_system"
    )
    report = workspace.status.read().join(
        by_source.agg(*sums(*metric_dfs)), "source_system", "left"
    )
    return report.fillna(0, list(metric_dfs))


def backfill_catch_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill until every watermark reaches the horizon and return totals per user and cycle.

    Samples are aggregated once for all capped cycles. Each cycle is then committed separately, so
    an interrupted run resumes after the last completed cycle.
    """
    workspace = Workspace(spark, data_dir, settings)
    horizon = greatest("range_start", lit(workspace.horizon()))
    with _backfill_lock(workspace):
        uncapped = (
            _next_ranges(workspace)
            .withColumn("range_end", horizon)
            .drop("planned_windows")
        )
        pending_ranges = _save_plan(workspace, uncapped)
        cycles = watermarks.split_ranges(
            pending_ranges, settings.backfill_cap, "cycle_no"
        )
        with _rollup(workspace, pending_ranges) as source:
            staging_table = _stage_cycles(workspace, source, pending_ranges)
            _commit_cycles(workspace, staging_table, cycles)

    metric_cols = ("input_tokens", "output_tokens", "cost_usd")
    by_user_cycle = staging_table.read().groupBy("user_id", "cycle_no")
    totals = by_user_cycle.agg(expr("count(*) AS rows_written"), *sums(*metric_cols))
    report = null_safe_join(cycles, totals, ["user_id", "cycle_no"], "left")
    return report.fillna(0, ["rows_written", *metric_cols])


def watermark_advance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Advance the watermarks past an already written cycle and flag the ones that changed."""
    workspace = Workspace(spark, data_dir, settings)
    previous_watermarks = workspace.watermarks.read()
    ranges = materialize(_next_ranges(workspace))
    _advance_watermarks(workspace, ranges)
    return watermarks.advance_watermarks(previous_watermarks, ranges, workspace.now)


def watermark_alignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each watermark is on a window boundary and report its rounded-up value."""
    current_watermarks = Workspace(spark, data_dir, settings).watermarks.read()
    return watermarks.align_watermarks(current_watermarks, settings.window_width)


def last_collected_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the collection resume point for each source, model and user from stored usage."""
    workspace = Workspace(spark, data_dir, settings)
    return watermarks.resume_points(workspace.usage(), workspace.now - settings.lag)


def rewind_watermarks(
    workspace: Workspace, target_ts: datetime, users: Sequence[str] = ()
) -> None:
    """Rewind proxy watermarks so backfill restarts at ``target_ts`` for ``users`` (default: all)."""
    user_filter = col("user_id").isin(*users) if users else lit(True)
    workspace.baselines.forget()
    workspace.watermarks.rewrite(
        lambda df: watermarks.rewind(df, user_filter, target_ts, workspace.now)
    )


def _run_backfill_cycle(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Run one cycle and return the rows written and the ranges processed."""
    with _backfill_lock(workspace):
        ranges = _save_plan(workspace, _next_ranges(workspace))
        with _rollup(workspace, ranges) as source:
            written = ingest(workspace, source)
            _advance_watermarks(workspace, ranges)
    return written, ranges


@contextmanager
def _backfill_lock(workspace: Workspace) -> Iterator[None]:
    """Hold the exclusive backfill lease, and write freshness status and the heartbeat on exit."""
    with lease(workspace.spark, f"{workspace.warehouse}/backfill_lease"):
        try:
            yield
        finally:
            finish_cycle(workspace)


def _next_ranges(workspace: Workspace) -> DataFrame:
    settings = workspace.settings
    baselines = workspace.baselines
    samples = workspace.read("counter_samples")
    retention_cutoff = workspace.now - settings.retention
    limits = watermarks.BackfillLimits(
        floor=watermarks.retention_floor(
            samples, retention_cutoff, settings.window_width
        ),
        horizon=workspace.horizon(),
        width=settings.window_width,
        cap=settings.backfill_cap,
        default_start=settings.history_start,
    )
    samples_and_baselines = union_all([baselines.uncovered(samples), baselines.read()])
    users = materialize(
        watermarks.get_backfill_users(
            workspace.watermarks.read(), samples_and_baselines
        )
    )
    # The fact table is only needed for users who have no watermark yet.
    all_have_watermarks = users.filter("marked IS NULL").isEmpty()
    empty_usage = empty_frame(workspace.spark, LANDED_SCHEMAS["token_usage"])
    return watermarks.next_ranges(
        users, empty_usage if all_have_watermarks else workspace.usage(), limits
    )


def _save_plan(workspace: Workspace, ranges: DataFrame) -> DataFrame:
    """Write the ranges to ``backfill_plan``. The stored size determines if joins broadcast them."""
    return workspace.table("backfill_plan").overwrite(ranges)


@contextmanager
def _rollup(workspace: Workspace, ranges: DataFrame) -> Iterator[CounterRollup]:
    """Yield the usage rollup for ``ranges`` for the caller to write.

    On success, the baselines are updated from the same scan of the samples, so the next run can
    skip the period already processed for every user.
    """
    width = workspace.settings.window_width
    horizon = workspace.horizon()
    min_end, max_end = (
        min(end or horizon, horizon) for end in _summarize_ranges(ranges)
    )
    samples = workspace.read("counter_samples").filter(col("ts") < max_end)
    uncovered_samples = workspace.baselines.uncovered(samples)
    readings_with_ranges = salted_join(
        workspace.baselines.readings(samples),
        ranges.select("user_id", "range_start", "range_end"),
        ["user_id"],
        [*counters.SERIES_KEY, "ts"],
        like=uncovered_samples,
    )
    readings = readings_with_ranges.filter("ts < range_end").drop("range_end")
    num_tasks = task_count(union_all([uncovered_samples, workspace.baselines.read()]))
    segments = materialize(counters.segments_since(readings, width, min_end, num_tasks))
    pending_segments = segments.filter("first_ts >= range_start")
    yield CounterRollup(pending_segments, workspace.read("model_prices"), width)
    workspace.baselines.move_up(
        segments, min_end, workspace.now - workspace.settings.lag
    )


def _stage_cycles(
    workspace: Workspace, source: CounterRollup, pending_ranges: DataFrame
) -> Table:
    """Write all pending rows, with audit columns, to a staging table partitioned by cycle."""
    settings = workspace.settings
    closed_period = workspace.closed_history(settings.window_width)
    usage = run_source(source, source.inputs(workspace.read), closed_period).rows
    usage_with_cycle = watermarks.with_chunk_number(
        with_audit_columns(usage, source.feed, workspace.now),
        pending_ranges,
        settings.backfill_cap,
        "cycle_no",
    )
    partition_expr = expr("string(cycle_no)")
    staging_table = Table(
        workspace.spark, f"{workspace.scratch}/cycles", partition=partition_expr
    )
    staging_table.overwrite(usage_with_cycle)
    return staging_table


def _commit_cycles(
    workspace: Workspace, staging_table: Table, cycles: DataFrame
) -> None:
    """Upsert each cycle's rows, then advance its watermarks concurrently with the next upsert."""
    facts = workspace.facts
    partition_counts = defaultdict(dict)
    for cycle_no, day, row_count in (
        staging_table.read().groupBy("cycle_no", facts.partition).count().collect()
    ):
        partition_counts[cycle_no][day] = row_count
    last_cycle = cycles.selectExpr("coalesce(max(cycle_no), 0)").first()[0]
    watermark_updates = []
    for cycle_no in range(1, last_cycle + 1):
        batch = staging_table.read([str(cycle_no)])
        upsert = partial(
            facts.upsert, batch, partition_counts[cycle_no], mostly_new=True
        )
        run_concurrently(workspace.spark, upsert, *watermark_updates)
        watermark_updates = [
            partial(
                _advance_watermarks, workspace, cycles.filter(f"cycle_no = {cycle_no}")
            )
        ]
    run_concurrently(workspace.spark, *watermark_updates)


def _advance_watermarks(workspace: Workspace, ranges: DataFrame) -> None:
    workspace.watermarks.rewrite(
        lambda df: watermarks.advance_watermarks(df, ranges, workspace.now).drop(
            "advanced"
        )
    )


def _summarize_ranges(ranges: DataFrame) -> list[datetime | None]:
    """Warn about misaligned watermarks and expired windows; return the min and max range end."""
    misaligned_count, affected_users, lost_windows, *ends = ranges.selectExpr(
        "count_if(mark <> resume_at)",
        "count_if(lost_windows > 0)",
        "sum(lost_windows)",
        "unix_micros(min(range_end))",
        "unix_micros(max(range_end))",
    ).first()
    if misaligned_count:
        log.warning(
            "%d off-grid marks were snapped forward; see backfill_plan",
            misaligned_count,
        )
    if affected_users:
        log.warning(
            "%d windows of %d users are past retention; see backfill_plan",
            lost_windows,
            affected_users,
        )
    return [None if end is None else from_micros(end) for end in ends]
