"""Runs a deployment end to end and validates its stored tables."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from meterbook.functions.clock import QUARTER_HOUR
from meterbook.operators import quality, watermarks
from meterbook.operators.frames import literal_frame
from meterbook.plans import backfill, cycle, reports, writes
from meterbook.schema import BUILT_IN_SOURCES, USAGE_COLUMNS, USAGE_KEY
from meterbook.session import run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.table import Table
from meterbook.sinks.versions import Version
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)

_PANEL_COUNT = 3
_REPORT_TYPES = {
    "check_name": "string",
    "examined": "long",
    "faults": "long",
    "passed": "boolean",
}
# A check's result: (items examined, violations found).
_CheckCounts = tuple[int, int]


def deployment_acceptance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    enabled: Iterable[str] | None = None,
) -> DataFrame:
    """Migrate, backfill and collect twice on one set of tables, then run the acceptance checks.

    Errors in individual sources don't abort the run, and the checks don't repair data. A check
    that raises an exception is reported as failed, with null counts.
    """
    warehouse = Workspace(spark, data_dir, settings).warehouse
    workspace = Workspace(spark, data_dir, settings.storing_in(warehouse))
    # Freeze the clock so that both collection cycles cover the same hour.
    settings = replace(workspace.settings, now=workspace.now)
    sources = list(BUILT_IN_SOURCES if enabled is None else dict.fromkeys(enabled))

    writes.fact_table_migration(spark, data_dir, settings)
    backfill.backfill_tick(spark, data_dir, settings)
    cycle.collection_cycle(spark, data_dir, settings, sources)
    first_cycle_version = workspace.facts.version()
    cycle.collection_cycle(spark, data_dir, settings, sources)

    facts = workspace.usage()
    stored_watermarks = workspace.watermarks.read()
    checks = {
        "sources": partial(_count_missing_sources, facts, sources),
        "cache_nulls": lambda: (facts.count(), quality.cache_violations(facts).count()),
        "unique_keys": lambda: _count_violations(
            facts.groupBy(*USAGE_KEY).count(), "count > 1"
        ),
        "rerun": partial(_count_changed_keys, workspace.facts, first_cycle_version),
        "watermarks": lambda: _count_violations(
            watermarks.align_watermarks(stored_watermarks, QUARTER_HOUR),
            "was_misaligned",
        ),
        "watchdog": lambda: _count_violations(
            workspace.status.read(), "status = 'stale'"
        ),
        "dashboard": lambda: _count_empty_panels(
            reports.dashboard_refresh(spark, data_dir, settings)
        ),
    }
    results = run_concurrently(
        spark, *(partial(_run_check, name, check) for name, check in checks.items())
    )
    return literal_frame(spark, results, _REPORT_TYPES)


def _run_check(name: str, check: Callable[[], _CheckCounts]) -> tuple:
    try:
        examined_count, violation_count = check()
    except Exception:
        log.exception("the check %s couldn't be run", name)
        return name, None, None, False
    return name, examined_count, violation_count, violation_count == 0


def _count_violations(df: DataFrame, condition: str) -> _CheckCounts:
    return tuple(df.selectExpr("count(*)", f"count_if({condition})").first())


def _count_missing_sources(facts: DataFrame, sources: Sequence[str]) -> _CheckCounts:
    present_sources = (
        facts.select("source_system")
        .filter(col("source_system").isin(sources))
        .distinct()
    )
    return len(sources), len(sources) - present_sources.count()


def _count_changed_keys(facts: Table, earlier: Version) -> _CheckCounts:
    """Count all rows and the keys changed since ``earlier``, diffing only modified partitions."""
    changed_partitions = facts.version().changed_since(earlier.number)
    before = facts.read(changed_partitions, earlier).selectExpr(
        *USAGE_COLUMNS, "-1 AS copies"
    )
    after = facts.read(changed_partitions).selectExpr(*USAGE_COLUMNS, "1 AS copies")
    diff = (
        before.union(after).groupBy(*USAGE_COLUMNS).agg(expr("sum(copies) AS copies"))
    )
    return (
        facts.read().count(),
        diff.filter("copies <> 0").select(*USAGE_KEY).distinct().count(),
    )


def _count_empty_panels(dashboard: DataFrame) -> _CheckCounts:
    row_count, populated_panels = dashboard.selectExpr(
        "count(*)", "count(DISTINCT panel)"
    ).first()
    return row_count, _PANEL_COUNT - populated_panels
