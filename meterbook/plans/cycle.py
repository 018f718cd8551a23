"""The worker's collection cycle."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterbook.functions.clock import TimeRange
from meterbook.functions.validity import WHOLE_INPUT, rejection
from meterbook.operators.frames import empty_frame, literal_frame, union_all
from meterbook.operators.watermarks import get_pending_rows
from meterbook.plans.loading import (
    SourceFailure,
    SourceResult,
    run_source,
    run_sources,
    store_results,
)
from meterbook.plans.monitoring import finish_cycle
from meterbook.schema import SUBSCRIPTION, USAGE_COLUMNS, USAGE_TYPES, to_ddl
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.quarantine import extract_rejections
from meterbook.sources.base import Source
from meterbook.sources.registry import SourceRegistry
from meterbook.sources.relay import SESSION_TAILERS, RelayedUsage
from meterbook.workspace import Workspace

SOURCE_ERROR_EXIT_CODE = 2

_REPORT_TYPES = {
    "source_system": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "inputs": "bigint",
    "failed_inputs": "bigint",
    "rows_upserted": "bigint",
    "status": "string",
    "exit_code": "int",
}
# Keyed by (source system, count type).
_Counts = Counter[tuple[str, str]]


def collection_cycle(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    enabled: Iterable[str] | None = None,
    custom: Sequence[Source] = (),
) -> DataFrame:
    """Collect the last closed hour from each source, update freshness and report the outcomes.

    Args:
        enabled: The source systems to run; all by default.
        custom: Sources to run in addition to the six built-in ones.

    Returns:
        One row per source. ``exit_code`` is 2 if any source raised an error or had a failed input.
    """
    workspace = Workspace(spark, data_dir, settings)
    sources = SourceRegistry(workspace.read).register(*custom).select(enabled)
    return run_cycle(workspace, sources, workspace.last_closed_hour())


def collection_catch_up(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    enabled: Iterable[str] | None = None,
    custom: Sequence[Source] = (),
) -> DataFrame:
    """Load windows left pending by skipped or failed cycles, leaving up-to-date rows unchanged.

    A closed window is pending if it isn't stored or its input arrived after its last update. All
    pending rows are upserted in one write, so an interrupted run skips none. A source failure is
    recorded in the quarantine as a ``source_error`` and doesn't stop the other sources.

    Returns:
        The rows written, with ``last_collected`` and ``load_reason`` from ``get_pending_rows``.
    """
    workspace = Workspace(spark, data_dir, settings)
    sources = (
        SourceRegistry(workspace.read, past_periods=True)
        .register(*custom)
        .select(enabled)
    )
    results, failures = run_sources(
        spark, sources, partial(_collect_candidates, workspace)
    )
    # Subscriptions are loaded at the start of their billing period; other windows once they close.
    is_eligible = (col("source_system") == SUBSCRIPTION) | (
        (col("window_start") >= settings.history_start)
        & (col("window_end") <= workspace.now - settings.lag)
    )
    empty_usage = empty_frame(spark, f"{to_ddl(USAGE_TYPES)}, arrived_at timestamp")
    candidates = union_all([empty_usage, *(result.rows for result in results)]).filter(
        is_eligible
    )
    is_enabled = col("source_system").isin([source.source_system for source in sources])
    pending_rows = materialize(
        get_pending_rows(candidates, workspace.facts.read().filter(is_enabled))
    )

    def select_pending_and_rejected(result: SourceResult) -> SourceResult:
        source_rows = pending_rows.filter(
            col("source_system") == result.source.source_system
        )
        return SourceResult(
            result.source,
            union_all([source_rows, result.outcomes.filter("rejection IS NOT NULL")]),
        )

    store_and_check(workspace, list(map(select_pending_and_rejected, results)))
    _record_source_failures(workspace, failures)
    return pending_rows.select(*USAGE_COLUMNS, "last_collected", "load_reason")


def custom_source_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    custom: Sequence[Source] | None = None,
) -> DataFrame:
    """Run the initial load for custom sources as one cycle over their full history.

    The default sources relay rows that standalone session tailers wrote to the exported fact table.

    Returns:
        The fact table rows for these sources after the load.
    """
    if custom is None:
        custom = [RelayedUsage(*tailer) for tailer in SESSION_TAILERS.items()]
    names = [source.source_system for source in custom]
    workspace = Workspace(spark, data_dir, settings)
    sources = SourceRegistry(workspace.read).register(*custom).select(names)
    run_cycle(workspace, sources, workspace.closed_history(), raise_breakdowns=True)
    stored = workspace.facts.read().filter(col("source_system").isin(names))
    return stored.selectExpr(*USAGE_COLUMNS)


def run_cycle(
    workspace: Workspace,
    sources: Sequence[Source],
    window: TimeRange,
    raise_breakdowns: bool = False,
) -> DataFrame:
    """Collect ``window`` from the sources, write the results and return a per-source report."""
    inputs_by_source: dict[Source, DataFrame] = {}
    requires_backfill = window.start < workspace.last_closed_hour().start

    def collect_source(source: Source) -> SourceResult:
        if requires_backfill and not source.capabilities.supports_backfill:
            raise ValueError(f"{source.source_system} can't collect past windows")
        inputs_by_source[source] = source.collect(source.inputs(workspace.read), window)
        return run_source(source, inputs_by_source[source], window)

    results, failures = run_sources(workspace.spark, sources, collect_source)
    _, counts = run_concurrently(
        workspace.spark,
        partial(store_and_check, workspace, results),
        partial(_count_outcomes, results, inputs_by_source),
    )
    if failures and raise_breakdowns:
        raise failures[0].error
    return _build_report(workspace.spark, sources, window, counts, failures)


def store_and_check(workspace: Workspace, harvests: Sequence[SourceResult]) -> None:
    """Write the source results, then update freshness and the heartbeat even if the write fails."""
    try:
        store_results(workspace, harvests)
    finally:
        finish_cycle(workspace)


def _collect_candidates(workspace: Workspace, source: Source) -> SourceResult:
    """Collect all closed windows, or only the last closed hour if the source can't backfill."""
    inputs = source.inputs(workspace.read)
    last_hour = workspace.last_closed_hour()
    if source.capabilities.supports_backfill:
        return run_source(source, inputs, workspace.closed_history())
    return run_source(source, source.collect(inputs, last_hour), last_hour)


def _record_source_failures(
    workspace: Workspace, failures: Sequence[SourceFailure]
) -> None:
    for failure in failures:
        error = lit(str(failure.error).partition("\n")[0])
        received_at = lit(workspace.now)
        entry = rejection(
            lit("source_error"), lit(None), error, received_at=received_at
        )
        rejection_df = workspace.spark.range(1).select(entry.alias("rejection"))
        workspace.quarantine.add(extract_rejections(rejection_df, failure.source.feed))


def _count_outcomes(
    harvests: Sequence[SourceResult], inputs: Mapping[Source, DataFrame]
) -> _Counts:
    """Count inputs, failed inputs and valid rows per source in a single Spark job."""
    outcome_expr = f"""CASE WHEN rejection IS NULL THEN 'row'
                       WHEN rejection.record_no = {WHOLE_INPUT} THEN 'failed' END"""
    tagged_dfs = [
        df.selectExpr(f"{kind_expr} AS kind").withColumn(
            "name", lit(result.source.source_system)
        )
        for result in harvests
        for df, kind_expr in (
            (inputs[result.source], "'input'"),
            (result.outcomes, outcome_expr),
        )
    ]
    counts = (
        union_all(tagged_dfs).groupBy("name", "kind").count().collect()
        if tagged_dfs
        else []
    )
    return Counter({(name, kind): count for name, kind, count in counts})


def _build_report(
    spark: SparkSession,
    sources: Sequence[Source],
    window: TimeRange,
    counts: _Counts,
    failures: Sequence[SourceFailure],
) -> DataFrame:
    names = [source.source_system for source in sources]
    failed_sources = {name for name in names if counts[name, "failed"]}
    failed_sources |= {failure.source.source_system for failure in failures}
    report_rows = [
        (
            name,
            window.start,
            window.end,
            counts[name, "input"],
            counts[name, "failed"],
            counts[name, "row"],
            "error" if name in failed_sources else "ok",
            SOURCE_ERROR_EXIT_CODE if failed_sources else 0,
        )
        for name in names
    ]
    return literal_frame(spark, report_rows, _REPORT_TYPES)
