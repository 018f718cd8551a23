"""Fact table ingestion shared by all sources: parse, validate, deduplicate, quarantine, upsert."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from meterbook.functions.clock import TimeRange
from meterbook.functions.validity import build_quarantine_entry, is_valid
from meterbook.operators.frames import latest_per_key, union_all
from meterbook.operators.upsert import with_audit_columns
from meterbook.schema import USAGE_COLUMNS, USAGE_KEY
from meterbook.session import cached, materialize, run_concurrently
from meterbook.sinks.quarantine import extract_rejections
from meterbook.sources.base import Source
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceResult:
    """The materialized output of a source, not yet written.

    Attributes:
        outcomes: Usage rows, one per key, and rows with a ``rejection``.
    """

    source: Source
    outcomes: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid usage rows to upsert into the fact table."""
        return self.outcomes.filter("rejection IS NULL")


@dataclass(frozen=True)
class SourceFailure:
    """A source that couldn't be read or raised an error."""

    source: Source
    error: Exception


def run_source(source: Source, inputs: DataFrame, window: TimeRange) -> SourceResult:
    """Run a source over its inputs, parsing each of them once."""
    records = source.parse(inputs)
    with cached(records) if "rejection" in records.columns else nullcontext():
        return run_source_on_parsed(source, records, window)


def run_source_on_parsed(
    source: Source, records: DataFrame, window: TimeRange
) -> SourceResult:
    """Run a source over already parsed records."""
    outcomes = [_deduplicate_outcomes(source, records, window)]
    if "rejection" in records.columns:
        outcomes.append(records.filter("rejection IS NOT NULL").select("rejection"))
    return SourceResult(source, materialize(union_all(outcomes)))


def run_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    run: Callable[[Source], SourceResult],
) -> tuple[list[SourceResult], list[SourceFailure]]:
    """Call ``run`` on each source concurrently, isolating failures from the other sources."""

    def try_run(source: Source) -> SourceResult | SourceFailure:
        try:
            return run(source)
        except Exception as error:
            log.exception("source %s failed", source.feed)
            return SourceFailure(source, error)

    results = run_concurrently(spark, *(partial(try_run, source) for source in sources))
    successes = [result for result in results if isinstance(result, SourceResult)]
    return successes, [
        result for result in results if isinstance(result, SourceFailure)
    ]


def store_results(workspace: Workspace, results: Sequence[SourceResult]) -> None:
    """Upsert the valid rows of all results in one write and quarantine the rejected rows.

    Usage keys must not overlap between results.
    """
    if not results:
        return
    batch = union_all(
        with_audit_columns(res.rows, res.source.feed, workspace.now) for res in results
    )
    rejections = union_all(
        extract_rejections(res.outcomes, res.source.feed) for res in results
    )
    upserted, rejected = run_concurrently(
        workspace.spark,
        partial(workspace.facts.upsert, batch),
        partial(workspace.quarantine.add, rejections),
    )
    log.info(
        "upserted %d rows and quarantined %d in %s",
        upserted,
        rejected,
        workspace.warehouse,
    )


def ingest(
    workspace: Workspace, source: Source, window: TimeRange | None = None
) -> DataFrame:
    """Load all landed inputs for one source and return the upserted rows."""
    result = run_source(
        source, source.inputs(workspace.read), window or workspace.closed_history()
    )
    store_results(workspace, [result])
    return result.rows.selectExpr(*USAGE_COLUMNS)


def _deduplicate_outcomes(
    source: Source, records: DataFrame, window: TimeRange
) -> DataFrame:
    """Keep the latest row per usage key.

    Invalid rows are deduplicated separately so they never replace a valid row.
    """
    invalid_content = when(~is_valid(), expr("to_json(struct(*))"))
    usage = source.usage_rows(records, window).withColumn(
        "invalid_content", invalid_content
    )
    dedup_key = [*USAGE_KEY, "invalid_content"]
    latest = latest_per_key(usage, dedup_key, ["input_id", "record_no", "model"])
    return latest.drop("invalid_content").withColumn(
        "rejection", build_quarantine_entry("input_id")
    )
