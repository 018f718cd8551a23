"""Streaming collection worker that runs one cycle per micro-batch of landed fetches or uploads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.functions.clock import (
    TimeRange,
    to_utc_date,
    format_partition_date,
    from_micros,
    to_micros,
)
from meterbook.operators.frames import empty_frame, union_all
from meterbook.plans.cycle import store_and_check
from meterbook.plans.loading import (
    SourceResult,
    run_source,
    run_sources,
    run_source_on_parsed,
    store_results,
)
from meterbook.schema import LANDED_SCHEMAS, USAGE_COLUMNS, to_ddl
from meterbook.session import cached, materialize
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.table import Table
from meterbook.sources import copilot
from meterbook.sources.base import Source
from meterbook.sources.manual import ManualFiles
from meterbook.sources.proxy import HourlyProxyPulls, RangeProxyPulls
from meterbook.sources.subscriptions import Subscriptions
from meterbook.sources.vendors import AnthropicReports, OpenAiReports
from meterbook.streaming.job import StreamJob
from meterbook.streaming.replay import replay
from meterbook.workspace import Workspace

_SUMMED_BEFORE_KEY = "summed_before_day"
_IMPORTED_UNTIL_KEY = "imported_until_micros"
_RECORD_DATE_EXPR = "coalesce(date, window_start)"


class StatefulCopilotReports(copilot.CopilotReports):
    """Persists each organisation's latest daily record, since a day's reports span many batches.

    A day is aggregated whenever reports for it arrive, and once more after it ends.
    """

    def __init__(self, ledger: Table) -> None:
        self._ledger = ledger

    def counted_records(self, records: DataFrame) -> DataFrame:
        incoming_df = materialize(super().counted_records(records))
        affected_days = self._ledger.extent(incoming_df)
        self._ledger.rewrite(
            lambda existing_df: copilot.latest_per_organisation(
                existing_df.unionByName(incoming_df)
            ),
            affected_days,
        )
        first_open_day = date.fromordinal(
            self._ledger.mark(_SUMMED_BEFORE_KEY) or 1
        ).isoformat()
        pending_days = [
            day for day in self._ledger.version().changed_in if day >= first_open_day
        ]
        return self._ledger.read({*affected_days, *pending_days})

    def close_days_before(self, day: date) -> None:
        """Record that the totals for all days before ``day`` have been stored."""
        if self._ledger.mark(_SUMMED_BEFORE_KEY) != day.toordinal():
            self._ledger.record({_SUMMED_BEFORE_KEY: day.toordinal()})


class CollectionDaemon(StreamJob):
    """Ingests landed API responses and reports, records subscription charges and checks freshness.

    All three inputs go through a single query, so cycles never write concurrently.
    """

    name = "collection"
    inputs = ("metric_pulls", "vendor_pulls", "copilot_reports")
    # A denied report request invalidates the other reports in its run, so they must share a batch.
    ordered_inputs = ("copilot_reports",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        day_partition = expr("string(report_day)")
        ledger = workspace.table(
            "copilot_ledger", to_ddl(copilot.COUNTED_RECORD_TYPES), day_partition
        )
        self._copilot = StatefulCopilotReports(ledger)
        self._fetched = [
            HourlyProxyPulls(workspace.read),
            RangeProxyPulls(workspace.read),
            OpenAiReports(),
            AnthropicReports(),
            self._copilot,
        ]
        self._last_cycle_at: datetime | None = None

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Union the parsed records of all sources, with one struct column named after each feed."""
        get_stream = dict(zip(self.inputs, streams, strict=True)).get
        return union_all(
            source.parse(source.inputs(get_stream)).selectExpr(
                f"struct(*) AS {source.feed}"
            )
            for source in self._fetched
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._cycle(batch, self._fetched)

    def caught_up(self) -> None:
        if self._last_cycle_at != self.workspace.now:
            spark = self.workspace.spark
            empty_inputs = [
                empty_frame(spark, LANDED_SCHEMAS[name]) for name in self.inputs
            ]
            self._cycle(self.transform(*empty_inputs), [self._copilot])

    def result(self) -> DataFrame:
        return self.workspace.facts.read().selectExpr(*USAGE_COLUMNS)

    def _cycle(self, batch: DataFrame, fetched_sources: list[Source]) -> None:
        workspace = self.workspace
        window = self.workspace.closed_history()

        def process_source(source: Source) -> SourceResult:
            if source not in fetched_sources:
                return run_source(source, source.inputs(workspace.read), window)
            records = batch.filter(f"{source.feed} IS NOT NULL").select(
                f"{source.feed}.*"
            )
            return run_source_on_parsed(source, records, window)

        subscription_sources = (
            [Subscriptions()] if self._last_cycle_at != workspace.now else []
        )
        results, failures = run_sources(
            workspace.spark, fetched_sources + subscription_sources, process_source
        )
        store_and_check(workspace, results)
        if failures:
            # Successful sources are already stored. Fail the batch so the failed source's inputs
            # can be retried.
            raise failures[0].error
        self._copilot.close_days_before(to_utc_date(window.end))
        self._last_cycle_at = workspace.now


class ManualImportStream(StreamJob):
    """Imports manual uploads as they land, either as table rows or as files in a drop folder.

    Records dated after the last closed hour are buffered in a table until their hour closes.
    """

    name = "manual_import"
    inputs = ("manual_files",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        records = ManualFiles().parse(
            empty_frame(workspace.spark, LANDED_SCHEMAS["manual_files"])
        )
        day_partition = format_partition_date(expr(_RECORD_DATE_EXPR))
        self._waiting = self.private_table(
            "waiting", to_ddl(dict(records.dtypes)), day_partition
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        source = ManualFiles()
        window = self.workspace.closed_history()
        with cached(source.parse(batch)) as records:
            deferred_df = records.filter("rejection IS NULL").filter(
                expr(_RECORD_DATE_EXPR) >= window.end
            )
            if affected_days := self._waiting.extent(deferred_df):
                watermark_micros = self._waiting.mark(_IMPORTED_UNTIL_KEY) or to_micros(
                    window.end
                )
                self._waiting.append(
                    deferred_df, affected_days, {_IMPORTED_UNTIL_KEY: watermark_micros}
                )
            store_results(
                self.workspace, [run_source_on_parsed(source, records, window)]
            )

    def caught_up(self) -> None:
        watermark_micros = self._waiting.mark(_IMPORTED_UNTIL_KEY)
        cutoff = self.workspace.closed_history().end
        if watermark_micros is not None and watermark_micros < to_micros(cutoff):
            window = TimeRange(from_micros(watermark_micros), cutoff)
            first_day, last_day = (
                to_utc_date(bound).isoformat() for bound in (window.start, cutoff)
            )
            pending_df = self._waiting.read_matching(
                lambda day: first_day <= day <= last_day
            )
            store_results(
                self.workspace,
                [run_source_on_parsed(ManualFiles(), pending_df, window)],
            )
            self._waiting.record({_IMPORTED_UNTIL_KEY: to_micros(cutoff)})

    def result(self) -> DataFrame:
        return self.workspace.facts.read().selectExpr(*USAGE_COLUMNS)


def stream_collection_daemon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all fetches through the streaming worker into an empty fact table and return it."""
    workspace = Workspace(spark, data_dir, settings).apart("replays/collection")
    return replay(CollectionDaemon(workspace))


def stream_manual_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all uploads through the streaming import into an empty fact table and return it."""
    workspace = Workspace(spark, data_dir, settings).apart("replays/manual_import")
    return replay(ManualImportStream(workspace))
