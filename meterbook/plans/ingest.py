"""Jobs that load the full history of a source into the fact table.

Each job quarantines invalid input and returns the rows it upserted. The jobs are idempotent:
rerunning one leaves counts and totals unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from meterbook.plans.loading import run_source, run_sources, ingest, store_results
from meterbook.schema import FACT_COLUMNS
from meterbook.settings import DEFAULTS, Settings
from meterbook.sources.copilot import CopilotReports
from meterbook.sources.manual import ManualFiles
from meterbook.sources.proxy import HourlyProxyPulls, RangeProxyPulls
from meterbook.sources.spans import TraceSpans
from meterbook.sources.subscriptions import Subscriptions
from meterbook.sources.vendors import AnthropicReports, OpenAiReports
from meterbook.workspace import Workspace


def proxy_hourly_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the metrics server's hourly responses as priced hourly usage."""
    workspace = Workspace(spark, data_dir, settings)
    return ingest(workspace, HourlyProxyPulls(workspace.read))


def proxy_range_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the metrics server's range query responses as priced 15-minute usage."""
    workspace = Workspace(spark, data_dir, settings)
    return ingest(workspace, RangeProxyPulls(workspace.read))


def openai_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the latest OpenAI daily usage per model, with its billed cost."""
    return ingest(Workspace(spark, data_dir, settings), OpenAiReports())


def anthropic_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the latest Anthropic daily usage per model, with cached token counts and cost."""
    return ingest(Workspace(spark, data_dir, settings), AnthropicReports())


def copilot_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest Copilot reports for completed days as organisation-level usage."""
    return ingest(Workspace(spark, data_dir, settings), CopilotReports())


def subscription_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record one charge per enabled flat-rate plan for its current billing period."""
    return ingest(Workspace(spark, data_dir, settings), Subscriptions())


def subscription_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill every billing period of each enabled flat-rate plan since collection started."""
    workspace = Workspace(spark, data_dir, settings)
    return ingest(workspace, Subscriptions(past_periods=True))


def manual_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest usage estimates from manually created CSV and JSON files."""
    return ingest(Workspace(spark, data_dir, settings), ManualFiles())


def trace_span_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest editor trace spans in the legacy or current schema as hourly usage."""
    return ingest(Workspace(spark, data_dir, settings), TraceSpans())


def all_sources_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the history of all built-in sources in one write and return the full fact table.

    If a source fails, the other sources are written before its error is raised.
    """
    workspace = Workspace(spark, data_dir, settings)
    sources = [
        HourlyProxyPulls(workspace.read),
        RangeProxyPulls(workspace.read),
        OpenAiReports(),
        AnthropicReports(),
        CopilotReports(),
        Subscriptions(past_periods=True),
        ManualFiles(),
    ]
    history = workspace.closed_history()
    results, failures = run_sources(
        spark,
        sources,
        lambda source: run_source(source, source.inputs(workspace.read), history),
    )
    store_results(workspace, results)
    if failures:
        raise failures[0].error
    return workspace.facts.read().selectExpr(*FACT_COLUMNS)
