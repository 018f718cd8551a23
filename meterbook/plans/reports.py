"""Token and cache usage reports for the dashboard and the usage endpoint.

Jobs that take a ``period`` filter rows on ``window_start``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_first, desc_nulls_last

from meterbook.functions.clock import DAY, HOUR, WEEK, TimeRange
from meterbook.operators import spend, usage
from meterbook.operators.frames import union_all
from meterbook.session import materialize
from meterbook.settings import DEFAULTS, Settings
from meterbook.workspace import Workspace


def usage_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
    group: str = "provider",
    source: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    """Build the usage endpoint response: one row per group, then the grand total.

    The response is also written as JSON under ``usage_report``: all ``rows``, then one ``summary``.

    Args:
        period: Time range to report on. Defaults to the last week.
        group: ``provider``, ``source``, ``model`` or ``day``; any other value is rejected.
    """
    workspace = Workspace(spark, data_dir, settings)
    usage_df = workspace.usage(period or workspace.until_now(WEEK))
    totals_df = materialize(usage.usage_by(usage_df, group, source, provider))
    workspace.write_json(
        "usage_report", totals_df.orderBy(desc("cost_usd"), "group_key"), "rows"
    )
    workspace.write_json("usage_report", usage.grand_total(totals_df), "summary")
    return usage.with_grand_total(totals_df)


def usage_by_source(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Report tokens, cache reads and cost per source system, highest cost first."""
    return _usage_report_by(Workspace(spark, data_dir, settings), period, "source")


def usage_by_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Report tokens, cache reads and cost per model id, highest cost first."""
    return _usage_report_by(Workspace(spark, data_dir, settings), period, "model")


def usage_by_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Report tokens, cache reads and cost per day, highest cost first."""
    return _usage_report_by(Workspace(spark, data_dir, settings), period, "day")


def usage_drilldown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source: str | None = "litellm",
    provider: str | None = "anthropic",
) -> DataFrame:
    """Report usage and cost per model for one source and provider over the last week."""
    workspace = Workspace(spark, data_dir, settings)
    return _usage_report_by(
        workspace, workspace.until_now(WEEK), "model", source, provider
    )


def tokens_over_time(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Sum input and output tokens per source in time buckets of ``interval``."""
    workspace = Workspace(spark, data_dir, settings)
    usage_df = workspace.usage(period or workspace.until_now(closed=True))
    return usage.tokens_over_time(usage_df, interval).orderBy("bucket_start")


def tokens_by_source(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Rank sources by total tokens; flat-rate plans have null totals and sort first."""
    usage_df = Workspace(spark, data_dir, settings).usage(period)
    return usage.tokens_by_source(usage_df).orderBy(desc_nulls_first("total_tokens"))


def cache_hit_by_provider(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Rank providers by cache hit rate, over the last week by default."""
    workspace = Workspace(spark, data_dir, settings)
    usage_df = workspace.usage(period or workspace.until_now(WEEK, closed=True))
    rates_df = usage.cache_hit_rates(usage_df, "provider").drop("efficiency_pct")
    return rates_df.orderBy(desc_nulls_last("cache_hit_pct"))


def cache_efficiency_by_source(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Rank sources that report cache reads by the percentage of input tokens read from cache."""
    usage_df = Workspace(spark, data_dir, settings).usage(period)
    rates_df = usage.cache_hit_rates(usage_df, "source_system").drop("cache_hit_pct")
    return rates_df.orderBy(desc_nulls_last("efficiency_pct"))


def recent_day_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the last 24 hours per source and provider as a sanity check, highest cost first."""
    workspace = Workspace(spark, data_dir, settings)
    usage_df = workspace.usage(TimeRange(workspace.now - DAY))
    return usage.day_totals(usage_df).orderBy(desc("cost_usd_24h"))


def usage_grain_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write hourly, daily and monthly totals per source and provider to ``usage_rollups``."""
    workspace = Workspace(spark, data_dir, settings)
    rollup_table = workspace.table("usage_rollups", partition=col("grain"))
    return rollup_table.overwrite(usage.grain_rollup(workspace.usage_once()))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    span: timedelta = WEEK,
) -> DataFrame:
    """Refresh the panels for cost burn, cache efficiency and tokens by source.

    Each panel is its own Parquet table inside ``dashboard``. All three are computed from the same
    snapshot of the fact table and replace the previous refresh atomically.
    """
    workspace = Workspace(spark, data_dir, settings)
    recent_df = workspace.usage(TimeRange(workspace.now - span))
    efficiency_df = usage.cache_hit_rates(recent_df, "source_system")
    panels = {
        "cost_burn": spend.hourly_cost(
            recent_df.filter(col("window_start") <= workspace.now)
        ),
        "cache_efficiency": efficiency_df.select("source_system", "efficiency_pct"),
        "source_tokens": usage.tokens_by_source(recent_df),
    }
    dashboard_df = union_all(
        panel_df.selectExpr(
            f"'{name}' AS panel", "source_system", "* EXCEPT (source_system)"
        )
        for name, panel_df in panels.items()
    )
    return workspace.table("dashboard", partition=col("panel")).overwrite(dashboard_df)


def _usage_report_by(
    workspace: Workspace,
    period: TimeRange | None,
    group: str,
    source: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    usage_df = workspace.usage(period or workspace.until_now())
    return usage.usage_by(usage_df, group, source, provider).orderBy(desc("cost_usd"))
