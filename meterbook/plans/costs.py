"""Cost reporting jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from meterbook.functions.clock import TimeRange
from meterbook.operators import pricing, spend
from meterbook.schema import MEASURED_BASES
from meterbook.session import materialize
from meterbook.settings import DEFAULTS, Settings
from meterbook.workspace import Workspace


def cost_by_provider(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Aggregate cost, tokens and model count per provider, sorted by descending cost."""
    workspace = Workspace(spark, data_dir, settings)
    usage = workspace.usage(period or workspace.until_now(closed=True))
    return spend.cost_by_provider(usage).orderBy(desc("total_cost_usd"))


def cost_burn_hourly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    period: TimeRange | None = None,
    bases: Collection[str] = MEASURED_BASES,
) -> DataFrame:
    """Return the hourly cost per source, excluding estimates unless ``bases`` includes them."""
    workspace = Workspace(spark, data_dir, settings)
    usage = workspace.usage(period or workspace.until_now(closed=True))
    return spend.hourly_cost(usage, bases).orderBy("hour_start")


def cost_by_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each provider's daily cost into measured and estimated."""
    return spend.cost_by_confidence(Workspace(spark, data_dir, settings).usage())


def monthly_user_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly metered and subscription spend per user, and rank users by cost."""
    totals = spend.monthly_user_totals(
        Workspace(spark, data_dir, settings).usage_once()
    )
    return spend.with_cost_rank(materialize(totals))


def daily_amortized_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily burn rate by amortizing each cost over its window, including subscriptions."""
    workspace = Workspace(spark, data_dir, settings)
    return spend.amortized_daily_cost(workspace.usage_once(), workspace.whole_days())


def proxy_vendor_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile proxy usage with vendor reports to detect double counting and proxy bypasses."""
    return spend.reconcile_proxy_with_vendors(
        Workspace(spark, data_dir, settings).usage_once()
    )


def model_cost_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare models by effective cost per million tokens, excluding estimates."""
    totals = spend.measured_model_totals(
        Workspace(spark, data_dir, settings).usage_once()
    )
    return spend.with_cost_shares(materialize(totals))


def usage_reprice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprice each usage row at current list prices and report the difference from stored cost."""
    workspace = Workspace(spark, data_dir, settings)
    return pricing.reprice(workspace.usage(), workspace.read("model_prices"))


def unpriced_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find models that are missing from the price list and have usage with no recorded cost."""
    workspace = Workspace(spark, data_dir, settings)
    return pricing.find_unpriced_models(
        workspace.usage(), workspace.read("model_prices")
    )


def cache_savings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily cache savings per model, using the input price minus the cache-read price."""
    workspace = Workspace(spark, data_dir, settings)
    return pricing.cache_savings(workspace.usage(), workspace.read("model_prices"))
