"""Approximation, model fitting and forecasting jobs. None of them modifies the fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterbook.functions.clock import WEEK, TimeRange
from meterbook.operators import fitting, sketches
from meterbook.operators.frames import union_all
from meterbook.schema import DERIVED_ESTIMATE
from meterbook.settings import DEFAULTS, Settings
from meterbook.sources import copilot
from meterbook.sources.spans import deduplicate_spans
from meterbook.workspace import Workspace


def approx_distinct_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct model and user counts per source, both daily and overall (null date).

    The daily sketches are stored in ``distinct_sketches``, so any date range can be queried with
    ``operators.sketches.estimate_distinct_counts`` without scanning the fact table.
    """
    workspace = Workspace(spark, data_dir, settings)
    daily_sketches = sketches.daily_sketches(workspace.usage())
    stored = workspace.table("distinct_sketches").overwrite(daily_sketches)
    groupings = [("source_system", "usage_date"), ("source_system",)]
    return union_all(
        sketches.estimate_distinct_counts(stored, *keys) for keys in groupings
    )


def approx_request_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail quantiles of request size per model from trace spans."""
    spans = Workspace(spark, data_dir, settings).read("trace_spans")
    return sketches.request_size_quantiles(deduplicate_spans(spans))


def price_back_calculation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each model's effective prices to vendor bills and write them to ``learned_prices``."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.table("learned_prices").overwrite(
        fitting.fit_billed_prices(workspace.usage())
    )


def tokens_per_line_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit tokens per accepted line for each model and write the result to ``tokens_per_line``."""
    workspace = Workspace(spark, data_dir, settings)
    records = copilot.with_token_counts(
        copilot.explode_report_records(workspace.read("copilot_reports"))
    )
    coefficients = fitting.tokens_per_line(records, copilot.OUTPUT_TOKENS_PER_LINE)
    return workspace.table("tokens_per_line").overwrite(coefficients)


def missing_cost_estimate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    holdout: timedelta = WEEK,
) -> DataFrame:
    """Estimate the cost of recent rows, priced or not, using rates trained on earlier rows.

    The rates are stored in ``cost_rates``. Rows from today and the preceding ``holdout`` period are
    excluded from training, so those with a known cost can be used to evaluate the estimate.
    """
    workspace = Workspace(spark, data_dir, settings)
    cutoff = workspace.whole_days().end - holdout
    training_rows = workspace.usage().filter(col("window_start") < cutoff)
    rates = workspace.table("cost_rates").overwrite(
        fitting.train_cost_rates(training_rows)
    )
    holdout_rows = workspace.usage(TimeRange(cutoff)).filter(fitting.is_estimable())
    return fitting.with_estimated_cost(holdout_rows, rates).selectExpr(
        "id",
        "cost_usd",
        "estimated_cost_usd",
        f"'{DERIVED_ESTIMATE}' AS measurement_basis",
    )


def cost_burn_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Forecast each provider's metered daily cost from its trend and weekend pattern."""
    workspace = Workspace(spark, data_dir, settings)
    history = workspace.whole_days()
    return fitting.forecast_daily_cost(workspace.usage_once(history), history, horizon)
