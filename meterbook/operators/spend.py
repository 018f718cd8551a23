"""Spend aggregations by provider, hour, user, model and measurement basis."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from meterbook.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    TimeRange,
    floor_time,
    micros_between,
    utc_midnight,
    shift,
    utc_date,
)
from meterbook.functions.models import undated
from meterbook.functions.numbers import sum_input_output_tokens
from meterbook.operators.ordered import salted_join, with_running_aggregate, with_slices
from meterbook.schema import (
    DERIVED_ESTIMATE,
    MEASURED_BASES,
    MEASUREMENT_BASES,
    PROXY,
    SUBSCRIPTION,
    VENDOR_APIS,
)


def cost_by_provider(usage: DataFrame) -> DataFrame:
    """Aggregate cost, tokens and distinct models per provider, excluding rows with a null cost."""
    return (
        usage.filter("cost_usd IS NOT NULL")
        .groupBy("provider")
        .agg(
            expr("sum(cost_usd) AS total_cost_usd"),
            expr("sum(input_tokens + output_tokens) AS total_tokens"),
            expr("count(DISTINCT model_id) AS models_used"),
        )
    )


def hourly_cost(
    usage: DataFrame, bases: Collection[str] = MEASUREMENT_BASES
) -> DataFrame:
    """Sum cost per source and hour for ``bases``, attributing each window to its starting hour."""
    if unknown := set(bases) - set(MEASUREMENT_BASES):
        raise ValueError(f"unknown measurement bases {sorted(unknown)}")
    return (
        usage.filter(col("measurement_basis").isin(*bases))
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "source_system")
        .agg(expr("sum(cost_usd) AS cost_usd"))
    )


def hourly_burn_by_basis(usage: DataFrame) -> DataFrame:
    """Aggregate row count, cost and tokens per hour, source and measurement basis."""
    hour = floor_time("window_start", HOUR).alias("hour_start")
    return usage.groupBy(hour, "source_system", "measurement_basis").agg(
        expr("count(*) AS row_count"),
        expr("sum(cost_usd) AS cost_usd"),
        F.sum(sum_input_output_tokens()).alias("total_tokens"),
    )


def cost_by_confidence(usage: DataFrame) -> DataFrame:
    """Split each provider's daily cost into measured and estimated amounts."""
    is_estimate = f"measurement_basis = '{DERIVED_ESTIMATE}'"
    return usage.groupBy(utc_date("window_start").alias("usage_date"), "provider").agg(
        expr(
            f"{_sum_cost_sql(f'measurement_basis IN {MEASURED_BASES}')} AS confident_cost_usd"
        ),
        expr(f"{_sum_cost_sql(is_estimate)} AS estimated_cost_usd"),
        expr(f"any({is_estimate}) AS has_estimates"),
        expr("count_if(cost_usd IS NULL) AS unpriced_rows"),
    )


def monthly_user_totals(usage: DataFrame) -> DataFrame:
    """Compute each user's monthly metered and subscription spend, and the prior month's total."""
    month = trunc(utc_date("window_start"), "month").alias("month_start")
    is_subscription = f"source_system = '{SUBSCRIPTION}'"
    totals = usage.groupBy(month, "user_id").agg(
        expr(f"{_sum_cost_sql(f'NOT {is_subscription}')} AS metered_cost_usd"),
        expr(f"{_sum_cost_sql(is_subscription)} AS subscription_cost_usd"),
        expr(f"{_sum_cost_sql('true')} AS total_cost_usd"),
        F.sum(sum_input_output_tokens()).alias("total_tokens"),
    )
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(user_window) == add_months(
        "month_start", -1
    )
    previous_cost = when(is_consecutive, lag("total_cost_usd").over(user_window))
    return totals.withColumn("previous_cost_usd", previous_cost)


def with_cost_rank(totals: DataFrame) -> DataFrame:
    """Rank users by cost within each month, without sorting a whole month in a single task.

    ``totals`` is read several times and should be materialised.
    """
    join_keys = ["month_start", "total_cost_usd"]
    costs = totals.selectExpr(*join_keys, "-total_cost_usd AS descending")
    user_counts = costs.groupBy(*costs.columns).agg(expr("count(*) AS users"))
    sliced = with_slices(user_counts, col("descending"), like=costs)
    running_counts = with_running_aggregate(
        sliced, ["month_start"], ["descending"], F.sum, "users", "ahead"
    )
    return salted_join(
        totals, running_counts.select(*join_keys, "ahead"), join_keys, ["user_id"]
    ).selectExpr(
        "* EXCEPT (ahead, previous_cost_usd)",
        "coalesce(ahead, 0) + 1 AS cost_rank",
        "previous_cost_usd",
    )


def amortized_daily_cost(usage: DataFrame, date_range: TimeRange) -> DataFrame:
    """Prorate each row's cost evenly over its window and sum it per day in ``date_range``."""
    start = greatest("window_start", lit(date_range.start))
    end = least("window_end", lit(date_range.end))
    dates = sequence(utc_date(start), utc_date(shift(end, -MICROSECOND)))
    day_start = utc_midnight("usage_date")
    overlap_micros = micros_between(
        greatest("window_start", day_start), least("window_end", shift(day_start, DAY))
    )
    share = overlap_micros / micros_between("window_start", "window_end")
    return (
        usage.filter((start < end) & expr("cost_usd IS NOT NULL"))
        .withColumn("usage_date", explode(dates))
        .groupBy("usage_date", "source_system", "provider")
        .agg(
            expr("count(*) AS row_count"),
            F.sum(expr("double(cost_usd)") * share).alias("amortized_cost_usd"),
        )
    )


def reconcile_proxy_with_vendors(usage: DataFrame) -> DataFrame:
    """Compare proxy-reported and vendor-reported tokens and cost per day, provider and user."""
    filtered = usage.filter(f"source_system IN {(PROXY, *VENDOR_APIS)}")
    token_usage = filtered.withColumn("tokens", sum_input_output_tokens())
    side_conditions = {
        "proxy": f"source_system = '{PROXY}'",
        "vendor": f"source_system <> '{PROXY}'",
    }
    agg_exprs = []
    for side, condition in side_conditions.items():
        cost = f"sum(coalesce(cost_usd, 0)) FILTER (WHERE {condition})"
        agg_exprs.append(
            expr(f"sum(tokens) FILTER (WHERE {condition}) AS {side}_tokens")
        )
        agg_exprs.append(expr(f"cast({cost} AS decimal(22,6)) AS {side}_cost_usd"))
    return (
        token_usage.filter("provider IN ('openai', 'anthropic')")
        .groupBy(utc_date("window_start").alias("usage_date"), "provider", "user_id")
        .agg(*agg_exprs)
        .selectExpr(
            "usage_date",
            "provider",
            "user_id",
            """CASE WHEN vendor_tokens IS NULL THEN 'proxy_only'
                    WHEN proxy_tokens IS NULL THEN 'vendor_only' ELSE 'both' END AS seen_by""",
            "proxy_tokens",
            "vendor_tokens",
            "vendor_tokens - proxy_tokens AS token_gap",
            "proxy_cost_usd",
            "vendor_cost_usd",
        )
    )


def measured_model_totals(usage: DataFrame) -> DataFrame:
    """Sum tokens and cost of complete, measured rows per model, merging dated model versions."""
    return (
        usage.filter(f"measurement_basis IN {MEASURED_BASES}")
        .dropna(subset=["input_tokens", "output_tokens", "cost_usd"])
        .groupBy("provider", undated("model").alias("friendly_model"))
        .agg(
            expr("sum(input_tokens + output_tokens) AS total_tokens"),
            expr("sum(cost_usd) AS cost_usd"),
        )
    )


def with_cost_shares(model_totals: DataFrame) -> DataFrame:
    """Add the cost per million tokens and the share of the provider's cost to model totals.

    ``model_totals`` is read twice and should be materialised.
    """
    provider_totals = model_totals.groupBy("provider").agg(
        expr("sum(cost_usd) AS provider_cost")
    )
    return model_totals.join(provider_totals, "provider").selectExpr(
        *model_totals.columns,
        "1e6 * double(cost_usd) / nullif(total_tokens, 0) AS usd_per_million",
        "100 * double(cost_usd) / double(nullif(provider_cost, 0)) AS provider_cost_pct",
    )


def _sum_cost_sql(condition: str) -> str:
    """Build SQL that sums the cost of rows matching ``condition``, defaulting to 0."""
    return f"cast(coalesce(sum(IF({condition}, cost_usd, NULL)), 0) AS decimal(22,6))"
