"""Token and cache analytics over fact rows. Sums skip nulls rather than treating them as 0."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, explode, expr, lit, trunc, when

from meterbook.functions.clock import DAY, HOUR, floor_time, utc_midnight, utc_date
from meterbook.operators.frames import union_all
from meterbook.schema import MEASUREMENT_BASES

# Maps each usage report grouping option to its column.
GROUP_BY_COLUMNS = {
    "provider": "provider",
    "source": "source_system",
    "model": "model_id",
    "day": "window_start",
}
DAILY_SUMMARY_SCHEMA = """
    usage_date date, source_system string, provider string, row_count bigint, models_count bigint,
    input_tokens bigint, output_tokens bigint, cached_read_tokens bigint, cost_usd decimal(22,6)"""

_TOKEN_COLUMNS = ("input_tokens", "output_tokens", "cached_read_tokens")
_COST_OR_ZERO = "cast(coalesce(sum(cost_usd), 0) AS decimal(22,6))"


def sums(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def usage_by(
    usage: DataFrame, group: str, source: str | None = None, provider: str | None = None
) -> DataFrame:
    """Aggregate tokens, cost, distinct models and time range per ``group``.

    Rows are first filtered by ``source`` and ``provider``, if given.
    """
    if group not in GROUP_BY_COLUMNS:
        raise ValueError(
            f"group must be one of {', '.join(GROUP_BY_COLUMNS)}, not {group!r}"
        )
    for column, filter_value in (("source_system", source), ("provider", provider)):
        if filter_value is not None:
            usage = usage.filter(col(column) == filter_value)
    group_key = (
        floor_time(GROUP_BY_COLUMNS[group], DAY)
        if group == "day"
        else col(GROUP_BY_COLUMNS[group])
    )
    return usage.groupBy(group_key.alias("group_key")).agg(
        *sums("input_tokens", "output_tokens"),
        expr("coalesce(sum(cached_read_tokens), 0) AS cached_read_tokens"),
        expr(f"{_COST_OR_ZERO} AS cost_usd"),
        expr("count(DISTINCT model_id) AS models_count"),
        expr("min(window_start) AS earliest_window"),
        expr("max(window_end) AS latest_window"),
    )


def grand_total(group_totals: DataFrame) -> DataFrame:
    """Sum the result of ``usage_by`` into a single row, with zeros if it is empty."""
    return group_totals.selectExpr(
        "coalesce(sum(input_tokens), 0) AS input_tokens",
        "coalesce(sum(output_tokens), 0) AS output_tokens",
        f"{_COST_OR_ZERO} AS cost_usd",
    )


def with_grand_total(group_totals: DataFrame) -> DataFrame:
    """Sort groups by descending cost and append a grand total row with ``is_summary`` set."""
    detail_rows = group_totals.selectExpr("false AS is_summary", "*")
    total_row = grand_total(group_totals).selectExpr("true AS is_summary", "*")
    return union_all([detail_rows, total_row]).orderBy("is_summary", desc("cost_usd"))


def tokens_over_time(usage: DataFrame, interval: timedelta) -> DataFrame:
    """Sum tokens per source and time bucket, attributing each row to its starting bucket."""
    bucket = floor_time("window_start", interval).alias("bucket_start")
    return usage.groupBy(bucket, "source_system").agg(
        *sums("input_tokens", "output_tokens")
    )


def tokens_by_source(usage: DataFrame) -> DataFrame:
    """Sum input plus output tokens per source, skipping rows where either is null."""
    total = expr("sum(input_tokens + output_tokens) AS total_tokens")
    return usage.groupBy("source_system").agg(total)


def cache_hit_rates(usage: DataFrame, group_col: str) -> DataFrame:
    """Compute cache reads as a percentage of input tokens per ``group_col``.

    ``cache_hit_pct`` is rounded to two decimals; ``efficiency_pct`` is unrounded. Rows without
    cache data are excluded, because counting them as zeros would understate the rate.
    """
    totals = (
        usage.filter("cached_read_tokens IS NOT NULL")
        .groupBy(group_col)
        .agg(
            expr("sum(cached_read_tokens) AS cached_tokens"),
            expr("sum(input_tokens) AS total_input_tokens"),
        )
    )
    rate_template = "cast(cached_tokens AS {}) * 100 / nullif(total_input_tokens, 0)"
    return totals.selectExpr(
        group_col,
        f"cast({rate_template.format('decimal(19,0)')} AS decimal(24,2)) AS cache_hit_pct",
        "cached_tokens",
        "total_input_tokens",
        f"{rate_template.format('double')} AS efficiency_pct",
    )


def day_totals(usage: DataFrame) -> DataFrame:
    """Sum one day's usage per source and provider, rounding cost to four decimals."""
    return usage.groupBy("source_system", "provider").agg(
        expr("sum(input_tokens) AS input_tokens_24h"),
        expr("sum(output_tokens) AS output_tokens_24h"),
        expr("coalesce(sum(cached_read_tokens), 0) AS cached_read_24h"),
        expr(f"cast({_COST_OR_ZERO} AS decimal(20,4)) AS cost_usd_24h"),
    )


def source_totals(usage: DataFrame) -> DataFrame:
    """Compute row counts and control totals per source for comparing two table snapshots."""
    return usage.groupBy("source_system").agg(
        expr("count(*) AS row_count"),
        expr("count_if(user_id IS NULL) AS org_rows"),
        *sums(*_TOKEN_COLUMNS, "cost_usd"),
    )


def daily_summary(usage: DataFrame) -> DataFrame:
    """Aggregate row count, distinct models, tokens and cost per day, source and provider."""
    day = utc_date("window_start").alias("usage_date")
    return usage.groupBy(day, "source_system", "provider").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT model_id) AS models_count"),
        *sums(*_TOKEN_COLUMNS, "cost_usd"),
    )


def grain_rollup(usage: DataFrame) -> DataFrame:
    """Roll up usage by hour, day and month, each from rows of the same or a finer grain.

    Each total takes the least reliable measurement basis among its rows. Usage is pre-aggregated
    across users before it is exploded into the three grains.
    """
    metric_cols = (*_TOKEN_COLUMNS, "cached_write_tokens", "cost_usd")
    hour = floor_time("window_start", HOUR).alias("hour")
    hourly = usage.groupBy(
        hour, "granularity", "source_system", "provider", "model_id"
    ).agg(
        expr("count(*) AS row_count"),
        expr(
            f"max(array_position(array{MEASUREMENT_BASES}, measurement_basis)) AS weakness"
        ),
        *sums(*metric_cols),
    )
    period_starts = create_map(
        lit("hour"),
        expr("IF(granularity IN ('15min', 'hour'), hour, NULL)"),
        lit("day"),
        when(expr("granularity <> 'month'"), floor_time("hour", DAY)),
        lit("month"),
        utc_midnight(trunc(utc_date("hour"), "month")),
    )
    return (
        hourly.select("*", explode(period_starts).alias("grain", "period_start"))
        .filter("period_start IS NOT NULL")
        .groupBy("grain", "period_start", "source_system", "provider")
        .agg(
            expr(
                f"array{MEASUREMENT_BASES}[int(max(weakness)) - 1] AS measurement_basis"
            ),
            *sums("row_count"),
            expr("count(DISTINCT model_id) AS models_count"),
            *sums(*metric_cols),
        )
        .withColumn("cost_usd", expr("cast(cost_usd AS decimal(22,6))"))
    )
