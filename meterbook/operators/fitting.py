"""Fit thousands of small least-squares models in parallel.

Each model has two or three coefficients, so training only needs one aggregation of sums of products
per group. The normal equations are then solved in closed form.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, weekday

from meterbook.functions.clock import DAY, TimeRange, to_utc_date, utc_date
from meterbook.operators.frames import filter_without_pushdown
from meterbook.operators.ordered import salted_join
from meterbook.schema import PROVIDER_AGGREGATE, SUBSCRIPTION, VENDOR_APIS

MIN_TRAINING_ROWS = 10
# At this level of collinearity, input and output rates can't be estimated separately.
_COLLINEARITY_THRESHOLD = 0.9999
# Grouping sets for cost rates, in fallback order. Each row uses the first with matching rates.
_RATE_LEVELS = (("model", "source_system"), ("model",), ("provider",), ())
_RATE_KEYS = ("provider", "model", "source_system")
_SATURDAY = 5

_IS_WELL_CONDITIONED = f"xy * xy < {_COLLINEARITY_THRESHOLD}D * xx * yy"
_X_RATE = "(xz * yy - yz * xy) / (xx * yy - xy * xy)"
_Y_RATE = "(yz * xx - xz * xy) / (xx * yy - xy * xy)"


def fit_billed_prices(usage: DataFrame) -> DataFrame:
    """Fit input and output prices per million tokens to vendor-billed costs."""
    billed = usage.filter(f"source_system IN {VENDOR_APIS}").selectExpr(
        "source_system",
        "model",
        "input_tokens / 1e6 AS x",
        "output_tokens / 1e6 AS y",
        "double(cost_usd) AS z",
    )
    moments = billed.dropna().groupBy("source_system", "model").agg(*_moment_sums())
    return moments.filter(f"training_rows >= {MIN_TRAINING_ROWS}").selectExpr(
        "source_system",
        "model",
        "training_rows",
        f"IF({_IS_WELL_CONDITIONED}, {_X_RATE}, NULL) AS input_per_million",
        f"IF({_IS_WELL_CONDITIONED}, {_Y_RATE}, NULL) AS output_per_million",
    )


def tokens_per_line(records: DataFrame, fixed_output_per_line: int) -> DataFrame:
    """Fit tokens per accepted line by model and report the fixed rule's mean absolute error."""
    training_filter = (
        f"measurement_basis = '{PROVIDER_AGGREGATE}' AND lines_accepted > 0"
    )
    return (
        filter_without_pushdown(records, training_filter)
        .withColumn("lines", expr("double(lines_accepted)"))
        .groupBy("model")
        .agg(
            expr("count(*) AS training_records"),
            expr("sum(lines * input_tokens) / sum(lines * lines) AS input_per_line"),
            expr("sum(lines * output_tokens) / sum(lines * lines) AS output_per_line"),
            expr(
                f"avg(abs(output_tokens - {fixed_output_per_line} * lines)) AS fixed_rule_error"
            ),
        )
    )


def is_estimable() -> Column:
    """Check whether a row's token counts are valid for training or cost estimation."""
    return expr(
        "input_tokens >= 0 AND output_tokens >= 0 AND input_tokens + output_tokens > 0"
    )


def train_cost_rates(usage: DataFrame) -> DataFrame:
    """Fit input and output rates per model and source, per model, per provider and overall.

    Rows are normalised to a million tokens each so that a few large rows don't dominate the fit.
    If the rates can't be estimated separately or either is negative, both fall back to the mean.
    """
    total_tokens = "double(input_tokens + output_tokens)"
    scaled = usage.filter(is_estimable() & expr("cost_usd > 0")).selectExpr(
        *_RATE_KEYS,
        f"input_tokens / {total_tokens} AS x",
        f"output_tokens / {total_tokens} AS y",
        f"1e6 * double(cost_usd) / {total_tokens} AS z",
    )
    moments = scaled.groupingSets(_RATE_LEVELS, *_RATE_KEYS).agg(
        *_moment_sums(), expr("avg(z) AS mean_rate")
    )
    is_valid_fit = f"""CASE WHEN training_rows >= {MIN_TRAINING_ROWS} AND {_IS_WELL_CONDITIONED}
        THEN least({_X_RATE}, {_Y_RATE}) >= 0 END"""
    eligible = moments.filter(
        f"source_system IS NULL OR training_rows >= {MIN_TRAINING_ROWS}"
    )
    return eligible.selectExpr(
        *_RATE_KEYS,
        "training_rows",
        f"IF({is_valid_fit}, {_X_RATE}, mean_rate) AS input_per_million",
        f"IF({is_valid_fit}, {_Y_RATE}, mean_rate) AS output_per_million",
    )


def with_estimated_cost(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``estimated_cost_usd`` using the most specific matching ``rates``, or 0 if none exist."""
    rate_candidates, joined = [], usage
    for index, level in enumerate(_RATE_LEVELS):
        is_level = " AND ".join(
            f"isnotnull({key}) = {key in level}" for key in _RATE_KEYS
        )
        level_rates = rates.filter(is_level).selectExpr(
            *level, f"struct(input_per_million, output_per_million) AS rates_{index}"
        )
        if level:
            joined = salted_join(joined, level_rates, level, ["id"], "left", like=usage)
        rate_candidates.append(col(f"rates_{index}") if level else level_rates.scalar())
    cost_sql = "input_tokens * rates.input_per_million + output_tokens * rates.output_per_million"
    return joined.withColumn("rates", coalesce(*rate_candidates)).selectExpr(
        "*", f"coalesce(({cost_sql}) / 1e6, 0D) AS estimated_cost_usd"
    )


def forecast_daily_cost(
    usage: DataFrame, history: TimeRange, horizon: timedelta
) -> DataFrame:
    """Forecast daily metered cost per provider over ``horizon`` from a trend and weekend effect.

    All providers share one design matrix, with days that have no rows treated as zero cost. Each
    forecast is therefore a linear combination of three sums of a provider's costs, with weights
    that depend only on the calendar.
    """
    start_date = to_utc_date(history.start)
    history_days = (history.end - history.start) // DAY
    if history_days < 1:
        raise ValueError("a forecast needs at least one whole day of history")
    calendar = [start_date + n * DAY for n in range(history_days + horizon // DAY)]
    design = np.array(
        [_calendar_features(day, start_date) for day in calendar], dtype=float
    )
    weights = design[history_days:] @ np.linalg.pinv(
        design[:history_days].T @ design[:history_days]
    )

    metered = usage.filter(
        history.holds("window_start") & (col("source_system") != SUBSCRIPTION)
    )
    day = utc_date("window_start")
    cost = col("cost_usd")
    sums = (
        metered.filter(cost.isNotNull())
        .groupBy("provider")
        .agg(
            F.sum(cost).alias("level"),
            F.sum(cost * datediff(day, lit(start_date))).alias("trend"),
            F.sum(cost * (weekday(day) >= _SATURDAY).cast("int")).alias("weekend"),
        )
    )
    forecasts = ", ".join(
        f"DATE '{forecast_date}', {a}D * level + {b}D * trend + {c}D * weekend"
        for forecast_date, (a, b, c) in zip(
            calendar[history_days:], weights.tolist(), strict=True
        )
    )
    return sums.selectExpr(
        "*", f"explode(map({forecasts})) AS (forecast_date, fitted)"
    ).selectExpr(
        "provider",
        "forecast_date",
        "greatest(0D, fitted) AS forecast_cost_usd",
        f"double(level) / {history_days} AS mean_daily_cost_usd",
    )


def _calendar_features(day: date, start_date: date) -> tuple[int, int, bool]:
    return 1, (day - start_date).days, day.weekday() >= _SATURDAY


def _moment_sums() -> list[Column]:
    """Build the row count and sums of products needed to fit ``z = a * x + b * y``."""
    products = [
        expr(f"sum({a} * {b}) AS {a}{b}") for a, b in ("xx", "xy", "yy", "xz", "yz")
    ]
    return [expr("count(*) AS training_rows"), *products]
