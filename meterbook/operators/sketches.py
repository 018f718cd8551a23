"""Approximate distinct counts and quantiles using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, hll_sketch_agg, lit, percentile_approx

from meterbook.functions.clock import utc_date

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50_tokens": 0.5, "p95_tokens": 0.95, "p99_tokens": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_sketches(usage: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of model and user ids per source and day."""
    return usage.groupBy(
        "source_system", utc_date("window_start").alias("usage_date")
    ).agg(
        expr("count(*) AS row_count"),
        _hll_sketch_agg("model_id").alias("models"),
        _hll_sketch_agg("user_id").alias("users"),
    )


def estimate_distinct_counts(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge any subset of ``daily_sketches`` into distinct count estimates per ``group_cols``."""
    return sketches.groupBy(*group_cols).agg(
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(models)) AS approx_models"),
        expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
    )


def request_size_quantiles(spans: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 and the maximum tokens per request for each model."""
    request_size = expr(
        "IF(input_tokens + output_tokens > 0, input_tokens + output_tokens, NULL)"
    )
    quantiles = percentile_approx("size", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        spans.withColumn("size", request_size)
        .groupBy("model")
        .agg(
            expr("count(size) AS spans"),
            quantiles.alias("quantiles"),
            expr("max(size) AS max_tokens"),
        )
        .filter("spans > 0")
        .selectExpr(
            "model",
            "spans",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
            "max_tokens",
        )
    )


def _hll_sketch_agg(column: str) -> Column:
    # Add a prefix so that empty strings are counted; the sketch would otherwise ignore them.
    return hll_sketch_agg(concat(lit("="), column), _SKETCH_BITS)
