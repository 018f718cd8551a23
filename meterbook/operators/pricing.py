"""Cost calculations based on the price list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterbook.functions.clock import utc_date
from meterbook.functions.numbers import sum_input_output_tokens

_RATE_COLUMNS = {
    "input_tokens": "input_per_million",
    "output_tokens": "output_per_million",
    "cached_read_tokens": "cache_read_per_million",
}


def with_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add a ``price`` struct looked up by model, falling back to model id; null if unmatched."""
    price_struct = f"struct(model, {', '.join(_RATE_COLUMNS.values())})"
    by_name = prices.selectExpr("model", f"{price_struct} AS name_price")
    by_id = prices.selectExpr("model AS model_id", f"{price_struct} AS id_price")
    return (
        df.join(by_name, "model", "left")
        .join(by_id, "model_id", "left")
        .selectExpr(
            "* EXCEPT (name_price, id_price)", "coalesce(name_price, id_price) AS price"
        )
    )


def list_cost() -> Column:
    """Compute a row's cost from its ``price``, rounded once; null if it is 0 or overflows.

    Cache reads are charged in addition to the full input token count.
    """
    charges = " + ".join(
        f"coalesce({token_col} * price.{rate_col}, 0)"
        for token_col, rate_col in _RATE_COLUMNS.items()
    )
    return expr(f"nullif({_divide_by_million(charges, 'decimal(12,6)')}, 0)")


def reprice(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute each row's cost at current list prices and compare it with the stored cost."""
    priced = with_prices(usage, prices).withColumn("list_cost_usd", list_cost())
    return priced.selectExpr(
        "id",
        "price.model AS price_key",
        "list_cost_usd",
        "cost_usd AS stored_cost_usd",
        "list_cost_usd - cost_usd AS difference_usd",
    )


def find_unpriced_models(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Find models with token usage that has neither a cost nor a price list entry."""
    usage_without_cost = usage.filter(
        "cost_usd IS NULL AND (input_tokens > 0 OR output_tokens > 0)"
    )
    return (
        with_prices(usage_without_cost, prices)
        .filter("price IS NULL")
        .groupBy("source_system", "provider", "model")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT model_id) AS model_ids"),
            expr("count(DISTINCT user_id) AS user_count"),
            F.sum(sum_input_output_tokens()).alias("total_tokens"),
            expr("max(window_end) AS last_window_end"),
        )
    )


def cache_savings(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily savings per model from cache reads, relative to the uncached input rate."""
    discount = "(price.input_per_million - price.cache_read_per_million)"
    savings = _divide_by_million(
        f"sum(cached_read_tokens * {discount})", "decimal(22,6)"
    )
    return (
        with_prices(usage.filter("cached_read_tokens IS NOT NULL"), prices)
        .groupBy(utc_date("window_start").alias("usage_date"), "provider", "model")
        .agg(
            expr("sum(cached_read_tokens) AS cached_read_tokens"),
            expr("coalesce(sum(input_tokens), 0) AS input_tokens"),
            expr(f"count({discount}) AS priced_rows"),
            expr(f"{savings} AS savings_usd"),
        )
    )


def _divide_by_million(amount: str, result_type: str) -> str:
    """Build SQL that divides ``amount`` by one million, rounded half up to six decimals.

    Rounding comes first, because a decimal division would round a second time.
    """
    return f"try_cast(try_cast({amount} AS decimal(22,0)) * 0.000001 AS {result_type})"
