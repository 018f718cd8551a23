"""Proxy usage from metrics server query responses that report token counter increases."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, when

from meterbook.functions.clock import HOUR, TimeRange, floor_time, shift
from meterbook.functions.models import infer_provider_from_routing
from meterbook.functions.numbers import has_activity, parse_number
from meterbook.functions.text import parse_json
from meterbook.operators.counters import TOKEN_METRICS, token_totals
from meterbook.operators.frames import filter_without_pushdown
from meterbook.operators.pricing import list_cost, with_prices
from meterbook.schema import EXACT, PROXY, WINDOW_LENGTHS
from meterbook.sources.base import Capabilities, Reader, Source
from meterbook.sources.fetches import build_pull_rejection, get_failure_reason

# Instant queries return one (timestamp, value) pair per series; range queries return a list.
_RESPONSE_SCHEMA = """status string, data struct<result array<struct<
    metric struct<model string, model_id string>,
    value array<string>,
    `values` array<array<string>>
>>>"""
_BODY_COLUMNS = {kind: f"{kind}_body" for kind in TOKEN_METRICS}


def get_pull_failure_reason() -> Column:
    """Return a metric pull's failure reason, or null. Parses only the status, not the results."""
    return _get_response_failure_reason(
        [parse_json(body, "status string") for body in _BODY_COLUMNS.values()]
    )


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse each pull into an ``answers`` map keyed by token kind, or a ``rejection`` on failure."""
    parsed_df = pulls.withColumns(
        {
            kind: parse_json(body, _RESPONSE_SCHEMA)
            for kind, body in _BODY_COLUMNS.items()
        }
    )
    reason = _get_response_failure_reason([col(kind) for kind in _BODY_COLUMNS])
    map_entries = ", ".join(
        f"'{kind}', {kind}.value.data.result" for kind in _BODY_COLUMNS
    )
    return parsed_df.select(
        "pull_id",
        "user_id",
        "range_end",
        col("fetched_at").alias("arrived_at"),
        when(reason.isNull(), expr(f"map({map_entries})")).alias("answers"),
        build_pull_rejection(reason, list(_BODY_COLUMNS.values())).alias("rejection"),
    )


def extract_response_points(parsed_df: DataFrame) -> DataFrame:
    """Return one row per finite value, numbered in response order, with negatives clamped to 0."""
    # Outer explodes stop Spark from inferring a filter that would parse every body again.
    pull_columns = ("pull_id", "user_id", "range_end", "arrived_at")
    series = parsed_df.selectExpr(
        *pull_columns, "explode_outer(answers) AS (token_kind, results)"
    ).selectExpr(
        *pull_columns,
        "token_kind",
        "posexplode_outer(results) AS (series_index, result)",
    )
    points = series.selectExpr(
        *pull_columns,
        "token_kind",
        "series_index + 1 AS series_no",
        "coalesce(result.metric.model, '') AS model",
        "coalesce(result.metric.model_id, '') AS model_id",
        "posexplode(coalesce(result.`values`, array(result.value))) AS (point_index, pair)",
    )
    numeric_points = points.withColumn("number", parse_number(get("pair", 1)))
    return filter_without_pushdown(numeric_points, "number IS NOT NULL").selectExpr(
        *pull_columns,
        "token_kind",
        "series_no",
        "point_index + 1 AS point_no",
        "model",
        "model_id",
        "timestamp_seconds(try_cast(pair[0] AS decimal(18,6))) AS point_ts",
        "greatest(0D, number) AS tokens",
    )


def price_proxy_usage(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the provider and the cost at list price to per-model token totals."""
    provider = infer_provider_from_routing(col("model"), col("model_id"))
    return with_prices(totals, prices).withColumns(
        {"provider": provider, "cost_usd": list_cost()}
    )


class ProxyPulls(Source):
    """Proxy usage for one query kind. If several pulls cover a window, the latest is used."""

    source_system = PROXY
    query_kind: str
    window_end_column: str

    def __init__(self, read: Reader) -> None:
        self._read = read

    @property
    def feed(self) -> str:
        return f"{PROXY}_{self.query_kind}"

    def inputs(self, read: Reader) -> DataFrame:
        return read("metric_pulls").filter(col("query_kind") == self.query_kind)

    def parse(self, inputs: DataFrame) -> DataFrame:
        return parse_pulls(inputs)

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        window_length = WINDOW_LENGTHS[self.capabilities.granularity]
        totals = (
            extract_response_points(records)
            .withColumnsRenamed(
                {"pull_id": "input_id", self.window_end_column: "window_end"}
            )
            .groupBy(
                "input_id", "arrived_at", "user_id", "model", "model_id", "window_end"
            )
            .agg(*token_totals("tokens"))
            .filter(has_activity())
            .withColumn("window_start", shift("window_end", -window_length))
        )
        return price_proxy_usage(totals, self._read("model_prices"))


class HourlyProxyPulls(ProxyPulls):
    """Usage from instant queries, each covering the hour that ends at ``range_end``."""

    query_kind = "instant"
    window_end_column = "range_end"
    capabilities = Capabilities("hour", EXACT, reports_cache_reads=True)

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        end = col("range_end")
        is_hour_aligned = floor_time(end, HOUR) == end
        return inputs.filter(
            (end > window.start) & (end <= window.end) & is_hour_aligned
        )


class RangeProxyPulls(ProxyPulls):
    """Usage from range queries, where each point covers the 15 minutes ending at its timestamp."""

    query_kind = "range"
    window_end_column = "point_ts"
    capabilities = Capabilities("15min", EXACT, reports_cache_reads=True)

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        overlaps_window = (col("range_end") > window.start) & (
            col("range_start") < window.end
        )
        return inputs.filter(overlaps_window)


def _get_response_failure_reason(responses: list[Column]) -> Column:
    success_checks = (
        response["value"]["status"] == "success" for response in responses
    )
    return get_failure_reason(reduce(and_, success_checks))
