"""Vendor API reports with daily buckets of per-model usage and billed cost."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from meterbook.functions.clock import DAY, TimeRange, floor_time
from meterbook.functions.models import UNKNOWN
from meterbook.functions.numbers import has_activity, to_cost
from meterbook.functions.text import first_non_empty, is_json, parse_json
from meterbook.operators.frames import latest_per_key
from meterbook.schema import ANTHROPIC_API, EXACT, OPENAI_API
from meterbook.sources.base import Capabilities, Reader, Source
from meterbook.sources.fetches import build_pull_rejection, get_failure_reason

# Parse counts as decimals to also accept whole numbers formatted as 12.0 or 1e3.
_COUNT_TYPE = "decimal(30,0)"
_BILLED_ITEM_KEY = ("pull_id", "user_id", "bucket_start", "model")
# Sum costs as decimals so that rounding doesn't depend on row order. The sum is null if any line
# item overflows the decimal type.
_EXACT_COST_EXPR = "try_cast(coalesce(result.cost, 0) AS decimal(38,18))"
_BILLED_SUM_EXPR = (
    f"IF(count({_EXACT_COST_EXPR}) = count(*), try_sum({_EXACT_COST_EXPR}), NULL)"
)


def pull_failure() -> Column:
    """Return the failure reason for a vendor pull, or null if it succeeded."""
    return get_failure_reason(is_json("usage_body") & is_json("cost_body"))


class VendorReports(Source):
    """Base class for vendor report sources.

    A day in progress is fetched repeatedly, and the latest fetch takes precedence.
    """

    provider: str
    bounds_schema: str
    counts_schema: str

    @abstractmethod
    def bounds(self) -> tuple[Column, Column]:
        """Return a bucket's start and end timestamps from the ``bounds_schema`` fields."""

    @abstractmethod
    def token_counts(self) -> dict[str, Column]:
        """Return the token count columns for a usage ``result``."""

    def inputs(self, read: Reader) -> DataFrame:
        return read("vendor_pulls").filter(col("source_system") == self.source_system)

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        """Filter to pulls with a day-aligned range within the days that the window overlaps."""
        start = col("range_start")
        end = col("range_end")
        is_day_aligned = (start == floor_time(start, DAY)) & (
            end == floor_time(end, DAY)
        )
        day_range = window.widened(DAY)
        return inputs.filter(
            is_day_aligned
            & (start >= day_range.start)
            & (end <= day_range.end)
            & (start < end)
        )

    def parse(self, inputs: DataFrame) -> DataFrame:
        """Parse each pull into one row with ``usage`` and ``costs`` buckets, or a ``rejection``."""
        reports = {
            "usage": parse_json("usage_body", self._report_schema(self.counts_schema)),
            "costs": parse_json("cost_body", self._report_schema("cost double")),
        }
        failure_reason = get_failure_reason(
            expr("usage IS NOT NULL AND costs IS NOT NULL")
        )
        is_successful = failure_reason.isNull()
        return inputs.withColumns(reports).select(
            "pull_id",
            "user_id",
            col("fetched_at").alias("arrived_at"),
            *(
                when(is_successful, expr(f"{name}.value.data")).alias(name)
                for name in reports
            ),
            build_pull_rejection(failure_reason, ["usage_body", "cost_body"]).alias(
                "rejection"
            ),
        )

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        join_keys = ["pull_id", "bucket_start", "model"]
        usage_df = self._results(records, "usage").withColumns(self.token_counts())
        grouped_costs = self._results(records, "costs").groupBy(*join_keys)
        billed_df = grouped_costs.agg(
            nullif(to_cost(expr(_BILLED_SUM_EXPR)), lit(0)).alias("cost_usd")
        )
        return (
            usage_df.filter(has_activity())
            .join(billed_df, join_keys, "left")
            .withColumns({"provider": lit(self.provider), "model_id": col("model")})
            .withColumnsRenamed(
                {
                    "pull_id": "input_id",
                    "bucket_start": "window_start",
                    "bucket_end": "window_end",
                }
            )
        )

    def billed_items(self, records: DataFrame) -> DataFrame:
        """Return the cost per user, bucket and model from the latest pull that billed it.

        ``has_usage`` indicates whether that pull also reported usage for the item.
        """
        all_buckets = concat(
            _normalize_buckets("costs", is_billed=True),
            _normalize_buckets("usage", is_billed=False),
        )
        line_items_df = self._results(records.withColumn("lines", all_buckets), "lines")
        pull_totals_df = line_items_df.groupBy(*_BILLED_ITEM_KEY).agg(
            expr("count_if(result.is_billed) AS cost_lines"),
            expr(f"try_cast({_BILLED_SUM_EXPR} AS decimal(22,6)) AS cost_usd"),
            expr("any(NOT result.is_billed) AS has_usage"),
        )
        billed_df = pull_totals_df.filter("cost_lines > 0")
        latest_df = latest_per_key(
            billed_df, ["user_id", "bucket_start", "model"], ["pull_id"]
        )
        return latest_df.withColumn("source_system", lit(self.source_system))

    def _report_schema(self, result_fields: str) -> str:
        results_ddl = f"results array<struct<model string, {result_fields}>>"
        return f"data array<struct<{self.bounds_schema}, {results_ddl}>>"

    def _results(self, records: DataFrame, report_col: str) -> DataFrame:
        """Explode a report into one row per result, with ``record_no`` in response body order."""
        start, end = self.bounds()
        buckets_df = records.selectExpr(
            "pull_id",
            "user_id",
            "arrived_at",
            f"posexplode_outer({report_col}) AS (bucket_no, bucket)",
        )
        results_df = buckets_df.withColumns(
            {"bucket_start": start, "bucket_end": end}
        ).selectExpr(
            "* EXCEPT (bucket)", "posexplode(bucket.results) AS (result_no, result)"
        )
        return results_df.withColumns(
            {
                "model": first_non_empty("result.model", default=UNKNOWN),
                "record_no": expr("shiftleft(bigint(bucket_no), 32) + result_no"),
            }
        )


class OpenAiReports(VendorReports):
    """OpenAI reports, with bucket bounds in epoch seconds.

    Cached tokens are included in the input count and not reported separately.
    """

    source_system = OPENAI_API
    provider = "openai"
    capabilities = Capabilities("day", EXACT)
    bounds_schema = "start_time decimal(18,6), end_time decimal(18,6)"
    counts_schema = f"input_tokens {_COUNT_TYPE}, output_tokens {_COUNT_TYPE}"

    def bounds(self) -> tuple[Column, Column]:
        return timestamp_seconds("bucket.start_time"), timestamp_seconds(
            "bucket.end_time"
        )

    def token_counts(self) -> dict[str, Column]:
        return {
            "input_tokens": _sum_result_fields("input_tokens"),
            "output_tokens": _sum_result_fields("output_tokens"),
        }


class AnthropicReports(VendorReports):
    """Anthropic reports, with bucket bounds as ISO 8601 strings that include a time zone.

    Input tokens are split into uncached, cache read and cache write counts.
    """

    source_system = ANTHROPIC_API
    provider = "anthropic"
    capabilities = Capabilities(
        "day", EXACT, reports_cache_reads=True, reports_cache_writes=True
    )
    bounds_schema = (
        "start_time string, starting_at string, end_time string, ending_at string"
    )
    counts_schema = f"""
        uncached_input_tokens {_COUNT_TYPE}, cache_read_input_tokens {_COUNT_TYPE}, output_tokens {_COUNT_TYPE},
        cache_creation struct<
            ephemeral_5m_input_tokens {_COUNT_TYPE}, ephemeral_1h_input_tokens {_COUNT_TYPE}>"""

    def bounds(self) -> tuple[Column, Column]:
        return (
            expr(
                "try_cast(coalesce(bucket.start_time, bucket.starting_at) AS timestamp)"
            ),
            expr("try_cast(coalesce(bucket.end_time, bucket.ending_at) AS timestamp)"),
        )

    def token_counts(self) -> dict[str, Column]:
        cache_read_field = "cache_read_input_tokens"
        cache_write_fields = [
            f"cache_creation.ephemeral_{ttl}_input_tokens" for ttl in ("5m", "1h")
        ]
        return {
            "input_tokens": _sum_result_fields(
                "uncached_input_tokens", cache_read_field, *cache_write_fields
            ),
            "output_tokens": _sum_result_fields("output_tokens"),
            "cached_read_tokens": _sum_result_fields(cache_read_field),
            "cached_write_tokens": _sum_result_fields(*cache_write_fields),
        }


def _normalize_buckets(report_col: str, is_billed: bool) -> Column:
    """Convert usage or cost buckets to a common schema so that both can be read in one pass."""

    def normalize_result(result: Column) -> Column:
        cost = result["cost"] if is_billed else lit(0.0)
        fields = {"model": result["model"], "cost": cost, "is_billed": lit(is_billed)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def normalize_bucket(bucket: Column) -> Column:
        return bucket.withField(
            "results", transform(bucket["results"], normalize_result)
        )

    return coalesce(transform(report_col, normalize_bucket), array())


def _sum_result_fields(*fields: str) -> Column:
    return expr(" + ".join(f"coalesce(result.{field}, 0)" for field in fields))
