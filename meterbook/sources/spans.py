"""Trace spans from editor chat sessions, aggregated by hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from meterbook.functions.clock import HOUR, TimeRange, floor_time, shift
from meterbook.functions.models import UNKNOWN
from meterbook.functions.numbers import has_activity
from meterbook.functions.text import first_non_empty, parse_json
from meterbook.schema import EXACT
from meterbook.sources.base import Capabilities, Reader, Source

SPAN_SCHEMA = """
    span_id string, user_id string, model string, window_start timestamp, input_tokens bigint,
    output_tokens bigint, cached_tokens bigint"""

# Maps columns in the current schema to their JSON attribute keys in the legacy schema.
_ATTRIBUTE_KEYS = {
    "model": "gen_ai.request.model",
    "input_tokens": "gen_ai.usage.prompt_tokens",
    "output_tokens": "gen_ai.usage.completion_tokens",
}


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Normalize spans to ``SPAN_SCHEMA`` and drop duplicates.

    Missing column values fall back to the JSON attributes. These are parsed before deduplication
    to avoid shuffling the large JSON payload.
    """
    schema = ", ".join(f"`{key}` string" for key in _ATTRIBUTE_KEYS.values())
    is_incomplete = expr(
        "input_tokens IS NULL OR output_tokens IS NULL OR coalesce(model, '') = ''"
    )
    attributes = when(is_incomplete, parse_json("attributes_json", schema)["value"])
    model = first_non_empty(
        "model", f"attributes.`{_ATTRIBUTE_KEYS['model']}`", default=UNKNOWN
    )
    return (
        spans.withColumn("attributes", attributes)
        .select(
            "span_id",
            "user_id",
            model.alias("model"),
            floor_time("started_at", HOUR).alias("window_start"),
            _extract_token_count("input_tokens"),
            _extract_token_count("output_tokens"),
            "cached_tokens",
        )
        .distinct()
    )


def hourly_totals(spans: DataFrame) -> DataFrame:
    """Count deduplicated spans and sum their tokens per user, model and hour."""
    return spans.groupBy("user_id", "model", "window_start").agg(
        expr("count(*) AS spans"),
        expr("sum(input_tokens) AS input_tokens"),
        expr("sum(output_tokens) AS output_tokens"),
        expr("sum(cached_tokens) AS cached_read_tokens"),
    )


class TraceSpans(Source):
    """Source of exact hourly usage without cost data. Not part of the default collection cycle."""

    source_system = "copilot_otel"
    capabilities = Capabilities("hour", EXACT, reports_cache_reads=True)

    def inputs(self, read: Reader) -> DataFrame:
        return read("trace_spans")

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        return inputs.filter(window.widened(HOUR).holds("started_at"))

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        active_df = hourly_totals(deduplicate_spans(records)).filter(has_activity())
        return active_df.withColumns(
            {
                "provider": lit("github"),
                "model_id": col("model"),
                "window_end": shift("window_start", HOUR),
            }
        )


def _extract_token_count(column: str) -> Column:
    """Return the column, falling back to its JSON attribute (integer or digit string), then 0."""
    key = f"`{_ATTRIBUTE_KEYS[column]}`"
    # JSON -5 and "-5" parse to the same string. Only the rare negative values are reparsed to
    # distinguish them.
    return expr(rf"""coalesce({column}, CASE
            WHEN attributes.{key} RLIKE r'\A[0-9]+\z' THEN try_cast(attributes.{key} AS bigint)
            WHEN startswith(attributes.{key}, '-')
                THEN from_json(attributes_json, '{key} bigint').{key}
            END, 0) AS {column}""")
