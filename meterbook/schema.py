"""Schemas, keys and allowed values for the usage fact table and the landed inputs."""

from collections.abc import Mapping

from meterbook.functions.clock import DAY, HOUR, QUARTER_HOUR


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


EXACT = "exact"
PROVIDER_AGGREGATE = "provider_aggregate"
DERIVED_ESTIMATE = "derived_estimate"
MEASURED_BASES = (EXACT, PROVIDER_AGGREGATE)
# Ordered from most to least reliable.
MEASUREMENT_BASES = (*MEASURED_BASES, DERIVED_ESTIMATE)

WINDOW_LENGTHS = {"15min": QUARTER_HOUR, "hour": HOUR, "day": DAY}
GRANULARITIES = (*WINDOW_LENGTHS, "month")

PROXY = "litellm"
OPENAI_API = "openai_api"
ANTHROPIC_API = "anthropic_api"
COPILOT = "copilot"
SUBSCRIPTION = "subscription"
MANUAL = "manual"
VENDOR_APIS = (OPENAI_API, ANTHROPIC_API)
BUILT_IN_SOURCES = (PROXY, *VENDOR_APIS, COPILOT, SUBSCRIPTION, MANUAL)
HEARTBEAT = "__heartbeat__"

# A null cache count means "not reported" and a null cost "no price"; neither is the same as 0.
USAGE_TYPES = {
    "source_system": "string",
    "provider": "string",
    "model": "string",
    "model_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "granularity": "string",
    "measurement_basis": "string",
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "cached_read_tokens": "bigint",
    "cached_write_tokens": "bigint",
    "cost_usd": "decimal(12,6)",
    "user_id": "string",
}
USAGE_COLUMNS = tuple(USAGE_TYPES)
# A null user_id denotes organisation-level usage, so key comparisons must be null-safe.
USAGE_KEY = ("source_system", "model_id", "window_start", "window_end", "user_id")
USAGE_VALUES = tuple(name for name in USAGE_COLUMNS if name not in USAGE_KEY)

FACT_TYPES = {**USAGE_TYPES, "created_at": "timestamp", "updated_at": "timestamp"}
FACT_COLUMNS = tuple(FACT_TYPES)
# Stored rows add a surrogate id and lineage columns: inserting feed, last updating feed, input id.
STORED_FACT_TYPES = {
    "id": "bigint",
    **FACT_TYPES,
    "created_by": "string",
    "updated_by": "string",
    "input_id": "bigint",
}

STATUS_TYPES = {
    "source_system": "string",
    "status": "string",
    "threshold_seconds": "int",
    "stale_seconds": "bigint",
    "last_ingest_at": "timestamp",
    "last_check_at": "timestamp",
    "message": "string",
    "checked_by": "string",
}

LANDED_SCHEMAS = {
    "counter_samples": """
        metric string, user_id string, label_set map<string,string>, ts timestamp,
        raw_value string, landed_at timestamp""",
    "metric_pulls": """
        pull_id bigint, user_id string, query_kind string, range_start timestamp,
        range_end timestamp, fetched_at timestamp, http_status int, input_body string,
        output_body string, cached_body string""",
    "vendor_pulls": """
        pull_id bigint, source_system string, user_id string, range_start timestamp,
        range_end timestamp, fetched_at timestamp, http_status int, usage_body string,
        cost_body string""",
    "copilot_reports": """
        report_id bigint, org string, report_day date, run_at timestamp, http_status int,
        report_body string, download_body string""",
    "manual_files": """
        file_id bigint, user_id string, source_path string, source_format string,
        uploaded_at timestamp, file_text string""",
    "trace_spans": """
        span_id string, trace_id string, user_id string, span_name string, started_at timestamp,
        model string, input_tokens bigint, output_tokens bigint, cached_tokens bigint,
        reasoning_tokens bigint, attributes_json string""",
    "subscription_plans": """
        plan_id bigint, user_id string, plan_name string, enabled boolean, provider string,
        plan_title string, monthly_cost_usd decimal(8,2), billing_day int""",
    "model_prices": """
        model string, input_per_million decimal(10,4), output_per_million decimal(10,4),
        cache_read_per_million decimal(10,4)""",
    "token_usage": f"id bigint, {to_ddl(FACT_TYPES)}",
    "usage_writes": f"write_id bigint, batch_id bigint, written_at timestamp, {to_ddl(USAGE_TYPES)}",
    "rollup_watermark": """
        source_system string, user_id string, last_processed_end timestamp, updated_at timestamp,
        notes string""",
    "watchdog_status": to_ddl(STATUS_TYPES),
}
