"""DuckDB reference queries for the jobs in ``plans.ingest``."""

from meterbook.plans.payloads_sql import (
    CHECKED_MANUAL_RECORDS,
    COPILOT_NORMALIZE_SQL,
    COPILOT_REPORTS,
    METRIC_RESPONSE_POINTS_SQL,
    VENDOR_BILLS,
    vendor_results,
)
from meterbook.plans.shared_sql import (
    HISTORY_START,
    HORIZON,
    as_json,
    floor_timestamp,
    proxy_usage,
    start_of_day,
    token_sums,
    upserted,
)

_NO_CACHE = "NULL::BIGINT AS cached_read_tokens, NULL::BIGINT AS cached_write_tokens"


def _proxy_pulls(
    query_kind: str, window_end: str, minutes: int, granularity: str
) -> str:
    totals = f"""(
        SELECT pull_id, fetched_at, p.user_id, model, model_id, {window_end} AS window_end,
            {window_end} - INTERVAL {minutes} MINUTE AS window_start, {token_sums("tokens")}
        FROM ({METRIC_RESPONSE_POINTS_SQL}) JOIN metric_pulls p USING (pull_id)
        WHERE query_kind = '{query_kind}' GROUP BY ALL)"""
    return proxy_usage(
        totals, granularity, "pull_id DESC, model DESC", "fetched_at AS arrived_at"
    )


def _vendor_usage(provider: str, token_columns: str) -> str:
    return f"""
    SELECT u.source_system, '{provider}' AS provider, model, model AS model_id,
        bucket_start AS window_start, bucket_end AS window_end, 'day' AS granularity,
        'exact' AS measurement_basis, {token_columns},
        TRY_CAST(nullif(billed, 0) AS DECIMAL(12, 6)) AS cost_usd, u.user_id,
        (SELECT fetched_at FROM vendor_pulls p WHERE p.pull_id = u.pull_id) AS arrived_at
    FROM {vendor_results("usage_body")} u
    LEFT JOIN {VENDOR_BILLS} USING (pull_id, bucket_start, model)
    WHERE u.source_system = '{provider}_api' AND (input_tokens <> 0 OR output_tokens <> 0)
    QUALIFY row_number() OVER (PARTITION BY u.user_id, model, bucket_start, bucket_end
        ORDER BY pull_id DESC, bucket_no DESC, result_no DESC) = 1
    """


def _count(*paths: str) -> str:
    return " + ".join(f"coalesce((result ->> '$.{path}')::BIGINT, 0)" for path in paths)


def _subscriptions(ending_after: str) -> str:
    def period_start(month: str) -> str:
        day = "greatest(coalesce(billing_day, 1), 1)"
        return start_of_day(
            f"({month})::DATE + (least({day}, day(last_day({month}))) - 1)::INT"
        )

    return f"""
    WITH plans AS (
        SELECT * FROM subscription_plans
        WHERE enabled AND monthly_cost_usd > 0 AND plan_name IS NOT NULL AND provider IS NOT NULL
        QUALIFY plan_id = max(plan_id) OVER (PARTITION BY user_id, plan_name)
    )
    SELECT 'subscription' AS source_system, provider,
        coalesce(nullif(plan_title, ''), plan_name) AS model,
        'subscription:' || plan_name AS model_id, {period_start("first_day")} AS window_start,
        {period_start("first_day + INTERVAL 1 MONTH")} AS window_end, 'month' AS granularity,
        'derived_estimate' AS measurement_basis, NULL::BIGINT AS input_tokens,
        NULL::BIGINT AS output_tokens, {_NO_CACHE}, monthly_cost_usd::DECIMAL(12, 6) AS cost_usd,
        user_id
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-11-01', DATE '2024-04-01', INTERVAL 1 MONTH))
            AS first_day
        FROM plans
    )
    WHERE window_end > {ending_after} AND window_start <= {HORIZON}
    """


def manual_rows(start_time: str) -> str:
    """Build the usage query for manual records dated in ``[start_time, HORIZON)``."""
    return f"""
    WITH dated AS (
        SELECT *, coalesce(given_date, given_start) AS record_date,
            coalesce(lower(granularity), 'day') AS grain,
            coalesce(model_id, model, 'unknown') AS named_id,
            {floor_timestamp("record_date", 1440)} AS day_start
        FROM {CHECKED_MANUAL_RECORDS}
        WHERE reason IS NULL AND record_date >= {start_time} AND record_date < {HORIZON}
    )
    SELECT 'manual' AS source_system, coalesce(provider, 'unknown') AS provider,
        coalesce(model, named_id) AS model, named_id AS model_id,
        CASE WHEN grain = 'hour' OR (grain <> 'day' AND given_end IS NOT NULL)
             THEN coalesce(given_start, day_start) ELSE day_start END AS window_start,
        coalesce(given_end, CASE WHEN grain = 'hour' THEN given_start + INTERVAL 1 HOUR END,
            day_start + INTERVAL 24 HOUR) AS window_end,
        grain AS granularity, 'derived_estimate' AS measurement_basis,
        coalesce(TRY_CAST(round(input_tokens) AS BIGINT), 0) AS input_tokens,
        coalesce(TRY_CAST(round(output_tokens) AS BIGINT), 0) AS output_tokens, {_NO_CACHE},
        TRY_CAST(cost_usd::TEXT AS DECIMAL(12, 6)) AS cost_usd,
        coalesce(user_id, uploader) AS user_id,
        (SELECT uploaded_at FROM manual_files f WHERE f.file_id = dated.file_id) AS arrived_at
    FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY named_id, window_start, window_end, coalesce(dated.user_id, uploader)
        ORDER BY file_id DESC, record_no DESC) = 1
    """


def _span_tokens(column: str, attribute_key: str) -> str:
    json_args = f"""attributes, '$."gen_ai.usage.{attribute_key}"'"""
    raw_value = f"json_extract_string({json_args})"
    return f"""coalesce({column}, CASE
        WHEN json_type({json_args}) = 'BIGINT' OR regexp_full_match({raw_value}, '[0-9]+')
        THEN TRY_CAST({raw_value} AS BIGINT) END, 0) AS {column}"""


def union_all(*queries: str) -> str:
    """Combine ``queries`` with UNION ALL."""
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in queries)


def drop_arrival_time(query: str) -> str:
    """Drop the ``arrived_at`` column from a usage query."""
    return f"SELECT * EXCLUDE (arrived_at) FROM ({query})"


_PROXY_HOURS = _proxy_pulls("instant", "range_end", 60, "hour")
PROXY_HOURLY_INGEST_SQL = drop_arrival_time(_PROXY_HOURS)
PROXY_RANGE_INGEST_SQL = drop_arrival_time(
    _proxy_pulls("range", "point_ts", 15, "15min")
)

_OPENAI_DAYS = _vendor_usage(
    "openai",
    f"""{_count("input_tokens")} AS input_tokens, {_count("output_tokens")} AS output_tokens,
        {_NO_CACHE}""",
)
OPENAI_INGEST_SQL = drop_arrival_time(_OPENAI_DAYS)

_CACHE_WRITES = _count(
    "cache_creation.ephemeral_5m_input_tokens",
    "cache_creation.ephemeral_1h_input_tokens",
)
_ANTHROPIC_DAYS = _vendor_usage(
    "anthropic",
    f"""{_count("uncached_input_tokens", "cache_read_input_tokens")} + {_CACHE_WRITES}
            AS input_tokens,
        {_count("output_tokens")} AS output_tokens,
        {_count("cache_read_input_tokens")} AS cached_read_tokens,
        {_CACHE_WRITES} AS cached_write_tokens""",
)
ANTHROPIC_INGEST_SQL = drop_arrival_time(_ANTHROPIC_DAYS)

_COPILOT_DAYS = f"""
WITH counted AS (
    SELECT * FROM ({COPILOT_NORMALIZE_SQL})
    WHERE report_day < DATE '2024-03-15'
        AND report_id IN (SELECT report_id FROM {COPILOT_REPORTS} WHERE NOT is_void)
    QUALIFY row_number() OVER (
        PARTITION BY org, report_day, model_id ORDER BY report_id DESC, record_no DESC) = 1
)
SELECT 'copilot' AS source_system, 'github' AS provider, min(model) AS model, model_id,
    {start_of_day("report_day")} AS window_start, {start_of_day("report_day + 1")} AS window_end,
    'day' AS granularity, min(measurement_basis) AS measurement_basis,
    sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
    {_NO_CACHE}, NULL::DECIMAL(12, 6) AS cost_usd, NULL::TEXT AS user_id, max(run_at) AS arrived_at
FROM counted JOIN (SELECT report_id, run_at FROM copilot_reports) USING (report_id)
GROUP BY report_day, model_id
"""
COPILOT_INGEST_SQL = drop_arrival_time(_COPILOT_DAYS)

SUBSCRIPTION_BILLING_SQL = _subscriptions(HORIZON)
SUBSCRIPTION_BACKFILL_SQL = _subscriptions(HISTORY_START)
MANUAL_IMPORT_SQL = drop_arrival_time(manual_rows(HISTORY_START))

USAGE_WITH_ARRIVAL_TIME = union_all(
    _PROXY_HOURS,
    _OPENAI_DAYS,
    _ANTHROPIC_DAYS,
    _COPILOT_DAYS,
    manual_rows(HISTORY_START),
    f"SELECT *, NULL FROM ({SUBSCRIPTION_BACKFILL_SQL})",
)

DISTINCT_SPANS = f"""(
    SELECT user_id, {floor_timestamp("started_at", 60)} AS window_start, cached_tokens,
        coalesce(nullif(model, ''), nullif(attributes ->> '$."gen_ai.request.model"', ''),
            'unknown') AS model,
        {_span_tokens("input_tokens", "prompt_tokens")},
        {_span_tokens("output_tokens", "completion_tokens")}
    FROM (SELECT DISTINCT ON (span_id) *, {as_json("attributes_json")} AS attributes
          FROM trace_spans))"""

HOURLY_SPAN_TOTALS = f"""
SELECT user_id, model, window_start, count(*) AS spans, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens, sum(cached_tokens)::BIGINT AS cached_read_tokens
FROM {DISTINCT_SPANS} GROUP BY ALL
"""

TRACE_SPAN_INGEST_SQL = f"""
SELECT 'copilot_otel' AS source_system, 'github' AS provider, model, model AS model_id,
    window_start, window_start + INTERVAL 1 HOUR AS window_end, 'hour' AS granularity,
    'exact' AS measurement_basis, input_tokens, output_tokens, cached_read_tokens,
    NULL::BIGINT AS cached_write_tokens, NULL::DECIMAL(12, 6) AS cost_usd, user_id
FROM ({HOURLY_SPAN_TOTALS}) WHERE input_tokens <> 0 OR output_tokens <> 0
"""

FETCHED_USAGE = union_all(
    PROXY_HOURLY_INGEST_SQL,
    PROXY_RANGE_INGEST_SQL,
    OPENAI_INGEST_SQL,
    ANTHROPIC_INGEST_SQL,
    COPILOT_INGEST_SQL,
)

ALL_SOURCES_LOAD_SQL = upserted(
    f"({union_all(FETCHED_USAGE, SUBSCRIPTION_BACKFILL_SQL, MANUAL_IMPORT_SQL)})"
)
