"""DuckDB SQL equivalents of the jobs in ``plans.reports``."""

from meterbook.plans.shared_sql import (
    HISTORY_START,
    NOW,
    DEDUPLICATED_USAGE,
    WEEK_AGO,
    floor_timestamp,
)

_TOKEN_SUMS = "sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens"
_CACHE_SUMS = """sum(cached_read_tokens)::BIGINT AS cached_tokens,
    sum(input_tokens)::BIGINT AS total_input_tokens"""
_EFFICIENCY = "100 * sum(cached_read_tokens)::DOUBLE / nullif(sum(input_tokens), 0)"


def _usage_by(group_expr: str, since: str, condition: str = "true") -> str:
    return f"""
    SELECT {group_expr} AS group_key, {_TOKEN_SUMS},
        coalesce(sum(cached_read_tokens), 0)::BIGINT AS cached_read_tokens,
        coalesce(sum(cost_usd), 0)::DECIMAL(22, 6) AS cost_usd,
        count(DISTINCT model_id) AS models_count, min(window_start) AS earliest_window,
        max(window_end) AS latest_window
    FROM token_usage WHERE window_start >= {since} AND window_start < {NOW} AND {condition}
    GROUP BY ALL ORDER BY cost_usd DESC
    """


USAGE_BY_SOURCE_SQL = _usage_by("source_system", HISTORY_START)
USAGE_BY_MODEL_SQL = _usage_by("model_id", HISTORY_START)
USAGE_BY_DAY_SQL = _usage_by(floor_timestamp("window_start", 1440), HISTORY_START)
USAGE_DRILLDOWN_SQL = _usage_by(
    "model_id", WEEK_AGO, "source_system = 'litellm' AND provider = 'anthropic'"
)

USAGE_REPORT_SQL = f"""
WITH providers AS ({_usage_by("provider", WEEK_AGO)})
SELECT false AS is_summary, * FROM providers
UNION ALL BY NAME
SELECT true AS is_summary, coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(cost_usd), 0)::DECIMAL(22, 6) AS cost_usd
FROM providers
ORDER BY is_summary, cost_usd DESC
"""

TOKENS_OVER_TIME_SQL = f"""
SELECT {floor_timestamp("window_start", 60)} AS bucket_start, source_system, {_TOKEN_SUMS}
FROM token_usage WHERE window_start BETWEEN {HISTORY_START} AND {NOW}
GROUP BY ALL ORDER BY bucket_start
"""

TOKENS_BY_SOURCE_SQL = """
SELECT source_system, sum(input_tokens + output_tokens)::BIGINT AS total_tokens
FROM token_usage GROUP BY ALL ORDER BY total_tokens DESC NULLS FIRST
"""

CACHE_HIT_BY_PROVIDER_SQL = f"""
SELECT provider,
    (round(10000 * sum(cached_read_tokens) / nullif(sum(input_tokens), 0))::BIGINT * 0.01)
        ::DECIMAL(24, 2) AS cache_hit_pct,
    {_CACHE_SUMS}
FROM token_usage
WHERE window_start BETWEEN {WEEK_AGO} AND {NOW} AND cached_read_tokens IS NOT NULL
GROUP BY ALL ORDER BY cache_hit_pct DESC NULLS LAST
"""

CACHE_EFFICIENCY_BY_SOURCE_SQL = f"""
SELECT source_system, {_CACHE_SUMS}, {_EFFICIENCY} AS efficiency_pct
FROM token_usage WHERE cached_read_tokens IS NOT NULL
GROUP BY ALL ORDER BY efficiency_pct DESC NULLS LAST
"""

RECENT_DAY_SUMMARY_SQL = f"""
SELECT source_system, provider, sum(input_tokens)::BIGINT AS input_tokens_24h,
    sum(output_tokens)::BIGINT AS output_tokens_24h,
    coalesce(sum(cached_read_tokens), 0)::BIGINT AS cached_read_24h,
    round(coalesce(sum(cost_usd), 0), 4)::DECIMAL(20, 4) AS cost_usd_24h
FROM token_usage WHERE window_start >= {NOW} - INTERVAL 24 HOUR
GROUP BY ALL ORDER BY cost_usd_24h DESC
"""

USAGE_GRAIN_ROLLUP_SQL = f"""
SELECT grain,
    date_trunc(grain, window_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start,
    source_system, provider, CASE
        WHEN bool_or(measurement_basis = 'derived_estimate') THEN 'derived_estimate'
        WHEN bool_or(measurement_basis = 'provider_aggregate') THEN 'provider_aggregate'
        ELSE 'exact' END AS measurement_basis,
    count(*) AS row_count, count(DISTINCT model_id) AS models_count, {_TOKEN_SUMS},
    sum(cached_read_tokens)::BIGINT AS cached_read_tokens,
    sum(cached_write_tokens)::BIGINT AS cached_write_tokens,
    sum(cost_usd)::DECIMAL(22, 6) AS cost_usd
FROM (
    SELECT *, unnest(CASE granularity WHEN 'month' THEN ['month'] WHEN 'day' THEN ['day', 'month']
        ELSE ['hour', 'day', 'month'] END) AS grain
    FROM {DEDUPLICATED_USAGE}
) GROUP BY ALL
"""

DASHBOARD_REFRESH_SQL = f"""
WITH recent AS (SELECT * FROM token_usage WHERE window_start >= {WEEK_AGO})
SELECT 'cost_burn' AS panel, source_system, {floor_timestamp("window_start", 60)} AS hour_start,
    sum(cost_usd)::DECIMAL(22, 6) AS cost_usd
FROM recent WHERE window_start <= {NOW} GROUP BY ALL
UNION ALL BY NAME
SELECT 'cache_efficiency' AS panel, source_system, {_EFFICIENCY} AS efficiency_pct
FROM recent WHERE cached_read_tokens IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'source_tokens' AS panel, source_system,
    sum(input_tokens + output_tokens)::BIGINT AS total_tokens
FROM recent GROUP BY ALL
"""
