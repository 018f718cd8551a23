"""DuckDB SQL equivalents of the jobs in ``plans.costs``."""

from meterbook.plans.shared_sql import (
    HISTORY_START,
    HORIZON,
    NOW,
    DEDUPLICATED_USAGE,
    utc_date,
    floor_timestamp,
    with_list_prices,
    undated,
)

_HISTORY_FILTER = f"window_start BETWEEN {HISTORY_START} AND {NOW}"
_USAGE_DATE = f"{utc_date('window_start')} AS usage_date"
_TOKENS = "coalesce(input_tokens, 0) + coalesce(output_tokens, 0)"


def _sum_cost_sql(condition: str) -> str:
    return f"coalesce(sum(cost_usd) FILTER ({condition}), 0)::DECIMAL(22, 6)"


COST_BY_PROVIDER_SQL = f"""
SELECT provider, sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd,
    sum(input_tokens + output_tokens)::BIGINT AS total_tokens,
    count(DISTINCT model_id) AS models_used
FROM token_usage WHERE {_HISTORY_FILTER} AND cost_usd IS NOT NULL
GROUP BY ALL ORDER BY total_cost_usd DESC
"""

COST_BURN_HOURLY_SQL = f"""
SELECT {floor_timestamp("window_start", 60)} AS hour_start, source_system,
    sum(cost_usd)::DECIMAL(22, 6) AS cost_usd
FROM token_usage WHERE {_HISTORY_FILTER} AND measurement_basis IN ('exact', 'provider_aggregate')
GROUP BY ALL ORDER BY hour_start
"""

COST_BY_CONFIDENCE_SQL = f"""
SELECT {_USAGE_DATE}, provider,
    {_sum_cost_sql("measurement_basis <> 'derived_estimate'")} AS confident_cost_usd,
    {_sum_cost_sql("measurement_basis = 'derived_estimate'")} AS estimated_cost_usd,
    bool_or(measurement_basis = 'derived_estimate') AS has_estimates,
    count(*) - count(cost_usd) AS unpriced_rows
FROM token_usage GROUP BY ALL
"""

MONTHLY_USER_COST_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', {utc_date("window_start")})::DATE AS month_start, user_id,
        {_sum_cost_sql("source_system <> 'subscription'")} AS metered_cost_usd,
        {_sum_cost_sql("source_system = 'subscription'")} AS subscription_cost_usd,
        {_sum_cost_sql("true")} AS total_cost_usd, sum({_TOKENS})::BIGINT AS total_tokens
    FROM {DEDUPLICATED_USAGE} GROUP BY ALL
)
SELECT m.*, rank() OVER (PARTITION BY m.month_start ORDER BY m.total_cost_usd DESC) AS cost_rank,
    earlier.total_cost_usd AS previous_cost_usd
FROM months m LEFT JOIN months earlier ON earlier.user_id IS NOT DISTINCT FROM m.user_id
    AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

DAILY_AMORTIZED_COST_SQL = f"""
SELECT {utc_date("starts")} AS usage_date, source_system, provider, count(*) AS row_count,
    sum(cost_usd::DOUBLE * (
        epoch_us(least(window_end, starts + INTERVAL 24 HOUR))
        - epoch_us(greatest(window_start, starts))
    ) / (epoch_us(window_end) - epoch_us(window_start))) AS amortized_cost_usd
FROM {DEDUPLICATED_USAGE} JOIN range({HISTORY_START}, {HORIZON}, INTERVAL 24 HOUR) days(starts)
    ON window_end > starts AND window_start < starts + INTERVAL 24 HOUR
WHERE cost_usd IS NOT NULL AND window_start < window_end GROUP BY ALL
"""

PROXY_VENDOR_RECONCILIATION_SQL = f"""
SELECT {_USAGE_DATE}, provider, user_id,
    CASE WHEN bool_and(is_proxy) THEN 'proxy_only' WHEN bool_or(is_proxy) THEN 'both'
         ELSE 'vendor_only' END AS seen_by,
    (sum({_TOKENS}) FILTER (is_proxy))::BIGINT AS proxy_tokens,
    (sum({_TOKENS}) FILTER (NOT is_proxy))::BIGINT AS vendor_tokens,
    vendor_tokens - proxy_tokens AS token_gap,
    (sum(coalesce(cost_usd, 0)) FILTER (is_proxy))::DECIMAL(22, 6) AS proxy_cost_usd,
    (sum(coalesce(cost_usd, 0)) FILTER (NOT is_proxy))::DECIMAL(22, 6) AS vendor_cost_usd
FROM (SELECT *, source_system = 'litellm' AS is_proxy FROM {DEDUPLICATED_USAGE})
WHERE provider IN ('openai', 'anthropic')
    AND source_system IN ('litellm', 'openai_api', 'anthropic_api')
GROUP BY usage_date, provider, user_id
"""

MODEL_COST_COMPARISON_SQL = f"""
WITH models AS (
    SELECT provider, {undated("model")} AS friendly_model,
        sum(input_tokens + output_tokens)::BIGINT AS total_tokens,
        sum(cost_usd)::DECIMAL(22, 6) AS cost_usd
    FROM {DEDUPLICATED_USAGE}
    WHERE measurement_basis <> 'derived_estimate' AND cost_usd IS NOT NULL
        AND input_tokens + output_tokens IS NOT NULL
    GROUP BY ALL
)
SELECT *, 1e6 * cost_usd / nullif(total_tokens, 0) AS usd_per_million,
    100 * cost_usd::DOUBLE / nullif(sum(cost_usd) OVER (PARTITION BY provider), 0)
        AS provider_cost_pct
FROM models
"""

USAGE_REPRICE_SQL = f"""
SELECT id, price_key, list_cost::DECIMAL(12, 6) AS list_cost_usd, cost_usd AS stored_cost_usd,
    (list_cost - cost_usd)::DECIMAL(13, 6) AS difference_usd
FROM {with_list_prices("token_usage")}
"""

UNPRICED_MODELS_SQL = f"""
SELECT source_system, provider, model, count(*) AS row_count, count(DISTINCT model_id) AS model_ids,
    count(DISTINCT user_id) AS user_count, sum({_TOKENS})::BIGINT AS total_tokens,
    max(window_end) AS last_window_end
FROM {with_list_prices("token_usage")}
WHERE cost_usd IS NULL AND price_key IS NULL AND (input_tokens > 0 OR output_tokens > 0)
GROUP BY ALL
"""

CACHE_SAVINGS_SQL = f"""
SELECT {_USAGE_DATE}, provider, model, sum(cached_read_tokens)::BIGINT AS cached_read_tokens,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    count(input_per_million - cache_read_per_million) AS priced_rows,
    round(0.000001 * sum(cached_read_tokens * (input_per_million - cache_read_per_million)), 6)
        ::DECIMAL(22, 6) AS savings_usd
FROM {with_list_prices("token_usage")} WHERE cached_read_tokens IS NOT NULL GROUP BY ALL
"""
