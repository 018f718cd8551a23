"""DuckDB SQL equivalents of the queries in ``plans.writes``."""

from meterbook.plans.shared_sql import (
    IS_VALID,
    KEY_COLUMNS,
    NOW,
    DEDUPLICATED_USAGE,
    USAGE_SELECT_LIST,
    utc_date,
    upserted,
)

_SUMS = """sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
    sum(cached_read_tokens)::BIGINT AS cached_read_tokens,
    sum(cost_usd)::DECIMAL(22, 6) AS cost_usd"""

LATEST_WRITES = f"""(
    SELECT *, count(*) OVER same_key AS write_count,
        min(written_at) OVER same_key AS first_written_at
    FROM usage_writes WHERE {IS_VALID}
    WINDOW same_key AS (PARTITION BY {KEY_COLUMNS}) QUALIFY write_id = max(write_id) OVER same_key)"""

FACT_TABLE_MIGRATION_SQL = (
    f"SELECT {USAGE_SELECT_LIST}, created_at, updated_at FROM {DEDUPLICATED_USAGE}"
)
LATEST_WRITE_PER_KEY_SQL = (
    f"SELECT {USAGE_SELECT_LIST}, write_id, write_count FROM {LATEST_WRITES}"
)
USAGE_UPSERT_SQL = upserted(LATEST_WRITES)
CONCURRENT_COLLECTOR_UPSERTS_SQL = USAGE_UPSERT_SQL

UPSERT_REPLAY_CHECK_SQL = f"""
SELECT pass_no, source_system, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS org_rows, {_SUMS}
FROM (
    SELECT 0 AS pass_no, * FROM ({FACT_TABLE_MIGRATION_SQL})
    UNION ALL SELECT unnest([1, 2]), * FROM ({USAGE_UPSERT_SQL})
) GROUP BY ALL
"""

DAILY_SUMMARY_REFRESH_SQL = f"""
SELECT {utc_date("window_start")} AS usage_date, source_system, provider, count(*) AS row_count,
    count(DISTINCT model_id) AS models_count, {_SUMS}
FROM ({USAGE_UPSERT_SQL}) GROUP BY ALL
"""

OFFGRID_CLEANUP_SQL = f"""
SELECT id, window_start, window_end, model_id, user_id FROM token_usage
WHERE source_system = 'litellm' AND created_at >= {NOW} - INTERVAL 5 MINUTE
    AND minute(window_start AT TIME ZONE 'UTC') NOT IN (0, 15, 30, 45)
"""

WRITE_VALIDATION_SQL = """
WITH cells AS (
    SELECT write_id, batch_id,
        unnest(['source_system', 'provider', 'model', 'model_id', 'window_start', 'window_end',
            'granularity', 'measurement_basis']) AS column_name,
        unnest([source_system, provider, model, model_id, window_start::TEXT, window_end::TEXT,
            granularity, measurement_basis]) AS bad_value
    FROM usage_writes
)
SELECT write_id, column_name, batch_id,
    IF(bad_value IS NULL, 'missing', 'not_allowed') AS problem, bad_value
FROM cells
WHERE bad_value IS NULL
    OR (column_name = 'granularity' AND bad_value NOT IN ('15min', 'hour', 'day', 'month'))
    OR (column_name = 'measurement_basis'
        AND bad_value NOT IN ('exact', 'provider_aggregate', 'derived_estimate'))
"""

UPSERT_BATCH_COUNTS_SQL = f"""
WITH history AS (
    SELECT NULL AS write_id, {USAGE_SELECT_LIST} FROM {DEDUPLICATED_USAGE}
    UNION ALL SELECT write_id, {USAGE_SELECT_LIST} FROM usage_writes WHERE {IS_VALID}
), applied AS (
    SELECT write_id, to_json(row({USAGE_SELECT_LIST}))::TEXT AS content,
        lag(content) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY write_id NULLS FIRST) AS replaced
    FROM history
)
SELECT batch_id, count(*) AS writes, count(*) FILTER (content IS NULL) AS rejected,
    count(content) FILTER (replaced IS NULL) AS inserted,
    count(*) FILTER (content <> replaced) AS changed,
    count(*) FILTER (content = replaced) AS replayed
FROM usage_writes LEFT JOIN applied USING (write_id) GROUP BY batch_id
"""
