"""DuckDB SQL equivalents of the jobs in ``plans.cycle``."""

from meterbook.plans import ingest_sql
from meterbook.plans.payloads_sql import (
    COPILOT_REPORTS,
    MANUAL_FILES,
    METRIC_PULLS,
    VENDOR_PULLS,
)
from meterbook.plans.shared_sql import (
    HISTORY_START,
    HORIZON,
    KEY_COLUMNS,
    NOW,
    DEDUPLICATED_USAGE,
    over,
)

_WINDOW_START = f"{HORIZON} - INTERVAL 1 HOUR"
_IS_FULL_DAY = f"range_start = {HORIZON} - INTERVAL 24 HOUR AND range_end = {HORIZON}"

# Source system -> (input table, collection filter, input validation SQL, usage SQL).
_SOURCE_SPECS = {
    "litellm": (
        "metric_pulls",
        f"query_kind = 'instant' AND range_end = {HORIZON}",
        METRIC_PULLS,
        ingest_sql.PROXY_HOURLY_INGEST_SQL,
    ),
    "openai_api": (
        "vendor_pulls",
        f"source_system = 'openai_api' AND {_IS_FULL_DAY}",
        VENDOR_PULLS,
        ingest_sql.OPENAI_INGEST_SQL,
    ),
    "anthropic_api": (
        "vendor_pulls",
        f"source_system = 'anthropic_api' AND {_IS_FULL_DAY}",
        VENDOR_PULLS,
        ingest_sql.ANTHROPIC_INGEST_SQL,
    ),
    "copilot": (
        "copilot_reports",
        "report_day = DATE '2024-03-14'",
        COPILOT_REPORTS,
        ingest_sql.COPILOT_INGEST_SQL,
    ),
    "subscription": (
        "subscription_plans",
        "true",
        "(SELECT true AS is_sound FROM subscription_plans)",
        ingest_sql.SUBSCRIPTION_BILLING_SQL,
    ),
    "manual": (
        "manual_files",
        "true",
        MANUAL_FILES,
        ingest_sql.drop_arrival_time(ingest_sql.manual_rows(_WINDOW_START)),
    ),
}


def _outcome_sql(
    source: str, table: str, input_filter: str, inputs_sql: str, usage_sql: str
) -> str:
    counts_sql = f"""
        SELECT '{source}' AS source_system, count(*) AS inputs,
            count(*) FILTER (NOT is_sound) AS failed_inputs,
            (SELECT count(*) FROM ({usage_sql})) AS rows_upserted
        FROM {inputs_sql}"""
    return over(table, f"SELECT * FROM {table} WHERE {input_filter}", counts_sql)


_OUTCOMES = ingest_sql.union_all(
    *(_outcome_sql(source, *spec) for source, spec in _SOURCE_SPECS.items())
)

CYCLE_ROWS = ingest_sql.union_all(
    *(
        over(table, f"SELECT * FROM {table} WHERE {input_filter}", usage_sql)
        for table, input_filter, _, usage_sql in _SOURCE_SPECS.values()
    )
)

_PENDING_ROWS = f"""
SELECT c.* EXCLUDE (arrived_at), (
        SELECT max(window_end) FROM token_usage u WHERE u.source_system = c.source_system
            AND u.model_id = c.model_id AND u.user_id IS NOT DISTINCT FROM c.user_id
    ) AS last_collected, s.id
FROM ({ingest_sql.USAGE_WITH_ARRIVAL_TIME}) c
LEFT JOIN {DEDUPLICATED_USAGE} s ON s.source_system = c.source_system AND s.model_id = c.model_id
    AND s.window_start = c.window_start AND s.window_end = c.window_end
    AND s.user_id IS NOT DISTINCT FROM c.user_id
WHERE (s.id IS NULL OR arrived_at > s.updated_at) AND (c.source_system = 'subscription'
    OR (c.window_start >= {HISTORY_START} AND c.window_end <= {NOW} - INTERVAL 5 MINUTE))
"""

COLLECTION_CATCH_UP_SQL = f"""
SELECT * EXCLUDE (id), CASE WHEN id IS NOT NULL THEN 'refetched'
    WHEN window_start < last_collected THEN 'gap' ELSE 'resumed' END AS load_reason
FROM ({_PENDING_ROWS})
"""

COLLECTION_CYCLE_SQL = f"""
SELECT source_system, {_WINDOW_START} AS window_start, {HORIZON} AS window_end, inputs,
    failed_inputs, rows_upserted, IF(failed_inputs > 0, 'error', 'ok') AS status,
    IF(max(failed_inputs) OVER () > 0, 2, 0) AS exit_code
FROM ({_OUTCOMES})
"""

CUSTOM_SOURCE_INGEST_SQL = f"""
SELECT source_system, provider, model, model_id, window_start, window_end, granularity,
    IF(input_tokens + output_tokens IS NULL, 'derived_estimate', measurement_basis)
        AS measurement_basis,
    input_tokens, output_tokens, cached_read_tokens,
    IF(source_system = 'copilot_otel', NULL, cached_write_tokens) AS cached_write_tokens,
    cost_usd, user_id
FROM token_usage
WHERE source_system IN ('opencode', 'copilot_otel', 'anthropic_desktop')
    AND window_end > {HISTORY_START} AND window_end <= {HORIZON} AND window_start < window_end
    AND coalesce(input_tokens, 0) >= 0 AND coalesce(output_tokens, 0) >= 0
QUALIFY id = max(id) OVER (PARTITION BY {KEY_COLUMNS})
"""
