"""DuckDB SQL equivalents of the ``streaming.writes`` jobs."""

from meterbook.plans.monitoring_sql import state
from meterbook.plans.shared_sql import (
    IS_VALID,
    NOW,
    floor_timestamp,
    seconds_between,
    upserted,
)
from meterbook.plans.writes_sql import LATEST_WRITES

STREAM_USAGE_UPSERT_SQL = upserted(LATEST_WRITES, "first_written_at", "written_at")

STREAM_COST_BURN_SQL = f"""
SELECT {floor_timestamp("window_start", 60)} AS hour_start, source_system, measurement_basis,
    count(*) AS row_count, sum(cost_usd)::DECIMAL(22, 6) AS cost_usd,
    sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS total_tokens
FROM {LATEST_WRITES} GROUP BY ALL
"""

STREAM_FRESHNESS_SQL = f"""
WITH activity AS (
    SELECT source_system, count(*) AS written, max(written_at) AS seen_at,
        {seconds_between("seen_at", NOW)} AS age
    FROM usage_writes WHERE {IS_VALID} GROUP BY source_system
)
SELECT source_system, {state("age")} AS status, threshold_seconds, coalesce(written, 0) AS writes,
    seen_at AS last_ingest_at, age AS stale_seconds
FROM watchdog_status w LEFT JOIN activity USING (source_system)
WHERE source_system <> '__heartbeat__'
"""
