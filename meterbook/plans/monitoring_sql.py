"""DuckDB reference queries for the jobs in ``plans.monitoring``."""

from meterbook.plans.shared_sql import IS_VALID, NOW, seconds_between


def state(age: str) -> str:
    """Build the status expression for monitored source ``w``, last ingested ``age`` seconds ago."""
    return f"""CASE WHEN w.status = 'paused' THEN 'paused' WHEN {age} IS NULL THEN 'never_seen'
        WHEN {age} > threshold_seconds THEN 'stale' ELSE 'ok' END"""


FRESHNESS_CHECK_SQL = f"""
WITH ingests AS (
    SELECT source_system, max(updated_at) AS seen_at, {seconds_between("seen_at", NOW)} AS age
    FROM token_usage GROUP BY source_system
), checked AS (
    SELECT *, {state("age")} AS state
    FROM watchdog_status w LEFT JOIN ingests USING (source_system)
    WHERE source_system <> '__heartbeat__'
)
SELECT source_system, state AS status, threshold_seconds, age AS stale_seconds,
    seen_at AS last_ingest_at, {NOW} AS last_check_at, CASE state
        WHEN 'paused' THEN message
        WHEN 'never_seen'
            THEN printf('no rows for source_system=''%s'' in telemetry.token_usage', source_system)
        WHEN 'stale'
            THEN printf('%ds since last ingest exceeds threshold %ds', age, threshold_seconds)
        ELSE printf('last ingest %ds ago (threshold %ds)', age, threshold_seconds) END AS message,
    'worker' AS checked_by
FROM checked
UNION ALL
SELECT '__heartbeat__', 'ok', 1800, 0, {NOW}, {NOW},
    'checker alive; ran at 2024-03-15T00:18:00.000Z', 'worker'
"""

WATCHDOG_VERDICT_SQL = f"""
SELECT checked_at, count(*) FILTER (status = 'ok') AS ok_count,
    count(*) FILTER (status = 'stale') AS stale_count,
    count(*) FILTER (status = 'never_seen') AS never_seen_count,
    count(*) FILTER (status = 'paused') AS paused_count,
    count(*) FILTER (source_system = '__heartbeat__') > 0 AS heartbeat_seen,
    count(*) FILTER (source_system = '__heartbeat__' AND threshold_seconds
        < round((epoch_us(checked_at) - epoch_us(last_check_at)) / 1e6)) > 0 AS heartbeat_stale,
    CASE WHEN heartbeat_stale THEN 2 WHEN stale_count > 0 THEN 1
         WHEN NOT heartbeat_seen THEN 2 ELSE 0 END AS exit_code
FROM (SELECT unnest([{NOW}, {NOW} + INTERVAL 1 HOUR]) AS checked_at)
LEFT JOIN watchdog_status ON true
GROUP BY checked_at
"""

WATCHDOG_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY list_position(['stale', 'never_seen', 'ok', 'paused'], status)
        NULLS LAST, source_system)::INT AS line_no,
    source_system, status, threshold_seconds, coalesce(stale_seconds, -1) AS stale_seconds,
    round((epoch_us({NOW}) - epoch_us(last_check_at)) / 1e6)::BIGINT AS seconds_since_check,
    coalesce(message, '') AS message,
    CASE WHEN status = 'stale' THEN concat(source_system, ': ', message) END AS alert_line
FROM watchdog_status
"""

USER_FRESHNESS_SQL = f"""
WITH collectors AS (
    SELECT source_system, user_id, max(updated_at) AS seen_at, {seconds_between("seen_at", NOW)} AS age,
        {seconds_between("max(created_at)", NOW)} AS insert_age
    FROM token_usage GROUP BY source_system, user_id
)
SELECT source_system, user_id, threshold_seconds, seen_at AS last_ingest_at, age AS stale_seconds,
    {state("age")} AS status,
    {state("age")} = 'ok' AND insert_age > threshold_seconds AS replay_only
FROM collectors JOIN watchdog_status w USING (source_system)
"""

INGEST_OUTAGES_SQL = f"""
WITH silences AS (
    SELECT source_system, written_at AS silent_from,
        lead(written_at) OVER (PARTITION BY source_system ORDER BY written_at) AS resumed_at
    FROM (SELECT DISTINCT source_system, written_at FROM usage_writes
          WHERE {IS_VALID} AND written_at <= {NOW})
)
SELECT source_system, silent_from, resumed_at,
    {seconds_between("silent_from", f"coalesce(resumed_at, {NOW})")} AS silent_seconds, threshold_seconds
FROM silences JOIN watchdog_status USING (source_system)
WHERE status <> 'paused' AND silent_seconds > threshold_seconds
"""
