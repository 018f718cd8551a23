"""DuckDB SQL equivalents of the jobs in ``plans.backfill``."""

from meterbook.plans.counters_sql import COUNTER_ROLLUP_SQL
from meterbook.plans.monitoring_sql import FRESHNESS_CHECK_SQL
from meterbook.plans.shared_sql import (
    HISTORY_START,
    HORIZON,
    NOW,
    ceil_to_quarter_hour,
    over,
    seconds_between,
    upserted,
)

_OLDEST_SAMPLE = (
    f"(SELECT coalesce(min(ts), {NOW} - INTERVAL 360 HOUR) FROM counter_samples)"
)

BACKFILL_RANGES_SQL = f"""
WITH marks AS (
    SELECT * FROM rollup_watermark WHERE source_system = 'litellm'
), stored AS (
    SELECT user_id, max(window_end) AS stored_end
    FROM token_usage WHERE source_system = 'litellm' GROUP BY user_id
), users AS (
    SELECT user_id, {_OLDEST_SAMPLE} AS oldest
    FROM (SELECT user_id FROM marks UNION SELECT user_id FROM counter_samples)
)
SELECT users.user_id, coalesce(last_processed_end, stored_end, {HISTORY_START}) AS mark,
    CASE WHEN last_processed_end IS NOT NULL THEN 'watermark'
         WHEN stored_end IS NOT NULL THEN 'stored' ELSE 'default' END AS mark_origin,
    {ceil_to_quarter_hour("mark")} AS resume_at,
    greatest(resume_at, {ceil_to_quarter_hour("oldest")}) AS range_start,
    greatest(range_start, least(range_start + INTERVAL 1440 MINUTE, {HORIZON})) AS range_end,
    {seconds_between("range_start", "range_end")} // 900 AS planned_windows,
    {seconds_between("resume_at", "range_start")} // 900 AS lost_windows
FROM users
LEFT JOIN marks ON marks.user_id IS NOT DISTINCT FROM users.user_id
LEFT JOIN stored ON stored.user_id IS NOT DISTINCT FROM users.user_id
"""

BACKFILL_WINDOWS_SQL = f"""
SELECT user_id, (step + 1)::INT AS window_no, range_start + to_minutes(15 * step) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end
FROM (SELECT *, unnest(range(planned_windows)) AS step FROM ({BACKFILL_RANGES_SQL}))
"""

WATERMARK_BACKFILL_SQL = f"""
SELECT u.* FROM ({COUNTER_ROLLUP_SQL}) u
JOIN ({BACKFILL_RANGES_SQL}) r ON u.user_id IS NOT DISTINCT FROM r.user_id
WHERE window_start >= range_start AND window_end <= range_end
"""

BACKFILL_CATCH_UP_SQL = f"""
WITH RECURSIVE cycles AS (
    SELECT user_id, 1 AS cycle_no, range_start, range_end
    FROM ({BACKFILL_RANGES_SQL}) WHERE planned_windows > 0
    UNION ALL
    SELECT user_id, cycle_no + 1, range_end, least(range_end + INTERVAL 24 HOUR, {HORIZON})
    FROM cycles WHERE range_end < {HORIZON}
)
SELECT c.*, count(window_start) AS rows_written,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(cost_usd), 0)::DECIMAL(22, 6) AS cost_usd
FROM cycles c LEFT JOIN ({COUNTER_ROLLUP_SQL}) u ON u.user_id IS NOT DISTINCT FROM c.user_id
    AND window_start >= range_start AND window_start < range_end
GROUP BY ALL
"""

WATERMARK_ADVANCE_SQL = f"""
WITH reached AS (
    SELECT 'litellm' AS source_system, user_id, range_end
    FROM ({BACKFILL_RANGES_SQL}) WHERE planned_windows > 0
)
SELECT coalesce(w.source_system, r.source_system) AS source_system,
    coalesce(w.user_id, r.user_id) AS user_id,
    coalesce(range_end, last_processed_end) AS last_processed_end,
    IF(range_end IS NULL, updated_at, {NOW}) AS updated_at, notes, range_end IS NOT NULL AS advanced
FROM rollup_watermark w FULL JOIN reached r
    ON w.source_system = r.source_system AND w.user_id IS NOT DISTINCT FROM r.user_id
"""

_AFTER_TICK = f"""
SELECT *, (SELECT count(*) FROM token_usage u WHERE u.source_system = s.source_system
           AND s.source_system <> '__heartbeat__') AS fact_rows
FROM ({FRESHNESS_CHECK_SQL}) s"""

BACKFILL_TICK_SQL = f"""
WITH written AS MATERIALIZED ({WATERMARK_BACKFILL_SQL})
SELECT * EXCLUDE (fact_rows),
    IF(source_system = 'litellm', (SELECT count(*) FROM written), 0) AS rows_upserted, fact_rows,
    IF(source_system = 'litellm',
        (SELECT count(*) FROM ({WATERMARK_ADVANCE_SQL}) WHERE advanced), 0) AS marks_advanced
FROM ({over("token_usage", upserted("written"), _AFTER_TICK)})
"""

WATERMARK_ALIGNMENT_SQL = f"""
SELECT source_system, user_id, last_processed_end,
    {ceil_to_quarter_hour("last_processed_end")} AS snapped_end,
    snapped_end <> last_processed_end AS was_misaligned,
    epoch_us(snapped_end) - epoch_us(last_processed_end) AS skipped_micros
FROM rollup_watermark
"""

LAST_COLLECTED_WINDOWS_SQL = f"""
SELECT source_system, model_id, user_id, max(window_end) AS last_collected,
    {NOW} - INTERVAL 5 MINUTE AS collect_until,
    greatest({seconds_between("last_collected", "collect_until")}, 0) AS pending_seconds
FROM token_usage GROUP BY source_system, model_id, user_id
"""
