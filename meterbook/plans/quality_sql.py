"""DuckDB SQL equivalents of the jobs in ``plans.quality``."""

from meterbook.plans.shared_sql import HORIZON, KEY_COLUMNS, NOW, utc_date


def _hours_since(timestamp: str) -> str:
    return f"(round((epoch_us({NOW}) - epoch_us({timestamp})) / 3.6e8)::BIGINT * 0.1)::DECIMAL(12, 1)"


SOURCE_INGEST_STATS_SQL = f"""
SELECT source_system, count(*) AS total_rows, max(window_start) AS last_window_start,
    max(window_end) AS last_window_end, max(created_at) AS last_ingested_at,
    max(updated_at) AS last_updated_at,
    {_hours_since("last_ingested_at")} AS hours_since_last_ingest,
    {_hours_since("last_updated_at")} AS hours_since_last_update,
    hours_since_last_ingest >= 26 AS is_stale
FROM token_usage GROUP BY source_system ORDER BY hours_since_last_ingest
"""

DUPLICATE_USAGE_KEYS_SQL = f"""
SELECT {KEY_COLUMNS}, count(*) AS duplicate_count FROM token_usage GROUP BY ALL HAVING count(*) > 1
"""

VERIFICATION_RUN_SQL = f"""
SELECT *, copilot_cache_violations = 0 AND duplicate_keys = 0 AS passed,
    IF(passed, 0, 1) AS exit_code
FROM (
    SELECT count(*) AS row_count, min(window_start) AS earliest_window,
        max(window_end) AS latest_window, count(DISTINCT source_system) AS sources,
        (SELECT count(*) FROM ({SOURCE_INGEST_STATS_SQL}) WHERE is_stale) AS stale_sources,
        count(coalesce(cached_read_tokens, cached_write_tokens))
            FILTER (source_system = 'copilot') AS copilot_cache_violations,
        (SELECT count(*) FROM ({DUPLICATE_USAGE_KEYS_SQL})) AS duplicate_keys
    FROM token_usage
)
"""

ORG_DUPLICATE_INFLATION_SQL = f"""
SELECT source_system, count(*) AS org_rows, count(*) FILTER (place = 2) AS duplicate_keys,
    count(*) FILTER (place > 1) AS surplus_rows,
    sum(IF(place > 1, coalesce(input_tokens, 0) + coalesce(output_tokens, 0), 0))::BIGINT
        AS surplus_tokens,
    coalesce(sum(cost_usd) FILTER (place > 1), 0)::DECIMAL(22, 6) AS surplus_cost_usd
FROM (SELECT *, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY id DESC) AS place
      FROM token_usage WHERE user_id IS NULL)
GROUP BY source_system
"""

CACHE_NULL_VIOLATIONS_SQL = """
WITH checked AS (
    SELECT *, [count FOR count IN CASE
        WHEN source_system = 'litellm' THEN [cached_write_tokens]
        WHEN source_system IN ('copilot', 'openai_api', 'subscription', 'manual')
            THEN [cached_read_tokens, cached_write_tokens] END IF count IS NOT NULL] AS offending
    FROM token_usage
)
SELECT id, source_system, window_start, cached_read_tokens, cached_write_tokens,
    list_distinct(offending) = [0] AS zero_for_null
FROM checked WHERE len(offending) > 0
"""

BASIS_DISTRIBUTION_SQL = """
SELECT source_system, basis AS measurement_basis,
    count(*) FILTER (measurement_basis = basis) AS row_count, CASE
        WHEN source_system IN ('litellm', 'openai_api', 'anthropic_api') THEN basis = 'exact'
        WHEN source_system = 'copilot' THEN basis <> 'exact'
        WHEN source_system IN ('subscription', 'manual') THEN basis = 'derived_estimate'
    END AS is_expected
FROM (SELECT *, unnest(['exact', 'provider_aggregate', 'derived_estimate']) AS basis
      FROM token_usage)
GROUP BY source_system, basis ORDER BY source_system, measurement_basis
"""

OFFGRID_WINDOWS_SQL = """
WITH measured AS (
    SELECT *, epoch_us(window_end) - epoch_us(window_start) AS micros,
        60000000::BIGINT * CASE granularity WHEN '15min' THEN 15 WHEN 'hour' THEN 60 ELSE 1440 END
            AS grid
    FROM token_usage
)
SELECT id, source_system, granularity, window_start, window_end,
    epoch_us(window_start) % grid <> 0 AS off_grid,
    IF(granularity = 'month', micros NOT BETWEEN 28 * grid AND 31 * grid, micros <> grid)
        AS wrong_length
FROM measured WHERE off_grid OR wrong_length
"""

_WINDOWS = """(
    SELECT *, max(window_end) OVER (
        PARTITION BY source_system, model_id, user_id ORDER BY window_start, window_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM (SELECT DISTINCT source_system, model_id, user_id, window_start, window_end
          FROM token_usage WHERE window_start < window_end))"""

WINDOW_OVERLAPS_SQL = f"""
SELECT *, least(covered_until, window_end) AS overlap_end
FROM {_WINDOWS} WHERE window_start < covered_until
"""

WINDOW_GAPS_SQL = f"""
SELECT source_system, model_id, user_id, covered_until AS gap_start, window_start AS gap_end,
    epoch_us(window_start) - epoch_us(covered_until) AS gap_micros
FROM {_WINDOWS} WHERE window_start > covered_until
"""

MISSING_WINDOWS_SQL = f"""
WITH quarters AS (
    SELECT user_id, last_processed_end,
        unnest(range(TIMESTAMPTZ '2024-02-29 00:30:00+00', {HORIZON}, INTERVAL 15 MINUTE)) AS starts
    FROM rollup_watermark WHERE source_system = 'litellm'
), states AS (
    SELECT *, CASE
        WHEN EXISTS (
            SELECT 1 FROM token_usage u
            WHERE source_system = 'litellm' AND u.user_id IS NOT DISTINCT FROM q.user_id
                AND window_start <= starts AND window_end >= starts + INTERVAL 15 MINUTE
        ) THEN 'covered'
        WHEN starts + INTERVAL 15 MINUTE <= last_processed_end THEN 'quiet'
        ELSE 'missing' END AS state
    FROM quarters q
)
SELECT user_id, {utc_date("starts")} AS usage_date,
    count(*) FILTER (state = 'covered') AS covered_windows,
    count(*) FILTER (state = 'quiet') AS quiet_windows,
    count(*) FILTER (state = 'missing') AS missing_windows,
    min(starts) FILTER (state = 'missing') AS first_missing
FROM states GROUP BY ALL
"""
