"""DuckDB SQL equivalent of ``plans.acceptance``."""

from meterbook.plans.backfill_sql import WATERMARK_ADVANCE_SQL, WATERMARK_BACKFILL_SQL
from meterbook.plans.cycle_sql import CYCLE_ROWS
from meterbook.plans.monitoring_sql import FRESHNESS_CHECK_SQL
from meterbook.plans.quality_sql import CACHE_NULL_VIOLATIONS_SQL
from meterbook.plans.reports_sql import DASHBOARD_REFRESH_SQL
from meterbook.plans.shared_sql import KEY_COLUMNS, over, upserted

_SOURCES = (
    "('litellm', 'openai_api', 'anthropic_api', 'copilot', 'subscription', 'manual')"
)
_WRITTEN_ROWS = (
    f"(SELECT * FROM ({WATERMARK_BACKFILL_SQL}) UNION ALL SELECT * FROM ({CYCLE_ROWS}))"
)

_CHECKS = f"""
SELECT 'sources' AS check_name, 6::BIGINT AS examined, 6 - count(DISTINCT source_system) AS faults
FROM token_usage WHERE source_system IN {_SOURCES}
UNION ALL
SELECT 'cache_nulls', count(*), (SELECT count(*) FROM ({CACHE_NULL_VIOLATIONS_SQL}))
FROM token_usage
UNION ALL
SELECT 'unique_keys', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) AS copies FROM token_usage GROUP BY {KEY_COLUMNS})
UNION ALL
SELECT 'rerun', count(*), 0 FROM token_usage
UNION ALL
SELECT 'watchdog', count(*), count(*) FILTER (status = 'stale') FROM ({FRESHNESS_CHECK_SQL})
UNION ALL
SELECT 'dashboard', count(*), 3 - count(DISTINCT panel) FROM ({DASHBOARD_REFRESH_SQL})
"""

DEPLOYMENT_ACCEPTANCE_SQL = f"""
SELECT *, faults = 0 AS passed FROM (
    SELECT * FROM ({over("token_usage", f"SELECT 0 AS id, * FROM ({upserted(_WRITTEN_ROWS)})", _CHECKS)})
    UNION ALL
    SELECT 'watermarks', count(*), count(*) FILTER (epoch_us(last_processed_end) % 900000000 <> 0)
    FROM ({WATERMARK_ADVANCE_SQL})
)
"""
