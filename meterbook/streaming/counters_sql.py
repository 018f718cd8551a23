"""DuckDB SQL equivalents of the ``streaming.counters`` jobs."""

from meterbook.plans.counters_sql import IS_LATE, quarter_hour_totals
from meterbook.plans.shared_sql import HORIZON

STREAM_COUNTER_ROLLUP_SQL = (
    f"SELECT * EXCLUDE (resets) FROM {quarter_hour_totals('true')}"
)
STREAM_CLOSED_WINDOWS_SQL = (
    f"SELECT * FROM {quarter_hour_totals(f'NOT {IS_LATE} AND ts < {HORIZON}')}"
)
