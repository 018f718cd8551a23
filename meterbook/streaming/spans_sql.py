"""DuckDB SQL equivalent of the ``streaming.spans`` job."""

from meterbook.plans.ingest_sql import HOURLY_SPAN_TOTALS

STREAM_SPAN_ROLLUP_SQL = HOURLY_SPAN_TOTALS
