"""DuckDB SQL equivalents of the ``streaming.collection`` jobs."""

from meterbook.plans import ingest_sql

STREAM_COLLECTION_DAEMON_SQL = ingest_sql.union_all(
    ingest_sql.FETCHED_USAGE, ingest_sql.SUBSCRIPTION_BILLING_SQL
)
STREAM_MANUAL_IMPORT_SQL = ingest_sql.MANUAL_IMPORT_SQL
