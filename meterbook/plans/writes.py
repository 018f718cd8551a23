"""Jobs that create the warehouse tables and apply the collectors' write log to them."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterbook.functions.clock import MINUTE
from meterbook.functions.validity import build_quarantine_entry, is_valid, violations
from meterbook.operators import quality, upsert, usage
from meterbook.operators.frames import union_all
from meterbook.schema import FACT_COLUMNS, PROXY, USAGE_COLUMNS, VENDOR_APIS, to_ddl
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.facts import usage_partition
from meterbook.sinks.quarantine import extract_rejections
from meterbook.sinks.summaries import refresh_summary
from meterbook.sinks.table import Seed
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)

# Source systems for each dedicated collector. A default collector handles all other sources.
SEPARATE_COLLECTORS = {"proxies": (PROXY,), "vendor_apis": VENDOR_APIS}


def fact_table_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create the fact, watermark and status tables from their exports if they don't exist.

    Exported rows are deduplicated by usage key, keeping the highest id. The dropped rows are
    saved to ``removed_duplicates``. Returns the fact table.
    """
    workspace = Workspace(spark, data_dir, settings)
    tables = [workspace.facts, workspace.watermarks, workspace.status]
    if workspace.landing.has("token_usage"):
        duplicates_seed = Seed(workspace.read("token_usage"), upsert.superseded_rows)
        tables.append(workspace.table("removed_duplicates", seed=duplicates_seed))
    run_concurrently(spark, *(table.create for table in tables))
    return workspace.facts.read().selectExpr(*FACT_COLUMNS)


def usage_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the write log into the fact table, replacing matched rows, and return the table."""
    workspace = Workspace(spark, data_dir, settings)
    apply_writes(workspace, workspace.read("usage_writes"), workspace.now)
    return workspace.facts.read().selectExpr(*FACT_COLUMNS)


def concurrent_collector_upserts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    collectors: Mapping[str, Sequence[str]] = SEPARATE_COLLECTORS,
) -> DataFrame:
    """Upsert each collector's subset of the write log concurrently and return the fact table.

    The collectors share only the warehouse directory, as separate applications would. Sources
    write to disjoint partitions, so each merges once and the result matches a single upsert.
    """
    workspace = Workspace(spark, data_dir, settings)
    workspace.facts.create()
    source = col("source_system")
    dedicated_sources = [
        system for systems in collectors.values() for system in systems
    ]
    predicates = [source.isin(*systems) for systems in collectors.values()]
    predicates.append(source.isNull() | ~source.isin(dedicated_sources))

    def run_collector(predicate: Column) -> None:
        collector_workspace = workspace.next_cycle()
        apply_writes(
            collector_workspace,
            collector_workspace.read("usage_writes").filter(predicate),
            collector_workspace.now,
        )

    run_concurrently(
        spark, *(partial(run_collector, predicate) for predicate in predicates)
    )
    return workspace.facts.read().selectExpr(*FACT_COLUMNS)


def upsert_replay_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the write log twice and return totals per source before and after each pass."""
    workspace = Workspace(spark, data_dir, settings)
    facts = workspace.facts
    writes_df = upsert.writes_as_batch(workspace.read("usage_writes"), workspace.now)
    _, batch_df = run_concurrently(spark, facts.create, partial(materialize, writes_df))
    snapshots = [facts.read()]
    for _ in range(2):
        facts.upsert(batch_df)
        snapshots.append(facts.read())
    return union_all(
        usage.source_totals(snapshot_df).selectExpr(f"{pass_no} AS pass_no", "*")
        for pass_no, snapshot_df in enumerate(snapshots)
    )


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the write log, refresh the daily summary for affected days and return the summary."""
    workspace = Workspace(spark, data_dir, settings)
    partition_expr = usage_partition(col("usage_date"))
    summary_table = workspace.table(
        "daily_summary", usage.DAILY_SUMMARY_SCHEMA, partition_expr
    )
    workspace.facts.create()
    refresh_summary(summary_table, workspace.facts, usage.daily_summary)
    apply_writes(workspace, workspace.read("usage_writes"), workspace.now)
    refresh_summary(summary_table, workspace.facts, usage.daily_summary)
    return summary_table.read()


def offgrid_cleanup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source: str = PROXY,
    look_back: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Delete and return rows with misaligned windows that a recent test run wrote for ``source``.

    The rows are saved to ``deleted_rows`` first. If the fact table doesn't exist yet, they are
    deleted from a copy of the export, which reports and the migration read from then on.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.facts if workspace.facts.exists() else workspace.export_copy
    is_test_row = quality.is_test_pollution(source, workspace.now - look_back)
    deleted_df = materialize(
        table.read().filter(is_test_row).select("id", *FACT_COLUMNS)
    )
    audit_df = deleted_df.selectExpr(
        "*", "concat(id, '@', unix_micros(updated_at)) AS entry_id"
    )
    audit_table = workspace.table(
        "deleted_rows", to_ddl(dict(audit_df.dtypes)), table.partition
    )
    audit_table.append(audit_df, key="entry_id")
    table.rewrite(lambda df: df.filter(~is_test_row), table.extent(deleted_df))
    return deleted_df.select("id", "window_start", "window_end", "model_id", "user_id")


def write_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the write log into ``valid_writes`` and ``invalid_writes``; return all violations."""
    workspace = Workspace(spark, data_dir, settings)
    writes_df = workspace.read("usage_writes")
    invalid_df = writes_df.filter(~is_valid()).withColumn("violations", violations())
    _, stored_invalid_df = run_concurrently(
        spark,
        partial(
            workspace.table("valid_writes").overwrite, writes_df.filter(is_valid())
        ),
        partial(workspace.table("invalid_writes").overwrite, invalid_df),
    )
    return stored_invalid_df.selectExpr(
        "write_id", "batch_id", "inline(violations)"
    ).selectExpr("write_id", "column_name", "batch_id", "problem", "bad_value")


def latest_write_per_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact the write log to the latest valid record for each usage key."""
    latest_df = upsert.latest_writes(
        Workspace(spark, data_dir, settings).read("usage_writes")
    )
    return latest_df.selectExpr(*USAGE_COLUMNS, "write_id", "write_count")


def upsert_batch_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the records in each batch that an upsert would reject, insert, update or replay."""
    workspace = Workspace(spark, data_dir, settings)
    return upsert.count_write_outcomes(
        workspace.read("usage_writes"), workspace.usage_once()
    )


def apply_writes(
    workspace: Workspace, writes_df: DataFrame, now: datetime | None
) -> None:
    """Upsert the latest valid write for each key and quarantine invalid writes.

    Rows are timestamped with ``now``, or with their arrival time if ``now`` is None.
    """
    invalid_df = writes_df.filter(~is_valid())
    rejected_df = invalid_df.withColumn(
        "rejection", build_quarantine_entry("write_id", "written_at")
    )
    applied_count, rejected_count = run_concurrently(
        workspace.spark,
        lambda: workspace.facts.upsert(
            materialize(upsert.writes_as_batch(writes_df, now))
        ),
        partial(
            workspace.quarantine.add,
            extract_rejections(rejected_df, upsert.WRITE_LOG_FEED),
        ),
    )
    log.info(
        "applied %d records and quarantined %d in %s",
        applied_count,
        rejected_count,
        workspace.warehouse,
    )
