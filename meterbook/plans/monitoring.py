"""Jobs that monitor source freshness and worker health.

The worker records each source's status and its own heartbeat. The watchdog jobs only read those
records, so they can run elsewhere and detect when the worker itself has stopped.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterbook.functions.clock import HOUR, SECOND
from meterbook.operators import freshness
from meterbook.operators.frames import literal_frame
from meterbook.schema import HEARTBEAT, STATUS_TYPES
from meterbook.settings import DEFAULTS, Settings
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)

# Metadata key for the fact table version that the stored last_ingest_at values reflect.
_FACTS_VERSION_KEY = "facts_version"


def freshness_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scan the full fact table and store each monitored source's status, plus a heartbeat."""
    workspace = Workspace(spark, data_dir, settings)
    record_status(workspace, freshness.get_last_ingest_times(workspace.usage()))
    status = workspace.status.read()
    log.info("sources per status: %s", dict(freshness.status_counts(status).collect()))
    return status


def watchdog_verdict(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    look_ahead: Sequence[timedelta] = (timedelta(0), HOUR),
) -> DataFrame:
    """Check the recorded statuses for stale sources or a stopped worker.

    The result for the current time is also written as the JSON document ``watchdog_summary``.

    Args:
        look_ahead: Check times, as offsets from now. A future check shows what the result will be
            if the worker writes nothing until then.
    """
    workspace = Workspace(spark, data_dir, settings)
    status = workspace.recorded_status()
    workspace.write_json("watchdog_summary", status_document(workspace, status))
    return freshness.evaluate_health(
        status, [workspace.now + offset for offset in look_ahead]
    )


def watchdog_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the recorded source statuses, worst first, with an alert line for each stale source."""
    workspace = Workspace(spark, data_dir, settings)
    return freshness.status_report(workspace.recorded_status(), workspace.now)


def user_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report freshness per collector to detect stale collectors in an otherwise fresh source."""
    workspace = Workspace(spark, data_dir, settings)
    return freshness.collector_freshness(
        workspace.usage(), workspace.status.read(), workspace.now
    )


def ingest_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in the write log that exceed a monitored source's staleness threshold."""
    workspace = Workspace(spark, data_dir, settings)
    return freshness.find_outages(
        workspace.read("usage_writes"), workspace.status.read(), workspace.now
    )


def status_document(workspace: Workspace, status: DataFrame) -> DataFrame:
    """Return a single-row summary of current health, with the status report nested in ``rows``."""
    report = freshness.status_report(status, workspace.now).drop("alert_line")
    rows = report.selectExpr("sort_array(collect_list(struct(*)))").scalar()
    return freshness.evaluate_health(status, [workspace.now]).withColumn("rows", rows)


def record_status(workspace: Workspace, last_ingest_times: DataFrame) -> None:
    """Store each source's status, derived from its ``last_ingest_at``, and the heartbeat."""
    now = workspace.now
    checked_by = workspace.settings.checked_by
    workspace.status.rewrite(
        lambda stored: freshness.checked_status(
            stored, last_ingest_times, now, checked_by
        ),
        marks={_FACTS_VERSION_KEY: None},
    )


def refresh_status(workspace: Workspace) -> None:
    """Refresh statuses after a cycle, reading only fact partitions written since the last check."""
    facts = workspace.facts
    now = workspace.now
    checked_by = workspace.settings.checked_by
    version = facts.version()

    def update_status(stored: DataFrame) -> DataFrame:
        last_version = workspace.status.mark(_FACTS_VERSION_KEY)
        changed_partitions = (
            None if last_version is None else version.changed_since(last_version)
        )
        writes = facts.read(changed_partitions, version).select(
            "source_system", "updated_at"
        )
        if last_version is not None:
            writes = writes.union(stored.select("source_system", "last_ingest_at"))
        return freshness.checked_status(
            stored, freshness.get_last_ingest_times(writes), now, checked_by
        )

    workspace.status.rewrite(update_status, marks={_FACTS_VERSION_KEY: version.number})


def finish_cycle(workspace: Workspace) -> None:
    """Refresh statuses and the heartbeat. Failures are only logged; the watchdog detects them."""
    try:
        refresh_status(workspace)
    except Exception:
        log.exception("the freshness check failed")


def watch_source(
    workspace: Workspace,
    source: str,
    threshold: timedelta | None = None,
    paused: str | None = None,
) -> None:
    """Start monitoring a source, change its staleness threshold, or pause or resume its alerts.

    Args:
        threshold: Maximum time since the last ingest before the source is stale. None keeps the
            threshold of an already monitored source.
        paused: Reason the source is intentionally offline. None lets the next check set its status.
    """
    if source == HEARTBEAT:
        raise ValueError("the heartbeat can't be paused or given a budget")
    is_source = col("source_system") == source
    current = (
        workspace.status.read().filter(is_source).select("threshold_seconds").first()
    )
    if threshold is None and current is None:
        raise ValueError(f"{source!r} isn't watched yet and needs a budget")
    threshold_seconds = (
        current.threshold_seconds if threshold is None else threshold // SECOND
    )
    status = "unknown" if paused is None else "paused"
    row = (
        source,
        status,
        threshold_seconds,
        None,
        None,
        workspace.now,
        paused,
        "operator",
    )
    entry = literal_frame(workspace.spark, [row], STATUS_TYPES)
    workspace.status.rewrite(
        lambda stored: stored.filter(~is_source).union(entry),
        marks={_FACTS_VERSION_KEY: None},
    )
