"""Freshness and liveness checks for sources, individual collectors and the worker.

Liveness is based on ``updated_at``, because a running collector may only update existing rows
without inserting any.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, unix_micros

from meterbook.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    elapsed_whole_units,
)
from meterbook.functions.validity import is_valid
from meterbook.operators.frames import literal_frame, union_all
from meterbook.operators.ordered import with_running_aggregate, with_slices
from meterbook.schema import HEARTBEAT, STATUS_TYPES

# Maximum time without a write for each source: its usual cadence plus a margin.
DEFAULT_STALENESS_THRESHOLDS = {
    "litellm": 30 * MINUTE,
    "copilot": 30 * HOUR,
    "openai_api": 30 * HOUR,
    "anthropic_api": 30 * HOUR,
    "subscription": 35 * DAY,
    "opencode": 45 * MINUTE,
    "copilot_otel": DAY,
    "codex_cli": DAY,
    "anthropic_desktop": 30 * HOUR,
}
HEARTBEAT_TIMEOUT = 30 * MINUTE
# Freshness states in descending order of severity.
STATES = ("stale", "never_seen", "ok", "paused")

_IS_HEARTBEAT = f"source_system = '{HEARTBEAT}'"
_STATE_SQL = """CASE WHEN status = 'paused' THEN 'paused'
                 WHEN stale_seconds IS NULL THEN 'never_seen'
                 WHEN stale_seconds > threshold_seconds THEN 'stale'
                 ELSE 'ok' END"""
_MESSAGE_SQL = """CASE status
    WHEN 'never_seen' THEN
        concat('no rows for source_system=\\'', source_system, '\\' in telemetry.token_usage')
    WHEN 'stale' THEN
        concat(stale_seconds, 's since last ingest exceeds threshold ', threshold_seconds, 's')
    WHEN 'ok' THEN
        concat('last ingest ', stale_seconds, 's ago (threshold ', threshold_seconds, 's)')
    ELSE message END"""


def default_watch_list(spark: SparkSession, now: datetime) -> DataFrame:
    """Build the initial status table, listing the known sources as not yet checked."""
    rows = [
        (source, "unknown", threshold // SECOND, None, None, now, None, "setup")
        for source, threshold in DEFAULT_STALENESS_THRESHOLDS.items()
    ]
    return literal_frame(spark, rows, STATUS_TYPES)


def get_last_ingest_times(usage: DataFrame) -> DataFrame:
    """Return the time each source last wrote a fact row."""
    return usage.groupBy("source_system").agg(expr("max(updated_at) AS last_ingest_at"))


def classify_freshness(
    status: DataFrame, last_ingests: DataFrame, now: datetime
) -> DataFrame:
    """Classify each monitored source by its time in ``last_ingests``; paused ones stay paused."""
    monitored = status.filter(f"NOT {_IS_HEARTBEAT}").drop("last_ingest_at")
    return (
        monitored.join(last_ingests, "source_system", "left")
        .withColumn("stale_seconds", elapsed_whole_units("last_ingest_at", now, SECOND))
        .withColumn("status", expr(_STATE_SQL))
    )


def checked_status(
    status: DataFrame, last_ingests: DataFrame, now: datetime, checked_by: str
) -> DataFrame:
    """Return the status table with every source reclassified and a new heartbeat row."""
    sources = classify_freshness(status, last_ingests, now).withColumns(
        {
            "message": expr(_MESSAGE_SQL),
            "last_check_at": lit(now),
            "checked_by": lit(checked_by),
        }
    )
    ran_at = now.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    message = f"checker alive; ran at {ran_at}"
    heartbeat_row = (
        HEARTBEAT,
        "ok",
        HEARTBEAT_TIMEOUT // SECOND,
        0,
        now,
        now,
        message,
        checked_by,
    )
    heartbeat = literal_frame(status.sparkSession, [heartbeat_row], STATUS_TYPES)
    return sources.selectExpr(*STATUS_TYPES).union(heartbeat)


def status_counts(status: DataFrame) -> DataFrame:
    """Count the sources in each state, excluding the heartbeat row."""
    sources = status.filter(f"NOT {_IS_HEARTBEAT}")
    return sources.groupBy("status").agg(expr("count(*) AS sources"))


def evaluate_health(status: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    """Evaluate the stored status table at each check time, independently of the worker.

    ``exit_code`` is 2 if the heartbeat is overdue, else 1 if a source is stale, else 2 if no
    heartbeat was ever recorded, else 0.
    """
    counted_states = ("ok", "stale", "never_seen", "paused")
    summary = status.agg(
        *(
            expr(f"count_if(status = '{state}') AS {state}_count")
            for state in counted_states
        ),
        expr(f"max(IF({_IS_HEARTBEAT}, last_check_at, NULL)) AS beat_at"),
        expr(f"max(IF({_IS_HEARTBEAT}, threshold_seconds, NULL)) AS beat_budget"),
    )
    return (
        summary.withColumn("checked_at", explode(lit(list(check_times))))
        .withColumn("beat_age", F.round(elapsed("beat_at", "checked_at", SECOND)))
        .selectExpr(
            "checked_at",
            *(f"{state}_count" for state in counted_states),
            "beat_at IS NOT NULL AS heartbeat_seen",
            "coalesce(beat_age > beat_budget, false) AS heartbeat_stale",
        )
        .selectExpr(
            "*",
            """CASE WHEN heartbeat_stale THEN 2 WHEN stale_count > 0 THEN 1
                    WHEN NOT heartbeat_seen THEN 2 ELSE 0 END AS exit_code""",
        )
    )


def status_report(status: DataFrame, now: datetime) -> DataFrame:
    """Report the stored states as lines numbered by severity, with alerts for stale sources."""
    severity = (
        f"coalesce(nullif(array_position(array{STATES}, status), 0), {len(STATES) + 1})"
    )
    # collect_list is safe: the table has one row per monitored source, regardless of usage volume.
    by_severity = f"sort_array(collect_list(struct({severity}, source_system, struct(*) AS state)))"
    lines = (
        status.selectExpr(f"posexplode({by_severity}.state) AS (position, state)")
        .selectExpr("position + 1 AS line_no", "state.*")
        .withColumn("since_check", F.round(elapsed("last_check_at", now, SECOND)))
        .fillna({"message": ""})
    )
    return lines.selectExpr(
        "line_no",
        "source_system",
        "status",
        "threshold_seconds",
        "coalesce(stale_seconds, -1) AS stale_seconds",
        "bigint(since_check) AS seconds_since_check",
        "message",
        "IF(status = 'stale', concat(source_system, ': ', message), NULL) AS alert_line",
    )


def collector_freshness(
    usage: DataFrame, status: DataFrame, now: datetime
) -> DataFrame:
    """Classify each user's collector. ``replay_only`` flags live ones with no recent inserts."""
    last_activity = usage.groupBy("source_system", "user_id").agg(
        expr("max(updated_at) AS last_ingest_at"),
        expr("max(created_at) AS last_insert_at"),
    )
    ages = {
        "stale_seconds": elapsed_whole_units("last_ingest_at", now, SECOND),
        "since_insert": elapsed_whole_units("last_insert_at", now, SECOND),
    }
    return (
        last_activity.join(
            status.select("source_system", "status", "threshold_seconds"),
            "source_system",
        )
        .withColumns(ages)
        .withColumn("status", expr(_STATE_SQL))
        .selectExpr(
            "source_system",
            "user_id",
            "threshold_seconds",
            "last_ingest_at",
            "stale_seconds",
            "status",
            "status = 'ok' AND since_insert > threshold_seconds AS replay_only",
        )
    )


def find_outages(writes: DataFrame, status: DataFrame, now: datetime) -> DataFrame:
    """Return gaps between valid writes that exceed the threshold; ongoing outages have no end."""
    monitored = status.filter("status <> 'paused'").select(
        "source_system", "threshold_seconds"
    )
    valid_writes = writes.filter(is_valid() & (col("written_at") <= now))
    events = union_all(
        [
            valid_writes.selectExpr(
                "source_system", "written_at", "false AS is_now"
            ).distinct(),
            monitored.selectExpr("source_system", "true AS is_now").withColumn(
                "written_at", lit(now)
            ),
        ]
    )
    sliced = with_slices(events, unix_micros("written_at"), like=writes)
    gaps = with_running_aggregate(
        sliced,
        ["source_system"],
        ["written_at", "is_now"],
        F.max,
        "written_at",
        "silent_from",
    )
    return (
        gaps.withColumn(
            "silent_seconds", elapsed_whole_units("silent_from", "written_at", SECOND)
        )
        .join(monitored, "source_system")
        .filter("silent_seconds > threshold_seconds")
        .selectExpr(
            "source_system",
            "silent_from",
            "IF(is_now, NULL, written_at) AS resumed_at",
            "silent_seconds",
            "threshold_seconds",
        )
    )
