"""Watermark tracking and resume points for incremental collection.

A watermark is the exclusive end of the last processed window. It also advances over empty windows
so that they aren't rescanned, and only moves back when an operator rewinds it.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from meterbook.functions.clock import (
    DAY,
    MICROSECOND,
    SECOND,
    ceil_datetime,
    ceil_time,
    from_micros,
    micros_between,
    shift,
    elapsed_whole_units,
)
from meterbook.operators.frames import null_safe_join, union_all
from meterbook.operators.ordered import salted_join
from meterbook.schema import PROXY, USAGE_KEY


@dataclass(frozen=True)
class BackfillLimits:
    """The time bounds of a backfill.

    Attributes:
        floor: The start of the oldest complete window whose samples are still retained.
        horizon: The end of the latest closed window.
        width: The window duration, to which range boundaries are aligned.
        cap: The maximum time span processed in one cycle.
        default_start: The start time for users with no watermark or stored usage.
    """

    floor: datetime
    horizon: datetime
    width: timedelta
    cap: timedelta
    default_start: datetime


def retention_floor(
    samples: DataFrame, retention_cutoff: datetime, width: timedelta
) -> datetime:
    """Round the oldest sample time, or ``retention_cutoff`` if none, up to a window boundary.

    The first search stops one day after the cutoff, which lets the scan skip all newer files.
    """
    for candidates in (samples.filter(col("ts") < retention_cutoff + DAY), samples):
        oldest_micros = candidates.selectExpr("unix_micros(min(ts))").first()[0]
        if oldest_micros is not None:
            return ceil_datetime(from_micros(oldest_micros), width)
    return ceil_datetime(retention_cutoff, width)


def align_watermarks(watermarks: DataFrame, width: timedelta) -> DataFrame:
    """Round each watermark up to a window boundary; rounding down would only reprocess data."""
    return (
        watermarks.select("source_system", "user_id", "last_processed_end")
        .withColumn("snapped_end", ceil_time("last_processed_end", width))
        .withColumn("was_misaligned", expr("snapped_end <> last_processed_end"))
        .withColumn(
            "skipped_micros", micros_between("last_processed_end", "snapped_end")
        )
    )


def get_backfill_users(watermarks: DataFrame, samples: DataFrame) -> DataFrame:
    """Return users that have a proxy watermark or samples, with any watermark as ``marked``."""
    proxy_watermarks = watermarks.filter(f"source_system = '{PROXY}'").select(
        "user_id", "last_processed_end"
    )
    users = union_all([proxy_watermarks, samples.select("user_id")])
    return users.groupBy("user_id").agg(expr("max(last_processed_end) AS marked"))


def next_ranges(
    users: DataFrame, usage: DataFrame, limits: BackfillLimits
) -> DataFrame:
    """Plan the next range for each user from ``get_backfill_users``, oldest windows first.

    A user resumes at the watermark, falling back to the end of the last stored proxy row and then
    the default start. ``lost_windows`` counts windows between that point and the retention floor.
    """
    proxy_by_user = usage.filter(f"source_system = '{PROXY}'").groupBy("user_id")
    user_state = null_safe_join(
        users, proxy_by_user.agg(expr("max(window_end) AS stored")), ["user_id"], "left"
    )
    origin = """CASE WHEN marked IS NOT NULL THEN 'watermark'
                     WHEN stored IS NOT NULL THEN 'stored' ELSE 'default' END AS mark_origin"""
    watermark = coalesce("marked", "stored", lit(limits.default_start))
    capped_end = least(shift("range_start", limits.cap), lit(limits.horizon))
    return (
        user_state.select("user_id", watermark.alias("mark"), expr(origin))
        .withColumn("resume_at", ceil_time("mark", limits.width))
        .withColumn("range_start", greatest("resume_at", lit(limits.floor)))
        .withColumn("range_end", greatest("range_start", capped_end))
        .withColumn(
            "planned_windows",
            elapsed_whole_units("range_start", "range_end", limits.width),
        )
        .withColumn(
            "lost_windows",
            elapsed_whole_units("resume_at", "range_start", limits.width),
        )
    )


def split_ranges(ranges: DataFrame, step: timedelta, output_col: str) -> DataFrame:
    """Split each user's range into chunks of at most ``step``, numbered from 1 in ``output_col``."""
    step_micros = step // MICROSECOND
    chunk_starts = (
        f"sequence(unix_micros(range_start), unix_micros(range_end) - 1, {step_micros})"
    )
    return (
        ranges.filter("range_start < range_end")
        .selectExpr(
            "user_id", "range_end", f"posexplode({chunk_starts}) AS (position, start)"
        )
        .selectExpr(
            "user_id",
            f"position + 1 AS {output_col}",
            "timestamp_micros(start) AS range_start",
            f"least(timestamp_micros(start + {step_micros}), range_end) AS range_end",
        )
    )


def with_chunk_number(
    df: DataFrame, ranges: DataFrame, step: timedelta, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of the ``split_ranges`` chunk containing ``window_start``."""
    range_starts = ranges.select("user_id", "range_start")
    chunk_number = (elapsed_whole_units("range_start", "window_start", step) + 1).cast(
        "int"
    )
    joined = salted_join(df, range_starts, ["user_id"], ["model_id", "window_start"])
    return joined.withColumn(output_col, chunk_number).drop("range_start")


def advance_watermarks(
    watermarks: DataFrame, ranges: DataFrame, now: datetime
) -> DataFrame:
    """Advance proxy watermarks to each processed range's end, flagging changes as ``advanced``."""
    processed_ends = ranges.filter("range_start < range_end").selectExpr(
        f"'{PROXY}' AS source_system", "user_id", "range_end"
    )
    should_advance = expr(
        "coalesce(range_end > last_processed_end, range_end IS NOT NULL)"
    )
    return null_safe_join(
        watermarks, processed_ends, ["user_id", "source_system"], "full"
    ).select(
        "source_system",
        "user_id",
        expr("greatest(last_processed_end, range_end) AS last_processed_end"),
        when(should_advance, now).otherwise(expr("updated_at")).alias("updated_at"),
        "notes",
        should_advance.alias("advanced"),
    )


def rewind(
    watermarks: DataFrame, condition: Column, target: datetime, now: datetime
) -> DataFrame:
    """Reset proxy watermarks matching ``condition`` to ``target``, if they are later than it."""
    should_rewind = (
        condition
        & (col("source_system") == PROXY)
        & (col("last_processed_end") > target)
    )
    updates = {
        "last_processed_end": target,
        "updated_at": now,
        "notes": "rewound by an operator",
    }
    return watermarks.withColumns(
        {
            name: when(should_rewind, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def resume_points(usage: DataFrame, collect_until: datetime) -> DataFrame:
    """Return the last collected window end and backlog in seconds per source, model and user."""
    last_collected = usage.groupBy("source_system", "model_id", "user_id").agg(
        expr("max(window_end) AS last_collected")
    )
    pending_seconds = greatest(
        elapsed_whole_units("last_collected", collect_until, SECOND), lit(0)
    )
    return last_collected.withColumns(
        {"collect_until": lit(collect_until), "pending_seconds": pending_seconds}
    )


def get_pending_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return candidates missing from ``stored`` or that arrived after the stored row's last update.

    Adds ``last_collected``, the latest stored window end for the row's source, model and user, and
    ``load_reason``: ``refetched`` for an existing key, ``gap`` if the window starts before
    ``last_collected``, and ``resumed`` otherwise. Both inputs must have unique keys.
    """
    collector_key = ["source_system", "model_id", "user_id"]
    joined = null_safe_join(
        candidates, stored.select(*USAGE_KEY, "updated_at"), USAGE_KEY, "left"
    )
    pending = joined.filter("updated_at IS NULL OR arrived_at > updated_at")
    last_collected = stored.groupBy(*collector_key).agg(
        expr("max(window_end) AS last_collected")
    )
    load_reason = """CASE WHEN updated_at IS NOT NULL THEN 'refetched'
                     WHEN window_start < last_collected THEN 'gap' ELSE 'resumed' END"""
    enriched = salted_join(
        pending,
        last_collected,
        collector_key,
        ["window_start"],
        "left",
        like=candidates,
    )
    return enriched.withColumn("load_reason", expr(load_reason)).drop("updated_at")
