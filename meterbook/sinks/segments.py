"""Counter history storage that supports arbitrarily late samples.

Readings are stored as one segment per series and window. A new reading affects its own segment and
at most the next one in the series, so only those segments are recomputed and only their daily
partitions are rewritten.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from meterbook.functions.clock import DAY, format_partition_date, floor_time
from meterbook.operators import counters
from meterbook.operators.frames import null_safe_join, union_all
from meterbook.schema import to_ddl
from meterbook.session import materialize
from meterbook.sinks.summaries import refresh_summary
from meterbook.sinks.table import Extent, Table

MODEL_WINDOW = (*counters.MODEL_GROUP_KEY, "window_start")


@dataclass(frozen=True)
class SegmentUpdate:
    """Uncommitted segment changes computed from a batch of readings.

    Attributes:
        segments: The new or updated segments.
        days: The number of those segments per day.
        moved_days: The number of segments per day whose token increase changed.
    """

    segments: DataFrame
    days: Extent
    moved_days: Extent

    @property
    def moved(self) -> DataFrame:
        """The segments whose token increase differs from ``old_increase``."""
        return counters.with_boundary_deltas(self.segments).filter(
            "NOT increase <=> old_increase"
        )

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return ``existing_df`` with this update's segments upserted by segment key."""
        unchanged_df = existing_df.join(
            self.segments, list(counters.SEGMENT_KEY), "left_anti"
        )
        return unchanged_df.unionByName(self.segments.drop("old_increase"))


class SegmentStore:
    """Segments partitioned by day, plus daily per-series summaries that avoid full scans.

    Write an update's downstream results before committing it. If the job fails in between, the
    next run recomputes the same update.

    Args:
        like: A DataFrame with the same schema as the incoming readings.
        last_only: Whether to use only the last reading in each window.
    """

    def __init__(
        self, path: str, like: DataFrame, width: timedelta, last_only: bool = False
    ) -> None:
        self._packing = {"width": width, "last_only": last_only}
        segments = counters.pack_segments(like, width).selectExpr(
            "*", "last_value AS previous", "last_ts AS previous_ts"
        )
        self._segments, self._days = (
            Table(
                like.sparkSession,
                f"{path}/{name}",
                to_ddl(dict(df.dtypes)),
                format_partition_date("first_ts"),
            )
            for name, df in {
                "segments": segments,
                "series_days": _summarize_by_day(segments),
            }.items()
        )

    def revise(
        self, readings: DataFrame, num_partitions: int | None = None
    ) -> SegmentUpdate:
        """Compute the segment changes for ``readings``. Already stored readings have no effect.

        ``num_partitions`` sets the sort parallelism and defaults to the session's shuffle setting.
        """
        table = self._segments
        summaries = self._summaries()
        updated_df = materialize(
            counters.pack_segments(readings, **self._packing, tasks=num_partitions)
        )
        if table.exists():
            existing_df = table.read(table.extent(updated_df))
            updated_df = materialize(
                counters.merge_changed_segments(
                    updated_df, existing_df, **self._packing
                )
            )
        affected_days = self._days_near(updated_df, summaries) if table.exists() else []
        unaffected_summaries = summaries.filter(~table.partition.isin(affected_days))
        segments = materialize(
            counters.relink_segments(
                updated_df, table.read(affected_days), unaffected_summaries
            )
        )
        daily_counts = (
            counters.with_boundary_deltas(segments)
            .groupBy(table.partition)
            .agg(F.count("*"), expr("count_if(NOT increase <=> old_increase)"))
            .collect()
        )
        changed_increase_counts = {
            day: count for day, _, count in daily_counts if count
        }
        return SegmentUpdate(
            segments,
            {day: count for day, count, _ in daily_counts},
            changed_increase_counts,
        )

    def moved_windows(self, update: SegmentUpdate) -> DataFrame:
        """Return all segments for each user, model and window with a changed token increase."""
        merged_df = update.applied_to(self._segments.read(update.moved_days))
        changed_windows = update.moved.select(*MODEL_WINDOW).distinct()
        return counters.with_boundary_deltas(
            null_safe_join(merged_df, changed_windows, MODEL_WINDOW, "left_semi")
        )

    def commit(self, update: SegmentUpdate) -> None:
        """Write ``update`` to the segments table."""
        self._segments.rewrite(update.applied_to, update.days)

    def series(self) -> DataFrame:
        """Aggregate all stored readings into one row per series."""
        return counters.roll_up_segments(self._summaries())

    def _summaries(self) -> DataFrame:
        if self._segments.exists():
            refresh_summary(self._days, self._segments, _summarize_by_day)
        return self._days.read()

    def _days_near(self, updated_df: DataFrame, summaries: DataFrame) -> list[str]:
        """Return each updated segment's day and the next day on which its series has readings."""
        day = self._segments.partition.alias("day")
        updated_days = updated_df.select(
            *counters.SERIES_KEY, day, lit(True).alias("is_touched")
        )
        next_day = lead("day").over(
            Window.partitionBy(*counters.SERIES_KEY).orderBy("day")
        )
        affected_days = (
            union_all([updated_days, summaries.select(*counters.SERIES_KEY, day)])
            .groupBy(*counters.SERIES_KEY, "day")
            .agg(expr("any(is_touched) AS is_touched"))
            .withColumn("following", next_day)
            .filter("is_touched")
            .selectExpr("explode(array_compact(array(day, following))) AS day")
        )
        return [row.day for row in affected_days.distinct().collect()]


def _summarize_by_day(segments: DataFrame) -> DataFrame:
    day = floor_time("window_start", DAY).alias("window_start")
    return counters.roll_up_segments(counters.with_boundary_deltas(segments), day)
