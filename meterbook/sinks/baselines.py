"""Counter baselines that let incremental backfills skip already processed samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterbook.functions.clock import from_micros, to_micros
from meterbook.operators import counters
from meterbook.operators.frames import empty_frame
from meterbook.sinks.table import Table

_BOUND_COLUMNS = ("ts", "landed_at")


class Baselines(Table):
    """The latest reading per series before the minimum backfill watermark across all users.

    Baselines replace all earlier samples, except for late-arriving ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, counters.READING_SCHEMA)

    def uncovered(self, samples: DataFrame) -> DataFrame:
        """Return samples not covered by the baselines. The filter is pushed down to the scan."""
        cutoffs = self.version().marks
        if cutoffs.get("ts") is None:
            return samples
        is_recent, is_new_arrival = (
            col(name) >= from_micros(cutoffs[name]) for name in _BOUND_COLUMNS
        )
        return samples.filter(is_recent | is_new_arrival)

    def readings(self, samples: DataFrame) -> DataFrame:
        """Return the readings needed by later windows: uncovered samples plus the baselines."""
        return counters.readings(self.uncovered(samples)).unionByName(self.read())

    def move_up(
        self, segments: DataFrame, watermark: datetime, arrival_cutoff: datetime
    ) -> None:
        """Advance the baselines to the latest readings in ``segments`` before ``watermark``.

        ``segments`` must reflect all samples that landed before ``arrival_cutoff``.
        """
        latest_df = counters.get_latest_readings(
            segments.filter(col("last_ts") < watermark)
        )
        self.overwrite(
            latest_df,
            {"ts": to_micros(watermark), "landed_at": to_micros(arrival_cutoff)},
        )

    def forget(self) -> None:
        """Reset the baselines so the next backfill reads all samples again."""
        self.overwrite(
            empty_frame(self.spark, counters.READING_SCHEMA),
            dict.fromkeys(_BOUND_COLUMNS),
        )
