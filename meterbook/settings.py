"""Configuration shared by all jobs."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from meterbook.functions.clock import DAY, QUARTER_HOUR
from meterbook.schema import WINDOW_LENGTHS

SNAPSHOT_TIME = datetime(2024, 3, 15, 0, 18, tzinfo=UTC)
# Sentinel: equal to SNAPSHOT_TIME but a distinct object, so an omitted ``now`` can be detected.
_UNSET_TIME = SNAPSHOT_TIME.replace()


@dataclass(frozen=True)
class Settings:
    """Time and storage settings for a job run.

    Attributes:
        now: The run timestamp. None uses the wall clock, as the CLI does. A trial run may omit it
            and is then pinned to ``SNAPSHOT_TIME`` for reproducible results.
        lag: The delay after a window ends before it is considered complete.
        window_width: The window size that counter rollups and watermarks are aligned to.
        history_start: The collection start time when no data is stored yet.
        backfill_cap: The maximum time range per user in one backfill cycle.
        retention: The retention period for counter samples.
        stale_after_hours: Hours since a source's last insert before verification reports it stale.
        default_user: The user for inputs without one. None attributes them to the organisation.
        checked_by: The checker name recorded on freshness check rows.
        warehouse: The root directory for tables. None makes this a trial run, which writes to a
            new directory under ``spark.checkpoint.dir``.
    """

    now: datetime | None = _UNSET_TIME
    lag: timedelta = timedelta(minutes=5)
    window_width: timedelta = QUARTER_HOUR
    history_start: datetime = datetime(2024, 1, 1, tzinfo=UTC)
    backfill_cap: timedelta = DAY
    retention: timedelta = 15 * DAY
    stale_after_hours: int = 26
    default_user: str | None = None
    checked_by: str = "worker"
    warehouse: str | None = None

    def __post_init__(self) -> None:
        if self.warehouse is not None and self.now is _UNSET_TIME:
            raise ValueError(
                "a warehouse needs now to be stated; None follows the clock"
            )
        if any(ts and ts.tzinfo is None for ts in (self.now, self.history_start)):
            raise ValueError("now and history_start need a time zone")
        if self.lag < timedelta(0):
            raise ValueError("lag must not be negative")
        if self.window_width not in WINDOW_LENGTHS.values():
            raise ValueError("window_width must be a quarter hour, an hour or a day")
        if (
            self.backfill_cap < self.window_width
            or self.backfill_cap % self.window_width
        ):
            raise ValueError("backfill_cap must be a whole number of windows")

    def storing_in(self, warehouse: str) -> "Settings":
        """Return a copy of these settings that uses ``warehouse`` and the same run timestamp."""
        return replace(self, now=self.now and self.now.replace(), warehouse=warehouse)


DEFAULTS = Settings()
