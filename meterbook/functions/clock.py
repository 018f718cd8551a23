"""UTC time arithmetic. Uses epoch offsets, so results don't depend on the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?{_TIMEZONE_PATTERN}?)?\z"
)

Time = Column | str | datetime


@dataclass(frozen=True)
class TimeRange:
    """The time interval ``[start, end)``, or ``[start, end]`` if ``closed`` is set.

    If ``end`` is None, the range has no upper bound.
    """

    start: datetime
    end: datetime | None = None
    closed: bool = False

    def widened(self, window_size: timedelta) -> "TimeRange":
        """Return the range expanded outward to the nearest window boundaries."""
        end = self.end and ceil_datetime(self.end, window_size)
        return TimeRange(floor_datetime(self.start, window_size), end, self.closed)

    def holds(self, column: str) -> Column:
        """Return whether the timestamp in ``column`` falls within the range."""
        time = col(column)
        if self.end is None:
            return time >= self.start
        return (time >= self.start) & (
            time <= self.end if self.closed else time < self.end
        )


def floor_datetime(timestamp: datetime, window_size: timedelta) -> datetime:
    """Round ``timestamp`` down to an epoch-aligned window boundary."""
    return EPOCH + (timestamp - EPOCH) // window_size * window_size


def ceil_datetime(timestamp: datetime, window_size: timedelta) -> datetime:
    """Round ``timestamp`` up to an epoch-aligned window boundary."""
    return floor_datetime(timestamp + window_size - MICROSECOND, window_size)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of ``timestamp``."""
    return timestamp.astimezone(UTC).date()


def to_micros(timestamp: datetime) -> int:
    """Convert ``timestamp`` to microseconds since the epoch."""
    return (timestamp - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def epoch_micros(time: Time) -> Column:
    """Convert a timestamp column or datetime literal to microseconds since the epoch."""
    if isinstance(time, datetime):
        return expr(f"{to_micros(time)}L")
    return unix_micros(time)


def shift(time: Time, offset: timedelta) -> Column:
    """Shift ``time`` by an exact duration."""
    return timestamp_micros(epoch_micros(time) + offset // MICROSECOND)


def floor_time(time: Time, window_size: timedelta) -> Column:
    """Round ``time`` down to an epoch-aligned window boundary."""
    micros = epoch_micros(time)
    return timestamp_micros(micros - pmod(micros, window_size // MICROSECOND))


def ceil_time(time: Time, window_size: timedelta) -> Column:
    """Round ``time`` up to an epoch-aligned window boundary."""
    micros = epoch_micros(time)
    return timestamp_micros(micros + pmod(-micros, window_size // MICROSECOND))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)))


def format_partition_date(time: Column | str) -> Column:
    """Format a timestamp's UTC date as a ``YYYY-MM-DD`` partition value."""
    return utc_date(time).cast("string")


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * (DAY // SECOND))


def micros_between(start: Time, end: Time) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def elapsed(start: Time, end: Time, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, as a decimal that is safe to round."""
    return micros_between(start, end).cast("decimal(19,0)") / (unit // MICROSECOND)


def elapsed_whole_units(start: Time, end: Time, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, floored to an integer."""
    micros = micros_between(start, end)
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.f][zone]]``, defaulting to UTC. Other input yields null."""
    suffix = when(length(text) == 10, "T00:00:00Z").when(
        ~text.rlike(rf"{_TIMEZONE_PATTERN}\z"), "Z"
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        concat_ws("", text, suffix).try_cast("timestamp"),
    )
