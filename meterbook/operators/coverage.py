"""Time coverage checks for stored windows: misalignment, overlaps and gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, unix_micros, when

from meterbook.functions.clock import (
    DAY,
    EPOCH,
    MICROSECOND,
    TimeRange,
    ceil_time,
    floor_time,
    micros_between,
    utc_date,
    elapsed_whole_units,
)
from meterbook.operators.frames import null_safe_join
from meterbook.operators.ordered import with_running_aggregate, with_slices
from meterbook.schema import PROXY, WINDOW_LENGTHS

_SERIES_KEY = ("source_system", "model_id", "user_id")
_MONTH_LENGTHS = (28 * DAY, 31 * DAY)
# Coverage is a bitmap with one bit per window, in blocks that fit a bigint and never span two days.
_MAX_BLOCK_WINDOWS = 48


def find_misaligned_windows(usage: DataFrame) -> DataFrame:
    """Return rows whose window has a misaligned start or the wrong length for its granularity."""
    start = col("window_start")
    granularity = col("granularity")
    length = micros_between("window_start", "window_end")
    is_month = granularity == "month"
    off_grid = when(is_month, start != floor_time(start, DAY))
    wrong_length = when(
        is_month, ~length.between(*(n // MICROSECOND for n in _MONTH_LENGTHS))
    )
    for name, width in WINDOW_LENGTHS.items():
        off_grid = off_grid.when(granularity == name, start != floor_time(start, width))
        wrong_length = wrong_length.when(
            granularity == name, length != width // MICROSECOND
        )
    return (
        usage.selectExpr(
            "id", "source_system", "granularity", "window_start", "window_end"
        )
        .withColumns({"off_grid": off_grid, "wrong_length": wrong_length})
        .filter("off_grid OR wrong_length")
    )


def find_overlaps(usage: DataFrame) -> DataFrame:
    """Return windows that start before an earlier window in the same series ends."""
    overlapping = _with_covered_until(usage).filter("window_start < covered_until")
    return overlapping.selectExpr(
        "*", "least(covered_until, window_end) AS overlap_end"
    )


def find_gaps(usage: DataFrame) -> DataFrame:
    """Return the intervals within each series that no window covers."""
    return (
        _with_covered_until(usage)
        .filter("covered_until < window_start")
        .selectExpr(
            *_SERIES_KEY, "covered_until AS gap_start", "window_start AS gap_end"
        )
        .withColumn("gap_micros", micros_between("gap_start", "gap_end"))
    )


def daily_coverage(
    watermarks: DataFrame, usage: DataFrame, period: TimeRange, width: timedelta
) -> DataFrame:
    """Count the windows in ``period`` by day and state for each user with a proxy watermark.

    A window is covered if it lies within one proxy row. Otherwise it is quiet if the watermark has
    passed it, or missing if not. Windows are encoded as bitmasks, so each day needs few rows.
    """
    block_size = min(DAY // width, _MAX_BLOCK_WINDOWS)
    start_index, end_index = (
        (bound - EPOCH) // width for bound in (period.start, period.end)
    )

    def explode_blocks(start: str, end: str) -> str:
        return f"explode(sequence({start} div {block_size}, ({end} - 1) div {block_size})) AS block"

    def build_bitmask(start: str | int, end: str | int) -> str:
        """Build SQL for the bitmask of window indices ``[start, end)`` within ``block``."""
        mask_template = (
            "(shiftleft(1L, int(least(greatest({} - block * {size}, 0), {size}))) - 1)"
        )
        return f"({mask_template.format(end, size=block_size)} & ~{mask_template.format(start, size=block_size)})"

    is_proxy = f"source_system = '{PROXY}'"
    spans = usage.filter(expr(is_proxy) & (col("window_end") > period.start)).select(
        "user_id",
        greatest(
            elapsed_whole_units(EPOCH, ceil_time("window_start", width), width),
            lit(start_index),
        ),
        least(elapsed_whole_units(EPOCH, "window_end", width), lit(end_index)),
    )
    covered = (
        spans.toDF("user_id", "span_start", "span_end")
        .filter("span_start < span_end")
        .selectExpr("*", explode_blocks("span_start", "span_end"))
        .groupBy("user_id", "block")
        .agg(expr(f"bit_or({build_bitmask('span_start', 'span_end')}) AS covered"))
    )
    calendar = (
        watermarks.filter(f"{is_proxy} AND {start_index} < {end_index}")
        .withColumn("done", elapsed_whole_units(EPOCH, "last_processed_end", width))
        .selectExpr("user_id", "done", explode_blocks(str(start_index), str(end_index)))
    )
    states = (
        null_safe_join(calendar, covered, ["user_id", "block"], "left")
        .fillna({"covered": 0})
        .selectExpr(
            "user_id",
            f"block * {block_size} AS block_start",
            "covered",
            f"{build_bitmask(start_index, f'least(done, {end_index})')} & ~covered AS quiet",
            f"{build_bitmask(f'greatest(done, {start_index})', end_index)} & ~covered AS missing",
        )
    )
    width_micros = width // MICROSECOND
    first_missing = (
        "IF(missing = 0, NULL, block_start + bit_count((missing & -missing) - 1))"
    )
    day = utc_date(expr(f"timestamp_micros(block_start * {width_micros})"))
    return states.groupBy("user_id", day.alias("usage_date")).agg(
        expr("sum(bit_count(covered)) AS covered_windows"),
        expr("sum(bit_count(quiet)) AS quiet_windows"),
        expr("sum(bit_count(missing)) AS missing_windows"),
        expr(
            f"timestamp_micros(min({first_missing}) * {width_micros}) AS first_missing"
        ),
    )


def _with_covered_until(usage: DataFrame) -> DataFrame:
    """Return distinct, non-empty windows with the maximum end of earlier windows in the series."""
    bounds = ("window_start", "window_end")
    windows = (
        usage.filter("window_start < window_end")
        .selectExpr(*_SERIES_KEY, *bounds)
        .distinct()
    )
    sliced = with_slices(
        windows, unix_micros("window_start"), like=usage, only_hot=_SERIES_KEY
    )
    sort_optimised_key = ("user_id", "model_id", "source_system")
    return with_running_aggregate(
        sliced, sort_optimised_key, bounds, F.max, "window_end", "covered_until"
    )
