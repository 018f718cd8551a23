"""Convert cumulative counters to token deltas, accounting for counter resets.

A sample's delta is its value minus the previous value. If there is no previous sample, or the
counter decreased because the proxy restarted, the delta is the full value. A reset is undetectable
if the counter exceeds its old value before the next scrape.

No step sorts a whole series in one task. Samples are compared within short time *segments*, each
segment is aggregated to one row, and only those rows are ordered across the series. If ``tasks``
is given, the readings are repartitioned into that many partitions before sorting.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    row_number,
    unix_micros,
    when,
)

from meterbook.functions.clock import DAY, floor_time, shift, utc_date
from meterbook.functions.models import (
    UNKNOWN,
    infer_provider_from_name,
    infer_provider_from_routing,
    undated,
)
from meterbook.functions.numbers import (
    has_activity,
    coalesce_zero,
    parse_number,
    to_count,
)
from meterbook.functions.text import first_non_empty
from meterbook.operators.frames import filter_without_pushdown, union_all
from meterbook.operators.ordered import (
    deduplicate_with_previous,
    slice_count,
    with_slices,
)
from meterbook.operators.sizing import repartition_by_key, task_count

# Metric name for each token kind; "cached" means cache reads.
TOKEN_METRICS = {
    "input": "litellm_input_tokens_metric_total",
    "output": "litellm_output_tokens_metric_total",
    "cached": "litellm_cached_tokens_metric_total",
}

# A series is identified by user, metric and label set. Labels can be long, so a 128-bit
# fingerprint of the three is shuffled instead.
SERIES_KEY = ("series_high", "series_low")
MODEL_GROUP_KEY = ("user_id", "model", "model_id")
SEGMENT_KEY = (*SERIES_KEY, "window_start")
READING_SCHEMA = """
    series_high bigint, series_low bigint, token_kind string, user_id string, model string,
    model_id string, ts timestamp, value double"""

# Segment statistics and the SQL aggregates that roll them up from shorter, linked segments.
_SEGMENT_AGGREGATES = {
    "samples": "sum(samples)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
    "first_value": "min_by(first_value, first_ts)",
    "last_value": "max_by(last_value, last_ts)",
    "increase": "sum(increase)",
    "resets": "sum(resets)",
    "longest_gap_micros": "max(longest_gap_micros)",
}
_NON_SERIES_COLUMNS = {
    *_SEGMENT_AGGREGATES,
    "ts",
    "value",
    "window_start",
    "points",
    "previous",
    "previous_ts",
}

_SORTED_LABELS = "sort_array(map_entries(label_set))"
_FINGERPRINT = [
    f"xxhash64({seed}, metric, {_SORTED_LABELS}, user_id) AS {name}"
    for seed, name in enumerate(SERIES_KEY)
]
_MODEL_LABELS = [
    f"coalesce(label_set['{name}'], '') AS {name}" for name in ("model", "model_id")
]
_ESCAPE_TEMPLATE = (
    r"replace(replace(replace(label.{}, '\\', '\\\\'), ',', '\\,'), '=', '\\=')"
)
_LABEL_PAIR = (
    f"concat({_ESCAPE_TEMPLATE.format('key')}, '=', {_ESCAPE_TEMPLATE.format('value')})"
)
_LABEL_TEXT = f"array_join(transform({_SORTED_LABELS}, label -> {_LABEL_PAIR}), ',') AS series_labels"
_METRIC_TO_KIND_CASES = " ".join(
    f"WHEN '{name}' THEN '{kind}'" for kind, name in TOKEN_METRICS.items()
)
_KIND_TO_METRIC_CASES = " ".join(
    f"WHEN '{kind}' THEN '{name}'" for kind, name in TOKEN_METRICS.items()
)
_SERIES_DISPLAY_COLUMNS = (
    "user_id",
    f"CASE token_kind {_KIND_TO_METRIC_CASES} END AS metric",
    "series_labels",
)


def readings(samples: DataFrame, job: str | None = None) -> DataFrame:
    """Return valid token samples as ``READING_SCHEMA``, optionally filtered to one scrape job.

    Values that aren't finite numbers are dropped and negatives are clamped to 0. Duplicates are
    retained.
    """
    if job is not None:
        samples = samples.filter(col("label_set")["job"] == job)
    return _parse_valid_samples(samples, *_MODEL_LABELS)


def token_totals(amount: str) -> list[Column]:
    """Build aggregates that sum ``amount`` by ``token_kind`` into the three token columns.

    Input and output default to 0; cache reads stay null when they weren't reported.
    """

    def sum_for_kind(kind: str) -> Column:
        return F.expr(f"sum(IF(token_kind = '{kind}', {amount}, NULL))")

    return [
        to_count(coalesce_zero(sum_for_kind("input"))).alias("input_tokens"),
        to_count(coalesce_zero(sum_for_kind("output"))).alias("output_tokens"),
        to_count(sum_for_kind("cached")).alias("cached_read_tokens"),
    ]


def labelled_readings(samples: DataFrame) -> DataFrame:
    """Like ``readings``, with all labels serialised as ``series_labels`` instead of the model."""
    return _parse_valid_samples(samples, _LABEL_TEXT)


def window_segments(
    rows: DataFrame, width: timedelta, tasks: int | None = None
) -> DataFrame:
    """Aggregate readings to one row per series and window, with ``increase`` and ``resets``."""
    return with_boundary_deltas(
        _with_previous_reading(_segments(_partition_by_segment(rows, width, tasks)))
    )


def segments_since(
    rows: DataFrame, width: timedelta, cutoff: datetime, tasks: int
) -> DataFrame:
    """Compute ``window_segments`` at full resolution from each reading's ``range_start`` onward.

    Earlier history only provides the counter baseline, so it is aggregated to one segment per day.
    The day containing ``cutoff`` is split into two segments at that time.
    """
    day_start = floor_time("ts", DAY)
    window_start = (
        when(F.expr("ts >= range_start"), floor_time("ts", width))
        .when(col("ts") >= cutoff, greatest(day_start, lit(cutoff)))
        .otherwise(day_start)
    )
    partitioned = repartition_by_key(
        rows.withColumn("window_start", window_start), tasks, *SEGMENT_KEY
    )
    return with_boundary_deltas(_with_previous_reading(_segments(partitioned)))


def pack_segments(
    rows: DataFrame, width: timedelta, last_only: bool = False, tasks: int | None = None
) -> DataFrame:
    """Build unlinked segments, retaining readings as ``points`` so late data can be merged in.

    With ``last_only``, only the latest reading of each series and window is used.
    """
    rows = _partition_by_segment(rows, width, tasks)
    if last_only:
        latest_first = Window.partitionBy(*SEGMENT_KEY).orderBy(
            desc("ts"), desc("value")
        )
        ranked = rows.withColumn("place", row_number().over(latest_first))
        rows = ranked.filter("place = 1").drop("place")
    return _segments(
        rows, F.expr("sort_array(collect_list(struct(ts, value))) AS points")
    )


def merge_changed_segments(
    incoming: DataFrame, stored: DataFrame, width: timedelta, last_only: bool = False
) -> DataFrame:
    """Merge packed ``incoming`` and ``stored`` segments, returning only new or changed ones."""
    stored_points = stored.selectExpr(*SEGMENT_KEY, "points AS known_points")
    candidates = incoming.join(stored_points, list(SEGMENT_KEY), "left").filter(
        "NOT points <=> known_points"
    )
    combined_readings = candidates.filter("known_points IS NOT NULL").selectExpr(
        *_series_columns(incoming), "inline(concat(points, known_points))"
    )
    merged = pack_segments(combined_readings, width, last_only)
    updated = merged.join(stored, [*SEGMENT_KEY, "points"], "left_anti")
    return (
        candidates.filter("known_points IS NULL")
        .drop("known_points")
        .unionByName(updated)
    )


def relink_segments(
    changed: DataFrame, stored: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Relink and return ``changed`` segments and ``stored`` ones whose previous reading changed.

    ``summaries`` covers the periods for which ``stored`` has no segments. ``old_increase`` is a
    segment's prior increase, including its boundary delta, or null for a new segment.
    """
    affected_series = changed.select(*SERIES_KEY).distinct()
    affected_segments = stored.join(affected_series, list(SERIES_KEY), "left_semi")
    unchanged = affected_segments.join(changed, list(SEGMENT_KEY), "left_anti")
    combined = union_all(
        [
            changed.selectExpr("*", "true AS is_grown"),
            unchanged.selectExpr("*", "struct(previous, previous_ts) AS old_link"),
            summaries.join(affected_series, list(SERIES_KEY), "left_semi").drop(
                "window_start"
            ),
        ]
    )
    old_increases = with_boundary_deltas(affected_segments).selectExpr(
        *SEGMENT_KEY, "increase AS old_increase"
    )
    return (
        _with_previous_reading(combined)
        .filter("is_grown OR old_link != struct(previous, previous_ts)")
        .select(*stored.columns)
        .join(old_increases, list(SEGMENT_KEY), "left")
    )


def with_boundary_deltas(segments: DataFrame) -> DataFrame:
    """Add the delta from the previous reading, regardless of its age, to each linked segment."""
    gap_sql = "unix_micros(first_ts) - unix_micros(previous_ts)"
    return segments.withColumns(
        {
            "increase": F.expr(f"increase + {_increase('first_value', 'previous')}"),
            "resets": F.expr("resets + IF(first_value < previous, 1, 0)"),
            "longest_gap_micros": F.expr(f"greatest(longest_gap_micros, {gap_sql})"),
        }
    )


def roll_up_segments(segments: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate segments by series and optional ``periods``; they must include boundary deltas."""
    aggregates = (
        F.expr(f"{expr} AS {name}") for name, expr in _SEGMENT_AGGREGATES.items()
    )
    return segments.groupBy(*_series_columns(segments), *periods).agg(*aggregates)


def get_latest_readings(segments: DataFrame) -> DataFrame:
    """Return the latest reading of each series in ``segments``."""
    group_cols = (*SERIES_KEY, "token_kind", *MODEL_GROUP_KEY)
    return segments.groupBy(*group_cols).agg(
        F.expr("max(last_ts) AS ts"), F.expr("max_by(last_value, last_ts) AS value")
    )


def window_totals(segments: DataFrame, width: timedelta) -> DataFrame:
    """Sum tokens and resets per user, model and window, excluding windows without activity."""
    return (
        segments.withColumn("window_end", shift("window_start", width))
        .groupBy(*MODEL_GROUP_KEY, "window_start", "window_end")
        .agg(*token_totals("increase"), F.expr("sum(resets) AS resets"))
        .filter(has_activity())
    )


def sample_deltas(samples: DataFrame) -> DataFrame:
    """Return the token delta and reset flag for each series and scrape time."""
    rows = labelled_readings(samples)
    tasks = task_count(samples)
    num_slices = slice_count(rows, tasks)
    # A series can only be hot if its user is, and users can be counted without reading labels.
    sliced = with_slices(
        rows, unix_micros("ts"), like=samples, only_hot=["user_id"], count=num_slices
    )
    return deduplicate_with_previous(
        sliced, SERIES_KEY, "ts", "value", "previous", tasks
    ).selectExpr(
        *_SERIES_DISPLAY_COLUMNS,
        "ts",
        "value AS counter_value",
        f"{_increase('value', 'previous')} AS token_delta",
        "coalesce(value < previous, false) AS had_reset",
    )


def describe_series(state: DataFrame) -> DataFrame:
    """Format ``roll_up_segments`` output with the metric name instead of the fingerprint."""
    return state.selectExpr(
        *_SERIES_DISPLAY_COLUMNS,
        "samples",
        "first_ts",
        "last_ts",
        "last_value AS last_counter",
        "resets",
        "increase AS total_increase",
        "longest_gap_micros",
    )


def is_late(width: timedelta, lag: timedelta) -> Column:
    """Check whether a sample arrived more than ``lag`` after the end of its window."""
    return col("landed_at") > shift(floor_time("ts", width), width + lag)


def audit_samples(samples: DataFrame, width: timedelta, lag: timedelta) -> DataFrame:
    """Count invalid, negative, duplicate and late samples per scrape job, metric and day."""
    group_cols = ("scrape_job", "metric", "sample_date")
    issue_cols = ("unusable", "negatives", "late_samples")
    flagged = samples.withColumns(
        {
            "number": parse_number(col("raw_value")),
            "sample_date": utc_date("ts"),
            "window_start": floor_time("ts", width),
            "is_late": is_late(width, lag),
        }
    ).selectExpr(*_FINGERPRINT, "coalesce(label_set['job'], '') AS scrape_job", "*")
    by_segment = repartition_by_key(flagged, task_count(samples), *SEGMENT_KEY)
    per_scrape = by_segment.groupBy(*SEGMENT_KEY, "ts", *group_cols).agg(
        F.expr("count(*) AS samples"),
        F.expr("count_if(number IS NULL) AS unusable"),
        F.expr("count_if(number < 0) AS negatives"),
        F.expr("count_if(is_late) AS late_samples"),
    )
    audit = per_scrape.groupBy(*group_cols).agg(
        count_distinct(*SERIES_KEY).alias("series_count"),
        F.expr("sum(samples - 1) AS repeats"),
        *(F.expr(f"sum({name}) AS {name}") for name in ("samples", *issue_cols)),
    )
    return audit.selectExpr(
        *group_cols,
        "samples",
        "series_count",
        "unusable",
        "negatives",
        "repeats",
        "late_samples",
    )


def model_labels(samples: DataFrame) -> DataFrame:
    """List model label pairs with a display name and the providers inferred by routing and name."""
    model = col("model")
    pairs = samples.selectExpr(*_MODEL_LABELS).groupBy("model", "model_id")
    return pairs.agg(F.expr("count(*) AS samples")).withColumns(
        {
            "worker_provider": infer_provider_from_routing(model, col("model_id")),
            "label_provider": infer_provider_from_name(model),
            "friendly_model": undated(first_non_empty(model, default=UNKNOWN)),
        }
    )


def _parse_valid_samples(samples: DataFrame, *label_exprs: str) -> DataFrame:
    token_samples = samples.filter(f"metric IN {tuple(TOKEN_METRICS.values())}")
    parsed = token_samples.withColumn("number", parse_number(col("raw_value")))
    return filter_without_pushdown(parsed, "number IS NOT NULL").selectExpr(
        *_FINGERPRINT,
        f"CASE metric {_METRIC_TO_KIND_CASES} END AS token_kind",
        "user_id",
        *label_exprs,
        "ts",
        "greatest(0D, number) AS value",
    )


def _series_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are constant within a series."""
    return [name for name in rows.columns if name not in _NON_SERIES_COLUMNS]


def _increase(value: str, previous: str) -> str:
    return f"IF({value} >= {previous}, {value} - {previous}, {value})"


def _partition_by_segment(
    rows: DataFrame, width: timedelta, tasks: int | None
) -> DataFrame:
    """Add ``window_start`` and repartition the readings by segment key."""
    return repartition_by_key(
        rows.withColumn("window_start", floor_time("ts", width)), tasks, *SEGMENT_KEY
    )


def _segments(rows: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate readings per series and window, counting only deltas within the window.

    Deduplication, comparison of consecutive readings and aggregation share one shuffle and sort.
    """
    window_spec = Window.partitionBy(*SEGMENT_KEY).orderBy("ts", desc("value"))
    lagged = (
        rows.withColumn("previous_ts", F.lag("ts").over(window_spec))
        .filter("NOT previous_ts <=> ts")
        .withColumn("previous", F.lag("value").over(window_spec))
    )
    return lagged.groupBy(*_series_columns(rows), "window_start").agg(
        F.expr("count(*) AS samples"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("min_by(value, ts) AS first_value"),
        F.expr("max_by(value, ts) AS last_value"),
        F.expr(
            f"sum(IF(previous IS NULL, 0, {_increase('value', 'previous')})) AS increase"
        ),
        F.expr("count_if(value < previous) AS resets"),
        F.expr("max(unix_micros(ts) - unix_micros(previous_ts)) AS longest_gap_micros"),
        *extra_aggregates,
    )


def _with_previous_reading(segments: DataFrame) -> DataFrame:
    """Link each segment to the previous reading by adding that reading's value and timestamp."""
    window_spec = Window.partitionBy(*SERIES_KEY).orderBy("first_ts")
    return segments.withColumns(
        {
            "previous": F.lag("last_value").over(window_spec),
            "previous_ts": F.lag("last_ts").over(window_spec),
        }
    )
