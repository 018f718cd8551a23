"""Jobs that process raw counter samples from the model proxies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterbook.functions.clock import HOUR, shift
from meterbook.operators import counters
from meterbook.operators.frames import null_safe_join
from meterbook.operators.sizing import task_count
from meterbook.plans.loading import ingest
from meterbook.schema import PROXY, USAGE_KEY
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.segments import SegmentStore
from meterbook.sources.counters import (
    CounterRollup,
    CounterSnapshots,
    snapshot_readings,
)
from meterbook.workspace import Workspace


def counter_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    job: str | None = None,
) -> DataFrame:
    """Ingest retained counter samples as priced usage per window, for one scrape job or all.

    The first retained sample of a series counts in full, so use this only for the initial load.
    After that, ``watermark_backfill`` loads new windows incrementally.
    """
    workspace = Workspace(spark, data_dir, settings)
    samples = workspace.read("counter_samples").filter(col("ts") < workspace.horizon())
    readings = counters.readings(samples, job)
    segments = counters.window_segments(
        readings, settings.window_width, task_count(samples)
    )
    prices = workspace.read("model_prices")
    return ingest(workspace, CounterRollup(segments, prices, settings.window_width))


def counter_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    job: str = "litellm",
) -> DataFrame:
    """Ingest one scrape job's counters as unpriced hourly usage, using one reading per hour.

    The readings are committed after the usage rows. Later runs recompute and return only the hours
    changed by new or late samples, aggregating over all series of the affected model.
    """
    workspace = Workspace(spark, data_dir, settings)
    samples = workspace.read("counter_samples").filter(
        col("ts") < workspace.horizon(HOUR)
    )
    readings = snapshot_readings(samples, job)
    path = f"{workspace.warehouse}/hourly_readings/{job}"
    history = SegmentStore(path, readings, HOUR, last_only=True)
    revision = history.revise(readings, task_count(samples))
    written = ingest(workspace, CounterSnapshots(history.moved_windows(revision)))
    # Delete stale rows: a late reading can move all of an hour's tokens to an earlier hour.
    previously_written = revision.moved.filter("old_increase > 0").withColumns(
        {"source_system": lit(PROXY), "window_end": shift("window_start", HOUR)}
    )
    workspace.facts.remove(
        null_safe_join(
            previously_written.select(*USAGE_KEY), written, USAGE_KEY, "left_anti"
        )
    )
    history.commit(revision)
    return written


def counter_deltas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sample's token delta from the previous sample and flag counter resets."""
    return counters.sample_deltas(
        Workspace(spark, data_dir, settings).read("counter_samples")
    )


def counter_series_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each series' stored last value, reset count, total increase and longest gap."""
    workspace = Workspace(spark, data_dir, settings)
    samples = workspace.read("counter_samples")
    readings = counters.labelled_readings(samples)
    history = SegmentStore(f"{workspace.warehouse}/series_history", readings, HOUR)
    history.commit(history.revise(readings, task_count(samples)))
    state = counters.describe_series(history.series())
    return workspace.table("counter_series_state").overwrite(state)


def counter_sample_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count invalid, negative, duplicate and late samples per scrape job, metric and day."""
    samples = Workspace(spark, data_dir, settings).read("counter_samples")
    return counters.audit_samples(samples, settings.window_width, settings.lag)


def model_provider_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each reported model label to its provider and display name."""
    return counters.model_labels(
        Workspace(spark, data_dir, settings).read("counter_samples")
    )
