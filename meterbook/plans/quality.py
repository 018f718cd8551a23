"""Data quality jobs for the fact table. Violation checks return no rows for a healthy table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.clock import DAY, TimeRange, ceil_datetime
from meterbook.operators import coverage, quality
from meterbook.operators.usage import day_totals
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.workspace import Workspace


def verification_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the fact table after a deployment or cycle and return a pass/fail result.

    All checks read the same snapshot. Each runs even if another fails and writes its results to
    a table under ``verification``.
    """
    workspace = Workspace(spark, data_dir, settings)
    usage_df = workspace.usage()
    is_recent = TimeRange(workspace.now - DAY).holds("window_start")
    group_columns = ("provider", "measurement_basis", is_recent.alias("is_recent"))

    def write_results(name: str, results_df: DataFrame) -> DataFrame:
        return workspace.table(f"verification/{name}").overwrite(results_df)

    def run_profile_checks() -> list[DataFrame]:
        # Materialize the profile so these checks share a single scan.
        profile_df = materialize(quality.profile_usage(usage_df, *group_columns))
        checks = {
            "table_extent": quality.table_extent(profile_df),
            "ingest_age": quality.ingest_stats(
                profile_df, workspace.now, settings.stale_after_hours
            ),
            "basis_counts": quality.basis_distribution(profile_df),
            "last_day_totals": day_totals(profile_df.filter("is_recent")),
        }
        return run_concurrently(
            spark, *(partial(write_results, *check) for check in checks.items())
        )

    (extent_df, ingest_stats_df, *_), cache_violations_df, duplicates_df = (
        run_concurrently(
            spark,
            run_profile_checks,
            partial(
                write_results, "cache_violations", quality.cache_violations(usage_df)
            ),
            partial(write_results, "duplicate_keys", quality.duplicate_keys(usage_df)),
        )
    )
    return quality.verdict(
        extent_df, ingest_stats_df, cache_violations_df, duplicates_df
    )


def source_ingest_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row count, latest window and hours since last insert per source, freshest first."""
    workspace = Workspace(spark, data_dir, settings)
    profile_df = quality.profile_usage(workspace.usage())
    stats_df = quality.ingest_stats(
        profile_df, workspace.now, settings.stale_after_hours
    )
    return stats_df.orderBy("hours_since_last_ingest")


def duplicate_usage_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate usage keys, which indicate a broken upsert."""
    return quality.duplicate_keys(Workspace(spark, data_dir, settings).usage())


def org_duplicate_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate organisation-level rows inflate each source's totals."""
    return quality.organisation_duplicate_totals(
        Workspace(spark, data_dir, settings).usage()
    )


def cache_null_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rows with non-null cache counts (often zeros) that their source does not report."""
    return quality.cache_violations(Workspace(spark, data_dir, settings).usage())


def basis_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per source and measurement basis, and flag unexpected combinations."""
    profile_df = quality.profile_usage(
        Workspace(spark, data_dir, settings).usage(), "measurement_basis"
    )
    return quality.basis_distribution(profile_df).orderBy(
        "source_system", "measurement_basis"
    )


def offgrid_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rows whose window is misaligned or has the wrong duration for its granularity."""
    return coverage.find_misaligned_windows(
        Workspace(spark, data_dir, settings).usage()
    )


def window_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find windows that overlap an earlier window for the same source, model and user."""
    return coverage.find_overlaps(Workspace(spark, data_dir, settings).usage())


def window_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps between windows for each source, model and user."""
    return coverage.find_gaps(Workspace(spark, data_dir, settings).usage())


def missing_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the closed proxy windows within retention that are covered, idle or unprocessed."""
    workspace = Workspace(spark, data_dir, settings)
    width = settings.window_width
    retention_range = TimeRange(
        ceil_datetime(workspace.now - settings.retention, width), workspace.horizon()
    )
    return coverage.daily_coverage(
        workspace.watermarks.read(), workspace.usage(), retention_range, width
    )
