"""Data quality checks for the fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod

from meterbook.functions.clock import (
    EPOCH,
    HOUR,
    MINUTE,
    elapsed,
    utc_date,
    elapsed_whole_units,
)
from meterbook.functions.numbers import sum_input_output_tokens
from meterbook.operators.usage import sums
from meterbook.schema import (
    ANTHROPIC_API,
    COPILOT,
    DERIVED_ESTIMATE,
    EXACT,
    MANUAL,
    MEASUREMENT_BASES,
    OPENAI_API,
    PROVIDER_AGGREGATE,
    PROXY,
    SUBSCRIPTION,
    USAGE_KEY,
)

# Valid measurement bases for each built-in source.
EXPECTED_BASES = {
    PROXY: (EXACT,),
    OPENAI_API: (EXACT,),
    ANTHROPIC_API: (EXACT,),
    COPILOT: (PROVIDER_AGGREGATE, DERIVED_ESTIMATE),
    SUBSCRIPTION: (DERIVED_ESTIMATE,),
    MANUAL: (DERIVED_ESTIMATE,),
}
# Sources that don't report cache reads or writes and must leave those columns null.
SOURCES_WITHOUT_CACHE_READS = (COPILOT, OPENAI_API, SUBSCRIPTION, MANUAL)
SOURCES_WITHOUT_CACHE_WRITES = (*SOURCES_WITHOUT_CACHE_READS, PROXY)


def profile_usage(usage: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute counts, time ranges and sums per source and ``group_cols`` for reuse across checks."""
    timestamp_cols = ("window_start", "window_end", "created_at", "updated_at")
    return usage.groupBy("source_system", *group_cols).agg(
        expr("count(*) AS row_count"),
        expr("min(window_start) AS earliest_window"),
        *(expr(f"max({name}) AS {name}") for name in timestamp_cols),
        *sums("input_tokens", "output_tokens", "cached_read_tokens", "cost_usd"),
    )


def table_extent(profile: DataFrame) -> DataFrame:
    """Reduce a ``profile_usage`` result to one row with the total row count and time range."""
    return profile.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "min(earliest_window) AS earliest_window",
        "max(window_end) AS latest_window",
    )


def ingest_stats(
    profile: DataFrame, now: datetime, stale_after_hours: int
) -> DataFrame:
    """Return each source's row count, latest window and freshness from ``profile_usage`` output."""
    source_stats = profile.groupBy("source_system").agg(
        expr("sum(row_count) AS total_rows"),
        expr("max(window_start) AS last_window_start"),
        expr("max(window_end) AS last_window_end"),
        expr("max(created_at) AS last_ingested_at"),
        expr("max(updated_at) AS last_updated_at"),
    )
    freshness_cols = {
        "hours_since_last_ingest": elapsed("last_ingested_at", now, HOUR).cast(
            "decimal(12,1)"
        ),
        "hours_since_last_update": elapsed("last_updated_at", now, HOUR).cast(
            "decimal(12,1)"
        ),
    }
    is_stale = col("hours_since_last_ingest") >= stale_after_hours
    return source_stats.withColumns(freshness_cols).withColumn("is_stale", is_stale)


def duplicate_keys(usage: DataFrame) -> DataFrame:
    """Return the usage keys that appear in more than one row."""
    counts = usage.groupBy(*USAGE_KEY).agg(expr("count(*) AS duplicate_count"))
    return counts.filter("duplicate_count > 1")


def organisation_duplicate_totals(usage: DataFrame) -> DataFrame:
    """Total the duplicate null-user rows per source; all but a key's highest id are surplus."""
    org_usage = usage.filter("user_id IS NULL").withColumns(
        {"tokens": sum_input_output_tokens(), "cost": expr("coalesce(cost_usd, 0)")}
    )
    per_key = org_usage.groupBy(*USAGE_KEY).agg(
        expr("count(*) AS copies"),
        expr("sum(tokens) - max_by(tokens, id) AS tokens"),
        expr("sum(cost) - max_by(cost, id) AS cost"),
    )
    return per_key.groupBy("source_system").agg(
        expr("sum(copies) AS org_rows"),
        expr("count_if(copies > 1) AS duplicate_keys"),
        expr("sum(copies - 1) AS surplus_rows"),
        expr("sum(tokens) AS surplus_tokens"),
        expr("cast(sum(cost) AS decimal(22,6)) AS surplus_cost_usd"),
    )


def cache_violations(usage: DataFrame) -> DataFrame:
    """Return rows with a non-null cache count, including 0, that their source doesn't report."""
    unsupported_reads = (
        f"IF(source_system IN {SOURCES_WITHOUT_CACHE_READS}, cached_read_tokens, NULL)"
    )
    return usage.filter(
        f"""source_system IN {SOURCES_WITHOUT_CACHE_WRITES}
            AND ({unsupported_reads} IS NOT NULL OR cached_write_tokens IS NOT NULL)"""
    ).selectExpr(
        "id",
        "source_system",
        "window_start",
        "cached_read_tokens",
        "cached_write_tokens",
        f"coalesce({unsupported_reads}, 0) = 0 AND coalesce(cached_write_tokens, 0) = 0 AS zero_for_null",
    )


def basis_distribution(profile: DataFrame) -> DataFrame:
    """Count rows per source and measurement basis, and flag whether the basis is expected.

    ``profile`` must be a ``profile_usage`` result grouped by measurement basis.
    """
    count_entries = ", ".join(
        f"'{basis}', sum(IF(measurement_basis = '{basis}', row_count, 0))"
        for basis in MEASUREMENT_BASES
    )
    when_clauses = " ".join(
        f"WHEN '{source}' THEN measurement_basis IN ({', '.join(map(repr, bases))})"
        for source, bases in EXPECTED_BASES.items()
    )
    return (
        profile.groupBy("source_system")
        .agg(expr(f"map({count_entries}) AS counts"))
        .selectExpr(
            "source_system", "explode(counts) AS (measurement_basis, row_count)"
        )
        .selectExpr("*", f"CASE source_system {when_clauses} END AS is_expected")
    )


def verdict(
    extent: DataFrame, stats: DataFrame, violations: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Summarise the quality check results. Stale sources are reported but don't fail the run."""
    check_results = {
        "sources": stats,
        "stale_sources": stats.filter("is_stale"),
        "copilot_cache_violations": violations.filter(f"source_system = '{COPILOT}'"),
        "duplicate_keys": duplicates,
    }
    return (
        extent.withColumns(
            {name: df.groupBy().count().scalar() for name, df in check_results.items()}
        )
        .selectExpr(
            "*", "copilot_cache_violations = 0 AND duplicate_keys = 0 AS passed"
        )
        .selectExpr("*", "IF(passed, 0, 1) AS exit_code")
    )


def is_test_pollution(source: str, created_since: datetime) -> Column:
    """Flag recent rows from ``source`` whose window start minute isn't a multiple of 15."""
    is_misaligned = pmod(elapsed_whole_units(EPOCH, "window_start", MINUTE), 15) != 0
    return (
        (col("source_system") == source)
        & (col("created_at") >= created_since)
        & is_misaligned
    )


def daily_failures(fetches: DataFrame) -> DataFrame:
    """Count inputs and each type of ``failure`` per source and ``received_at`` date."""
    failure_counts = [
        expr(f"count_if(failure = '{cause}_failure') AS {cause}_failures")
        for cause in ("auth", "http", "body")
    ]
    return fetches.groupBy(
        "source_system", utc_date("received_at").alias("run_date")
    ).agg(
        expr("count(*) AS inputs"),
        *failure_counts,
        expr("max(IF(failure IS NULL, received_at, NULL)) AS last_success_at"),
    )
