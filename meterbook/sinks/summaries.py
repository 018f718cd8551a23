"""Incremental, partition-level refresh of summary tables."""

from meterbook.sinks.table import Transform, Table

_SOURCE_VERSION_KEY = "source_version"


def refresh_summary(summary: Table, source: Table, summarize: Transform) -> None:
    """Recompute ``summary`` for the partitions of ``source`` that changed since the last refresh.

    Both tables must use the same partitioning, and each summary row must depend on one partition
    only. The source version is committed with the summary, so the next run catches up after an
    interrupted refresh.
    """
    source_version = source.version()
    last_refreshed = summary.mark(_SOURCE_VERSION_KEY)
    if last_refreshed == source_version.number:
        return
    changed_partitions = (
        None if last_refreshed is None else source_version.changed_since(last_refreshed)
    )
    summary_df = summarize(source.read(changed_partitions, source_version))
    partition_counts = (
        None if changed_partitions is None else dict.fromkeys(changed_partitions, 0)
    )
    summary.rewrite(
        lambda _: summary_df,
        partition_counts,
        {_SOURCE_VERSION_KEY: source_version.number},
    )
