"""Shuffle partition sizing that scales with row count to keep per-task memory bounded.

Spark sizes scan tasks by compressed bytes, which can mean many millions of rows, and sorts or
aggregates within them before shuffling. With high-cardinality keys, a task holds all those rows.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def task_count(rows: DataFrame) -> int:
    """Return the task count for ``ROWS_PER_TASK`` rows each, rounded up to a core count multiple."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(ceil(rows.count() / (cores * ROWS_PER_TASK)), 1)


def repartition_by_key(rows: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition by ``key`` into ``tasks`` partitions, or let Spark plan the shuffle if unset."""
    return rows.repartition(tasks, *key) if tasks else rows
