"""Skew-resistant window functions and joins.

A plain window sends a whole group to one task. Here, rows are first range-partitioned into slices
of roughly equal size. Each slice of a hot group is aggregated, a small window over those aggregates
computes the value preceding each slice, and that value is prepended to the slice as a seed row.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, max_by, struct

from meterbook.operators.frames import null_safe_join
from meterbook.operators.sizing import repartition_by_key

_MIN_SLICES = 16
_MAX_SLICES = 2048


def with_slices(
    df: DataFrame,
    position: Column,
    like: DataFrame | None = None,
    only_hot: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Add ``slice_no``, the quantile bucket of the numeric column ``position``.

    Boundaries are approximate. They affect only how work is distributed, never the result.

    Args:
        like: A DataFrame with similar positions and groups that is cheaper to scan than ``df``.
        only_hot: Columns that are constant within a group. If given, only groups large enough to
            fill a slice are split; the others get a null and cost no more than a plain window.
        count: The number of slices; by default it scales with cluster parallelism.
    """
    count = count or slice_count(df)
    position = position.cast("double").alias("slice_position")
    group_hash = f"xxhash64({', '.join(only_hot) or 0})"
    profile_input = (df if like is None else like).select(
        position, expr(f"{group_hash} AS slice_group")
    )
    boundaries, hot_groups = _profile_distribution(profile_input, count)
    if not hot_groups:
        return df.selectExpr("*", "int(NULL) AS slice_no")
    splits = [float("-inf"), *boundaries, sys.float_info.max, float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol="slice_position", outputCol="slice_index"
    )
    is_hot = _in_hashes_sql(group_hash, hot_groups)
    sliced = bucketizer.transform(df.select("*", position))
    return sliced.selectExpr(
        *df.columns, f"IF({is_hot}, int(slice_index), NULL) AS slice_no"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left ``null_safe_join`` to a ``lookup`` table with one row per key.

    Keys with enough rows to fill a slice are salted by ``salt_cols``, and only their lookup rows
    are replicated for each salt. ``like`` is a cheaper DataFrame to scan for those hot keys.
    """
    count = slice_count(df)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    profile_input = (df if like is None else like).selectExpr(
        "double(NULL) AS slice_position", f"{key_hash} AS slice_group"
    )
    num_salts = f"IF({_in_hashes_sql(key_hash, _profile_distribution(profile_input, count)[1])}, {count}L, 1L)"
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_cols)}), {num_salts}) AS salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS salt"
    )
    return null_safe_join(salted, replicated, [*join_keys, "salt"], how).drop("salt")


def with_previous(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lag of ``value_col`` as ``output_col``; ``order_col`` must be unique per group."""
    return _with_preceding(
        sliced,
        group_cols,
        [order_col],
        value_col,
        output_col,
        summary=max_by(value_col, order_col),
        before=lambda window_spec: lag(value_col).over(window_spec),
    )


def deduplicate_with_previous(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    tasks: int,
) -> DataFrame:
    """Like ``with_previous``, but keep only the maximum ``value_col`` per group and ``order_col``.

    Deduplication and the lag share one shuffle into ``tasks`` partitions and one sort.
    """
    return _with_preceding(
        sliced,
        group_cols,
        [order_col],
        value_col,
        output_col,
        summary=F.max(struct(order_col, value_col))[value_col],
        before=lambda window_spec: lag(value_col).over(window_spec),
        tasks=tasks,
        greatest_only=True,
    )


def with_running_aggregate(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value_col`` over earlier rows in the group.

    ``agg_func`` is an aggregate function such as ``max`` or ``sum``.
    """

    def aggregate_preceding(window_spec: WindowSpec) -> Column:
        return agg_func(value_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    return _with_preceding(
        sliced,
        group_cols,
        order_cols,
        value_col,
        output_col,
        agg_func(value_col),
        aggregate_preceding,
    )


def slice_count(df: DataFrame, tasks: int | None = None) -> int:
    """Return the number of slices needed to balance ``tasks`` tasks, by default one per core."""
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    return min(max(2 * tasks, _MIN_SLICES), _MAX_SLICES)


def _in_hashes_sql(hash_expr: str, hashes: Sequence[int]) -> str:
    return (
        f"{hash_expr} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _profile_distribution(df: DataFrame, count: int) -> tuple[list[float], list[int]]:
    """Estimate the boundaries of ``count`` equal slices and find the hot groups in one pass."""
    percentiles = ", ".join(f"{step / count}D" for step in range(1, count + 1))
    total_rows, quantiles, top_groups = df.selectExpr(
        "count(*)",
        f"approx_percentile(slice_position, array({percentiles}), {10 * count})",
        f"approx_top_k(slice_group, {count}, {20 * count})",
    ).first()
    hot_groups = [group for group, size in top_groups if size * count >= total_rows]
    return sorted(set((quantiles or [])[:-1])), hot_groups


def _with_preceding(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    summary: Column,
    before: Callable[[WindowSpec], Column],
    tasks: int | None = None,
    greatest_only: bool = False,
) -> DataFrame:
    slice_key = (*group_cols, "slice_no")
    hot_rows = repartition_by_key(
        sliced.filter("slice_no IS NOT NULL"), tasks, *slice_key
    )
    seed_rows = (
        repartition_by_key(
            hot_rows.groupBy(*slice_key).agg(summary.alias(value_col)),
            tasks,
            *group_cols,
        )
        .withColumn(
            value_col, before(Window.partitionBy(*group_cols).orderBy("slice_no"))
        )
        .filter(f"{value_col} IS NOT NULL")
        .selectExpr("*", "false AS is_own")
    )
    input_rows = sliced.selectExpr("*", "true AS is_own")
    df = repartition_by_key(
        input_rows.unionByName(seed_rows, allowMissingColumns=True), tasks, *slice_key
    )
    slice_window = Window.partitionBy(*slice_key).orderBy("is_own", *order_cols)
    if greatest_only:
        slice_window = slice_window.orderBy("is_own", *order_cols, desc(value_col))
        dedup_key = struct("is_own", *order_cols)
        is_duplicate = lag(dedup_key).over(slice_window).eqNullSafe(dedup_key)
        df = (
            df.withColumn("is_repeat", is_duplicate)
            .filter("NOT is_repeat")
            .drop("is_repeat")
        )
    return (
        df.withColumn(output_col, before(slice_window))
        .filter("is_own")
        .drop("is_own", "slice_no")
    )
