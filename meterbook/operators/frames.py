"""General-purpose DataFrame helpers. All key comparisons are null-safe."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.schema import to_ddl


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so it can prune joins and unions with it."""
    return spark.sql(
        f"SELECT typed.* FROM (SELECT CAST(NULL AS struct<{schema}>) typed) LIMIT 0"
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so reading it starts no Python worker."""
    if not rows:
        return empty_frame(spark, to_ddl(types))
    params = {
        f"{name}_{index}": value
        for index, row in enumerate(rows)
        for name, value in zip(types, row, strict=True)
    }
    values_sql = ", ".join(
        f"({', '.join(f'CAST(:{name}_{index} AS {dtype})' for name, dtype in types.items())})"
        for index in range(len(rows))
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS literals({', '.join(types)})", params
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark pushes a ``where`` below the projection, repeating the parsing for every reference to
    the column. A generator that yields zero or one rows is not pushed down.
    """
    filter_expr = f"explode(IF({condition}, array(true), NULL)) AS is_kept"
    return df.selectExpr("*", filter_expr).drop("is_kept")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key by ``order_cols``, plus named SQL ``aggregates``.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the
    shuffle. The remaining columns break ties, making the result deterministic across task retries.
    """
    sort_cols = [
        *order_cols,
        *(name for name in df.columns if name not in (*key_cols, *order_cols)),
    ]
    extra_aggregates = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    # max(struct) uses a sort-based aggregate; a leading hash avoids most string comparisons.
    hashed = df.selectExpr(f"xxhash64({', '.join(key_cols)}) AS key_hash", "*")
    return (
        hashed.groupBy("key_hash", *key_cols)
        .agg(expr(f"max(struct({', '.join(sort_cols)})) AS latest"), *extra_aggregates)
        .selectExpr(
            *(name if name in key_cols else f"latest.{name}" for name in df.columns),
            *aggregates,
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping one copy of each key column."""
    aliases = {name: f"right_{name}" for name in join_keys}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {
                name: expr(f"coalesce({name}, {alias})")
                for name, alias in aliases.items()
            }
        )
    return joined.drop(*aliases.values())
