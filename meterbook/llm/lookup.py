"""Skew-resistant joins against a lookup table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from meterbook.session import materialize

BROADCAST_BYTES = 32 * 2**20
_SHARES_PER_CORE = 4


def stored(rows: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame to at most one partition per core and materialize it."""
    return materialize(rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


class Lookup:
    """A lookup table that is materialized once in shared storage.

    Tables with an estimated size up to ``BROADCAST_BYTES`` use a broadcast join; larger tables
    use a sort-merge join.

    Args:
        table: The lookup data. Its non-key column names must not clash with the other side's.
        key: The name of the join key on both sides. Nulls only match inside a struct.
        row_bytes: A SQL expression that estimates the in-memory size of one row, in bytes.
    """

    def __init__(self, table: DataFrame, key: str, row_bytes: str = "100") -> None:
        self.table = stored(table)
        self._key = key
        self._bytes = (
            self.table.selectExpr(f"sum(CAST({row_bytes} AS long))").first()[0] or 0
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._bytes == 0

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        If the join key may be skewed, set ``spread_by`` to a column that varies within a key. In a
        sort-merge join, keys that exceed the target rows per task are salted with its hash.
        """
        if self._bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self._key, how)
        if spread_by is None:
            return rows.join(self.table.hint("merge"), self._key, how)
        salted_df, replicated_df = self._salted(materialize(rows), spread_by)
        return salted_df.join(
            replicated_df.hint("merge"), [self._key, "salt"], how
        ).drop("salt")

    def _salted(self, rows: DataFrame, spread_by: str) -> tuple[DataFrame, DataFrame]:
        """Add a ``salt`` column to both sides, splitting hot keys into task-sized buckets.

        There are always fewer hot keys than target tasks. This bounds both the hot key broadcast
        and the replication of lookup rows, each of which may be as large as an entire filter.
        """
        num_tasks = _SHARES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        required_salts = ceil(count("*") / max(rows.count() / num_tasks, 1)).alias(
            "salts"
        )
        hot_keys = stored(
            rows.groupBy(self._key).agg(required_salts).filter("salts > 1")
        )
        num_salts = coalesce("salts", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(broadcast(hot_keys), self._key, "left")
            return joined_df.withColumn("salt", salt).drop("salts")

        return (
            with_salt(rows, pmod(xxhash64(spread_by), num_salts)),
            with_salt(self.table, explode(sequence(lit(0), num_salts - 1))),
        )
