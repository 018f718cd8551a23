"""The usage fact table: one row per usage key. Upserts overwrite values, never increment them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, substring, when

from meterbook.functions.clock import TimeRange, to_utc_date, utc_date
from meterbook.operators.frames import null_safe_join
from meterbook.operators.upsert import (
    SMALL_BATCH_MAX_ROWS,
    adopt_export,
    replace_few_rows,
    replace_rows,
    replaceable_rows,
    with_serial_ids,
)
from meterbook.schema import (
    BUILT_IN_SOURCES,
    STORED_FACT_TYPES,
    SUBSCRIPTION,
    USAGE_KEY,
    to_ddl,
)
from meterbook.sinks.files import Folder
from meterbook.sinks.table import Extent, Seed, Table
from meterbook.sinks.versions import Version, VersionLog

# Source names are free text, so custom sources are hashed into this many partitions per day.
_CUSTOM_SHARES = 32
# Exported rows keep their ids; ids for inserted rows start at this value.
_FIRST_ID = 2**48
_ROWS_PER_LANE = 1_000_000


def usage_partition(day: Column) -> Column:
    """Build the ``YYYY-MM-DD_source`` partition key for a source's usage on ``day``.

    Partitioning by source keeps collectors from rewriting each other's rows. Subscriptions are
    partitioned by month instead, since every cycle rewrites the current period of every plan.
    """
    source = col("source_system")
    date_str = day.cast("string")
    period = when(
        source == SUBSCRIPTION, substring(date_str, 1, len("YYYY-MM"))
    ).otherwise(date_str)
    bucket = expr(f"concat('custom', pmod(xxhash64(source_system), {_CUSTOM_SHARES}))")
    return concat_ws(
        "_", period, when(source.isin(*BUILT_IN_SOURCES), source).otherwise(bucket)
    )


class FactTable(Table):
    """Usage rows partitioned by source and window start date, optionally seeded from an export."""

    def __init__(
        self, spark: SparkSession, path: str, export: DataFrame | None = None
    ) -> None:
        seed = None if export is None else Seed(export, adopt_export)
        partition = usage_partition(utc_date("window_start"))
        super().__init__(spark, path, to_ddl(STORED_FACT_TYPES), partition, seed)
        self._reservations = VersionLog(Folder(spark, f"{path}/ids"))

    def upsert(
        self,
        batch: DataFrame,
        partition_counts: Extent | None = None,
        mostly_new: bool = False,
    ) -> int:
        """Upsert ``batch`` and return its row count.

        ``batch`` must have audit columns and one row per usage key. It is read more than once, so
        it should be materialised. With ``mostly_new``, its keys are looked up first and only
        partitions with a matching key are rewritten.
        """
        if mostly_new and self._seed:
            self.create()
        partition_counts = (
            self.extent(batch) if partition_counts is None else partition_counts
        )
        row_count = sum(partition_counts.values())
        parallelism = max(
            self.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_LANE
        )
        batch = with_serial_ids(
            batch, self._reserve_ids(row_count * parallelism), parallelism
        )
        is_small_batch = row_count <= SMALL_BATCH_MAX_ROWS and self.exists()
        merge = partial(
            replace_few_rows if is_small_batch else replace_rows, batch=batch
        )
        affected = (
            partial(replaceable_rows, batch=batch, is_few=is_small_batch)
            if mostly_new
            else None
        )
        self.rewrite(merge, partition_counts, affected=affected)
        return row_count

    def remove(self, keys: DataFrame) -> None:
        """Delete rows matching the usage ``keys``, which should be materialised."""
        self.rewrite(
            lambda df: null_safe_join(df, keys, USAGE_KEY, "left_anti"),
            self.extent(keys),
        )

    def read_range(self, period: TimeRange) -> DataFrame:
        """Read rows whose window starts in ``period``, pruning all other partitions."""
        start_date = to_utc_date(period.start).isoformat()
        end_date = to_utc_date(period.end).isoformat() if period.end else None

        def overlaps(partition: str) -> bool:
            prefix = partition.partition("_")[0]
            return start_date[: len(prefix)] <= prefix and (
                end_date is None or prefix <= end_date
            )

        return self.read_matching(overlaps).filter(period.holds("window_start"))

    def _reserve_ids(self, count: int) -> int:
        """Atomically reserve ``count`` consecutive ids and return the first."""
        while True:
            latest = self._reservations.latest()
            first_id = latest.marks.get("next_id", _FIRST_ID)
            reservation = Version(
                latest.number + 1, marks={"next_id": first_id + count}
            )
            if not count or self._reservations.publish(reservation):
                return first_id
