"""The quarantine table for failed inputs and invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring

from meterbook.functions.clock import format_partition_date
from meterbook.functions.validity import REJECTION_SCHEMA
from meterbook.operators.frames import filter_without_pushdown
from meterbook.sinks.table import Table


def extract_rejections(records: DataFrame, feed: str) -> DataFrame:
    """Extract quarantine entries from the ``rejection`` column of ``records``."""
    rejected_df = filter_without_pushdown(records, "rejection IS NOT NULL")
    return rejected_df.select(lit(feed).alias("feed"), "rejection.*")


class Quarantine(Table):
    """Rejected records with their reason and raw payload, partitioned by arrival month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = coalesce(
            substring(format_partition_date("received_at"), 1, 7), lit("undated")
        )
        super().__init__(
            spark, path, f"entry_id string, feed string, {REJECTION_SCHEMA}", month
        )

    def add(self, entries: DataFrame) -> int:
        """Append ``entries`` that aren't already stored and return the total input row count."""
        hash_expr = (
            "sha2(to_json(struct(feed, input_id, record_no, origin, reason, raw)), 256)"
        )
        partition_counts = self.extent(entries)
        self.append(
            entries.selectExpr(f"{hash_expr} AS entry_id", "*"),
            partition_counts,
            key="entry_id",
        )
        return sum(partition_counts.values())
