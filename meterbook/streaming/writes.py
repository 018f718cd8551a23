"""Streaming jobs that consume the collectors' write log.

Writes can arrive arbitrarily late, so per-key state is kept in partitioned tables rather than the
state store, where it could never expire. Each batch only touches the affected day partitions.
"""

from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.functions.clock import utc_date
from meterbook.functions.validity import is_valid
from meterbook.operators import freshness, spend
from meterbook.operators.upsert import writes_as_batch
from meterbook.plans.monitoring import record_status
from meterbook.plans.writes import apply_writes
from meterbook.schema import FACT_COLUMNS
from meterbook.session import materialize
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.facts import FactTable, usage_partition
from meterbook.sinks.summaries import refresh_summary
from meterbook.streaming.job import StreamJob
from meterbook.streaming.replay import replay
from meterbook.workspace import Workspace

_ACTIVITY_SCHEMA = "source_system string, writes bigint, last_ingest_at timestamp"
_BURN_SCHEMA = """
    hour_start timestamp, source_system string, measurement_basis string, row_count bigint,
    cost_usd decimal(22,6), total_tokens bigint"""


class UsageUpsertStream(StreamJob):
    """Upserts writes into the fact table, timestamped by arrival. The highest write ID wins."""

    name = "usage_upsert"
    inputs = ("usage_writes",)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        apply_writes(self.workspace, batch, now=None)

    def result(self) -> DataFrame:
        return self.workspace.facts.read().selectExpr(*FACT_COLUMNS)


class CostBurnStream(StreamJob):
    """Maintains hourly cost by source and measurement basis, using the latest write per key."""

    name = "cost_burn"
    inputs = ("usage_writes",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._counted = FactTable(workspace.spark, f"{self.folder}/counted_writes")
        day_partition = usage_partition(utc_date("hour_start"))
        self._totals = workspace.table("live_cost_burn", _BURN_SCHEMA, day_partition)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counted.upsert(materialize(writes_as_batch(batch)))
        refresh_summary(self._totals, self._counted, spend.hourly_burn_by_basis)

    def result(self) -> DataFrame:
        return self._totals.read()


class FreshnessStream(StreamJob):
    """Updates the status table from a running count per source, without reading the fact table."""

    name = "freshness"
    inputs = ("usage_writes",)
    output_mode = "complete"
    # State is one row per source and each task pre-aggregates, so one state store is enough.
    spark_config: ClassVar[dict[str, str]] = {"spark.sql.shuffle.partitions": "1"}

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._activity = workspace.table("write_activity", _ACTIVITY_SCHEMA)
        self._last_check_at: datetime | None = None

    def transform(self, *streams: DataFrame) -> DataFrame:
        writes_by_source = streams[0].filter(is_valid()).groupBy("source_system")
        return writes_by_source.agg(
            expr("count(*) AS writes"), expr("max(written_at) AS last_ingest_at")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._check(self._activity.overwrite(batch))

    def caught_up(self) -> None:
        if self._last_check_at != self.workspace.now:
            self._check(self._activity.read())

    def result(self) -> DataFrame:
        status_df = self.workspace.status.read()
        return freshness.classify_freshness(
            status_df, self._activity.read(), self.workspace.now
        ).selectExpr(
            "source_system",
            "status",
            "threshold_seconds",
            "coalesce(writes, 0) AS writes",
            "last_ingest_at",
            "stale_seconds",
        )

    def _check(self, activity_df: DataFrame) -> None:
        record_status(self.workspace, activity_df)
        self._last_check_at = self.workspace.now


def stream_usage_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the write log through the streaming upsert, and return the fact table."""
    return replay(UsageUpsertStream(Workspace(spark, data_dir, settings)))


def stream_cost_burn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the write log and return the live hourly cost per source."""
    return replay(CostBurnStream(Workspace(spark, data_dir, settings)))


def stream_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the write log through the streaming freshness check; return each source's status."""
    return replay(FreshnessStream(Workspace(spark, data_dir, settings)))
