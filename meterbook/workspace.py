"""Per-run access to the landed inputs, the warehouse tables and the current time."""

import os
import uuid
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from meterbook.functions.clock import DAY, HOUR, TimeRange, floor_datetime, utc_date
from meterbook.functions.text import JSON_OUTPUT
from meterbook.operators.freshness import default_watch_list
from meterbook.operators.upsert import deduplicate_by_key
from meterbook.schema import FACT_COLUMNS, LANDED_SCHEMAS
from meterbook.session import get_checkpoint_dir
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.baselines import Baselines
from meterbook.sinks.facts import FactTable, usage_partition
from meterbook.sinks.quarantine import Quarantine
from meterbook.sinks.table import Seed, Table
from meterbook.sources.landed import LandingZone

# Inputs whose user_id identifies the collector. A null user_id falls back to the default user.
_USER_SCOPED_INPUTS = (
    "counter_samples",
    "metric_pulls",
    "vendor_pulls",
    "manual_files",
    "trace_spans",
    "subscription_plans",
)


class Workspace:
    """Context for one run. Inputs in ``data_dir`` are read-only; all writes go to the warehouse.

    ``data_dir`` may also contain exports of ``token_usage``, ``rollup_watermark`` and
    ``watchdog_status``. Reads of each table fall back to its export until a job first writes it.

    Args:
        starts_empty: If true, do not seed the fact table from the export.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        starts_empty: bool = False,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.landing = LandingZone(spark, os.fspath(data_dir))
        self.now = (settings.now or datetime.now(UTC)).astimezone(UTC)
        self._starts_empty = starts_empty
        self._run_id = uuid.uuid4().hex

    def next_cycle(self) -> "Workspace":
        """Return a workspace with the same directories and a re-evaluated current time."""
        settings = self.settings.storing_in(self.warehouse)
        return Workspace(self.spark, self.landing.path, settings, self._starts_empty)

    def apart(self, name: str) -> "Workspace":
        """Return an isolated workspace under ``name``, with the same inputs and no seeded facts."""
        settings = self.settings.storing_in(f"{self.warehouse}/{name}")
        return Workspace(self.spark, self.landing.path, settings, starts_empty=True)

    def horizon(self, window_width: timedelta | None = None) -> datetime:
        """Return the end of the latest closed window, allowing for the configured lag."""
        return floor_datetime(
            self.now - self.settings.lag, window_width or self.settings.window_width
        )

    def last_closed_hour(self) -> TimeRange:
        """Return the latest closed hour, which is the window a collection cycle covers."""
        return TimeRange(self.horizon(HOUR) - HOUR, self.horizon(HOUR))

    def closed_history(self, window_width: timedelta = HOUR) -> TimeRange:
        """Return the range from the start of collection to the end of the latest closed window."""
        return TimeRange(self.settings.history_start, self.horizon(window_width))

    def whole_days(self) -> TimeRange:
        """Return the range of completed UTC days since the start of collection."""
        start, end = (
            floor_datetime(ts, DAY) for ts in (self.settings.history_start, self.now)
        )
        return TimeRange(start, end)

    def until_now(
        self, lookback: timedelta | None = None, closed: bool = False
    ) -> TimeRange:
        """Return the ``lookback`` range ending now, by default from the start of collection."""
        return TimeRange(
            self.now - lookback if lookback else self.settings.history_start,
            self.now,
            closed,
        )

    def read(self, name: str) -> DataFrame:
        """Read a landed input. For ``token_usage``, prefer the copy with deletes applied."""
        if (
            name == "token_usage"
            and self.settings.warehouse
            and self.export_copy.exists()
        ):
            return self.export_copy.read()
        return self.with_default_user(name, self.landing.read_tuned(name))

    def with_default_user(self, name: str, df: DataFrame) -> DataFrame:
        """Fill null ``user_id`` values in a user-scoped input with the default user, if set."""
        if self.settings.default_user is None or name not in _USER_SCOPED_INPUTS:
            return df
        return df.withColumn(
            "user_id", coalesce("user_id", lit(self.settings.default_user))
        )

    def usage(self, period: TimeRange | None = None) -> DataFrame:
        """Return current fact rows with ``id``, optionally only windows starting in ``period``.

        Falls back to the export, including duplicate keys, until the fact table is first written.
        """
        if self._usage_is_stored():
            facts_df = self.facts.read_range(period) if period else self.facts.read()
            return facts_df.select("id", *FACT_COLUMNS)
        export_df = self.read("token_usage")
        return export_df.filter(period.holds("window_start")) if period else export_df

    def usage_once(self, period: TimeRange | None = None) -> DataFrame:
        """Return ``usage`` deduplicated by key. The stored fact table is already unique by key."""
        if self._usage_is_stored():
            return self.usage(period)
        return deduplicate_by_key(self.usage(period))

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the fact, watermark, status and quarantine tables."""
        tables = {
            "token_usage": self.usage(),
            "rollup_watermark": self.watermarks.read(),
            "watchdog_status": self.status.read(),
            "quarantine": self.quarantine.read(),
        }
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query)

    def recorded_status(self) -> DataFrame:
        """Read the last recorded status from the warehouse or export; raise if neither exists."""
        if self.settings.warehouse and self.status.exists():
            return self.status.read()
        return self.landing.read("watchdog_status")

    @property
    def warehouse(self) -> str:
        """The root directory of the warehouse tables."""
        return self.settings.warehouse or self.scratch

    @cached_property
    def scratch(self) -> str:
        """This run's scratch directory, under the cluster's shared checkpoint directory."""
        return f"{get_checkpoint_dir(self.spark).rstrip('/')}/meterbook-{self._run_id}"

    @cached_property
    def facts(self) -> FactTable:
        """The usage fact table."""
        export_df = None if self._starts_empty else self._export("token_usage")
        return FactTable(self.spark, f"{self.warehouse}/token_usage", export_df)

    @cached_property
    def export_copy(self) -> Table:
        """A row-for-row copy of the usage export, used for deletes before the fact table exists."""
        date_partition = usage_partition(utc_date("window_start"))
        seed = (
            Seed(self.landing.read("token_usage"))
            if self.landing.has("token_usage")
            else None
        )
        return self.table(
            "token_usage_copy", LANDED_SCHEMAS["token_usage"], date_partition, seed
        )

    @cached_property
    def watermarks(self) -> Table:
        """The watermark table, which tracks each collector's progress."""
        return self._seeded("rollup_watermark", self._export("rollup_watermark"))

    @cached_property
    def baselines(self) -> Baselines:
        """The counter baselines from which the next backfill resumes."""
        return Baselines(self.spark, f"{self.warehouse}/backfill_baselines")

    @cached_property
    def status(self) -> Table:
        """The monitored sources with their staleness thresholds and last known statuses."""
        export_df = self._export("watchdog_status")
        watch_list_df = (
            default_watch_list(self.spark, self.now) if export_df is None else export_df
        )
        return self._seeded("watchdog_status", watch_list_df)

    @cached_property
    def quarantine(self) -> Quarantine:
        """The quarantine table for failed inputs and invalid records."""
        return Quarantine(self.spark, f"{self.warehouse}/quarantine")

    def table(
        self,
        name: str,
        schema: str | None = None,
        partition: Column | None = None,
        seed: Seed | None = None,
    ) -> Table:
        """Return the warehouse table called ``name``."""
        return Table(self.spark, f"{self.warehouse}/{name}", schema, partition, seed)

    def write_json(self, name: str, df: DataFrame, subdir: str = "") -> None:
        """Write ``df`` as JSON to this run's directory under ``name``, optionally in ``subdir``."""
        run_dir = f"{self.now:%Y%m%dT%H%M%SZ}-{self._run_id[:8]}"
        df.write.options(**JSON_OUTPUT).json(
            f"{self.warehouse}/{name}/{run_dir}/{subdir}"
        )

    def _usage_is_stored(self) -> bool:
        if self.settings.warehouse is None:
            return False
        return self.facts.exists() or not self.landing.has("token_usage")

    def _export(self, name: str) -> DataFrame | None:
        return self.read(name) if self.landing.has(name) else None

    def _seeded(self, name: str, seed_df: DataFrame | None) -> Table:
        return self.table(
            name, LANDED_SCHEMAS[name], seed=None if seed_df is None else Seed(seed_df)
        )
