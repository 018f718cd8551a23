"""Windowed token totals from streamed counter samples, updated for late data or append-only."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterbook.functions.clock import (
    MICROSECOND,
    format_partition_date,
    floor_datetime,
    from_micros,
    to_micros,
)
from meterbook.operators import counters
from meterbook.operators.frames import empty_frame, null_safe_join
from meterbook.schema import LANDED_SCHEMAS
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.segments import MODEL_WINDOW, SegmentStore
from meterbook.sinks.table import CommitMetadata, Table
from meterbook.streaming.job import StreamJob
from meterbook.streaming.replay import replay
from meterbook.workspace import Workspace

_TOTALS_SCHEMA = """
    user_id string, model string, model_id string, window_start timestamp, window_end timestamp,
    input_tokens bigint, output_tokens bigint, cached_read_tokens bigint"""
_LAST_BATCH_KEY = "last_batch"
_CLOSED_UNTIL_KEY = "closed_until_micros"


class CounterRollupStream(StreamJob):
    """Maintains window totals that include every sample, however late it arrives.

    A late sample affects its own window and that of the next sample in its series. Only those
    windows are recomputed, and only the day partitions with changed totals are rewritten.
    """

    name = "counter_rollup"
    inputs = ("counter_samples",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        empty_readings_df = empty_frame(workspace.spark, counters.READING_SCHEMA)
        self._history = SegmentStore(
            self.folder, empty_readings_df, workspace.settings.window_width
        )
        self._totals = workspace.table(
            "counter_totals", _TOTALS_SCHEMA, format_partition_date("window_start")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        revision = self._history.revise(counters.readings(batch))
        segments_df = self._history.moved_windows(revision)
        recomputed_df = counters.window_totals(
            segments_df, self.workspace.settings.window_width
        )

        def replace_changed_windows(existing_df: DataFrame) -> DataFrame:
            unchanged_df = null_safe_join(
                existing_df,
                revision.moved.select(*MODEL_WINDOW),
                MODEL_WINDOW,
                "left_anti",
            )
            return unchanged_df.unionByName(recomputed_df.drop("resets"))

        self._totals.rewrite(replace_changed_windows, revision.moved_days)
        self._history.commit(revision)

    def result(self) -> DataFrame:
        return self._totals.read()


class ClosedWindowStream(StreamJob):
    """Appends each window once after its allowed lateness; late samples go to a separate table.

    Samples must be streamed in arrival order. State between batches consists of the readings in
    open windows, plus the last reading of each series before those windows.
    """

    name = "closed_windows"
    inputs = ordered_inputs = ("counter_samples",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._state = self.private_table("state", counters.READING_SCHEMA)
        self._closed = workspace.table(
            "closed_windows",
            f"{_TOTALS_SCHEMA}, resets bigint",
            format_partition_date("window_start"),
        )
        self._late = workspace.table(
            "late_samples",
            LANDED_SCHEMAS["counter_samples"],
            format_partition_date("landed_at"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if _is_batch_applied(self._state, batch_id):
            return
        settings = self.workspace.settings
        is_late = counters.is_late(settings.window_width, settings.lag)
        if watermark := _get_closed_window_watermark(self._state):
            is_late |= col("ts") < watermark
        max_landed_micros, _ = run_concurrently(
            self.workspace.spark,
            lambda: batch.selectExpr("unix_micros(max(landed_at))").first()[0],
            lambda: _append_idempotently(
                self._late, materialize(batch.filter(is_late)), batch_id
            ),
        )
        if max_landed_micros is not None:
            # Subtract a microsecond because an unprocessed sample may share the latest landed_at.
            lateness_cutoff = (
                from_micros(max_landed_micros) - settings.lag - MICROSECOND
            )
            next_watermark = min(
                floor_datetime(lateness_cutoff, settings.window_width),
                self.workspace.horizon(),
            )
            self._close(
                counters.readings(batch.filter(~is_late)),
                next_watermark,
                {_LAST_BATCH_KEY: batch_id},
            )

    def caught_up(self) -> None:
        watermark = _get_closed_window_watermark(self._state)
        horizon = self.workspace.horizon()
        if watermark and watermark < horizon:
            self._close(
                empty_frame(self.workspace.spark, counters.READING_SCHEMA), horizon, {}
            )

    def result(self) -> DataFrame:
        return self._closed.read()

    def _close(
        self, incoming_df: DataFrame, watermark: datetime, metadata: CommitMetadata
    ) -> None:
        """Emit new windows that end by ``watermark``, then evict their readings from state."""
        width = self.workspace.settings.window_width
        previous_watermark = _get_closed_window_watermark(self._closed)
        watermark = max(watermark, previous_watermark or watermark)
        watermark_metadata = {_CLOSED_UNTIL_KEY: to_micros(watermark)}
        readings_df = self._state.read().unionByName(incoming_df)
        is_closed = col("ts") < watermark
        segments_df = materialize(
            counters.window_segments(readings_df.filter(is_closed), width)
        )
        if watermark != previous_watermark:
            is_new = (
                col("window_start") >= previous_watermark
                if previous_watermark
                else lit(True)
            )
            new_segments_df = segments_df.filter(is_new)
            totals_df = counters.window_totals(new_segments_df, width)
            self._closed.append(
                totals_df, self._closed.extent(new_segments_df), watermark_metadata
            )
        state_df = counters.get_latest_readings(segments_df).unionByName(
            readings_df.filter(~is_closed)
        )
        self._state.overwrite(state_df, {**metadata, **watermark_metadata})


def stream_counter_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all counter samples into window totals, updating them for late samples."""
    return replay(CounterRollupStream(Workspace(spark, data_dir, settings)))


def stream_closed_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all counter samples into final window totals, storing late samples separately."""
    return replay(ClosedWindowStream(Workspace(spark, data_dir, settings)))


def _is_batch_applied(table: Table, batch_id: int) -> bool:
    return table.mark(_LAST_BATCH_KEY) == batch_id


def _append_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    if not _is_batch_applied(table, batch_id):
        table.append(df, marks={_LAST_BATCH_KEY: batch_id})


def _get_closed_window_watermark(table: Table) -> datetime | None:
    micros = table.mark(_CLOSED_UNTIL_KEY)
    return None if micros is None else from_micros(micros)
