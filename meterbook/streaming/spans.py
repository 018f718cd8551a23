"""Hourly token totals from a stream of trace spans."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.clock import format_partition_date
from meterbook.session import materialize
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.summaries import refresh_summary
from meterbook.sources import spans
from meterbook.streaming.job import StreamJob
from meterbook.streaming.replay import replay
from meterbook.workspace import Workspace

_TOTALS_SCHEMA = """
    user_id string, model string, window_start timestamp, spans bigint, input_tokens bigint,
    output_tokens bigint, cached_read_tokens bigint"""


class SpanRollupStream(StreamJob):
    """Maintains hourly totals that count each span once, however late its duplicates arrive.

    ``dropDuplicates`` would keep every span ID in state indefinitely. Duplicates fall on the same
    day, so it is enough to deduplicate against the matching day partitions of a seen-spans table.
    """

    name = "span_rollup"
    inputs = ("trace_spans",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        day_partition = format_partition_date("window_start")
        self._seen = self.private_table("seen_spans", spans.SPAN_SCHEMA, day_partition)
        self._totals = workspace.table(
            "hourly_span_totals", _TOTALS_SCHEMA, day_partition
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._seen.append(materialize(spans.deduplicate_spans(batch)), key="span_id")
        refresh_summary(self._totals, self._seen, spans.hourly_totals)

    def result(self) -> DataFrame:
        return self._totals.read()


def stream_span_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all trace spans into hourly token totals, ignoring duplicate spans."""
    return replay(SpanRollupStream(Workspace(spark, data_dir, settings)))
