"""Base class for defining and running streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import timedelta
from threading import Event
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterbook.session import clone_session
from meterbook.sinks.table import Table
from meterbook.sources.landed import LandingZone
from meterbook.workspace import Workspace

# Maximum bytes of landed files per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20


class StreamJob(ABC):
    """A single streaming query that reads landed files and writes to stored tables.

    Spark runs micro-batches sequentially and, on restart, reruns the unfinished one from the
    checkpoint in the warehouse. ``process`` must therefore be idempotent, even if the previous
    attempt only partially completed.

    Attributes:
        inputs: Names of the landed inputs to read.
        ordered_inputs: Inputs whose rows must be processed in arrival order.
    """

    name: str
    inputs: tuple[str, ...]
    ordered_inputs: tuple[str, ...] = ()
    output_mode = "append"
    spark_config: ClassVar[dict[str, str]] = {}

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.folder = f"{workspace.warehouse}/streams/{self.name}"
        self.batch_bytes = (
            _BATCH_BYTES_PER_CORE * workspace.spark.sparkContext.defaultParallelism
        )

    def private_table(
        self, name: str, schema: str | None = None, partition: Column | None = None
    ) -> Table:
        """Return a table for the job's internal state, stored alongside its checkpoint."""
        return Table(self.workspace.spark, f"{self.folder}/{name}", schema, partition)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to process, given one stream per entry in ``inputs``."""
        return streams[0]

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def caught_up(self) -> None:
        """Run time-triggered work after all available input has been processed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def writer(
        self,
        staged_inputs: Collection[str] = (),
        after_batch: Callable[[], None] = lambda: None,
    ) -> DataStreamWriter:
        """Build the job's stream writer, leaving the trigger for the caller to set.

        Landed files are read in place, up to ``batch_bytes`` per input per batch. ``staged_inputs``
        are read from the job's own ``landing`` directory instead, one whole chunk at a time.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, batch_id)
            after_batch()

        session = clone_session(self.workspace.spark, self.spark_config)

        def read_input_stream(name: str) -> DataFrame:
            if name in staged_inputs:
                return LandingZone(session, f"{self.folder}/landing").read_stream(name)
            landing = LandingZone(session, self.workspace.landing.path)
            return landing.read_stream(name, self.batch_bytes)

        streams = [
            self.workspace.with_default_user(name, read_input_stream(name))
            for name in self.inputs
        ]
        writer = self.transform(*streams).writeStream.outputMode(self.output_mode)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(process_batch)

    def drain(self) -> None:
        """Process all input that has landed since the last run, in as many batches as needed."""
        self.workspace = self.workspace.next_cycle()
        self.writer().trigger(availableNow=True).start().awaitTermination()
        self.caught_up()

    def follow(self, poll_interval: timedelta, stop_event: Event) -> None:
        """Poll for new input until ``stop_event`` is set, refreshing the current time each run."""
        self.drain()
        while not stop_event.wait(poll_interval.total_seconds()):
            self.drain()
