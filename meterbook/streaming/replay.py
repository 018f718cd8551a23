"""Replay historical data through a streaming job.

Use this to rebuild a job's tables or test a job with the same code path as a live run.
"""

import uuid
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from meterbook.operators.ordered import with_slices
from meterbook.session import run_concurrently
from meterbook.sinks.files import Folder
from meterbook.streaming.job import StreamJob

DEFAULT_BATCHES = 3

_ARRIVAL_COLUMNS = {
    "counter_samples": "landed_at",
    "metric_pulls": "fetched_at",
    "vendor_pulls": "fetched_at",
    "copilot_reports": "run_at",
    "manual_files": "uploaded_at",
    "trace_spans": "started_at",
    "usage_writes": "written_at",
}
_PART_PREFIX = "slice_no="


def replay(job: StreamJob, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Stream all input rows through the job unchanged and return its result.

    Directories are streamed in place in size-limited batches. Inputs that can't be, such as a
    single file, are first split by arrival time into ``batches`` chunks, or more if the size limit
    requires it. Rows with the same arrival time stay together, and each chunk lands after the
    previous one is processed. An interrupted replay resumes where it left off.
    """
    spark = job.workspace.spark
    folder = Folder(spark, job.folder)
    staged_inputs = [name for name in job.inputs if _needs_splitting(job, name)]
    queues = run_concurrently(
        spark,
        *(
            partial(_prepare_pending_parts, job, name, batches)
            for name in staged_inputs
        ),
    )

    def land_next_parts() -> None:
        for name, pending_parts in zip(staged_inputs, queues, strict=True):
            if pending_parts:
                part = pending_parts.pop(0)
                if not folder.rename(
                    f"backlog/{name}/{part}", f"landing/{name}.parquet/{part}"
                ):
                    raise OSError(f"couldn't land {part} of {name} in {folder.path}")

    land_next_parts()
    query = job.writer(staged_inputs, after_batch=land_next_parts).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.caught_up()
    return job.result()


def _needs_splitting(job: StreamJob, name: str) -> bool:
    """Return whether an input must be split by arrival time instead of streamed in place.

    Historical files may be in any order, which matters when an ordered input exceeds one batch.
    """
    landing = job.workspace.landing
    needs_ordering = name in job.ordered_inputs and landing.size(name) > job.batch_bytes
    return needs_ordering or not landing.is_streamable(name)


def _prepare_pending_parts(job: StreamJob, name: str, batches: int) -> list[str]:
    """Split an input unless it is already split, and return the pending parts, oldest first."""
    folder = Folder(job.workspace.spark, job.folder)
    folder.make(f"landing/{name}.parquet")
    if not folder.has(f"backlog/{name}"):
        arrival_micros = unix_micros(_ARRIVAL_COLUMNS[name])
        parts = max(batches, ceil(job.workspace.landing.size(name) / job.batch_bytes))
        sliced_df = with_slices(
            job.workspace.landing.read(name), arrival_micros, count=parts
        )
        if job.workspace.landing.is_small(name):
            sliced_df = sliced_df.hint("rebalance")
        temp_dir = f"backlog/draft-{uuid.uuid4().hex}"
        sliced_df.write.partitionBy("slice_no").parquet(folder / temp_dir)
        folder.rename(temp_dir, f"backlog/{name}")
    parts = [
        part
        for part in folder.children(f"backlog/{name}")
        if part.startswith(_PART_PREFIX)
    ]
    return sorted(parts, key=lambda part: int(part.removeprefix(_PART_PREFIX)))
