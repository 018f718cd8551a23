"""SparkSession setup and helpers for checkpointing, caching and running concurrent actions."""

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings don't affect results; they speed up runs and keep the checkpoint directory small.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with recommended settings plus ``config``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("meterbook")
    return builder.config(map=RECOMMENDED_CONFIG | (config or {})).getOrCreate()


def clone_session(spark: SparkSession, config: dict[str, str]) -> SparkSession:
    """Return a session with ``config`` overrides applied, without modifying ``spark``."""
    if not config:
        return spark
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | config
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return os.path.join(
            tempfile.gettempdir(), f"meterbook-{spark.sparkContext.applicationId}"
        )
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
