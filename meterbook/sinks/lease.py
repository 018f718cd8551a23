"""A lease-based lock that allows one run of a job to write at a time, across applications."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from meterbook.sinks.files import Folder
from meterbook.sinks.versions import Version, VersionLog

_HELD_UNTIL_KEY = "held_until_seconds"
_POLL_SECONDS = 0.25


@contextmanager
def lease(spark: SparkSession, path: str, seconds: int = 120) -> Iterator[None]:
    """Block until the lease at ``path`` is acquired, and release it when the context exits.

    A background thread renews the lease, so it only expires (after ``seconds``) if the holder dies.
    """
    log = VersionLog(Folder(spark, path))
    released = Event()

    def try_acquire(version_number: int) -> bool:
        return log.publish(
            Version(version_number, marks={_HELD_UNTIL_KEY: int(time.time()) + seconds})
        )

    def renew_until_released(version_number: int) -> None:
        while not released.wait(seconds / 4):
            if not try_acquire(version_number := version_number + 1):
                raise TimeoutError(f"the lease at {path} ran out and was taken over")
        log.publish(Version(version_number + 1))

    while True:
        latest = log.latest()
        if latest.marks.get(_HELD_UNTIL_KEY, 0) <= time.time() and try_acquire(
            latest.number + 1
        ):
            break
        time.sleep(_POLL_SECONDS)
    with ThreadPoolExecutor(1) as pool:
        renewal_future = pool.submit(renew_until_released, latest.number + 1)
        try:
            yield
        finally:
            released.set()
        renewal_future.result()
