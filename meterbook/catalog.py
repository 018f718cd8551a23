"""Job discovery for the CLI."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from meterbook import plans, streaming
from meterbook.streaming.job import StreamJob

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the job packages' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: member
        for name, member in _public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def streams() -> dict[str, type[StreamJob]]:
    """Return the streaming jobs that can consume a landing directory, keyed by job name."""
    return {
        member.name: member
        for _, member in _public_members()
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and member is not StreamJob
    }


def _public_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name))
            yield from (
                (name, member) for name, member in members if not name.startswith("_")
            )
