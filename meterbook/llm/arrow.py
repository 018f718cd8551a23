"""Helpers for applying Python functions to text columns as Arrow UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type


def apply_batch_udf(
    text_col: str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
) -> Column:
    """Apply a function to Arrow batches of ``text_col``, treating nulls as empty strings.

    Each task calls ``func_factory`` once to create the function.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func_factory(), batches)
        release_memory()

    # Spark would inline a deterministic UDF into every downstream filter on its result.
    batch_udf = arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()
    return batch_udf(coalesce(col(text_col).cast("string"), lit("")))


def apply_text_udf(
    text_col: str,
    func_factory: Callable[[], Callable[[str], Any]],
    return_type: pa.DataType,
) -> Column:
    """Like ``apply_batch_udf``, but for a per-row function. Decodes one string at a time."""

    def make_batch_func() -> Callable[[pa.Array], pa.Array]:
        text_func = func_factory()
        return lambda batch: pa.array(
            [text_func(text.as_py()) for text in batch], return_type
        )

    return apply_batch_udf(text_col, make_batch_func, return_type)


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since the Python worker is reused."""
    pa.default_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into slices of similar byte size, each at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    slice_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // max(total_bytes, 1)
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
