"""Sums partial hash counts across a host's partitions and returns the totals of repeated hashes.

Hashes are sharded by their leading bits, so no task handles more than a few partitions' worth of
them. Each partition (``part``) sends one packed row to a shard and gets one back, which identifies
each hash only by its position within that partition.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

PARTIAL_COUNTS_SCHEMA = "host long, shard long, part long, packed binary"
_SHARD_BITS = 24
_PARTS_PER_SHARD = 4


def pack_partial_counts(
    partition: pa.Table,
    hashes: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray,
    bits: int = 64,
) -> pa.Table:
    """Pack a partition's ``counts`` at ``positions`` of sorted ``hashes`` into one row per shard.

    Rows follow ``PARTIAL_COUNTS_SCHEMA``. Hashes are truncated to their leading ``bits``, and the
    resulting collisions can only overestimate a total.
    """
    hashes = hashes[positions]
    num_shards = ceil(partition["parts"][0].as_py() / _PARTS_PER_SHARD)
    keys = hashes >> 64 - min(max(bits, _SHARD_BITS), 64)
    prefixes = (hashes >> 64 - _SHARD_BITS) + 2 ** (_SHARD_BITS - 1)
    shard_ids, starts = np.unique(
        prefixes * num_shards >> _SHARD_BITS, return_index=True
    )
    chunks = np.split(np.stack([counts, positions, keys]), starts, axis=1)[1:]
    return (
        partition.select(["host", "part"])
        .take(np.zeros(len(shard_ids), int))
        .add_column(1, "shard", pa.array(shard_ids))
        .append_column("packed", pa.array(map(_pack, chunks), pa.binary()))
    )


def find_repeated_hashes(partial_counts: DataFrame) -> GroupedData:
    """Return the totals of hashes that occur at least twice in a host, grouped by host and part."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        def iter_chunks() -> Iterator[np.ndarray]:
            return (_unpack(packed, 3) for packed in shard["packed"])

        all_keys = np.concatenate(
            [keys.repeat(np.minimum(counts, 2)) for counts, _, keys in iter_chunks()]
        )
        all_keys.sort()
        repeated_keys = distinct(all_keys[1:][all_keys[1:] == all_keys[:-1]])
        if not len(repeated_keys):
            return shard.select(["host", "part", "packed"])[:0]
        totals = np.zeros(len(repeated_keys), np.int64)
        matches = []
        for counts, positions, keys in iter_chunks():
            indices = repeated_keys.searchsorted(keys)
            is_repeated = repeated_keys.take(indices, mode="clip") == keys
            np.add.at(totals, indices[is_repeated], counts[is_repeated])
            matches.append((indices[is_repeated], positions[is_repeated]))
        packed_totals = [
            _pack(np.stack([totals[indices], positions]))
            for indices, positions in matches
        ]
        return shard.select(["host", "part"]).append_column(
            "packed", pa.array(packed_totals)
        )

    return (
        partial_counts.groupBy("host", "shard")
        .applyInArrow(aggregate_shard, "host long, part long, packed binary")
        .groupBy("host", "part")
    )


def unpack_totals_and_positions(packed_totals: pa.Table) -> np.ndarray:
    """Unpack the output of ``find_repeated_hashes`` for one partition, sorted by position."""
    chunks = (_unpack(packed, 2) for packed in packed_totals["packed"])
    columns = np.concatenate([np.empty((2, 0), np.int64), *chunks], axis=1)
    return columns.take(columns[1].argsort(), axis=1)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return ``hashes`` sorted and deduplicated."""
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _pack(columns: np.ndarray) -> bytes:
    """Delta-encode all columns but the first, then byte-shuffle and compress.

    The encoded columns are ascending, so the high bytes of their deltas compress well.
    """
    deltas = columns.astype("<i8", order="C")
    deltas[1:, 1:] -= columns[1:, :-1]
    byte_planes = deltas.view(np.uint8).reshape(*deltas.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: pa.Scalar, num_columns: int) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    columns = (
        data.reshape(num_columns, 8, -1).transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    )
    columns[1:] = columns[1:].cumsum(axis=1)
    return columns
