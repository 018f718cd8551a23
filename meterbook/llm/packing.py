"""Packs tokenized documents into training sequences using bounded-space online best fit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.llm.arrow import slice_by_bytes, release_memory
from meterbook.llm.encoder import BATCH_BYTES, Encoder, Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SEQUENCES_PER_TASK = 2**32


class OpenBins:
    """Tracks at most ``max_open`` open bins, indexed by a bitset of their remaining capacities."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and offset.

        If no bin fits, open a new one, closing the fullest existing bin if ``max_open`` would be
        exceeded. Ties go to the most recently used bin.
        """
        if candidate_mask := self._spaces >> length:
            free_space = length + _lowest_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            if self._open == self._max_open:
                self._take(_lowest_bit(self._spaces))
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._open -= 1
        if len(self._by_space[free_space]) == 1:
            self._spaces ^= 1 << free_space
        return self._by_space[free_space].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 1024,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of ``capacity`` tokens.

    ``eos_token_id`` is appended to each document. Only documents longer than a sequence are split:
    the first piece holds the remainder and the rest are full length. Each task streams documents
    through ``open_bins`` bins in batches of a few megabytes, longest piece first within a batch, so
    no shuffle is needed. Partitions are sorted by id and text to make task retries deterministic.

    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (position in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (position in the
    sequence).

    Null or empty text yields one piece containing only ``eos_token_id``. Every row is packed,
    including duplicates and null ids. Other columns are ignored. Empty input yields empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    vocabulary = Vocabulary.read(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, lengths = encoder.ids(batch["text"][chunk])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_token_id)
                pieces = _split_into_pieces(
                    batch["doc_id"][chunk], ids_with_eos, lengths + 1, capacity
                )
                order = np.argsort(-pieces["length"], kind="stable")
                placements = np.empty((len(order), 2), np.int64)
                placements[order] = [
                    bins.place(length) for length in pieces["length"][order].tolist()
                ]
                pieces |= {
                    "sequence_id": base_id + placements[:, 0],
                    "offset": placements[:, 1],
                }
                yield pa.record_batch(pieces)
        release_memory()

    texts = docs.selectExpr("CAST(doc_id AS long)", "coalesce(text, '') AS text")
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, plus ``doc_ids`` and ``offsets``, per ``sequence_id``."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> dict:
    piece_counts = -(-lengths // capacity)
    doc_idx = np.arange(len(lengths)).repeat(piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    ends = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = np.concatenate([[0], 4 * np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
            pa.binary()
        ),
    }


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
