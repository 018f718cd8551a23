"""Finds substrings common to many token streams using a suffix array."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets sorted by their first ``depth`` tokens, using prefix doubling.

    Also returns a mask of the sorted suffixes that differ from their predecessor within that
    depth, i.e. whose longest common prefix with it is shorter than ``depth``.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_new_prefix = np.ones(len(tokens), bool)
        is_new_prefix[1:] = sorted_keys[1:] != sorted_keys[:-1]
        if prefix_length >= depth or is_new_prefix.all():
            return order, is_new_prefix
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.cumsum(is_new_prefix)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def shared_substrings(
    streams: list[np.ndarray], length: int, min_streams: int
) -> np.ndarray:
    """Return the distinct ``length``-token substrings found in at least ``min_streams`` streams.

    Each row is one substring. A longer shared substring appears as all its windows of that length.
    Each stream is terminated with a unique sentinel, so no substring crosses a stream boundary.
    """
    terminated = [
        np.append(stream, np.uint64(index)) for index, stream in enumerate(streams)
    ]
    sizes = [len(stream) for stream in terminated]
    tokens = np.concatenate(terminated)
    stream_ids = np.arange(len(terminated)).repeat(sizes)
    order, is_new_prefix = suffix_array(tokens, length)
    prefix_ids = np.cumsum(is_new_prefix) - 1
    is_in_bounds = order + length < np.cumsum(sizes)[stream_ids[order]]
    is_frequent = is_in_bounds & (np.bincount(prefix_ids)[prefix_ids] >= min_streams)
    pair_keys = np.unique(
        prefix_ids[is_frequent] * len(terminated) + stream_ids[order[is_frequent]]
    )
    shared_ids = np.flatnonzero(
        np.bincount(pair_keys // len(terminated)) >= max(min_streams, 1)
    )
    return tokens[order[is_new_prefix][shared_ids, None] + np.arange(length)]
