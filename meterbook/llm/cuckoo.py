"""A cuckoo filter (Fan et al., 2014) that is updated in Python and queried in SQL.

The filter is an array of 15-bit fingerprints (``tag``), four per bucket, with 0 marking an empty
slot. A key's fingerprint is stored in its primary bucket (``home``) or in an alternate bucket
derived from the primary bucket and the fingerprint. Unlike a Bloom filter, it supports deletion.
"""

import random

_SLOTS = 4
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


def address(key_col: str) -> list[str]:
    """Return SQL expressions for a key's primary bucket (``home``) and fingerprint (``tag``)."""
    return [
        f"xxhash64({key_col}, 'home') & {2**31 - 1} AS home",
        f"CAST(pmod(xxhash64({key_col}, 'tag'), {2**15 - 1}) + 1 AS short) AS tag",
    ]


def may_contain(slots: str) -> str:
    """Return a SQL membership test for ``(home, tag)`` in ``slots``, with rare false positives."""
    mask = f"(size({slots}) DIV {_SLOTS} - 1)"
    return " OR ".join(
        f"array_contains(slice({slots}, int({_SLOTS} * ({bucket} & {mask}) + 1), {_SLOTS}), tag)"
        for bucket in ("home", f"(home ^ (tag * {_HASH_MULTIPLIER}L))")
    )


def build_filter(keys: list[tuple[int, int]]) -> list[int]:
    """Build a filter from ``(home, tag)`` pairs with a load factor of at most 0.5."""
    capacity = _SLOTS << (2 * len(keys) // _SLOTS).bit_length()
    while True:
        slots = [0] * capacity
        if all(insert(slots, home, tag) for home, tag in keys):
            return slots
        capacity *= 2


def insert(slots: list[int], home: int, tag: int) -> bool:
    """Insert a key. False means the filter is full, has lost a fingerprint and must be rebuilt."""
    if _replace_tag(slots, home, 0, tag) or _replace_tag(
        slots, home ^ tag * _HASH_MULTIPLIER, 0, tag
    ):
        return True
    rng = random.Random(home)
    for _ in range(_MAX_EVICTIONS):
        evict_index = _first_slot(slots, home) + rng.randrange(_SLOTS)
        tag, slots[evict_index] = slots[evict_index], tag
        home ^= tag * _HASH_MULTIPLIER
        if _replace_tag(slots, home, 0, tag):
            return True
    return False


def delete(slots: list[int], home: int, tag: int) -> bool:
    """Delete a previously inserted key and return whether it was found."""
    return _replace_tag(slots, home, tag, 0) or _replace_tag(
        slots, home ^ tag * _HASH_MULTIPLIER, tag, 0
    )


def _first_slot(slots: list[int], bucket: int) -> int:
    return bucket * _SLOTS % len(slots)


def _replace_tag(slots: list[int], bucket: int, old_tag: int, new_tag: int) -> bool:
    bucket_start = _first_slot(slots, bucket)
    if old_tag not in slots[bucket_start : bucket_start + _SLOTS]:
        return False
    slots[slots.index(old_tag, bucket_start)] = new_tag
    return True
