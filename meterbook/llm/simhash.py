"""Groups near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints within the radius differ in at most that many bit blocks, so they share at least
one bucket of matching blocks (Manku et al., 2007). Buckets are compared exactly, tile by tile, so
no pair is missed. Each task returns a spanning forest instead of all of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from meterbook.llm.arrow import apply_text_udf
from meterbook.llm.components import connected_components
from meterbook.llm.corpus import document_key, with_document_key
from meterbook.llm.lookup import Lookup, stored
from meterbook.session import materialize

_SEED = 42
_SHINGLES_AT_ONCE = 2**15
_TILE = 256
_BUCKET_ROWS = 1024


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, task_rows: int = 65_536
) -> DataFrame:
    """Group rows into connected components, linking fingerprints at most ``radius`` bits apart.

    Fingerprints are deduplicated first, and no task gets more than about twice ``task_rows``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``group_size``
    (its row count), ``is_first`` (true for the document with that id) and the row's ``key``.

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids sort last, and
    ties on id go to the lower text hash. Duplicate rows get identical results. Other columns are
    ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("shingle_words must be positive and radius from 0 to 31")
    fingerprint_text = partial(fingerprint, shingle_words=shingle_words)
    simhash = apply_text_udf("text", lambda: fingerprint_text, pa.int64())
    fingerprinted = materialize(
        docs.select(document_key(), simhash.alias("fingerprint"))
    )
    nodes = stored(
        fingerprinted.groupBy("fingerprint").agg(
            expr("min(struct(key.doc_id IS NULL AS is_last, key)) AS first"),
            F.count("*").alias("copies"),
        )
    )
    roots = connected_components(
        _build_spanning_edges(nodes.select("fingerprint"), radius, task_rows)
    )
    duplicate_nodes = stored(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = duplicate_nodes.groupBy("root").agg(
        expr("min(first).key AS leader"), F.sum("copies").alias("group_size")
    )
    members = duplicate_nodes.select("fingerprint", "root")
    group_assignments = Lookup(groups, "root").join(members, spread_by="fingerprint")
    return (
        Lookup(group_assignments, "fingerprint")
        .join(fingerprinted, "left", spread_by="key")
        .selectExpr(
            "key.doc_id",
            "fingerprint",
            "coalesce(leader, key).doc_id AS component_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(leader = key, true) AS is_first",
            "key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group: the first, with all columns, even if it has exact duplicates."""
    duplicate_counts = (
        group_near_duplicates(docs, shingle_words, radius)
        .filter("group_size > 1")
        .groupBy("key", "is_first")
        .count()
    )
    duplicate_keys = Lookup(duplicate_counts.filter("NOT is_first OR count > 1"), "key")
    deduped = duplicate_keys.join(with_document_key(docs), "left_anti")
    first_keys = Lookup(duplicate_keys.table.filter("is_first"), "key")
    if not first_keys.is_empty:
        canonical_doc = expr("min_by(document, to_json(document)) AS document")
        deduped = deduped.union(
            first_keys.join(with_document_key(docs), "left_semi")
            .groupBy("key")
            .agg(canonical_doc)
        )
    return deduped.select("document.*")


def find_close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within ``radius``, one tile pair at a time.

    Fingerprints whose bit counts differ by more than the radius can't match. Sorting by bucket and
    bit count therefore lets each tile stop at the first tile that is out of range.
    """
    bit_counts = np.bitwise_count(fingerprints.view(np.uint64))
    sort_keys = np.unique(buckets, return_inverse=True)[1] * 128 + bit_counts
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    values = fingerprints[order].view(np.uint64)
    for row_start in range(0, len(values), _TILE):
        tile = values[row_start : row_start + _TILE, None]
        col_end = sort_keys.searchsorted(
            sort_keys[row_start + len(tile) - 1] + radius, "right"
        )
        for col_start in range(row_start, col_end, _TILE):
            distances = np.bitwise_count(
                tile ^ values[col_start : min(col_start + _TILE, col_end)]
            )
            rows, cols = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            yield order[row_start + rows], order[col_start + cols]


def _build_spanning_edges(nodes: DataFrame, radius: int, task_rows: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    Buckets are hash-partitioned into cells. To handle skew from hot buckets, an oversized cell is
    salted into sub-partitions (``slabs``), and each pair of them is compared in a separate task.
    """
    count = nodes.count()
    masks = _block_masks(radius, count)
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_cells = max(4 * parallelism, ceil(2 * count * len(masks) / task_rows))
    bucket_exprs = ", ".join(
        f"xxhash64(fingerprint & {mask}L, {mask}L)" for mask in masks
    )
    bucketed = nodes.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    ).selectExpr("*", f"pmod(bucket, {num_cells}) AS cell")
    cell_sizes = bucketed.groupBy("cell").agg(
        expr(f"ceil(count(*) / {task_rows}) AS slabs")
    )
    salted = (
        Lookup(cell_sizes.filter("slabs > 1"), "cell")
        .join(bucketed, "left", spread_by="fingerprint")
        .selectExpr("*", "pmod(xxhash64(fingerprint), slabs) AS own")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0, slabs - 1), own)) AS other"
        )
        .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
        .select("cell", "low", "high", "bucket", "fingerprint")
    )

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        group = group.sort_by("fingerprint")
        fingerprints = group["fingerprint"].to_numpy()
        parents = np.arange(len(group))
        for left, right in find_close_pairs(
            fingerprints, group["bucket"].to_numpy(), radius
        ):
            _union_sets(parents, left, right)
        roots = fingerprints[_find_roots(parents, np.arange(len(group)))]
        return pa.table({"a": fingerprints, "b": roots}).filter(fingerprints != roots)

    return salted.groupBy("cell", "low", "high").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _block_masks(radius: int, count: int) -> list[int]:
    """Return signed masks such that any two fingerprints within ``radius`` match on at least one.

    More blocks give more masks with more bits each, which keeps buckets small as ``count`` grows.
    """
    blocks_per_mask = next(
        (k for k in (1, 2) if count <= _BUCKET_ROWS * 2 ** (64 * k / (radius + k))), 3
    )
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) ^ 2**63) - 2**63
        for subset in combinations(blocks, blocks_per_mask)
    ]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (roots != (ancestors := parents[roots])).any():
        parents[nodes] = roots = ancestors
    return roots
