"""Test SimHash fingerprints, near-duplicate pairs and groups against brute-force Python."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterbook.llm import queries, simhash
from meterbook.llm.components import connected_components
from meterbook.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(labels)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance:
            low, high = sorted((labels[i], labels[j]))
            labels = (
                labels if low == high else [low if x == high else x for x in labels]
            )
    return labels


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts that each differ from the previous one by a single word."""
    rng = random.Random(seed)
    words = prose(seed, 300).split()
    texts = []
    for step in range(count):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


def test_fingerprints_match_reference_implementation():
    texts = [row[1] or "" for row in EDGE_CASE_ROWS] + [
        "One",
        "one TWO",
        "a b c d",
        "É é É é",
    ]
    assert [simhash.fingerprint(t) % 2**64 for t in texts] == list(
        map(plain_fingerprint, texts)
    )


def test_tile_pruning_misses_no_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "_TILE", 8)
    rng = random.Random(1)
    fingerprints = [
        (1 << rng.randrange(65)) - 1 ^ 1 << rng.randrange(64) for _ in range(400)
    ]
    pairs = combinations(range(400), 2)
    expected = {
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }

    tiles = list(
        find_close_pairs(
            np.array(fingerprints, np.uint64).view(np.int64), np.zeros(400), 3
        )
    )

    actual = {
        tuple(sorted(pair))
        for tile in tiles
        for pair in zip(*tile)
        if pair[0] != pair[1]
    }
    assert actual == expected
    assert len(tiles) < 50 * 51 / 2 / 4


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_at_least_one_block_mask_excludes_any_three_differing_bits(count):
    masks = simhash._block_masks(3, count)
    for bits in combinations(range(0, 64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.usefixtures("either_join")
def test_groups_match_brute_force_when_hot_buckets_are_split(spark):
    texts = [
        *generate_near_duplicate_chain(1, 60),
        *generate_near_duplicate_chain(2, 30),
        *[prose(3)] * 60,
        *map(prose, range(10, 30)),
    ]
    random.Random(1).shuffle(texts)
    expected = compute_expected_components(list(map(plain_fingerprint, texts)))

    groups_df = group_near_duplicates(documents(spark, texts), task_rows=8)

    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id", "group_size", "is_first"
    ) == [
        (doc_id, label, expected.count(label), doc_id == label)
        for doc_id, label in enumerate(expected)
    ]
    assert len(set(expected)) < len(set(map(plain_fingerprint, texts))) - 20


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert Counter(root for _, root in collect_sorted_rows(components_df)) == {
        -50: 100,
        100: 101,
    }


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, prose(30)),
        (31, prose(30).upper()),
        (None, prose(7)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")]
    assert doc_ids == [-(2**63), 1, 4, 5, 5, 10, 31, 2**63 - 1, None, None]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, sample_dir)) == [
        (rows[i][0], f"{fingerprints[i]:016x}", rows[label][0])
        for i, label in enumerate(compute_expected_components(fingerprints))
    ]
