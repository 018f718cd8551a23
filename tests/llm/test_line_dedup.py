"""Test line deduplication against reference counts, including index inserts, deletes and reload."""

import random
from collections import Counter

import duckdb
import pytest

from meterbook.llm import cuckoo, queries
from meterbook.llm.line_dedup import (
    LineIndex,
    LineRules,
    dedup_lines,
    drop_common_lines,
)
from meterbook.llm.queries_sql import LINE_DEDUP_SQL
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("document.doc_id", "kept_text", "n_lines", "n_dropped")


def get_line_keys(text: str | None) -> list[bytes]:
    return [line.encode().strip().lower() for line in (text or "").split("\n")]


def compute_expected_dedup(
    indexed_rows: list[tuple], rows: list[tuple], min_docs: int
) -> Counter:
    distinct_docs = {row[:2] for row in indexed_rows}
    doc_counts = Counter(
        key for _, text in distinct_docs for key in set(get_line_keys(text)) if key
    )
    results = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line, key in zip(lines, get_line_keys(text))
            if doc_counts[key] < min_docs
        ]
        results[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return results


def generate_random_rows(doc_ids: range, line_pool_size: int) -> list[tuple]:
    rng = random.Random(doc_ids.start)
    templates = ["line {}", " LINE {}\r", "Line {}\t", "líne {}", "LÍNE {}", " "]
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(templates).format(rng.randrange(line_pool_size))
                for _ in range(12)
            ),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_retains_keys_until_deleted():
    rng = random.Random(1)
    keys = [(rng.getrandbits(31), rng.randrange(1, 2**15)) for _ in range(900)]
    slots = cuckoo.build_filter(keys[:300])
    assert len(slots) == 1024
    assert all(cuckoo.insert(slots, *key) for key in keys[300:])
    assert all(cuckoo.delete(slots, *key) for key in rng.sample(keys, 900))
    assert not any(slots)
    assert not all(
        cuckoo.insert(slots, bucket_hash, fingerprint)
        for bucket_hash, fingerprint in keys * 2
    )


@pytest.mark.usefixtures("either_join")
def test_dedup_matches_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_random_rows(range(20, 50), 30),
        (60, "line 1\n" * 50_000),
        (61, "LINE 1"),
    ]
    result_df = dedup_lines(
        with_clashing_columns(documents(spark, rows)), LineRules(min_docs=2)
    )
    assert Counter(
        collect_sorted_rows(result_df, *RESULT_COLUMNS)
    ) == compute_expected_dedup(rows, rows, 2)


def test_incremental_updates_match_full_recount_and_delete_reverts_insert(
    spark, tmp_path
):
    initial_rows = generate_random_rows(range(6), 4)
    new_rows = [*generate_random_rows(range(10, 110), 90), (None, "line 1")]
    all_docs_df = documents(spark, initial_rows + new_rows)

    def collect_deduped(index: LineIndex) -> Counter:
        return Counter(
            collect_sorted_rows(index.remove_common_lines(all_docs_df), *RESULT_COLUMNS)
        )

    initial_index = LineIndex.empty(spark, LineRules(min_docs=3, shards=2)).insert(
        documents(spark, initial_rows)
    )
    initial_index.insert(all_docs_df).save(str(tmp_path / "index"))
    updated_index = LineIndex.load(spark, str(tmp_path / "index"))
    reverted_index = updated_index.delete(
        documents(spark, [*new_rows, (999, "unknown")]).select("doc_id")
    )

    assert collect_deduped(updated_index) == compute_expected_dedup(
        initial_rows + new_rows, initial_rows + new_rows, 3
    )
    assert (
        collect_deduped(reverted_index)
        == collect_deduped(initial_index)
        == compute_expected_dedup(initial_rows, initial_rows + new_rows, 3)
    )
    assert collect_sorted_rows(reverted_index.counts()) == collect_sorted_rows(
        initial_index.counts()
    )
    fingerprints_expr = "sort_array(array_remove(slots, 0S))"
    assert collect_sorted_rows(
        reverted_index.filters.selectExpr(fingerprints_expr)
    ) == collect_sorted_rows(initial_index.filters.selectExpr(fingerprints_expr))
    slot_count_expr = "sum(size(slots))"
    assert (
        updated_index.filters.selectExpr(slot_count_expr).first()
        > initial_index.filters.selectExpr(slot_count_expr).first()
    )


def test_drops_lines_at_ten_document_threshold_and_preserves_columns(spark):
    texts = [f"ten\n\n{'nine' if doc_id else 'one'}" for doc_id in range(10)]
    docs_df = with_clashing_columns(documents(spark, [*texts, None]))
    deduped_df = drop_common_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(deduped_df, "text")) == {
        ("\nnine",): 9,
        ("\none",): 1,
        (None,): 1,
    }
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(LINE_DEDUP_SQL).fetchall())
    assert collect_sorted_rows(queries.line_dedup(spark, corpus_dir)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
