"""Test benchmark decontamination on verbatim, reformatted, re-parameterised and near-miss text."""

import random
import re

import pytest

from meterbook.llm import decontamination, queries
from meterbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} has {} {} of flour and gives {} of it to {}. How much flour does {} have left, and how"
    " much more would {} need to match {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12", "kg", "5", "Ann", "Tom", "Ann", "Tom"
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def inside(passage: str) -> str:
    return f"{prose(1)} {passage} {prose(2)}"


def test_substituted_names_numbers_and_units_are_flagged_only_if_consistent(spark):
    full_name = "Mary Lee"
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "\n  ").replace(",", " —"),
        QUESTION_TEMPLATE.format(
            full_name, "1,250.5", "pounds", "seven", "Raj", full_name, "Raj", full_name
        ),
        QUESTION_TEMPLATE.format("Bo", "9", "grams", "2", "Cy", "Di", "Ed", "Flo"),
        QUESTION_TEMPLATE.format(
            "Bo", "9", "grams", "2", "Cy", "Bo", "Cy", "Bo"
        ).replace("o", "u"),
    ]
    flags_df = flag_contaminated(
        documents(spark, map(inside, texts)), items(spark, [(7, ORIGINAL_QUESTION)])
    )
    assert collect_sorted_rows(flags_df) == [
        (0, True, 1, 7, 1, False),
        (1, True, 1, 7, 1, False),
        (2, True, 1, 7, 1, True),
        (3, False, 0, None, 0, False),
        (4, False, 0, None, 0, False),
    ]


def test_short_items_require_full_match_and_placeholder_only_items_never_match(spark):
    benchmark_texts = [
        "what lies beyond the old mill",
        "why is that",
        "1 km, 2 km, 3 km, 4 km and 5 km",
    ]
    texts = [
        *benchmark_texts[:2],
        "lies beyond the old mill",
        "6 m, 7 m, 8 m, 9 m and 10 m",
    ]
    leaks_df = find_leaks(
        documents(spark, map(inside, texts)), items(spark, benchmark_texts)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 0)]


@pytest.mark.usefixtures("either_join")
def test_leaks_match_reference_across_passage_lengths_with_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 1)
    rng = random.Random(3)
    tokenized_items = [
        re.findall(r"\w+", prose(100 + n, 10 + 5 * n).lower()) for n in range(8)
    ]
    texts, expected = [], []
    for doc_id in range(120):
        item_words = tokenized_items[doc_id % 8]
        length = rng.randint(5, min(len(item_words), 20))
        start = rng.randint(0, len(item_words) - length)
        texts.append(f"zq {' '.join(item_words[start : start + length])} zq")
        if length >= 13 or length >= max(8, 0.7 * len(item_words)):
            expected.append(
                (doc_id, doc_id % 8, pytest.approx(length / len(item_words)))
            )

    leaks_df = find_leaks(
        documents(spark, texts), items(spark, map(" ".join, tokenized_items))
    )

    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == expected


@pytest.mark.usefixtures("either_join")
def test_passage_shared_by_many_documents_is_matched_once_per_item(spark):
    passage = prose(1, 20).lower()
    benchmark_df = items(
        spark, [f"{passage} {prose(n, 20, 'south')}" for n in range(30)]
    )
    docs_df = documents(
        spark, [f"{prose(n, 5 + n, 'east')} zq {passage} zq" for n in range(60)]
    )

    matched_docs_df, leaks_df = decontamination._match_benchmark(
        docs_df, benchmark_df, decontamination.LeakRules()
    )

    assert (matched_docs_df.count(), leaks_df.count()) == (60, 30)
    assert (
        collect_sorted_rows(flag_contaminated(docs_df, benchmark_df), "n_items")
        == [(30,)] * 60
    )
    assert drop_contaminated(docs_df, benchmark_df).isEmpty()


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (5, f"{prose(3, 60_000)} {ORIGINAL_QUESTION}"),
        (11, f"{ORIGINAL_QUESTION} " * 300),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows, contaminated_rows[2]])
    )
    benchmark_rows = [
        (9, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (None, prose(77)),
        (1, None),
        (2, ""),
    ]
    benchmark_df = with_clashing_columns(items(spark, benchmark_rows))

    contaminated_df = flag_contaminated(docs_df, benchmark_df).filter("contaminated")

    actual = collect_sorted_rows(contaminated_df, "doc_id", "n_items", "item_id")
    assert actual == [(5, 2, 8), (11, 2, 8), (11, 2, 8), (None, 2, 8)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS),
    )
    assert drop_contaminated(docs_df, items(spark, [])).count() == docs_df.count()
    assert flag_contaminated(documents(spark, []), benchmark_df).collect() == []


def test_job_flags_documents_containing_a_benchmark_item(spark, corpus_dir):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = spark.read.parquet(f"{corpus_dir}/{table_name}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    passages = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(p in text for p in passages)
    }
    flagged_rows = (
        queries.benchmark_decontamination(spark, corpus_dir)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids == {row.doc_id for row in flagged_rows if row.coverage == 1}
    assert 0 < len(flagged_rows) <= 1.1 * len(expected_ids)
