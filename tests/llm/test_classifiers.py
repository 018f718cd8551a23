"""Tests for the language and toxicity classifiers, evaluated on held-out documents.

The toxic words are made up.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, expr, lit

from meterbook.llm import language, queries, words
from meterbook.llm.corpus import sample_per_label
from meterbook.llm.language import fit_languages, identify_languages
from meterbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

TOXIC_WORDS = ["grobnik", "snarfle", "blug", "vexwit", "durp"]


def insulting(seed: int, length: int = 120) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, length).split(" ")
    for index in rng.sample(range(len(tokens)), max(2, length // 40)):
        tokens[index] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def languages(spark):
    """A two-label model. One label spans two scripts, which a single centroid would fit poorly."""
    language_labels = [("north", "both"), ("east", "both"), ("south", "south")]
    rows = [
        (n, prose(n, 10 + n, language_labels[n % 3][0]), language_labels[n % 3][1])
        for n in range(150)
    ]
    return fit_languages(
        with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS[:3]))
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [(insulting if n % 4 == 0 else prose)(n, 40 + n) for n in range(400)]
    label_expr = expr(
        "CASE WHEN doc_id < 400 THEN int(doc_id % 4 = 0) WHEN text IS NULL THEN 0 END"
    )
    docs_df = documents(spark, [*texts, None, "", insulting(1)]).withColumn(
        "toxic", label_expr
    )
    return fit_toxicity(
        with_clashing_columns(docs_df),
        with_clashing_columns(docs_df.union(docs_df)),
        dictionary_bytes=1024,
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, languages):
    texts = [prose(900, 60, name) for name in ("north", "east", "south")]
    texts += [texts[2].upper(), "whizz phlegm crypt fjord glyph " * 10]
    predictions = (
        identify_languages(documents(spark, texts), languages)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:4]] == [
        "both",
        "both",
        "south",
        "south",
    ]
    assert [row.rejected for row in predictions] == [False] * 4 + [True]
    assert predictions[4].lang_pred in ("both", "south")


def test_language_id_uses_full_text_not_prefix(spark, languages):
    text = f"{prose(1, 100, 'north')} {prose(2, 60_000, 'south')}"
    assert (
        identify_languages(documents(spark, [text]), languages).first().lang_pred
        == "south"
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, languages):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    predictions_df = identify_languages(docs_df, languages)
    assert sorted(predictions_df.columns) == sorted([*docs_df.columns, "rejected"])
    rows = predictions_df.select("doc_id", "lang_pred", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sorted(row.doc_id for row in rows if row.lang_pred == "und") == [1, 2, 3, 4]
    assert all(0 <= row.score <= 1 for row in rows)
    assert identify_languages(documents(spark, []), languages).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert identify_languages(docs_df, fit_languages(docs_df)).first().lang_pred == "a"
    assert (
        identify_languages(docs_df, fit_languages(documents(spark, [])))
        .first()
        .lang_pred
        == "und"
    )


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(documents(spark, [(1, "x", "a"), (2, "y", "b")]))


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    ground_truth_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, corpus_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_scores_unseen_toxic_texts_high_and_clean_texts_low(spark, toxicity):
    texts = [
        make_text(1000 + n, 50 + 20 * n)
        for n in range(20)
        for make_text in (prose, insulting)
    ]
    texts.append(f"{prose(1, 200)} {' '.join(TOXIC_WORDS).upper()}!")
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, texts), toxicity), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [False, True] * 20 + [True]


def test_edge_case_rows_are_not_toxic(spark, toxicity):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_toxicity(docs_df, toxicity)
    assert scored_df.columns == docs_df.columns
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score < 0.5 for _, score in scores)
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)]
    assert score_toxicity(documents(spark, []), toxicity).collect() == []


@pytest.mark.parametrize("texts", [[], [prose(1), None]], ids=["no rows", "one class"])
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts):
    docs_df = documents(spark, texts)
    model = fit_toxicity(docs_df, docs_df.withColumn("toxic", lit(0)))
    assert score_toxicity(documents(spark, [insulting(1)]), model).first().score < 0.5


def test_toxicity_f1_on_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    f1_expr = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert held_out_df.selectExpr(f1_expr).first()[0] > 0.95


@pytest.mark.usefixtures("either_join")
def test_sample_is_capped_per_label_and_deduplicated(spark):
    df = spark.range(3000).selectExpr(
        "int(id < 5) AS label", "string(least(id, 2000)) AS text"
    )
    grouped_by_label = sample_per_label(df, "text", 50).groupBy("label", "population")
    checks_df = grouped_by_label.agg(
        count("*").between(5, 50), count("*") == count_distinct("text")
    )
    assert collect_sorted_rows(checks_df) == [(0, 2995, True, True), (1, 5, True, True)]


@pytest.mark.usefixtures("either_join")
def test_duplicates_do_not_reduce_sample_size(spark):
    text_expr = "string(least(id DIV 40, if(id % 40 = 0, 4, 199))) AS text"
    df = spark.range(200_000).selectExpr("id % 40 AS label", text_expr)
    sizes_df = sample_per_label(df, "text", 10).groupBy("label", "population").count()
    assert collect_sorted_rows(sizes_df) == [
        (label, 5000, 10 if label else 5) for label in range(40)
    ]


def test_learns_language_from_mostly_duplicate_documents(spark):
    rows = [(n, prose(n, 30), "north") for n in range(20)]
    rows += [(20 + n, prose(min(n, 3), 30, "south"), "south") for n in range(5000)]
    model = fit_languages(documents(spark, rows), sample_size=20)
    unseen_df = documents(spark, [prose(900, 60, "south")])
    assert identify_languages(unseen_df, model).first().lang_pred == "south"


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_learns_toxic_words_from_mostly_duplicate_documents(spark, ending):
    duplicate_text = insulting(999, 200)
    texts = [(insulting if n % 2 else prose)(n) for n in range(200)]
    docs_df = documents(
        spark, texts + [duplicate_text + ending.format(n) for n in range(5000)]
    )
    labels_df = docs_df.withColumn(
        "toxic", expr("int(doc_id % 2 = 1 OR doc_id >= 200)")
    )
    model = fit_toxicity(docs_df, labels_df, sample_size=100)
    word_hashes = words.Alphabet().words(" ".join(TOXIC_WORDS)).hashes
    assert all(word_hash.tobytes() in model.toxic for word_hash in word_hashes)


def test_word_tokenization_is_independent_of_chunk_size(monkeypatch):
    text = f"Éa-b 12km 東京 $5 {prose(1, 500)}"
    alphabet = words.Alphabet()
    unchunked = alphabet.words(text)
    tokens = [
        text[start:end]
        for start, end in zip(unchunked.starts, unchunked.ends, strict=True)
    ]
    assert tokens[:8] == ["Éa", "b", "12", "km", "東", "京", "$", "5"]
    assert len(set(unchunked.hashes)) == len(set(map(str.lower, tokens)))
    monkeypatch.setattr(words, "_PIECE_CHARS", 50)
    assert all(map(np.array_equal, alphabet.words(text), unchunked))
