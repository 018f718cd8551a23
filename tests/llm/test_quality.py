"""Test text statistics against a pure-Python reference and the robust fit against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.llm import queries, robust
from meterbook.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    text_statistics,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "## ")


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é#", "😀", " ", " ", "\n", "\t", "\r\n", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(20, 220)
    ] + EDGE_CASE_ROWS
    stats_df = text_statistics(documents(spark, rows)).select(
        "key.doc_id", *COUNT_COLUMNS
    )
    assert Counter(collect_sorted_rows(stats_df)) == Counter(
        (r[0], *compute_expected_counts(r[1])) for r in rows
    )


def test_base_rule_thresholds_are_exact(spark):
    unique_words = [f"w{i}" for i in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        ["a"] * 25 + unique_words[:25],
        ["a"] * 26 + unique_words[:24],
    ]
    quality_df = assess_quality(documents(spark, map(" ".join, word_lists)))
    assert [
        row[1] for row in collect_sorted_rows(quality_df, "doc_id", "base_failed")
    ] == [1, 0, 0, 1]


@pytest.mark.usefixtures("either_join")
def test_robust_fit_recovers_mean_and_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    mean = np.array([50, -20])
    covariance = np.array([[400, 270], [270, 225]])
    inliers = rng.multivariate_normal(mean, covariance, 2000)
    samples = np.concatenate([inliers, rng.normal([90, -70], 3, (1000, 2))])
    table = pa.table({"cohort": [1] * 3000 + [2] * 3000, "x": [*samples, *-samples]})
    point_col = expr(robust.as_point(["x[0]", "x[1]"])).alias("point")
    points_df = spark.createDataFrame(table).select("cohort", point_col)

    fits_df = robust.fit_cohorts(points_df, 2, "true").table.orderBy("cohort")

    for sign, (_, fit) in zip((1, -1), fits_df.collect(), strict=True):
        fitted_covariance = np.linalg.inv(np.reshape(fit.inverse, (2, 2)))
        assert fit.centre == pytest.approx(sign * inliers.mean(axis=0), abs=1)
        assert fitted_covariance == pytest.approx(np.cov(inliers.T), rel=0.15)
        assert fit.log_det == pytest.approx(np.log(np.linalg.det(fitted_covariance)))


def test_chi_square_quantiles_match_published_values():
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_outliers_are_detected_relative_to_their_cohort(spark):
    rows = [(n, prose(n), "north", "web") for n in range(200)]
    rows += [(n, with_symbols(prose(n)), "north", None) for n in range(200, 260)]
    rows += [(300, with_symbols(prose(300)), "north", "web")] * 150
    rows += [
        (301, prose(301), "north", None),
        (302, prose(302).upper(), "north", "rare"),
    ]
    rows += [(303, prose(303), "north", "rare"), (304, prose(304), None, "rare")]

    quality_df = assess_quality(documents(spark, rows), QualityRules(min_cohort=50))

    rejected_or_injected_df = quality_df.where("NOT kept OR doc_id >= 300").select(
        "doc_id", "judged_with", "kept"
    )
    assert collect_sorted_rows(rejected_or_injected_df.distinct()) == [
        (300, "source", False),
        (301, "source", False),
        (302, "language", False),
        (303, "language", True),
        (304, "corpus", True),
    ]


def test_preserves_columns_on_edge_case_rows_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (5,),
        (5,),
        (5,),
        (2**63 - 1,),
        (None,),
        (None,),
    ]
    assert assess_quality(documents(spark, [])).count() == 0


def test_job_matches_labels_and_uses_no_python_udfs(
    spark, corpus_dir, monkeypatch, capsys
):
    original_checkpoint = type(spark.range(0)).checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", explain_and_checkpoint)
    quality_df = queries.quality_rules(spark, corpus_dir).checkpoint()

    assert not re.search("Python|Pandas|Arrow|NestedLoop", capsys.readouterr().out)
    labelled_df = quality_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    outcomes_df = (
        labelled_df.where("NOT base_failed").select("quality", "kept").distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [(0, False), (1, True)]
