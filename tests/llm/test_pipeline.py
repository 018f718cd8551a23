"""Test the five-stage corpus pipeline on injected bad documents and edge-case rows."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = prose(500, 30).replace("\n", " ")
COPYRIGHT_NOTICE = "All rights reserved."


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes documents and a one-item benchmark and returns the path."""

    def write_inputs(docs_df) -> str:
        with_length_df = docs_df.withColumn("n_chars", length("text").cast("long"))
        with_length_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = documents(spark, [BENCHMARK_ITEM]).selectExpr(
            "doc_id AS item_id", "text"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_its_target_defect(spark, land, library_ids):
    clean_texts = [prose(doc_id) for doc_id in range(20)]
    texts = [
        f"{text}\n{COPYRIGHT_NOTICE}" if doc_id < 10 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        "too short",
        prose(21).replace(" ", "$$ "),
        clean_texts[0],
        f"{prose(23)} {BENCHMARK_ITEM}",
    ]
    data_dir = land(documents(spark, texts))

    pieces_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert {tuple(df.columns) for df in stage_dfs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    remaining_bad_ids = [
        collect_sorted_rows(df.filter("doc_id >= 20"), "doc_id") for df in stage_dfs
    ]
    assert remaining_bad_ids == [[(22,), (23,)], [(22,), (23,)], [(23,)], []]
    assert collect_sorted_rows(stage_dfs[3], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)
    ]
    assert collect_sorted_rows(pieces_df, "doc_id", "length") == [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in enumerate(clean_texts)
    ]


def test_every_stage_handles_edge_case_rows(spark, land):
    data_dir = land(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, pieces_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [len(df.collect()) for df in filtered_dfs] == [6, 12, 9, 12]
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_empty_input_produces_empty_output(spark, land):
    assert corpus_pipeline.run(spark, land(documents(spark, []))).collect() == []
