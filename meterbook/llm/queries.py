"""Corpus jobs that run each operator over a full table with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from meterbook.llm.corpus import read_table
from meterbook.llm.decontamination import flag_contaminated
from meterbook.llm.extraction import extract_main_text
from meterbook.llm.language import fit_languages, identify_languages
from meterbook.llm.line_dedup import dedup_lines
from meterbook.llm.packing import pack_documents
from meterbook.llm.quality import assess_quality
from meterbook.llm.secret_scan import scan_secrets
from meterbook.llm.simhash import group_near_duplicates
from meterbook.llm.token_counts import count_tokens
from meterbook.llm.toxicity import fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Hold out 20% of the documents from training to evaluate the classifiers.
_IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "distance", "judged_with"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the 80% training split and predict for all documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr(_IS_HELD_OUT)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterized."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "CAST(length(text) AS long) AS n_chars")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on labels from the 80% training split and score all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {_IS_HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file(tokenizer_dir)).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and checksum the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).selectExpr(
        "document.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document without exposing their values."""

    def format_spans(spans: str) -> Column:
        formatted = expr(
            f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return array_join(formatted, ",")

    counts = (
        expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}")
        for kind in ("assign", "access", "hex")
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        sha2(format_spans("filter(spans, s -> NOT s.is_weak)"), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
