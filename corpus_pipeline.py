"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, including extra ones. The first stage drops null or empty text;
later stages treat null text as empty. A null id, language or source is treated as a regular value.
Duplicate rows are processed identically until the third stage deduplicates them, and empty input
produces empty output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterbook.llm.corpus import read_table
from meterbook.llm.decontamination import drop_contaminated
from meterbook.llm.line_dedup import drop_common_lines
from meterbook.llm.packing import pack_documents
from meterbook.llm.quality import drop_low_quality
from meterbook.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, tokenizer_file
from meterbook.llm.simhash import drop_near_duplicates
from meterbook.session import get_checkpoint_dir

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers within their group."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``."""
    _use_small_batches(spark)
    return drop_common_lines(docs).withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    _use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk with its ids and position."""
    _use_small_batches(spark)
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``output_dir/<stage name>``, which the next stage reads back.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    The JVM and the Python worker each buffer a few batches per task, outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4000k")
