"""Helpers for reading corpus tables and for keying, filtering and sampling their rows."""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from meterbook.llm.lookup import Lookup
from meterbook.sinks.files import Folder

_TASK_BYTES = 2 * 2**20
_SAMPLING_BUCKETS = 2**40


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. A file too small for Spark to split is repartitioned across cores."""
    folder = Folder(spark, data_dir)
    file_name = f"{table_name}.parquet"
    df = spark.read.parquet(folder / file_name)
    parallelism = spark.sparkContext.defaultParallelism
    if not folder.is_small_file(file_name, 4 * parallelism * _TASK_BYTES):
        return df
    num_partitions = min(parallelism, ceil(folder.size(file_name) / _TASK_BYTES))
    return df.repartition(num_partitions, df[0]) if num_partitions > 1 else df


def document_key(*extra_key_cols: str) -> Column:
    """Build the join key ``key``, which matches results to rows despite null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_key_cols).alias(
        "key"
    )


def with_document_key(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return each row's ``key``, nesting the row in ``document`` to avoid name collisions."""
    return docs.select(document_key(*extra_key_cols), struct("*").alias("document"))


def without(docs: DataFrame, excluded_df: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``key``, preserving all document columns."""
    excluded_keys = Lookup(excluded_df.select("key").distinct(), "key")
    return excluded_keys.join(
        with_document_key(docs, *extra_key_cols), "left_anti"
    ).select("document.*")


def sample_per_label(
    labelled_df: DataFrame, column: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct values of ``column`` per ``label``, by hash.

    Returns both columns plus ``population``, the label's row count. Each label is prefiltered
    during the scan to slightly more than ``sample_size`` values, so only hashes are shuffled for
    the rest. Duplicate values don't affect the sample.
    """
    value_hash = xxhash64(column)
    counts_df = labelled_df.groupBy("label").agg(
        count("*").alias("population"), count_distinct(value_hash).alias("n_values")
    )
    # By the Chernoff bound, fewer than ``sample_size`` values pass with probability below 1e-10.
    oversample_size = sample_size + 10 * sqrt(sample_size) + 50
    hashed_df = labelled_df.select(
        "label", column, pmod(value_hash, lit(_SAMPLING_BUCKETS)).alias("lot")
    )
    candidates_df = (
        Lookup(counts_df, "label")
        .join(hashed_df, spread_by="lot")
        .filter(col("lot") / _SAMPLING_BUCKETS * col("n_values") < oversample_size)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot", column))
    return (
        candidates_df.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= sample_size)
        .select("label", column, "population")
    )
