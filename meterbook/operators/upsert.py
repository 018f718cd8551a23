"""Upserts by usage key: an incoming record overwrites the stored row and is never added to it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from meterbook.functions.validity import is_valid
from meterbook.operators.frames import null_safe_join, latest_per_key
from meterbook.operators.ordered import with_previous, with_slices
from meterbook.schema import (
    FACT_COLUMNS,
    STORED_FACT_TYPES,
    USAGE_COLUMNS,
    USAGE_KEY,
    USAGE_VALUES,
)

EXPORT_FEED = "export"
WRITE_LOG_FEED = "usage_writes"
# The key hashes of this many rows take 16 MB.
SMALL_BATCH_MAX_ROWS = 2_000_000

# The usage key with its most selective columns first, which is the cheapest order to sort by.
_MERGE_KEY = ("window_start", "user_id", "model_id", "window_end", "source_system")
_STAMPED_COLUMNS = [name for name in STORED_FACT_TYPES if name != "id"]
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_ROWS_PER_TASK = 2**33


def deduplicate_by_key(usage: DataFrame) -> DataFrame:
    """Deduplicate by usage key, keeping the row with the highest id.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_cols = [name for name in usage.columns if name not in USAGE_KEY]
    agg_exprs = [F.expr(f"max_by({name}, id) AS {name}") for name in value_cols]
    return usage.groupBy(*_MERGE_KEY).agg(*agg_exprs)


def superseded_rows(usage: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_by_key`` drops. Joining on id avoids hot key skew."""
    return usage.join(deduplicate_by_key(usage).select("id"), "id", "left_anti")


def with_serial_ids(df: DataFrame, start_id: int, num_partitions: int) -> DataFrame:
    """Assign unique ids from ``start_id``, with a stride of ``num_partitions`` in each partition.

    ``df`` must be materialised, and is coalesced to at most ``num_partitions`` partitions.
    """
    position = f"monotonically_increasing_id() % {_ROWS_PER_TASK}"
    serial_id = F.expr(
        f"{start_id}L + {position} * {num_partitions} + spark_partition_id()"
    )
    return df.coalesce(num_partitions).withColumn("id", serial_id)


def adopt_export(export: DataFrame) -> DataFrame:
    """Deduplicate an exported fact table by usage key and convert it to the stored schema."""
    deduplicated = latest_per_key(export, USAGE_KEY, ["id"])
    return deduplicated.selectExpr(
        "id",
        *FACT_COLUMNS,
        f"'{EXPORT_FEED}' AS created_by",
        f"'{EXPORT_FEED}' AS updated_by",
        "bigint(NULL) AS input_id",
    )


def with_audit_columns(df: DataFrame, feed: str, now: datetime) -> DataFrame:
    """Add audit columns that mark usage rows as written by ``feed`` at ``now``."""
    timestamp, writer = lit(now), lit(feed)
    audit_cols = {
        "created_at": timestamp,
        "updated_at": timestamp,
        "created_by": writer,
        "updated_by": writer,
    }
    return df.withColumns(audit_cols).selectExpr(*_STAMPED_COLUMNS)


def replace_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a ``batch`` with audit columns into ``stored``.

    Both inputs have one row per key, so the join isn't skewed. A batch row overwrites every value
    of the stored row, even with nulls, but not its id or creation time. Within one feed, arrival
    order doesn't matter: a lower input id never overwrites a higher one, and a row that the feed
    inserted takes ``created_at`` from the feed's earliest record.
    """
    keep_stored = """new.source_system IS NULL
        OR (old.updated_by = new.updated_by AND old.input_id > new.input_id)"""
    merge_exprs = {
        name: f"IF({keep_stored}, old.{name}, new.{name})" for name in STORED_FACT_TYPES
    }
    merge_exprs["id"] = "coalesce(old.id, new.id)"
    merge_exprs["created_by"] = "coalesce(old.created_by, new.created_by)"
    merge_exprs[
        "created_at"
    ] = """IF(old.created_by = new.created_by,
        least(old.created_at, new.created_at), coalesce(old.created_at, new.created_at))"""
    same_hash = f"{_key_hash_sql('old')} = {_key_hash_sql('new')}"
    join_condition = " AND ".join(
        [same_hash, *(f"old.{name} <=> new.{name}" for name in USAGE_KEY)]
    )
    return (
        stored.alias("old")
        .join(batch.alias("new"), F.expr(join_condition), "full")
        .selectExpr(*(f"{expr} AS {name}" for name, expr in merge_exprs.items()))
    )


def replace_few_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of at most ``SMALL_BATCH_MAX_ROWS`` rows by broadcasting its key hashes.

    Equivalent to ``replace_rows``, but only stored rows that may match are shuffled and sorted.
    """
    old = stored.alias("old")
    hashes = broadcast(
        batch.alias("new").selectExpr(f"{_key_hash_sql('new')} AS batch_hash")
    )
    in_batch = F.expr(f"{_key_hash_sql('old')} = batch_hash")
    merged = replace_rows(old.join(hashes, in_batch, "left_semi"), batch)
    return old.join(hashes, in_batch, "left_anti").unionByName(merged)


def replaceable_rows(stored: DataFrame, batch: DataFrame, is_few: bool) -> DataFrame:
    """Return stored rows whose key hash is in ``batch``. Hash collisions may add extra rows."""
    hashes = batch.alias("new").selectExpr(f"{_key_hash_sql('new')} AS batch_hash")
    in_batch = F.expr(f"{_key_hash_sql('old')} = batch_hash")
    old = stored.alias("old")
    return old.join(broadcast(hashes) if is_few else hashes, in_batch, "left_semi")


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return each key's valid write with the highest id, plus its write count and first arrival."""
    return latest_per_key(
        writes.filter(is_valid()).selectExpr(*USAGE_COLUMNS, "write_id", "written_at"),
        USAGE_KEY,
        ["write_id"],
        write_count="count(*)",
        first_written_at="min(written_at)",
    )


def writes_as_batch(writes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Compact a write log into an upsert batch, timestamped with ``now`` or else arrival times."""
    feed = lit(WRITE_LOG_FEED)
    audit_cols = {
        "created_at": lit(now) if now else col("first_written_at"),
        "updated_at": lit(now) if now else col("written_at"),
        "created_by": feed,
        "updated_by": feed,
        "input_id": col("write_id"),
    }
    return latest_writes(writes).withColumns(audit_cols).selectExpr(*_STAMPED_COLUMNS)


def count_write_outcomes(writes: DataFrame, usage: DataFrame) -> DataFrame:
    """Count write outcomes per batch when all writes are applied to ``usage`` in id order.

    A write is ``rejected`` if it is invalid, ``inserted`` if its key is new, ``replayed`` if it
    equals the key's previous row, and ``changed`` otherwise. ``usage`` must have unique keys.
    """
    values_struct = f"struct({', '.join(USAGE_VALUES)})"
    valid_writes = writes.filter(is_valid()).selectExpr(
        *USAGE_KEY, "write_id", "batch_id", f"{values_struct} AS content"
    )
    sliced = with_slices(valid_writes, col("write_id"), like=writes, only_hot=USAGE_KEY)
    lagged = with_previous(sliced, _MERGE_KEY, "write_id", "content", "written_before")
    # Only a key's first write needs to join the stored row. Salt the others to avoid skew.
    salted = lagged.selectExpr(
        "*", "IF(written_before IS NULL, NULL, write_id) AS salt"
    )
    stored = usage.selectExpr(
        *USAGE_KEY, f"{values_struct} AS stored", "bigint(NULL) AS salt"
    )
    outcomes = null_safe_join(salted, stored, [*_MERGE_KEY, "salt"], "left").selectExpr(
        "batch_id",
        """CASE WHEN coalesce(written_before, stored) IS NULL THEN 'inserted'
                WHEN coalesce(written_before, stored) = content THEN 'replayed'
                ELSE 'changed' END AS outcome""",
    )
    rejected = writes.filter(~is_valid()).selectExpr(
        "batch_id", "'rejected' AS outcome"
    )
    counts = [
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
        for outcome in ("rejected", "inserted", "changed", "replayed")
    ]
    return (
        outcomes.union(rejected)
        .groupBy("batch_id")
        .agg(count("*").alias("writes"), *counts)
    )


def _key_hash_sql(table_alias: str) -> str:
    """Build SQL for the usage key's hash, which is far cheaper to sort and shuffle than the key."""
    return f"xxhash64({', '.join(f'{table_alias}.{name}' for name in USAGE_KEY)})"
