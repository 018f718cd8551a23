"""Removes lines shared by many documents, using an index with incremental inserts and deletes."""

from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from xxhash import xxh3_128_digest

from meterbook.llm import cuckoo
from meterbook.llm.arrow import apply_text_udf
from meterbook.llm.corpus import document_key, with_document_key
from meterbook.llm.lookup import Lookup, stored
from meterbook.operators.frames import empty_frame, literal_frame

_TABLE_SCHEMAS = {
    "documents": "key struct<doc_id: long, text_hash: long>, digests array<binary>",
    "changes": "digest binary, change long",
    "common": "digest binary, n_docs long",
    "filters": "shard long, slots array<short>",
}


@dataclass(frozen=True)
class LineRules:
    """Settings for detecting common lines.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace
    and lowercasing A-Z. Keys are identified by their 128-bit digest.

    Attributes:
        min_docs: Minimum number of documents that must contain a key for it to be common.
        min_chars: Minimum key length in code points. Shorter keys are never common.
        shards: Number of cuckoo filters. Allow one per million common keys.
    """

    min_docs: int = 10
    min_chars: int = 1
    shards: int = 256

    def __post_init__(self) -> None:
        if self.min_docs < 1 or self.shards < 1:
            raise ValueError("min_docs and shards must be positive")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of each line's document frequency. Updates return a new index.

    Cuckoo filters store the common keys in a few bytes each, so most lines are ruled out map-side.
    Exact counts eliminate false positives and determine when a key is added to or removed from a
    filter. Inserting documents and then deleting them restores all counts and results.

    A document is identified by its id and text, so duplicate rows count once. A null id is treated
    as a regular id, and a null text as a single empty line.

    Attributes:
        documents: The distinct line keys of each document, so it can be deleted by id alone.
        changes: The per-key count deltas from each insert and delete.
        common: The exact counts of the currently common keys.
        filters: One cuckoo filter of common keys per shard.
    """

    rules: LineRules
    documents: DataFrame
    changes: DataFrame
    common: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules | None = None) -> Self:
        """Create an empty index."""
        tables = {
            name: empty_frame(spark, schema) for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(rules or LineRules(), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written to ``path`` by ``save``."""
        rules = LineRules(**spark.read.parquet(f"{path}/rules").first().asDict())
        return cls(
            rules,
            **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLE_SCHEMAS},
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, rules last so a partial write cannot be loaded."""
        compacted = replace(
            self, changes=self.counts().withColumnRenamed("n_docs", "change")
        )
        for name in _TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(f"{path}/{name}")
        rules = asdict(self.rules)
        rules_df = literal_frame(
            self.common.sparkSession, [rules.values()], dict.fromkeys(rules, "int")
        )
        rules_df.write.parquet(f"{path}/rules")

    def counts(self) -> DataFrame:
        """Return each key's ``digest`` and its reference count, ``n_docs``."""
        totals = self.changes.groupBy("digest").agg(F.sum("change").alias("n_docs"))
        return totals.filter("n_docs > 0")

    def insert(self, docs: DataFrame) -> Self:
        """Insert the documents that are not already indexed."""
        doc_digests = self._digests(docs).selectExpr(
            "key", "array_distinct(array_compact(digests)) AS digests"
        )
        new_docs = stored(
            doc_digests.distinct().join(self.documents, "key", "left_anti")
        )
        return replace(
            self._counted(new_docs, 1), documents=self.documents.union(new_docs)
        )

    def delete(self, docs: DataFrame) -> Self:
        """Delete all documents whose ``doc_id`` appears in ``docs``. Unknown ids are ignored."""
        ids = Lookup(
            docs.selectExpr("struct(bigint(doc_id) AS doc_id) AS id").distinct(), "id"
        )
        indexed = self.documents.selectExpr("struct(key.doc_id) AS id", "*")
        remaining_docs = ids.join(indexed, "left_anti").drop("id")
        return replace(
            self._counted(ids.join(indexed, "left_semi"), -1), documents=remaining_docs
        )

    def remove_common_lines(self, docs: DataFrame) -> DataFrame:
        """Remove lines with a common key from ``docs``, whether or not the documents are indexed.

        Returns one row per input row: the original columns in a ``document`` struct, the remaining
        lines as ``kept_text`` (empty if none remain), ``n_lines`` before removal and ``n_dropped``.
        """
        lines = self._digests(docs).selectExpr(
            "key", "posexplode(digests) AS (line, digest)"
        )
        filters = Lookup(self.filters, "shard", "100 + 2 * size(slots)")
        probed = filters.join(
            self._addressed(lines.filter("digest IS NOT NULL")), spread_by="key"
        )
        candidates = probed.filter(cuckoo.may_contain("slots")).select(
            "key", "line", "digest"
        )
        common_lines = Lookup(self.common, "digest").join(
            candidates, "left_semi", spread_by="key"
        )
        lines_to_drop = common_lines.groupBy("key").agg(
            collect_set("line").alias("dropped")
        )
        kept_text_sql = r"""transform(array(split(document.text, '\n')), lines -> array_join(transform(
            array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line]), '\n'))[0]"""
        return (
            Lookup(lines_to_drop, "key", "100 + 4 * size(dropped)")
            .join(with_document_key(docs), "left")
            .selectExpr(
                "document",
                f"IF(dropped IS NULL, coalesce(document.text, ''), {kept_text_sql}) AS kept_text",
                r"CAST(size(split(coalesce(document.text, ''), '\n')) AS long) AS n_lines",
                "CAST(coalesce(array_size(dropped), 0) AS long) AS n_dropped",
            )
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        hash_lines = partial(_line_digests, min_chars=self.rules.min_chars)
        digests = apply_text_udf("text", lambda: hash_lines, pa.list_(pa.binary()))
        return docs.select(document_key(), digests.alias("digests"))

    def _addressed(self, keys: DataFrame) -> DataFrame:
        shard_sql = f"pmod(xxhash64(digest), {self.rules.shards}) AS shard"
        return keys.selectExpr("*", shard_sql, *cuckoo.address("digest"))

    def _counted(self, documents: DataFrame, sign: int) -> Self:
        """Increment or decrement the counts of the documents' keys, writing only affected keys."""
        keys = documents.selectExpr("explode(digests) AS digest")
        changes = stored(
            keys.groupBy("digest").agg(expr(f"{sign} * count(*) AS change"))
        )
        prior_changes = self.changes.join(
            changes.select("digest"), "digest", "left_semi"
        )
        prior_counts = prior_changes.groupBy("digest").agg(
            F.sum("change").alias("before")
        )
        updated = stored(
            changes.join(prior_counts, "digest", "left")
            .selectExpr("digest", "change", "coalesce(before, 0) + change AS n_docs")
            .selectExpr(
                "*",
                f"n_docs - change >= {self.rules.min_docs} AS was_common",
                f"n_docs >= {self.rules.min_docs} AS is_common",
            )
            .filter("was_common OR is_common")
        )
        unchanged = self.common.join(updated, "digest", "left_anti")
        common = stored(
            unchanged.union(updated.filter("is_common").select("digest", "n_docs"))
        )

        filters = self._updated(self.filters, updated.filter("was_common != is_common"))
        overflowed_shards = Lookup(
            filters.filter("slots IS NULL").select("shard"), "shard"
        )
        if not overflowed_shards.is_empty:
            to_reinsert = overflowed_shards.join(self._addressed(common), "left_semi")
            valid_filters = filters.filter("slots IS NOT NULL")
            filters = self._updated(
                valid_filters, to_reinsert.withColumn("is_common", lit(True))
            )
        return replace(
            self, changes=self.changes.union(changes), common=common, filters=filters
        )

    def _updated(self, filters: DataFrame, crossed: DataFrame) -> DataFrame:
        keys = self._addressed(crossed.select("digest", "is_common")).drop("digest")
        shards = filters.groupBy("shard").cogroup(keys.groupBy("shard"))
        return stored(shards.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]))


def dedup_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """Index ``docs`` and remove their common lines. See ``LineIndex.remove_common_lines``."""
    return (
        LineIndex.empty(docs.sparkSession, rules).insert(docs).remove_common_lines(docs)
    )


def drop_common_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """Remove common lines from ``text``, preserving all rows and columns of ``docs``.

    A text becomes empty if all its lines are removed, and a null text stays null. Empty input
    produces empty output.
    """
    row = col("document").withField(
        "text", expr("IF(n_dropped = 0, document.text, kept_text)")
    )
    return dedup_lines(docs, rules).select(row.alias("row")).select("row.*")


def _line_digests(text: str, min_chars: int) -> list[bytes | None]:
    keys = map(bytes.strip, text.encode().lower().split(b"\n"))
    return [
        xxh3_128_digest(key) if len(key.decode()) >= min_chars else None for key in keys
    ]


def _update_filter(
    shard: tuple[pa.Scalar], old: pa.Table, crossed: pa.Table
) -> pa.Table:
    """Apply deletes and inserts to one shard's filter, returning null ``slots`` if it overflows."""
    keys = sorted(
        zip(*(crossed[name].to_pylist() for name in ("is_common", "home", "tag")))
    )
    if len(old):
        slots = old["slots"][0].as_py()
        results = (
            (cuckoo.insert if is_common else cuckoo.delete)(slots, *key)
            for is_common, *key in keys
        )
        slots = slots if all(results) else None
    else:
        slots = cuckoo.build_filter(
            [(bucket, fingerprint) for _, bucket, fingerprint in keys]
        )
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.list_(pa.int16()))}
    )
