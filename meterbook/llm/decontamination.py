"""Detects benchmark contamination in documents, even if numbers, names or units were changed.

Benchmark items and documents are split into sliding token windows, in both verbatim and template
form, and joined on the window hash. A Bloom filter built from the item windows discards nearly all
non-matching document windows before the join.

A document's *excerpt* is the set of windows it shares with the whole benchmark. Documents with the
same excerpt have the same result, so excerpts are deduplicated before being joined to the items.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from meterbook.llm.corpus import document_key, without
from meterbook.llm.lookup import Lookup, stored
from meterbook.llm.templates import Canonicaliser, Tokens
from meterbook.llm.words import MAX_WINDOW, window_hashes

_WINDOWS = "is_template boolean, hash long, position int, tokens int, slots array<long>"
# Each window sets three bits in one 64-bit word. A saturated filter only adds false positives.
_MAX_FILTER_BITS = 22
_BIT_SHIFTS = (16, 22, 28)
# Selects the windows to extract from a text, as one (width, positions, hashes) tuple per width.
_WindowSelector = Callable[[Tokens], list[tuple[int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leaks. A token is a word or a placeholder.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_tokens: Minimum item length. Shorter items are indistinguishable from ordinary text and
            never match.
        min_words: Minimum number of non-placeholder tokens a window needs in order to match.
        min_consistency: Minimum slot consistency of a match. Consistency is 1 if item and document
            values map one-to-one, and decreases with each conflicting pair.
        passage_tokens: An item has leaked if at least this many tokens match at the same offset.
        min_coverage: An item has also leaked if at least this fraction of its tokens match across
            all offsets.
    """

    window: int = 8
    min_tokens: int = 5
    min_words: int = 3
    min_consistency: float = 0.75
    passage_tokens: int = 13
    min_coverage: float = 0.7

    def __post_init__(self) -> None:
        if not 1 <= self.min_tokens <= self.window <= MAX_WINDOW:
            raise ValueError(f"1 <= min_tokens <= window <= {MAX_WINDOW} must hold")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, the item's token ``coverage``, ``reparameterised``
    (whether the best match has different slot values) and the document ``key``.

    Null and empty texts never match on either side. Duplicate rows count once, and a null id is
    treated as a regular id. Other columns are ignored. If either input is empty, so is the result.
    """
    doc_excerpts, leaks = _match_benchmark(docs, benchmark, rules or LeakRules())
    return (
        Lookup(leaks, "excerpt")
        .join(doc_excerpts, spread_by="key")
        .select("key.doc_id", "item_id", "coverage", "reparameterised", "key")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage leak for each row.

    The leak is described by ``item_id`` (null if clean; ties go to the lowest id), ``coverage`` and
    ``reparameterised``. Edge cases are handled as in ``find_leaks``, but document-item pairs are
    never materialised.
    """
    doc_excerpts, leaks = _match_benchmark(docs, benchmark, rules or LeakRules())
    top_leak = expr(
        "min(struct(-coverage, item_id, coverage, reparameterised)) AS worst"
    )
    summaries = Lookup(
        leaks.groupBy("excerpt").agg(count("*").alias("n"), top_leak), "excerpt"
    )
    return (
        Lookup(summaries.join(doc_excerpts, spread_by="key").drop("excerpt"), "key")
        .join(docs.select(document_key()), "left")
        .selectExpr(
            "key.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "worst.item_id",
            "coalesce(worst.coverage, 0) AS coverage",
            "coalesce(worst.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    doc_excerpts, leaks = _match_benchmark(docs, benchmark, rules or LeakRules())
    contaminated_excerpts = Lookup(leaks.select("excerpt").distinct(), "excerpt")
    return without(
        docs, contaminated_excerpts.join(doc_excerpts, "left_semi", spread_by="key")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key``-to-``excerpt`` mapping of matching documents and the leaks per excerpt."""
    items = Lookup(
        _item_windows(benchmark, rules), "window", "150 + 8 * size(item_slots)"
    )
    benchmark_windows = Lookup(items.table.select("window").distinct(), "window")
    shared = benchmark_windows.join(
        _document_windows(docs, items.table), "left_semi", spread_by="key"
    )
    excerpts = stored(_with_excerpts(shared))
    matches = items.join(excerpts.drop("key").distinct(), spread_by="excerpt")
    return excerpts.select("key", "excerpt").distinct(), _align_and_filter_matches(
        matches, rules
    )


def _with_excerpts(windows: DataFrame) -> DataFrame:
    """Make positions relative to each document's first window and add a 128-bit excerpt hash."""
    min_position = "min(position) OVER (PARTITION BY key, window.is_template)"
    hash_fields = ", ".join(
        f"bit_xor(xxhash64({seed}, window, position, slots)) OVER (PARTITION BY key) AS {field}"
        for seed, field in enumerate(("high", "low"))
    )
    return (
        windows.select("key", "window", "position", "slots")
        .distinct()
        .repartition("key")
        .withColumn("position", expr(f"position - {min_position}"))
        .selectExpr("*", f"struct({hash_fields}) AS excerpt")
    )


def _align_and_filter_matches(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Align matches by offset and keep items whose consistent alignments meet a leak threshold."""
    shifted = matches.selectExpr(
        "excerpt",
        "item",
        "window.is_template",
        "item_tokens",
        "position - item_position AS shift",
        "sequence(item_position, item_position + size(slots) - 1) AS covered",
        "filter(arrays_zip(item_slots, slots), pair -> pair.slots != 0) AS fillings",
    )
    alignments = shifted.groupBy(
        "excerpt", "item", "is_template", "item_tokens", "shift"
    ).agg(
        expr("array_distinct(flatten(collect_set(covered))) AS covered"),
        expr("array_distinct(flatten(collect_set(fillings))) AS fillings"),
    )
    is_consistent = f"""least(
        size(array_distinct(fillings.item_slots)), size(array_distinct(fillings.slots))
    ) >= {rules.min_consistency} * size(fillings)"""
    return (
        alignments.filter(is_consistent)
        .groupBy("excerpt", "item", "is_template", "item_tokens")
        .agg(
            expr("max(size(covered)) AS passage"),
            expr(
                "size(array_distinct(flatten(collect_set(covered)))) / item_tokens AS coverage"
            ),
            expr(
                "any(exists(fillings, pair -> pair.item_slots != pair.slots)) AS is_changed"
            ),
        )
        .filter(
            f"passage >= {rules.passage_tokens} OR coverage >= {rules.min_coverage}"
        )
        .groupBy("excerpt", "item")
        .agg(expr("max(struct(coverage, NOT is_changed AS is_same)) AS best"))
        .withColumn("reparameterised", ~col("best.is_same"))
        .select("excerpt", "item.item_id", "best.coverage", "reparameterised")
    )


def _item_windows(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    def select_windows(tokens: Tokens) -> list[tuple[int, np.ndarray, np.ndarray]]:
        width = min(rules.window, max(len(tokens.hashes), rules.min_tokens))
        hashes = window_hashes(tokens.hashes, width)
        return [(width, np.arange(len(hashes)), hashes)]

    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    return (
        _extract_windows(
            benchmark.select(item, "text").distinct(), "item", select_windows
        )
        .filter(f"size(filter(slots, slot -> slot = 0)) >= {rules.min_words}")
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("position", "tokens", "slots")}
        )
    )


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    n_windows, widths = item_windows.selectExpr(
        "count(*)", "collect_set(size(item_slots))"
    ).first()
    address_bits = min(n_windows.bit_length() + 1, _MAX_FILTER_BITS)
    bloom_filter = _build_bloom_filter(item_windows, address_bits)

    def probe_filter(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = bloom_filter.take(hashes >> 64 - address_bits)
        is_set = 1
        for shift in _BIT_SHIFTS:
            is_set = is_set & (words >> ((hashes >> shift) & 63))
        positions = is_set.nonzero()[0]
        return positions, hashes[positions]

    def select_windows(tokens: Tokens) -> list[tuple[int, np.ndarray, np.ndarray]]:
        return [
            (width, *probe_filter(window_hashes(tokens.hashes, width)))
            for width in widths
        ]

    return _extract_windows(docs.select(document_key(), "text"), "key", select_windows)


def _build_bloom_filter(windows: DataFrame, address_bits: int) -> np.ndarray:
    """Aggregate the filter's 64-bit words in Spark, indexed by the signed top bits of each hash."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(window.hash, {n}) & 63))" for n in _BIT_SHIFTS
    )
    address = expr(f"shiftright(window.hash, {64 - address_bits}) AS address")
    nonzero_words = (
        windows.groupBy(address).agg(expr(f"bit_or({mask}) AS bits")).toArrow()
    )
    words = np.zeros(2**address_bits, np.int64)
    words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _extract_windows(
    texts: DataFrame, key_col: str, selector: _WindowSelector
) -> DataFrame:
    """Extract the selected verbatim and template windows, streaming one text at a time."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                for windows in _iter_window_batches(
                    canonicaliser.views(text.as_py() or ""), selector
                ):
                    yield windows.add_column(
                        0, key_col, batch[key_col].take(np.full(len(windows), i))
                    )

    schema = f"{key_col} {texts.schema[key_col].dataType.simpleString()}, {_WINDOWS}"
    return texts.mapInArrow(extract_partition, schema).selectExpr(
        key_col, "struct(is_template, hash) AS window", "position", "tokens", "slots"
    )


def _iter_window_batches(
    views: tuple[Tokens, Tokens], selector: _WindowSelector
) -> Iterator[pa.RecordBatch]:
    for is_template, tokens in zip((False, True), views, strict=True):
        for width, positions, hashes in selector(tokens):
            if n_windows := len(positions):
                slots = (
                    tokens.slots[positions[:, None] + np.arange(width)]
                    .ravel()
                    .view(np.int64)
                )
                offsets = width * np.arange(n_windows + 1, dtype=np.int32)
                columns = {
                    "is_template": np.full(n_windows, is_template),
                    "hash": hashes,
                    "position": positions.astype(np.int32),
                    "tokens": np.full(n_windows, len(tokens.slots), np.int32),
                    "slots": pa.ListArray.from_arrays(offsets, slots),
                }
                yield pa.record_batch(columns)
