"""Scores toxicity by comparing compressed sizes under toxic and non-toxic Zstandard dictionaries.

The two classes share nearly all their vocabulary, so dictionaries trained on raw bytes differ
mostly by chance. Two steps remove that noise. Each word is encoded as an 8-byte hash (a code), so
only whole words can match. Each dictionary is then trained on its class's texts, after filtering
out the words that are about as frequent in the other class.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, xxhash64

from meterbook.llm.arrow import apply_text_udf
from meterbook.llm.corpus import sample_per_label
from meterbook.llm.lookup import Lookup, stored
from meterbook.llm.words import Alphabet, window_hashes
from meterbook.operators.frames import latest_per_key

_CODE_BYTES = 8
_WINDOW_BYTES = 32 * _CODE_BYTES
# Zstandard stores a window uncompressed unless it shrinks noticeably, which the lead-in guarantees.
# It also doesn't search for matches in the last bytes, so the lead-out pads the end.
_LEAD_IN = bytes(32)
_LEAD_OUT = bytes(range(1, 25))
_SKETCH = pa.struct({"least_hash": pa.int64(), "greatest_hash": pa.int64()})
_SHINGLE_WORDS = 5
_FOLDS = 4
_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12, 16)
_MIN_RATE_RATIO = 10
# G-test critical value for associating a word with a class (p = 0.0001).
_MIN_G_STATISTIC = 15.1
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic (``ordinary``) and toxic dictionaries, with their calibration parameters.

    Attributes:
        threshold: Minimum bytes the toxic dictionary must save for a window to count.
        weights: Logistic regression coefficients: intercept, log savings and log window count.
    """

    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: np.ndarray


class _Compressors:
    """Compares the compressed sizes of windows under the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        # Zstandard tunes its search to the dictionary size, so pad both to the same length.
        padding = shake_128().digest(max(len(ordinary), len(toxic)) + _WINDOW_BYTES)
        self._ordinary = _make_compressor(ordinary + padding[len(ordinary) :])
        self._toxic = _make_compressor(toxic + padding[len(toxic) :])

    def savings(self, codes: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        data = codes.astype("<u8", copy=False).tobytes()
        starts = range(0, len(data), _WINDOW_BYTES)
        windows = (
            _LEAD_IN + data[start : start + _WINDOW_BYTES] + _LEAD_OUT
            for start in starts
        )
        return np.array(
            [len(self._ordinary(w)) - len(self._toxic(w)) for w in windows], int
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    dictionary_bytes: int = 32_768,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Exact and near duplicates are deduplicated, then up to ``sample_size`` texts are sampled per
    class. The threshold and weights are calibrated on out-of-fold scores, weighted to match the
    class distribution of all labels. Other label values and null ids are ignored. Without toxic
    examples, no text will score 0.5 or more.
    """
    valid_labels = (
        labels.selectExpr("int(toxic) AS label", "doc_id")
        .filter("label IN (0, 1)")
        .dropna()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    class_counts = valid_labels.groupBy("label").agg(count("*").alias("population"))
    sampled_hashes = sample_per_label(
        _deduplicate_texts(docs, valid_labels), "text_hash", sample_size
    ).drop("population")
    encoded = (
        Lookup(sampled_hashes.join(broadcast(class_counts), "label"), "text_hash")
        .join(docs.selectExpr("xxhash64(text) AS text_hash", "text"))
        .distinct()
        .repartition(parallelism, "text_hash")
        .withColumn(
            "codes", apply_text_udf("text", _make_word_hasher, pa.list_(pa.int64()))
        )
        .selectExpr("label", "population", "xxhash64(text, label) AS text_id", "codes")
    )
    sample = stored(encoded.selectExpr("*", f"int(pmod(text_id, {_FOLDS})) AS fold"))
    dictionaries = _train_dictionaries(sample, dictionary_bytes)
    threshold, weights = _calibrate(_held_out_evidence(sample, dictionaries))
    return ToxicityModel(*dictionaries[_FOLDS], threshold, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``: the probability that the row is toxic, based only on its full ``text``.

    Null texts and texts with no words score 0. All rows (including duplicates) and columns are
    preserved, except that an existing ``score`` is overwritten. Empty input gives empty output.
    """

    def make_scorer() -> Callable[[str], float]:
        alphabet = Alphabet()
        compressors = _Compressors(model.ordinary, model.toxic)

        def score(text: str) -> float:
            savings = compressors.savings(alphabet.words(text).hashes)
            if not len(savings):
                return 0.0
            features = _build_features(
                savings[savings >= model.threshold].sum(), len(savings)
            )
            return float(_logistic(features @ model.weights))

        return score

    return docs.withColumn("score", apply_text_udf("text", make_scorer, pa.float64()))


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor from raw dictionary content, so entropy tables don't affect sizes."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=6, hash_log=17, window_log=17
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``text_hash`` per ``label`` for each group of exact and near duplicates.

    A large group would otherwise dominate the sample and make its rare words look typical of its
    class. Sketches are computed before the join with the labels to avoid shuffling the texts.
    """
    sketch = apply_text_udf("text", _make_sketcher, _SKETCH).alias("sketch")
    sketches = (
        docs.select("doc_id", xxhash64("text").alias("text_hash"), sketch)
        .join(labels.distinct(), "doc_id")
        .select("label", "text_hash", "sketch.*")
    )
    for hash_column in _SKETCH.names:
        sketches = latest_per_key(sketches, ["label", hash_column], ["text_hash"])
    return stored(sketches.select("label", "text_hash"))


def _make_sketcher() -> Callable[[str], tuple]:
    """Build a function returning min and max shingle hashes, which near duplicates mostly share."""
    alphabet = Alphabet()

    def sketch(text: str) -> tuple:
        codes = alphabet.words(text).hashes
        shingles = (
            window_hashes(codes, min(len(codes), _SHINGLE_WORDS)) if len(codes) else [0]
        )
        return np.min(shingles), np.max(shingles)

    return sketch


def _make_word_hasher() -> Callable[[str], np.ndarray]:
    alphabet = Alphabet()
    return lambda text: alphabet.words(text).hashes.view(np.int64)


def _train_dictionaries(sample: DataFrame, max_bytes: int) -> list[tuple[bytes, bytes]]:
    """Train a (non-toxic, toxic) dictionary pair per held-out fold, then a final one on all folds."""
    words = sample.selectExpr(
        "label", "text_id", "fold", "explode(array_distinct(codes)) AS code"
    )
    distinctive_words = Lookup(
        _select_distinctive_words(sample, words, max_bytes // _CODE_BYTES), "code"
    )
    training_texts = (
        distinctive_words.join(words, spread_by="text_id")
        .filter("label = typical_of AND fold != without")
        .groupBy("without", "label", "text_id")
        .agg(expr("sort_array(collect_list(code)) AS codes"))
    )

    def train(group: pa.Table) -> pa.Table:
        texts = [
            codes.values.to_numpy().tobytes()
            for codes in group.sort_by("text_id")["codes"]
        ]
        content = b"".join(texts)
        if len(content) > max_bytes:
            starts = range(0, len(content), _WINDOW_BYTES)
            windows = [content[start : start + _WINDOW_BYTES] for start in starts]
            content = zstandard.train_dictionary(
                max_bytes, windows, k=2 * _CODE_BYTES, d=_CODE_BYTES, split_point=1.0
            ).as_bytes()
        return group.select(["without", "label"])[:1].append_column(
            "content", [[content]]
        )

    dictionaries = training_texts.groupBy("without", "label").applyInArrow(
        train, "without int, label int, content binary"
    )
    contents = {
        (row.without, row.label): bytes(row.content) for row in dictionaries.collect()
    }
    return [
        (contents.get((k, 0), b""), contents.get((k, 1), b""))
        for k in range(_FOLDS + 1)
    ]


def _select_distinctive_words(
    sample: DataFrame, words: DataFrame, limit: int
) -> DataFrame:
    """Select the top ``limit`` codes by G-test for each class and held-out fold.

    The class is returned in ``typical_of`` and the held-out fold in ``without``.
    """
    text_counts = {
        row[:2]: row[2] for row in sample.groupBy("fold", "label").count().collect()
    }
    fold_labels = [(fold, label) for fold in range(_FOLDS) for label in (0, 1)]
    count_exprs = (
        expr(f"count_if(fold = {f} AND label = {c}) AS n_{f}_{c}")
        for f, c in fold_labels
    )

    def build_counts_sql(held_out: int, label: int) -> str:
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out]
        num_texts = sum(text_counts.get((fold, label), 0) for fold in train_folds)
        return (
            f"{' + '.join(f'n_{fold}_{label}' for fold in train_folds)}, {num_texts}D"
        )

    contingency_structs = ", ".join(
        f"({held_out}, {label}, {build_counts_sql(held_out, label)}, {build_counts_sql(held_out, 1 - label)})"
        for held_out in range(_FOLDS + 1)
        for label in (0, 1)
    )
    pooled_rate = "(hits + other_hits) / (texts + other_texts)"
    g_statistic = f"""2 * (hits * ln(try_divide(hits, texts * {pooled_rate}))
        + coalesce(other_hits * ln(try_divide(other_hits, other_texts * {pooled_rate})), 0))"""
    rank = "row_number() OVER (PARTITION BY without, typical_of ORDER BY significance DESC, code)"
    return (
        words.groupBy("code")
        .agg(*count_exprs, count("*").alias("n"))
        .filter("n > 1")
        .selectExpr("code", f"inline(array({contingency_structs}))")
        .toDF(
            "code",
            "without",
            "typical_of",
            "hits",
            "texts",
            "other_hits",
            "other_texts",
        )
        .filter(f"hits * other_texts > {_MIN_RATE_RATIO} * other_hits * texts")
        .selectExpr("*", f"{g_statistic} AS significance")
        .filter(f"significance >= {_MIN_G_STATISTIC}")
        .selectExpr("code", "without", "typical_of", f"{rank} AS place")
        .filter(f"place <= {limit}")
    )


def _held_out_evidence(
    sample: DataFrame, dictionaries: list[tuple[bytes, bytes]]
) -> pa.Table:
    """Return each sampled text's window count and its out-of-fold byte savings at each threshold."""

    def compute_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_Compressors(*pair) for pair in dictionaries[:_FOLDS]]
        for batch in batches:
            texts = zip(batch["fold"].to_pylist(), batch["codes"], strict=True)
            savings = [
                compressors[fold].savings(codes.values.to_numpy())
                for fold, codes in texts
            ]
            saved_bytes = [
                [s[s >= threshold].sum() for threshold in _THRESHOLDS] for s in savings
            ]
            yield (
                batch.select(["text_id", "label", "population"])
                .append_column("windows", pa.array(map(len, savings), pa.int64()))
                .append_column("saved", pa.array(saved_bytes, pa.list_(pa.int64())))
            )

    schema = "text_id long, label int, population long, windows long, saved array<long>"
    return sample.mapInArrow(compute_savings, schema).toArrow().sort_by("text_id")


def _calibrate(evidence: pa.Table) -> tuple[int, np.ndarray]:
    """Return the threshold and logistic weights with the lowest log loss on the held-out labels."""
    labels = evidence["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return _THRESHOLDS[0], np.array([10.0 if labels.any() else -10.0, 0, 0])
    sample_weights = evidence["population"].to_numpy() / np.bincount(labels)[labels]
    sample_weights /= sample_weights.mean()
    saved_bytes = np.array(evidence["saved"].to_pylist())

    def fit(threshold_index: int) -> tuple[float, int, np.ndarray]:
        features = _build_features(
            saved_bytes[:, threshold_index], evidence["windows"].to_numpy()
        )
        weights = np.zeros(features.shape[1])
        for _ in range(50):
            probs = _logistic(features @ weights)
            gradient = (
                features.T @ (sample_weights * (labels - probs))
                - _RIDGE_PENALTY * weights
            )
            hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
            step = np.linalg.solve(
                hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
            )
            weights += step / max(1, np.abs(step).max())
        loss = sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return round(loss, 6), _THRESHOLDS[threshold_index], weights

    return min(map(fit, range(len(_THRESHOLDS))))[1:]


def _build_features(
    saved_bytes: np.ndarray | int, num_windows: np.ndarray | int
) -> np.ndarray:
    return np.array(
        [np.ones_like(saved_bytes), np.log1p(saved_bytes), np.log1p(num_windows)]
    ).T


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
