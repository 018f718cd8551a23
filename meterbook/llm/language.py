"""Identifies languages with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to capture different scripts, genres and text lengths.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from meterbook.llm.arrow import apply_text_udf
from meterbook.llm.corpus import sample_per_label
from meterbook.llm.words import IDEOGRAPH, LETTER, Alphabet

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BITS = 15
_DIMENSIONS = 2**_BITS
_LONGEST_NGRAM = 4
_KMEANS_STEPS = 8
_VECTOR = pa.struct(
    {"dimensions": pa.list_(pa.int64()), "weights": pa.list_(pa.float32())}
)
_VERDICT = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (as columns), each with a language and minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: list[float]


def fit_languages(
    docs: DataFrame, n_centroids: int = 4, sample_size: int = 2000, margin: float = 0.8
) -> LanguageModel:
    """Fit a language identification model on rows with non-null ``text`` and ``lang``.

    Document frequencies are computed over all such rows. Each language's centroids are fitted on at
    most ``sample_size`` distinct texts. A centroid's rejection threshold is ``margin`` times the
    5th percentile of its members' cosine similarities.

    More than ``MAX_LANGUAGES`` languages raise ``ValueError``, which bounds the size of the model
    shipped to executors. If there are no usable rows, the model is empty.
    """
    labelled = docs.selectExpr("CAST(lang AS string) AS label", "text").filter(
        "label IS NOT NULL"
    )
    label_counts = dict(labelled.groupBy("label").count().head(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labelled.dropna(), label_counts)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        rows = sample.sort_by("text_hash")["vector"]
        vectors = [
            tuple(field.values.to_numpy() for field in row.values()) for row in rows
        ]
        clusters = _spherical_kmeans(
            [vector for vector in vectors if len(vector[0])], n_centroids
        )
        return pa.table(
            {
                "label": pa.repeat(sample["label"][0], len(clusters)),
                "centroid": pa.array(
                    [centre for centre, _ in clusters], pa.list_(pa.float32())
                ),
                "min_cosine": pa.array(
                    [margin * cosine for _, cosine in clusters], pa.float64()
                ),
            }
        )

    vector = apply_text_udf(
        "text", lambda: partial(_tfidf_vector, Alphabet(), idf), _VECTOR
    )
    fitted = (
        sample_per_label(labelled.dropna(), "text", sample_size)
        .select("label", xxhash64("text").alias("text_hash"), vector.alias("vector"))
        .groupBy("label")
        .applyInArrow(
            fit_centroids, "label string, centroid array<float>, min_cosine double"
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("min_cosine", "ascending")])
    )
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _DIMENSIONS)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        fitted["label"].to_pylist(),
        fitted["min_cosine"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify ``text``, adding ``lang_pred``, its cosine ``score`` (0 to 1) and ``rejected``.

    ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically.
    ``rejected`` is true if the score is below that centroid's threshold, as for an unknown
    language. Null texts and texts without letters are labelled ``und`` with score 0 and rejected,
    as is every text if the model is empty.

    All rows, including duplicates, and all columns are preserved, except that existing columns with
    these three names are replaced. Empty input produces empty output.
    """

    def make_classifier() -> Callable[[str], tuple]:
        vectorise = partial(_tfidf_vector, Alphabet(), model.idf)

        def classify(text: str) -> tuple:
            indices, weights = vectorise(text)
            if not len(indices) or not model.languages:
                return UNDETERMINED, 0.0, True
            cosines = weights @ model.centroids.take(indices, axis=0)
            nearest = cosines.argmax()
            cosine = min(float(cosines[nearest]), 1.0)
            return model.languages[nearest], cosine, cosine < model.min_cosines[nearest]

        return classify

    input_docs = docs.drop(*_VERDICT.names)
    prediction = apply_text_udf("text", make_classifier, _VERDICT).alias("verdict")
    return input_docs.select(struct("*").alias("row"), prediction).select(
        "row.*", "verdict.*"
    )


def _ngram_counts(alphabet: Alphabet, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of the hashed character n-grams of the text's words."""
    counts = 0
    for classes, code_points in alphabet.characters(f" {text} "):
        if not ((classes >= LETTER) & (classes <= IDEOGRAPH)).any():
            continue
        letters = code_points * (classes <= IDEOGRAPH)
        normalised = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)] + 1
        hashes = [normalised * 0x9E3779B1]
        for length in range(1, _LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] ^ normalised[length:]) * 0x85EBCA6B)
        counts = counts + np.bincount(
            np.concatenate(hashes) >> 32 - _BITS, minlength=_DIMENSIONS
        )
    indices = np.flatnonzero(counts > 0)
    return indices, np.take(counts, indices)


def _tfidf_vector(
    alphabet: Alphabet, idf: np.ndarray, text: str
) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = _ngram_counts(alphabet, text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[indices]
    return indices, weights / np.linalg.norm(weights)


def _compute_idf(labelled: DataFrame, label_counts: dict[str, int]) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Languages are weighted equally. Otherwise the majority language's n-grams would get the lowest
    weights, and mixed-language texts would never be assigned to it.
    """
    n_docs = sum(label_counts.values())

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        doc_freqs = np.zeros(_DIMENSIONS)
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"], strict=True
            ):
                indices, _ = _ngram_counts(alphabet, text.as_py())
                doc_freqs[indices] += n_docs / len(label_counts) / label_counts[label]
        nonzero_indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"dimension": nonzero_indices, "n": doc_freqs[nonzero_indices]}
        )

    partial_counts = labelled.mapInArrow(count_doc_freqs, "dimension long, n double")
    totals = partial_counts.groupBy("dimension").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["dimension"].to_numpy(), totals["n"].to_numpy(), _DIMENSIONS
    )
    return (1 + np.log((1 + n_docs) / (1 + counts))).astype(np.float32)


def _spherical_kmeans(
    vectors: list[tuple], count: int
) -> list[tuple[np.ndarray, float]]:
    """Return up to ``count`` centroids, each with its members' 5th-percentile cosine similarity.

    Clusters are initialised as equal-sized groups ordered by number of non-zero features. Clusters
    that contain only a few outliers are dropped.
    """
    if not vectors:
        return []
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    assignments = np.arange(len(vectors)) * count // len(vectors)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros((count, _DIMENSIONS), np.float32)
        for (indices, weights), cluster in zip(vectors, assignments, strict=True):
            sums[cluster][indices] += weights
        sums = sums[
            np.bincount(assignments, minlength=count) > len(vectors) / (8 * count)
        ]
        centres = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        cosines = np.array(
            [weights @ centres.take(idx, axis=0) for idx, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    return [
        (
            centres[:, cluster].copy(),
            float(np.quantile(cosines[assignments == cluster, cluster], 0.05)),
        )
        for cluster in np.unique(assignments)
    ]
