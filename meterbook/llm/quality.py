"""Rejects documents whose text statistics are outliers for their language and source.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from meterbook.llm.corpus import document_key, without
from meterbook.llm.robust import (
    as_point,
    chi_square_quantile,
    fit_cohorts,
    squared_distance,
)
from meterbook.session import materialize

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_POSITION_BITS = 31

# The square root is a variance-stabilizing transform for the ratio features.
_FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "capitals": "sqrt(n_capitals / word_chars)",
    "non_letters": "sqrt(n_non_letters / word_chars)",
    "repeated_lines": "sqrt(n_dup_lines / n_lines)",
    "repeated_words": "sqrt(n_repeat_words / n_words)",
}
# Minimum standard deviation per feature, to allow normal variation even in a very uniform source.
_TOLERANCES = {
    "word_length": 0.08,
    "symbols": 0.035,
    "capitals": 0.07,
    "non_letters": 0.1,
    "repeated_lines": 0.18,
    "repeated_words": 0.2,
}
# Reference cohorts in fallback order, from most to least specific.
_COHORTS = (
    "struct('source' AS level, key.lang AS lang, key.source AS source)",
    "struct('language' AS level, key.lang AS lang, IF(false, key.source, NULL) AS source)",
    "struct('corpus' AS level, IF(false, key.lang, NULL) AS lang,"
    " IF(false, key.source, NULL) AS source)",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    Attributes:
        min_words: Hard minimum on a document's word count.
        max_repeat_percent: Hard maximum on the percentage of words in repeated trigrams.
        level: The probability mass of a normal distribution that is treated as inliers.
        support: The fraction of each cohort used for its estimate. The rest may be outliers.
        min_cohort: The minimum number of distinct documents in a cohort. A smaller source falls
            back to its language, and a smaller language to the whole corpus.
        tolerances: The features to use, each mapped to its minimum standard deviation.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: float = 0.9999
    support: float = 0.5
    min_cohort: int = 100
    tolerances: dict[str, float] = field(default_factory=_TOLERANCES.copy)

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0.5 <= self.support < 1 or not 0 < self.level < 1:
            raise ValueError(
                "min_words must be positive, support in [0.5, 1) and level in (0, 1)"
            )
        if not self.tolerances or self.tolerances.keys() - _FEATURES.keys():
            raise ValueError(f"tolerances must name some of {', '.join(_FEATURES)}")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and text statistics. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated trigram.
    Materialize the result before filtering on a count, or Spark re-evaluates the text splitting
    inside the filter.
    """
    # Sorting makes equal trigrams adjacent, which keeps very long texts at O(n log n). Integers
    # sort much faster than strings, so sort packed (hash, position) values first, then build and
    # compare only the trigrams with a duplicate hash.
    packed_hashes = f"""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), {_POSITION_BITS}) | i))"""
    candidate_positions = f"""transform(
        filter(tags, (tag, i) -> shiftright(tag ^ get(tags, i - 1), {_POSITION_BITS}) = 0
            OR shiftright(tag ^ get(tags, i + 1), {_POSITION_BITS}) = 0),
        tag -> int(tag & {2**_POSITION_BITS - 1}))"""
    trigrams = f"""sort_array(transform({candidate_positions},
        at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at AS at)))"""
    duplicates = f"""transform(array({trigrams}), sorted -> filter(sorted, (this, i) ->
        this.gram = get(sorted, i - 1).gram OR this.gram = get(sorted, i + 1).gram))[0]"""
    repeat_positions = (
        f"flatten(transform({duplicates}, this -> sequence(this.at, this.at + 2)))"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({repeat_positions}))",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\x20\x09-\x0D\p{M}]')",
    }
    return (
        docs.select(
            document_key("lang", "source"), F.expr("coalesce(text, '') AS text")
        )
        .selectExpr(
            "*",
            f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
        )
        .withColumn("tags", F.expr(packed_hashes))
        .selectExpr(
            "key", *(f"CAST({expr} AS long) AS {name}" for name, expr in counts.items())
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Score every row of ``docs``, which must have ``doc_id``, ``text``, ``lang`` and ``source``.

    Fits a minimum covariance determinant estimate per language and source on the documents that
    pass both hard thresholds, then rejects outliers. The text is scanned once; the fit runs on
    deduplicated feature vectors.

    Returns ``doc_id``, the ``text_statistics`` columns, ``base_failed`` (failed a hard threshold),
    ``judged_with`` (source, language or corpus), the Mahalanobis ``distance`` and ``kept``.

    Null and empty texts have zero counts and fail the hard thresholds; rows that fail them have a
    null distance. A null language or source is treated as a regular value. Duplicate rows get
    identical results, and the distance threshold is inclusive. Other columns are ignored. Empty
    input yields empty output.
    """
    rules = rules or QualityRules()
    dim = len(rules.tolerances)
    point = as_point(
        f"{_FEATURES[name]} / {scale}D" for name, scale in rules.tolerances.items()
    )
    fail_condition = f"""n_words < {rules.min_words}
        OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"""
    stats = materialize(text_statistics(docs)).selectExpr(
        "*", f"{fail_condition} AS base_failed"
    )
    df = stats.selectExpr("*", f"IF(base_failed, NULL, {point}) AS point")

    cohort_points = df.filter("NOT base_failed").selectExpr(
        f"explode(array({', '.join(_COHORTS)})) AS cohort", "point"
    )
    cohort_filter = f"n >= {rules.min_cohort} OR cohort.level = 'corpus'"
    fits = fit_cohorts(cohort_points.distinct(), dim, cohort_filter, rules.support)

    df = df.withColumn("chosen", lit(None))
    candidate_fit = F.expr("IF(fit IS NULL, NULL, struct(cohort.level, fit))")
    for cohort in _COHORTS[:-1]:
        joined = fits.join(
            df.withColumn("cohort", F.expr(cohort)), "left", spread_by="key"
        )
        df = joined.withColumn("chosen", coalesce("chosen", candidate_fit)).drop(
            "cohort", "fit"
        )
    corpus_fit = (
        fits.table.filter("cohort.level = 'corpus'").select(candidate_fit).scalar()
    )
    max_distance = chi_square_quantile(rules.level, dim) ** 0.5
    return (
        df.withColumn(
            "chosen", when(~col("base_failed"), coalesce("chosen", corpus_fit))
        )
        .selectExpr("*", "chosen.*")
        .selectExpr(
            "key.doc_id",
            *stats.columns,
            "level AS judged_with",
            f"sqrt(abs({squared_distance(dim)})) AS distance",
        )
        .selectExpr("*", f"NOT base_failed AND distance <= {max_distance} AS kept")
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return without(
        docs, assess_quality(docs, rules).filter("NOT kept"), "lang", "source"
    )
