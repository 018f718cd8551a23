"""Detects credentials in documents and links the spans that make up the same credential.

Strong spans are reported on their own. Weak spans, such as a user name, a host or a short password,
are reported only if a complementary span in the same scope confirms them. Uses only built-in Spark
functions, and only offsets are shuffled or stored, never the secrets themselves.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from meterbook.llm.corpus import document_key
from meterbook.llm.lookup import Lookup, stored


class SpanPattern(NamedTuple):
    """A detection rule. The span is capture ``group`` of ``pattern`` and must end the match.

    Matches are leftmost and don't overlap within a kind. Matches whose ``value_group`` (by default
    the span itself) is shorter than ``min_chars`` are dropped. ``role`` is secret, identifier or
    endpoint. ``hint`` is a cheaper prefilter regex that must match every text that ``pattern``
    matches.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    is_weak: bool = True
    hint: str | None = None
    value_group: int | None = None


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_SECRET_CHAR = "[A-Za-z0-9+/_.=-]"
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_VALUE = r"""([^\s"',;]+)"""
_ADDRESS = r"([A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)"
_PASSWORD_NAMES = f"{_SECRET_NAMES}|(?<![a-z])(?:pass|pwd|pin)"
# Matching the rare operator and looking behind is faster than trying every name at every position.
_SECRET_ASSIGNMENT = (
    rf"""[:=](?<=(?:(?i:{_SECRET_NAMES}|pass|pwd|pin)["']?\x20?|\x20\x20).)"""
)
_LONG_KEY_CANDIDATE = f"(?<!{_KEY_CHAR}){_KEY_CHAR}{{20}}"

SPAN_PATTERNS = (
    SpanPattern(
        "assign",
        "secret",
        f"(?i:({_SECRET_NAMES})){_ASSIGNMENT_OPERATOR}({_SECRET_CHAR}+)",
        value_group=2,
        min_chars=6,
        is_weak=False,
        hint=_SECRET_ASSIGNMENT,
    ),
    SpanPattern(
        "access",
        "identifier",
        "AKIA[A-Z0-9]{16,}",
        is_weak=False,
        hint=_LONG_KEY_CANDIDATE,
    ),
    SpanPattern(
        "hex", "secret", "[0-9a-f]{24,}", is_weak=False, hint=_LONG_KEY_CANDIDATE
    ),
    SpanPattern(
        "password",
        "secret",
        f"(?i:{_PASSWORD_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        1,
        hint=_SECRET_ASSIGNMENT,
    ),
    SpanPattern("url_password", "secret", r"://[^\s:/@]*:([^\s/@]+)(?=@)", 1),
    SpanPattern(
        "key",
        "secret",
        rf"""(?<![^\s"'=:,])(?={_KEY_CHAR}{{30}})(?={_KEY_CHAR}*?[A-Z])(?={_KEY_CHAR}*?[a-z])"""
        rf"(?={_KEY_CHAR}*?\d)[A-Za-z0-9+]{_KEY_CHAR}+={{0,2}}",
        hint=_LONG_KEY_CANDIDATE,
    ),
    SpanPattern(
        "account",
        "identifier",
        "(?i:(?<![a-z])(?:login|uid|(?:user|account)(?:[_ ]?(?:name|s?id))?"
        f"|(?:client|app|tenant|key)_?id)){_ASSIGNMENT_OPERATOR}{_VALUE}",
        1,
    ),
    SpanPattern("url_user", "identifier", r"://([^\s:/@]+)(?=:[^\s/@]+@)", 1),
    SpanPattern("url_host", "endpoint", rf"://(?:[^\s/@]+@)?{_ADDRESS}", 1),
    SpanPattern(
        "host",
        "endpoint",
        f"(?i:(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z+]+://)){_ADDRESS}",
        1,
    ),
)
# A blank line, a section header or a document separator ends a scope.
_SCOPE_END = SpanPattern("scope_end", "scope_end", r"\n[\x20\t\r]*(?=\n|\[|---)")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, is_weak: boolean>>"
# Bin size for the range join. Affects performance only.
_BIN_CHARS = 300


def scan_secrets(
    docs: DataFrame,
    reach: int | None = None,
    patterns: tuple[SpanPattern, ...] = SPAN_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``is_weak``) for each row.

    Offsets are zero-based code points, and the end is exclusive. A weak span is reported if its
    scope has a non-overlapping span of another role and one of the two is a secret, unless a strong
    span contains it. If ``reach`` is set, the two must also be within that many characters. Spans
    are sorted by start, with ties broken by the order of ``patterns``.

    Null and empty texts have no spans. Duplicate rows get identical results, and a null id is
    treated like any other id. Other columns are ignored, and empty input gives empty output.
    """
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    candidates = stored(_locate_spans(docs, patterns))
    spans = candidates.filter("NOT is_weak").unionByName(
        _confirm_weak_spans(candidates, reach)
    )
    sorted_spans = expr(
        "transform(sort_array(collect_list(struct(start, rank, end, kind, is_weak))),"
        " s -> struct(s.kind AS kind, s.start AS start, s.end AS end, s.is_weak AS is_weak))"
    )
    spans_by_doc = spans.groupBy("key").agg(sorted_spans.alias("spans"))
    return (
        Lookup(spans_by_doc, "key", "100 + 64 * size(spans)")
        .join(docs.select(document_key()), "left")
        .selectExpr(
            "key.doc_id", f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
        )
    )


def _locate_spans(docs: DataFrame, patterns: tuple[SpanPattern, ...]) -> DataFrame:
    """Return candidate spans with offsets and scope, for the documents that pass the prefilter."""
    prefilters = {
        p.hint or p.pattern for p in patterns if p.role == "secret" or not p.is_weak
    }
    matches = concat(
        *(_extract_matches(rank, p) for rank, p in enumerate((*patterns, _SCOPE_END)))
    )
    return (
        docs.filter(reduce(or_, map(col("text").rlike, sorted(prefilters)), lit(False)))
        .select(document_key(), matches.alias("matches"))
        .selectExpr("key", "inline_outer(matches)")
        .distinct()
        .repartition("key")
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY key, rank ORDER BY number) AS end"
        )
        .filter("is_long_enough")
        .selectExpr(
            "key", "rank", "kind", "role", "is_weak", "end - chars AS start", "end"
        )
        .selectExpr(
            "*",
            "count_if(role = 'scope_end') OVER (PARTITION BY key ORDER BY start) AS scope",
        )
        .filter("role != 'scope_end'")
    )


def _extract_matches(rank: int, rule: SpanPattern) -> Column:
    """Return an array with one struct per match of ``rule``.

    Spark doesn't expose match offsets, so ``step`` holds the distance between consecutive match ends.
    """
    pattern = lit(rule.pattern)
    value_group = rule.group if rule.value_group is None else rule.value_group
    groups = sorted({0, rule.group, value_group})
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        *(
            regexp_extract_all("text", pattern, group).alias(f"group_{group}")
            for group in groups
        ),
    )

    def group_length(segment: Column, group: int) -> Column:
        return length(segment[f"group_{group}"])

    return transform(
        F.filter(segments, lambda segment: segment["group_0"].isNotNull()),
        lambda segment, index: struct(
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.is_weak).alias("is_weak"),
            index.alias("number"),
            (length(segment["gap"]) + group_length(segment, 0)).alias("step"),
            group_length(segment, rule.group).alias("chars"),
            (group_length(segment, value_group) >= rule.min_chars).alias(
                "is_long_enough"
            ),
        ),
    )


def _confirm_weak_spans(spans: DataFrame, reach: int | None) -> DataFrame:
    """Return the weak spans that another span confirms and that no strong span contains."""
    same_scope = "key = other.key AND scope = other.scope"
    is_contained = f"""{same_scope} AND start DIV {_BIN_CHARS} = other.cell
        AND NOT other.is_weak AND other.start <= start AND end <= other.end"""
    weak_spans = spans.filter("is_weak").join(
        _explode_to_bins(spans, _BIN_CHARS), expr(is_contained), "left_anti"
    )
    is_complementary = (
        f"{same_scope} AND role != other.role AND 'secret' IN (role, other.role)"
    )
    gap = "greatest(start - other.end, other.start - end)"
    if reach is None:
        # A role's minimum end and maximum start are enough to test for a non-overlapping span.
        role_bounds = (
            spans.groupBy("key", "scope", "role")
            .agg(F.min("end").alias("end"), F.max("start").alias("start"))
            .select(struct("*").alias("other"))
        )
        return weak_spans.join(
            role_bounds, expr(f"{is_complementary} AND {gap} >= 0"), "left_semi"
        )
    is_near = (
        f"{is_complementary} AND cell = other.cell AND {gap} BETWEEN 0 AND {reach}"
    )
    return (
        weak_spans.selectExpr(
            "*", f"explode(array(start DIV {reach}, end DIV {reach})) AS cell"
        )
        .join(_explode_to_bins(spans, reach, margin=reach), expr(is_near), "left_semi")
        .drop("cell")
        .distinct()
    )


def _explode_to_bins(spans: DataFrame, bin_chars: int, margin: int = 0) -> DataFrame:
    """Emit each span as the struct ``other``, once per bin (``cell``) within ``margin`` of it.

    This turns a range join into an equi-join on bins of ``bin_chars`` characters. The number of
    spans per bin is bounded, so the cost is linear in document length even when spans are dense.
    """
    bins = f"sequence(greatest(start - {margin}, 0) DIV {bin_chars}, (end + {margin}) DIV {bin_chars})"
    return spans.selectExpr("*", f"explode({bins}) AS cell").select(
        struct("*").alias("other")
    )
