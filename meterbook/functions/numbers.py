"""Numeric parsing, token count and cost casts, and null-safe sums."""

import sys
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, contains, expr, lit, when

from meterbook.schema import USAGE_TYPES

# Spark's cast also accepts Java literals ("1d", "2f", "0x1p3"), which contain one of these letters.
_JAVA_LITERAL_LETTERS = "dDfFxX"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Input like ``NaN`` or ``12,400`` yields null."""
    number = text.try_cast("double")
    has_java_syntax = reduce(
        or_, (contains(text, lit(letter)) for letter in _JAVA_LITERAL_LETTERS)
    )
    # Each failed cast costs a Java exception, so rule out common non-numeric values first.
    return when(
        (text != "") & ~has_java_syntax,
        when(F.abs(number) <= sys.float_info.max, number),
    )


def to_count(number: Column | str) -> Column:
    """Round ``number`` half up to a bigint token count, returning null on overflow."""
    # Without the range check, the cast would clamp the double 2^63 to the maximum bigint.
    return when(F.abs(number) < float(2**63), F.round(number).try_cast("bigint"))


def to_cost(amount: Column) -> Column:
    """Round ``amount`` half up to the ``cost_usd`` type, returning null on overflow."""
    return amount.try_cast(USAGE_TYPES["cost_usd"])


def coalesce_zero(number: Column | str) -> Column:
    """Return ``number``, or 0 if it is null."""
    return coalesce(number, lit(0))


def sum_input_output_tokens() -> Column:
    """Sum a usage row's input and output tokens, treating nulls as 0."""
    return expr("coalesce(input_tokens, 0) + coalesce(output_tokens, 0)")


def has_activity() -> Column:
    """Return a predicate that is false only when input and output tokens are both 0."""
    return expr("NOT (input_tokens <=> 0 AND output_tokens <=> 0)")
