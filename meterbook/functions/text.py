"""Helpers for parsing lines, CSV cells and JSON documents from string columns."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OUTPUT = {"timeZone": "UTC", "ignoreNullFields": "false"}

_WHITESPACE = " \t\r\n\f\v"
_CSV_CELL = r'((?:[^,"]++|"[^"]*+"?)*+)(?:,|\z)'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
# Randomized so that input text can't spoof the JSON wrapper around it.
_JSON_SENTINEL = f"seal_{uuid4().hex[:12]}"


def first_non_empty(*columns: Column | str, default: str) -> Column:
    """Return the first value in ``columns`` that is neither null nor empty, else ``default``."""
    return coalesce(*(nullif(text, lit("")) for text in columns), lit(default))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(_WHITESPACE))


def split_non_blank_lines(text: Column | str) -> Column:
    """Split ``text`` into non-blank lines with leading whitespace removed."""
    return regexp_extract_all(text, lit(r"\S[^\n]*"), 0)


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes.

    ``from_csv`` needs the column count in advance, but here it varies by file.
    """
    quote_aware_cells = regexp_extract_all(line, lit(_CSV_CELL), 1)
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def csv_value(cell: Column) -> Column:
    """Unquote and trim a CSV cell, unescaping doubled quotes inside quoted sections."""
    unquoted = replace(regexp_replace(cell, _QUOTED_PART, "$1"), lit('""'), lit('"'))
    return strip(when(cell.contains('"'), unquoted).otherwise(cell))


def parse_json(text: Column | str, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct's ``value`` field; null if malformed or mismatched."""
    pairs = _parse_with_sentinel(
        text,
        f"struct<{schema_ddl}, {_JSON_SENTINEL} boolean>",
        f'{{"{_JSON_SENTINEL}":true}}',
    )
    valid_pairs = F.filter(pairs, lambda pair: get(pair, 1)[_JSON_SENTINEL])
    return get(transform(valid_pairs, lambda pair: struct(pair[0].alias("value"))), 0)


def is_json(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one complete JSON value of any type."""
    pairs = _parse_with_sentinel(text, "string", f'"{_JSON_SENTINEL}"')
    return exists(pairs, lambda pair: get(pair, 1).eqNullSafe(_JSON_SENTINEL))


def _parse_with_sentinel(
    text: Column | str, element_type: str, sentinel: str
) -> Column:
    """Parse ``text`` into ``[[value, sentinel]]``, or an empty array if the record is corrupt.

    On its own, ``from_json`` ignores trailing text and returns partial results for a truncated
    document, so a corrupt response would look like a short valid one. The sentinel is the second
    element only if the text is exactly one JSON value.
    """
    wrapped_json = concat(lit(f'{{"{_JSON_SENTINEL}":['), text, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped_json,
        f"{_JSON_SENTINEL} array<{element_type}>, flaw string",
        STRICT_JSON | {"columnNameOfCorruptRecord": "flaw"},
    )
    return F.filter(array(parsed), lambda record: record["flaw"].isNull())[
        _JSON_SENTINEL
    ]
