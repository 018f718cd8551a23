"""Source for manually created CSV and JSON usage estimates, whose columns vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    flatten,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    reverse,
    schema_of_variant,
    substring_index,
    transform,
    when,
)

from meterbook.functions.clock import (
    DAY,
    HOUR,
    TimeRange,
    floor_time,
    parse_time,
    shift,
)
from meterbook.functions.models import UNKNOWN
from meterbook.functions.numbers import coalesce_zero, parse_number, to_cost, to_count
from meterbook.functions.text import (
    STRICT_JSON,
    split_csv_line,
    csv_value,
    split_non_blank_lines,
    is_json,
)
from meterbook.functions.validity import WHOLE_INPUT, rejection
from meterbook.schema import DERIVED_ESTIMATE, GRANULARITIES, MANUAL
from meterbook.sources.base import Capabilities, Reader, Source

# Fields to read. Source, basis and cache values supplied by a file are untrusted and ignored.
FIELDS = (
    "provider",
    "model",
    "model_id",
    "date",
    "window_start",
    "window_end",
    "granularity",
    "input_tokens",
    "output_tokens",
    "cost_usd",
    "user_id",
    "notes",
)
TIME_FIELDS = ("date", "window_start", "window_end")
NUMBER_FIELDS = ("input_tokens", "output_tokens", "cost_usd")
RECORD_COLUMNS = tuple(
    f"{name}_text" if name in TIME_FIELDS else name for name in FIELDS
)

_IS_JSON = "lower(source_format) <=> 'json'"
_FILE_COLUMNS = (
    "file_id",
    "uploader",
    "source_path",
    "uploaded_at",
    "is_json",
    "has_failed",
)
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Group 1 captures an object key or value; groups 2 and 3 capture the quotes of any other string.
_JSON_STRING_PATTERN = rf'(:\s*"{_STRING_BODY_PATTERN}"|"{_STRING_BODY_PATTERN}"(?=\s*:))|("){_STRING_BODY_PATTERN}(")'


def is_invalid_file() -> Column:
    """Return whether an upload has null text, or is declared as JSON but is not a JSON array."""
    text = col("file_text")
    is_array = text.rlike(r"\A\s*\[") & is_json(text)
    return text.isNull() | (expr(_IS_JSON) & ~is_array)


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse each record into ``RECORD_COLUMNS``; files with none get a ``record_no`` 0 row."""
    csv_fields = transform(
        "positions", lambda position: csv_value(get("cells", position))
    )
    records = _split_into_records(files).withColumn(
        "cells", when(expr("NOT is_json"), split_csv_line(col("text")))
    )
    fields = when(col("is_json"), _extract_json_fields(col("text"))).otherwise(
        csv_fields
    )
    cleaned_fields = transform(fields, lambda field: nullif(field, lit("")))
    columns = {name: get("fields", index) for index, name in enumerate(RECORD_COLUMNS)}
    columns |= {name: parse_number(columns[name]) for name in NUMBER_FIELDS}
    return records.withColumn("fields", cleaned_fields).withColumns(columns)


def validate_records(files: DataFrame) -> DataFrame:
    """Parse records and their timestamps, adding a ``rejection`` for invalid records and files."""
    # Use transform because three inlined copies make the generated method too large for the JIT.
    timestamps = transform(array(*(f"{name}_text" for name in TIME_FIELDS)), parse_time)
    parsed_df = (
        parse_file_records(files)
        .withColumn("times", timestamps)
        .withColumns(
            {name: get("times", index) for index, name in enumerate(TIME_FIELDS)}
        )
    )
    has_invalid_time = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in TIME_FIELDS
    )
    reason = expr(
        f"""CASE WHEN record_no = {WHOLE_INPUT} THEN IF(has_failed, 'bad_file', NULL)
                 WHEN date_text IS NULL AND window_start_text IS NULL THEN 'no_date'
                 WHEN {has_invalid_time} THEN 'bad_time'
                 WHEN lower(granularity) NOT IN {GRANULARITIES} THEN 'bad_granularity' END"""
    )
    payload = expr(
        f"IF(has_failed, failed_text, to_json(map_from_arrays(array{FIELDS}, fields)))"
    )
    rejection_col = rejection(
        reason, "file_id", payload, col("record_no"), "source_path", "uploaded_at"
    )
    output_fields = [name for name in FIELDS if name != "notes"]
    return parsed_df.withColumn("rejection", rejection_col).selectExpr(
        "file_id",
        "record_no",
        "uploader",
        "uploaded_at AS arrived_at",
        *output_fields,
        "rejection",
    )


class ManualFiles(Source):
    """Estimates dated within the window. Later files overwrite earlier rows with the same key."""

    source_system = MANUAL
    capabilities = Capabilities("day", DERIVED_ESTIMATE)

    def inputs(self, read: Reader) -> DataFrame:
        return read("manual_files")

    def parse(self, inputs: DataFrame) -> DataFrame:
        return validate_records(inputs)

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        valid_df = records.filter("rejection IS NULL").withColumns(
            {
                "date": expr("coalesce(date, window_start)"),
                "granularity": expr("coalesce(lower(granularity), 'day')"),
                "model_id": expr(f"coalesce(model_id, model, '{UNKNOWN}')"),
            }
        )
        use_explicit_start = expr("""window_start IS NOT NULL AND (granularity = 'hour'
               OR (granularity IN ('15min', 'month') AND window_end IS NOT NULL))""")
        day_start = floor_time("date", DAY)
        default_end = when(use_explicit_start, shift("window_start", HOUR)).otherwise(
            shift(day_start, DAY)
        )
        return valid_df.filter(window.holds("date")).withColumns(
            {
                "input_id": expr("file_id"),
                "provider": expr(f"coalesce(provider, '{UNKNOWN}')"),
                "model": expr("coalesce(model, model_id)"),
                "window_start": when(use_explicit_start, col("window_start")).otherwise(
                    day_start
                ),
                "window_end": coalesce("window_end", default_end),
                "input_tokens": coalesce_zero(to_count("input_tokens")),
                "output_tokens": coalesce_zero(to_count("output_tokens")),
                "cost_usd": to_cost(col("cost_usd")),
                "user_id": expr("coalesce(user_id, uploader)"),
            }
        )


def _split_into_records(files: DataFrame) -> DataFrame:
    """Split files into one ``text`` row per record; CSV rows include header ``positions``."""
    is_json_file = col("is_json")
    # Blank out string array elements first. Otherwise a string containing serialized JSON would
    # be mistaken for an object once the elements are read as text.
    elements = from_json(
        regexp_replace("file_text", _JSON_STRING_PATTERN, "$1$2$3"), "array<string>"
    )
    lines = split_non_blank_lines(regexp_replace("file_text", r"\A\x{FEFF}", ""))
    header = transform(split_csv_line(get("parts", 0)), csv_value)
    parsed_df = (
        files.withColumnRenamed("user_id", "uploader")
        .withColumns({"is_json": expr(_IS_JSON), "has_failed": is_invalid_file()})
        .withColumn("parts", when(is_json_file, elements).otherwise(lines))
        .withColumn("header", when(~is_json_file, reverse(header)))
        .selectExpr(
            *_FILE_COLUMNS,
            "IF(has_failed, file_text, NULL) AS failed_text",
            # Search the header in reverse so duplicate column names resolve to the last one.
            f"""transform(array{FIELDS},
                name -> int(size(header) - nullif(array_position(header, name), 0))
            ) AS positions""",
            """CASE WHEN has_failed THEN NULL WHEN is_json THEN parts
                    ELSE slice(parts, 2, size(parts)) END AS texts""",
        )
    )
    records = parsed_df.selectExpr(
        "* EXCEPT (texts)", "posexplode_outer(texts) AS (position, text)"
    )
    # Rebalance to avoid partition skew, since one upload can be much larger than the rest.
    return records.selectExpr(
        "* EXCEPT (position)", f"coalesce(position + 1, {WHOLE_INPUT}) AS record_no"
    ).hint("rebalance", col("file_id"), col("record_no"))


def _extract_json_fields(element: Column) -> Column:
    """Extract a JSON object's ``FIELDS`` as strings; non-string, non-numeric values become null."""
    parsed = from_json(
        element, ", ".join(f"{name} variant" for name in FIELDS), STRICT_JSON
    )
    field_values = transform(
        array(parsed), lambda record: array(*(record[n] for n in FIELDS))
    )

    def cast_to_string(value: Column) -> Column:
        dtype = substring_index(schema_of_variant(value), "(", 1)
        return when(
            dtype.isin("STRING", "BIGINT", "DECIMAL", "DOUBLE"), value.cast("string")
        )

    return transform(flatten(field_values), cast_to_string)
