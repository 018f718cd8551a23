"""Validation rules for the fact table and quarantine entries for rejected records."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, to_json, when

from meterbook.schema import GRANULARITIES, MEASUREMENT_BASES, USAGE_COLUMNS

REQUIRED_COLUMNS = (
    "source_system",
    "provider",
    "model",
    "model_id",
    "window_start",
    "window_end",
    "granularity",
    "measurement_basis",
)
ALLOWED_VALUES = {"granularity": GRANULARITIES, "measurement_basis": MEASUREMENT_BASES}

# (column name, violation type, SQL predicate that is true when the rule is violated)
_RULES = [(name, "missing", f"{name} IS NULL") for name in REQUIRED_COLUMNS] + [
    (name, "not_allowed", f"{name} NOT IN {allowed}")
    for name, allowed in ALLOWED_VALUES.items()
]

REJECTION_SCHEMA = """
    input_id bigint, record_no int, origin string, received_at timestamp, reason string,
    raw string"""
# Record number used when an entire input is rejected rather than a single record.
WHOLE_INPUT = 0


def is_valid() -> Column:
    """Return whether a usage record passes all of the fact table's validation rules."""
    return expr(
        " AND ".join(f"NOT ({violation_sql})" for _, _, violation_sql in _RULES)
    )


def violations() -> Column:
    """Return a usage record's violations as an array of ``(column_name, problem, bad_value)``."""
    checks = ", ".join(f"""IF({violation_sql}, named_struct(
                'column_name', '{name}', 'problem', '{problem}', 'bad_value', string({name})
            ), NULL)""" for name, problem, violation_sql in _RULES)
    return expr(f"array_compact(array({checks}))")


def rejection(
    reason: Column,
    input_id: Column | str,
    raw_record: Column | str,
    record_no: Column | int = WHOLE_INPUT,
    origin: Column | str | None = None,
    received_at: Column | str | None = None,
) -> Column:
    """Build a record's quarantine entry, or null if ``reason`` is null (the record is valid)."""
    optional_fields = [
        lit(None) if field is None else field for field in (origin, received_at)
    ]
    entry = struct(input_id, lit(record_no), *optional_fields, reason, raw_record)
    return when(reason.isNotNull(), entry.cast(f"struct<{REJECTION_SCHEMA}>"))


def build_quarantine_entry(input_id: str, received_at: str | None = None) -> Column:
    """Build the quarantine entry for an invalid usage record, or null for a valid one."""
    reason_exprs = ", ".join(
        f"IF({violation_sql}, '{name} {problem}', NULL)"
        for name, problem, violation_sql in _RULES
    )
    reason = when(~is_valid(), expr(f"concat_ws(', ', {reason_exprs})"))
    raw_record = to_json(
        expr(f"struct({', '.join(USAGE_COLUMNS)})"), {"timeZone": "UTC"}
    )
    return rejection(reason, input_id, raw_record, record_no=1, received_at=received_at)
