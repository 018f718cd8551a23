"""Source for daily GitHub Copilot usage reports per organization."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    sequence,
    when,
)

from meterbook.functions.clock import MICROSECOND, TimeRange, to_utc_date, utc_midnight
from meterbook.functions.text import (
    STRICT_JSON,
    split_non_blank_lines,
    first_non_empty,
    is_json,
    parse_json,
)
from meterbook.functions.validity import WHOLE_INPUT, rejection
from meterbook.operators.frames import filter_without_pushdown, latest_per_key
from meterbook.schema import COPILOT, DERIVED_ESTIMATE, PROVIDER_AGGREGATE
from meterbook.sources.base import Capabilities, Reader, Source
from meterbook.sources.fetches import (
    IS_ACCESS_DENIED,
    HTTP_SUCCESS_CONDITION,
    get_failure_reason,
)

# Estimated tokens per line of code, used when a report has no token counts.
INPUT_TOKENS_PER_LINE = 18
OUTPUT_TOKENS_PER_LINE = 15
DEFAULT_MODEL = "copilot-completions"
DEFAULT_MODEL_ID = "github-copilot-org-daily"

NAME_FIELDS = ("model", "model_name", "model_id", "model_version")
COUNT_FIELDS = (
    "total_tokens_prompted",
    "total_tokens_generated",
    "total_prompt_tokens",
    "total_completion_tokens",
    "lines_accepted",
    "lines_suggested",
)
COUNTED_RECORD_TYPES = {
    "org": "string",
    "report_day": "date",
    "model_id": "string",
    "report_id": "bigint",
    "record_no": "int",
    "run_at": "timestamp",
    "model": "string",
    "measurement_basis": "string",
    "input_tokens": "bigint",
    "output_tokens": "bigint",
}

_RECORD_FIELDS = [f"{name} string" for name in NAME_FIELDS]
_RECORD_FIELDS += [f"{name} decimal(30,0)" for name in COUNT_FIELDS]
_ENVELOPE_SCHEMA = "download_url string, models array<string>, data array<string>"
_REPORT_COLUMNS = ("report_id", "org", "report_day", "run_at", "http_status")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add each report's ``failure`` reason (null on success) and raw record ``texts``.

    Records come from the downloaded NDJSON file if the report links to one, otherwise from the
    body's top-level array, ``models`` or ``data``. A 404 means no activity and is not a failure.
    """
    body = col("report_body")
    wrapped_body = when(
        body.rlike(r"\A\s*\["), concat(lit('{"models":'), body, lit("}"))
    )
    parsed_df = reports.withColumns(
        {
            "is_json": is_json(body),
            "envelope": from_json(
                wrapped_body.otherwise(body), _ENVELOPE_SCHEMA, STRICT_JSON
            ),
        }
    )
    has_download_url = "coalesce(envelope.download_url, '') <> ''"
    is_complete = expr(
        f"is_json AND NOT ({has_download_url} AND download_body IS NULL)"
    )
    raw_records = when(
        expr(has_download_url), split_non_blank_lines("download_body")
    ).otherwise(expr("coalesce(envelope.models, envelope.data)"))
    return parsed_df.withColumns(
        {
            "failure": when(
                expr("NOT http_status <=> 404"), get_failure_reason(is_complete)
            ),
            "texts": when(expr(f"{HTTP_SUCCESS_CONDITION} AND is_json"), raw_records),
        }
    )


def explode_report_records(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per parsed record; empty reports get a ``record_no`` 0 row.

    Failed reports and malformed lines are flagged with a ``rejection``.
    """
    response_json = "to_json(struct(http_status, report_body, download_body))"
    parsed_df = parse_reports(reports).selectExpr(
        *_REPORT_COLUMNS,
        "failure",
        f"IF(failure IS NULL, NULL, {response_json}) AS answer",
        "texts",
    )
    records = (
        parsed_df.selectExpr(
            "* EXCEPT (texts)", "posexplode_outer(texts) AS (position, text)"
        )
        .withColumn("record", parse_json("text", ", ".join(_RECORD_FIELDS))["value"])
        .selectExpr(
            "*",
            f"coalesce(position + 1, {WHOLE_INPUT}) AS record_no",
            "position IS NOT NULL AND record IS NULL AS is_malformed",
        )
    )
    reason = expr("IF(is_malformed, 'malformed_line', failure)")
    payload = expr("coalesce(answer, text)")
    return records.withColumn(
        "rejection",
        rejection(reason, "report_id", payload, col("record_no"), "org", "run_at"),
    ).selectExpr(
        *_REPORT_COLUMNS,
        "record_no",
        "is_malformed",
        *(f"record.{name}" for name in NAME_FIELDS),
        *(f"try_cast(record.{name} AS bigint) AS {name}" for name in COUNT_FIELDS),
        "rejection",
    )


def with_token_counts(records: DataFrame) -> DataFrame:
    """Add reported token counts, or estimates from line counts; drop records with no tokens."""
    line_count = "coalesce(lines_accepted, lines_suggested)"
    token_sources = [
        ("total_tokens_prompted", "total_tokens_generated", PROVIDER_AGGREGATE),
        ("total_prompt_tokens", "total_completion_tokens", PROVIDER_AGGREGATE),
        (
            f"try_multiply({line_count}, {INPUT_TOKENS_PER_LINE})",
            f"try_multiply({line_count}, {OUTPUT_TOKENS_PER_LINE})",
            DERIVED_ESTIMATE,
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {tokens_in} IS NOT NULL AND {tokens_out} IS NOT NULL "
        f"THEN struct({tokens_in} AS input, {tokens_out} AS output, '{basis}' AS basis)"
        for tokens_in, tokens_out, basis in token_sources
    )
    tokens_df = records.selectExpr("*", f"CASE {when_clauses} END AS tokens")
    return filter_without_pushdown(
        tokens_df, "tokens.input <> 0 OR tokens.output <> 0"
    ).withColumns(
        {
            "model": first_non_empty("model", "model_name", default=DEFAULT_MODEL),
            "model_id": first_non_empty(
                "model_id", "model_version", default=DEFAULT_MODEL_ID
            ),
            "measurement_basis": expr("tokens.basis"),
            "input_tokens": expr("tokens.input"),
            "output_tokens": expr("tokens.output"),
        }
    )


def drop_unauthorized_runs(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Drop all rows from an organization's run if any of its reports returned 401 or 403."""
    unauthorized_runs = (
        reports.filter(IS_ACCESS_DENIED).select("org", "run_at").distinct()
    )
    return df.join(unauthorized_runs, ["org", "run_at"], "left_anti")


def latest_per_organisation(records: DataFrame) -> DataFrame:
    """Return the latest record for each organization, day and model ID."""
    projected_df = records.selectExpr(*COUNTED_RECORD_TYPES)
    return latest_per_key(
        projected_df, ["org", "report_day", "model_id"], ["report_id", "record_no"]
    )


def find_missing_days(reports: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return days in range with no successful fetch, from each organization's first report on."""
    keys = ["org", "report_day"]
    start_dates = reports.groupBy("org").agg(
        greatest(F.min("report_day"), lit(first_day)).alias("since")
    )
    expected_days = start_dates.filter(col("since") <= last_day).select(
        "org", explode(sequence("since", lit(last_day))).alias("report_day")
    )
    outcomes = drop_unauthorized_runs(
        parse_reports(reports).select(*_REPORT_COLUMNS, "failure"), reports
    )
    fetched_days = (
        outcomes.groupBy(*keys)
        .agg(expr("any(failure IS NULL) AS sound"))
        .filter("sound")
    )
    attempts = reports.groupBy(*keys).agg(
        count("*").alias("attempts"), F.max("run_at").alias("last_run_at")
    )
    return (
        expected_days.join(fetched_days, keys, "left_anti")
        .join(attempts, keys, "left")
        .fillna({"attempts": 0})
    )


class CopilotReports(Source):
    """Usage for completed days, summed across organizations as the fact table has no org column."""

    source_system = COPILOT
    capabilities = Capabilities("day", PROVIDER_AGGREGATE)

    def inputs(self, read: Reader) -> DataFrame:
        return read("copilot_reports")

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        date_range = to_utc_date(window.start), to_utc_date(window.end - MICROSECOND)
        return inputs.filter(col("report_day").between(*date_range))

    def parse(self, inputs: DataFrame) -> DataFrame:
        return explode_report_records(inputs)

    def counted_records(self, records: DataFrame) -> DataFrame:
        """Return the latest record with usage per org, day and model ID from authorized runs."""
        return latest_per_organisation(
            drop_unauthorized_runs(with_token_counts(records), records)
        )

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        completed_df = self.counted_records(records).filter(
            col("report_day") < to_utc_date(window.end)
        )
        totals = completed_df.groupBy("report_day", "model_id").agg(
            expr("min(model) AS model"),
            expr("max(run_at) AS arrived_at"),
            expr("sum(input_tokens) AS input_tokens"),
            expr("sum(output_tokens) AS output_tokens"),
            expr(f"any(measurement_basis = '{DERIVED_ESTIMATE}') AS has_estimates"),
        )
        return totals.withColumns(
            {
                "provider": lit("github"),
                "window_start": utc_midnight("report_day"),
                "window_end": utc_midnight(date_add("report_day", 1)),
            }
        )

    def measurement_basis(self) -> Column:
        return when(col("has_estimates"), DERIVED_ESTIMATE).otherwise(
            PROVIDER_AGGREGATE
        )
