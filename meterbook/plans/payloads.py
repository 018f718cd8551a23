"""Jobs that inspect raw API responses and uploads before they are converted to usage rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from meterbook.functions.clock import DAY, to_utc_date
from meterbook.functions.validity import WHOLE_INPUT
from meterbook.operators import quality
from meterbook.operators.frames import union_all
from meterbook.schema import COPILOT, MANUAL, PROXY
from meterbook.session import materialize, run_concurrently
from meterbook.settings import DEFAULTS, Settings
from meterbook.sinks.quarantine import extract_rejections
from meterbook.sources import copilot, intake, manual, proxy, vendors
from meterbook.sources.fetches import BODY_FAILURE
from meterbook.workspace import Workspace


def metric_response_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the metrics server's instant and range responses into one table of data points."""
    pulls = Workspace(spark, data_dir, settings).read("metric_pulls")
    return proxy.extract_response_points(proxy.parse_pulls(pulls)).selectExpr(
        "pull_id",
        "token_kind",
        "series_no",
        "point_no",
        "user_id",
        "model",
        "model_id",
        "point_ts",
        "tokens",
    )


def copilot_report_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten Copilot reports of all formats into records and quarantine malformed lines."""
    workspace = Workspace(spark, data_dir, settings)
    records = materialize(
        copilot.explode_report_records(workspace.read("copilot_reports"))
    )
    workspace.quarantine.add(extract_rejections(records, COPILOT))
    return records.filter(f"record_no <> {WHOLE_INPUT}").selectExpr(
        "report_id",
        "record_no",
        "org",
        "report_day",
        "is_malformed",
        *copilot.NAME_FIELDS,
        *copilot.COUNT_FIELDS,
    )


def copilot_normalize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each Copilot record's token counts and measurement basis (reported or estimated)."""
    records = copilot.explode_report_records(
        Workspace(spark, data_dir, settings).read("copilot_reports")
    )
    return copilot.with_token_counts(records).selectExpr(
        "report_id",
        "record_no",
        "org",
        "report_day",
        "model",
        "model_id",
        "measurement_basis",
        "input_tokens",
        "output_tokens",
    )


def copilot_missing_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the completed days for which an organisation's report still has to be fetched."""
    workspace = Workspace(spark, data_dir, settings)
    first_day = to_utc_date(settings.history_start)
    last_day = to_utc_date(workspace.now - DAY)
    return copilot.find_missing_days(
        workspace.read("copilot_reports"), first_day, last_day
    )


def manual_file_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse uploaded CSV and JSON files with differing headers into a common schema."""
    records = manual.parse_file_records(
        Workspace(spark, data_dir, settings).read("manual_files")
    )
    return records.filter(f"record_no <> {WHOLE_INPUT}").selectExpr(
        "file_id", "record_no", *manual.RECORD_COLUMNS
    )


def manual_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid uploads and records, and return them with their rejection reason."""
    workspace = Workspace(spark, data_dir, settings)
    records = manual.validate_records(workspace.read("manual_files"))
    rejections = materialize(extract_rejections(records, MANUAL))
    workspace.quarantine.add(rejections)
    return rejections.selectExpr(
        "input_id AS file_id", "record_no", "origin AS source_path", "reason"
    )


def vendor_cost_by_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum vendor-billed cost per user, day and model, and flag cost with no matching usage."""
    read = Workspace(spark, data_dir, settings).read
    sources = (vendors.OpenAiReports(), vendors.AnthropicReports())
    items = union_all(
        source.billed_items(source.parse(source.inputs(read))) for source in sources
    )
    return items.selectExpr(
        "source_system",
        "user_id",
        "bucket_start",
        "model",
        "pull_id",
        "cost_lines",
        "cost_usd",
        "has_usage",
    )


def source_failure_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each source's fetches and failures per day by cause."""
    read = Workspace(spark, data_dir, settings).read

    def read_fetches(
        table: str, source: Column, received_at: str, failure: Column
    ) -> DataFrame:
        fetches = read(table).select(source, received_at, failure)
        return fetches.toDF("source_system", "received_at", "failure")

    reports = copilot.parse_reports(read("copilot_reports"))
    file_failure = when(manual.is_invalid_file(), BODY_FAILURE)
    inputs = [
        read_fetches(
            "metric_pulls", lit(PROXY), "fetched_at", proxy.get_pull_failure_reason()
        ),
        read_fetches(
            "vendor_pulls", col("source_system"), "fetched_at", vendors.pull_failure()
        ),
        read_fetches("manual_files", lit(MANUAL), "uploaded_at", file_failure),
        reports.selectExpr(
            f"'{COPILOT}' AS source_system", "run_at AS received_at", "failure"
        ),
    ]
    return quality.daily_failures(union_all(inputs))


def raw_fetch_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each landed fetch and flag the latest attempt of each pending request for retry.

    Rejected and failed fetches are quarantined. The ``fetches_to_retry`` table is overwritten with
    the pending requests, so collectors can use it as a retry queue.
    """
    workspace = Workspace(spark, data_dir, settings)
    fetches = intake.with_outcome(materialize(intake.validate_fetches(workspace.read)))
    rejections = fetches.filter("rejection IS NOT NULL").selectExpr(
        "loader AS feed", "rejection.*"
    )
    retries, _ = run_concurrently(
        spark,
        partial(
            workspace.table("fetches_to_retry").overwrite,
            intake.get_pending_requests(fetches),
        ),
        partial(workspace.quarantine.add, rejections),
    )
    join_keys = ["feed", "fetch_id"]
    return fetches.join(
        retries.select(*join_keys, "attempts"), join_keys, "left"
    ).selectExpr(
        *join_keys, "http_status", "outcome", "attempts IS NOT NULL AS needs_retry"
    )
