"""Classify the outcome of each service request and identify the requests to retry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from meterbook.functions.validity import rejection
from meterbook.operators.frames import union_all
from meterbook.schema import COPILOT, PROXY
from meterbook.sources import copilot, proxy, vendors
from meterbook.sources.base import Reader
from meterbook.sources.fetches import (
    IS_ACCESS_DENIED,
    AUTH_FAILURE,
    build_pull_rejection,
)

REFUSED_RUN = "refused_run"
# Fetches with the same key are attempts at the same request. Columns a feed lacks are null.
REQUEST_KEY_COLUMNS = (
    "feed",
    "user_id",
    "kind",
    "range_start",
    "range_end",
    "org",
    "report_day",
)

_OUTCOME_EXPR = f"""CASE WHEN rejection.reason IN ('{AUTH_FAILURE}', '{REFUSED_RUN}') THEN 'refused'
    WHEN rejection IS NOT NULL THEN 'failed' WHEN http_status = 404 THEN 'quiet' ELSE 'ok' END"""


def validate_fetches(read: Reader) -> DataFrame:
    """Return every fetch with its ``REQUEST_KEY_COLUMNS``, ``loader`` and ``rejection``, if any."""
    metric_pulls = read("metric_pulls").selectExpr(
        "*", "query_kind AS kind", f"concat('{PROXY}_', query_kind) AS loader"
    )
    vendor_pulls = read("vendor_pulls").selectExpr(
        "*", "source_system AS kind", "source_system AS loader"
    )
    return union_all(
        [
            _validate_pulls(
                "metric_pulls", metric_pulls, proxy.get_pull_failure_reason()
            ),
            _validate_pulls("vendor_pulls", vendor_pulls, vendors.pull_failure()),
            _validate_reports(read("copilot_reports")),
        ]
    )


def with_outcome(fetches: DataFrame) -> DataFrame:
    """Add ``outcome``: ``refused``, ``failed``, ``ok`` or ``quiet`` (a day with no activity)."""
    return fetches.withColumn("outcome", expr(_OUTCOME_EXPR))


def get_pending_requests(fetches: DataFrame) -> DataFrame:
    """Return requests that never succeeded, with their ``attempts`` and latest ``fetch_id``."""
    request_stats = fetches.groupBy(*REQUEST_KEY_COLUMNS).agg(
        expr("max(fetch_id) AS fetch_id"),
        expr("count(*) AS attempts"),
        expr("any(rejection IS NULL) AS is_answered"),
    )
    return request_stats.filter("NOT is_answered").drop("is_answered")


def _validate_pulls(feed: str, pulls: DataFrame, reason: Column) -> DataFrame:
    body_columns = [name for name in pulls.columns if name.endswith("_body")]
    return pulls.withColumn(
        "rejection", build_pull_rejection(reason, body_columns)
    ).selectExpr(
        f"'{feed}' AS feed",
        "pull_id AS fetch_id",
        *(
            "user_id",
            "kind",
            "range_start",
            "range_end",
            "http_status",
            "loader",
            "rejection",
        ),
    )


def _validate_reports(reports: DataFrame) -> DataFrame:
    unauthorized_runs = (
        reports.filter(IS_ACCESS_DENIED).select("org", "run_at").distinct()
    )
    reason = expr(
        f"IF(is_void AND NOT failure <=> '{AUTH_FAILURE}', '{REFUSED_RUN}', failure)"
    )
    response_json = expr("to_json(struct(http_status, report_body, download_body))")
    rejection_col = rejection(
        reason, "report_id", response_json, origin="org", received_at="run_at"
    )
    flagged_df = reports.join(
        unauthorized_runs.withColumn("is_void", lit(True)), ["org", "run_at"], "left"
    )
    return (
        copilot.parse_reports(flagged_df)
        .withColumn("rejection", rejection_col)
        .selectExpr(
            "'copilot_reports' AS feed",
            "report_id AS fetch_id",
            *(
                "org",
                "report_day",
                "http_status",
                f"'{COPILOT}' AS loader",
                "rejection",
            ),
        )
    )
