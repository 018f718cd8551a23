"""Failure classification for HTTP fetches."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from meterbook.functions.validity import rejection

AUTH_FAILURE = "auth_failure"
HTTP_FAILURE = "http_failure"
BODY_FAILURE = "body_failure"

IS_ACCESS_DENIED = "http_status IN (401, 403)"
HTTP_SUCCESS_CONDITION = "http_status BETWEEN 200 AND 299"


def get_failure_reason(has_valid_bodies: Column) -> Column:
    """Return the failure reason based on ``http_status`` and body validity, or null on success."""
    return (
        when(expr(IS_ACCESS_DENIED), AUTH_FAILURE)
        .when(
            expr(HTTP_SUCCESS_CONDITION),
            when(has_valid_bodies, None).otherwise(BODY_FAILURE),
        )
        .otherwise(HTTP_FAILURE)
    )


def build_pull_rejection(reason: Column, body_columns: list[str]) -> Column:
    """Build a pull's quarantine entry with its raw response, or null if ``reason`` is null."""
    response_json = expr(f"to_json(struct(http_status, {', '.join(body_columns)}))")
    return rejection(
        reason, "pull_id", response_json, origin="user_id", received_at="fetched_at"
    )
