"""Convert raw responses and uploads, one file each, to the landing table schemas.

Metadata comes from ``key=value`` partition directories. ``user_id`` is optional, additional
directory levels may distinguish repeated fetches, and timestamps are epoch seconds::

    manual_files/user_id=U/any-name.csv or .json
    metric_pulls/user_id=U/query_kind=K/range_start=S/range_end=E/{input,output,cached}.json
    vendor_pulls/user_id=U/source_system=V/range_start=S/range_end=E/{usage,cost}.json
    copilot_reports/org=O/run_at=T/report_day=YYYY-MM-DD/{report.json,download.ndjson}

A ``status.txt`` file, alongside or instead of the response bodies, contains the HTTP status, or a
word such as ``none`` if there was no response. If the file is missing, the status defaults to 200.
The optional ``run_at`` groups reports fetched in the same run. Newer files get higher IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    unix_millis,
    when,
    xxhash64,
)

from meterbook.functions.text import strip

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_IDS_PER_MILLISECOND = 2**20
_STATUS_FILE = "status.txt"
_HTTP_OK = "200"


def manual_files(files: DataFrame) -> DataFrame:
    """Return one upload row per file, inferring the format from the file extension."""
    return files.select(
        _generate_sequence_id("modificationTime", "path").alias("file_id"),
        _extract_partition_value("user_id"),
        col("path").alias("source_path"),
        substring_index("path", ".", -1).alias("source_format"),
        col("modificationTime").alias("uploaded_at"),
        _text().alias("file_text"),
    )


def metric_pulls(files: DataFrame) -> DataFrame:
    """Return one pull row per directory of instant or range query responses."""
    body_files = {
        f"{kind}_body": f"{kind}.json" for kind in ("input", "output", "cached")
    }
    return _parse_pull_files(files, body_files, "user_id", "query_kind")


def vendor_pulls(files: DataFrame) -> DataFrame:
    """Return one pull row per directory, with its usage and cost reports."""
    body_files = {"usage_body": "usage.json", "cost_body": "cost.json"}
    return _parse_pull_files(files, body_files, "source_system", "user_id")


def copilot_reports(files: DataFrame) -> DataFrame:
    """Return one report row per organization and day directory."""
    body_files = {"report_body": "report.json", "download_body": "download.ndjson"}
    return _group_files_by_fetch(files, body_files).select(
        _generate_sequence_id("fetched_at", "path").alias("report_id"),
        _extract_partition_value("org"),
        _extract_partition_value("report_day").try_cast("date").alias("report_day"),
        coalesce(_extract_partition_timestamp("run_at"), "fetched_at").alias("run_at"),
        "http_status",
        *body_files,
    )


READERS = {
    "manual_files": manual_files,
    "metric_pulls": metric_pulls,
    "vendor_pulls": vendor_pulls,
    "copilot_reports": copilot_reports,
}
# A micro-batch can end between any two files, so streaming raw inputs requires one file per row.
STREAMABLE = ("manual_files",)


def _parse_pull_files(
    files: DataFrame, body_files: dict[str, str], *partition_keys: str
) -> DataFrame:
    return _group_files_by_fetch(files, body_files).select(
        _generate_sequence_id("fetched_at", "path").alias("pull_id"),
        *map(_extract_partition_value, partition_keys),
        *map(_extract_partition_timestamp, ("range_start", "range_end")),
        "fetched_at",
        "http_status",
        *body_files,
    )


def _group_files_by_fetch(files: DataFrame, body_files: dict[str, str]) -> DataFrame:
    """Pivot files to one row per directory, with a text column for each ``body_files`` entry."""
    filename = substring_index("path", "/", -1)
    agg_exprs = [
        F.max(when(filename == file, _text())).alias(column)
        for column, file in body_files.items()
    ]
    status = coalesce(F.max(when(filename == _STATUS_FILE, _text())), lit(_HTTP_OK))
    agg_exprs.append(strip(status).try_cast("int").alias("http_status"))
    return (
        files.groupBy(regexp_replace("path", "[^/]*$", "").alias("folder"))
        .agg(F.max("modificationTime").alias("fetched_at"), *agg_exprs)
        .withColumnRenamed("folder", "path")
    )


def _text() -> Column:
    return make_valid_utf8(col("content").cast("string"))


def _extract_partition_value(key: str) -> Column:
    return nullif(regexp_extract("path", f"/{key}=([^/]*)/", 1), lit("")).alias(key)


def _extract_partition_timestamp(key: str) -> Column:
    return timestamp_seconds(
        _extract_partition_value(key).try_cast("decimal(18,6)")
    ).alias(key)


def _generate_sequence_id(timestamp_col: str, path_col: str) -> Column:
    tiebreaker = pmod(xxhash64(path_col), _IDS_PER_MILLISECOND)
    return unix_millis(timestamp_col) * _IDS_PER_MILLISECOND + tiebreaker
