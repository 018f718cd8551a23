"""Builders for small test inputs. All names, numbers and payloads in the tests are synthetic."""

import json
import os
import time
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from meterbook.functions.clock import DAY, HOUR, SECOND
from meterbook.operators.counters import TOKEN_METRICS
from meterbook.schema import LANDED_SCHEMAS
from meterbook.settings import SNAPSHOT_TIME

NOW = SNAPSHOT_TIME
HORIZON = datetime(2024, 3, 15, tzinfo=UTC)
YESTERDAY = HORIZON - DAY


class LandingZoneBuilder:
    """Builds a landing directory. Each call adds one file per named input."""

    def __init__(self, directory: Path) -> None:
        directory.mkdir(parents=True, exist_ok=True)
        self.path = str(directory)
        self._files = 0
        self._start = time.time() - HOUR // SECOND

    def add(self, **inputs: list[dict]) -> str:
        """Append rows to each input and return the landing path. Missing columns are null."""
        for name, rows in inputs.items():
            self._write(name, rows, f"{name}.parquet/{self._files}.parquet")
        return self.path

    def add_whole(self, **inputs: list[dict]) -> str:
        """Write each input as a single file instead of a directory and return the landing path."""
        for name, rows in inputs.items():
            self._write(name, rows, f"{name}.parquet")
        return self.path

    def add_text(self, name: str, text: str) -> str:
        """Write a raw text file and return the landing path."""
        path = self._new_file(name)
        path.write_bytes(text.encode())
        self._date(path)
        return self.path

    def _write(self, name: str, rows: list[dict], relative_path: str) -> None:
        schema = to_arrow_schema(DataType.fromDDL(LANDED_SCHEMAS[name]))
        path = self._new_file(relative_path)
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        self._date(path)

    def _new_file(self, relative_path: str) -> Path:
        path = Path(self.path, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        return path

    def _date(self, path: Path) -> None:
        """Set the mtime one second after the previous file's, as file streams order by mtime."""
        self._files += 1
        os.utime(path, (self._start + self._files,) * 2)


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to the last closed day."""
    iso_timestamp = text if "-" in text else f"{YESTERDAY.date()} {text}"
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def record(
    start: datetime | str = "10:00", length: timedelta = HOUR, **overrides
) -> dict:
    """Build the usage columns of a LiteLLM proxy record."""
    start = at(start) if isinstance(start, str) else start
    row = {
        "source_system": "litellm",
        "provider": "acme",
        "model": "wren",
        "model_id": "wren-1",
        "window_start": start,
        "window_end": start + length,
        "granularity": "hour",
        "measurement_basis": "exact",
        "input_tokens": 100,
        "output_tokens": 10,
        "cost_usd": 1,
        "user_id": "ada",
    } | overrides
    return row | {"cost_usd": money(row["cost_usd"])}


def stored(row_id: int, *window_args, **overrides) -> dict:
    """Build a row of the exported fact table."""
    audit_timestamps = {"created_at": YESTERDAY, "updated_at": YESTERDAY}
    return {"id": row_id} | audit_timestamps | record(*window_args, **overrides)


def write(write_id: int, *window_args, **overrides) -> dict:
    """Build a write log row."""
    write_metadata = {
        "write_id": write_id,
        "batch_id": 1,
        "written_at": at("12:00") + write_id * SECOND,
    }
    return write_metadata | record(*window_args, **overrides)


def sample(
    ts: datetime | str, value, kind="input", user="ada", delay=SECOND, **labels
) -> dict:
    """Build a counter sample, omitting labels set to None."""
    ts = at(ts) if isinstance(ts, str) else ts
    labels = {"job": "litellm", "model": "wren", "model_id": "wren-1"} | labels
    return {
        "metric": TOKEN_METRICS.get(kind, kind),
        "user_id": user,
        "label_set": [
            (key, label_value)
            for key, label_value in labels.items()
            if label_value is not None
        ],
        "ts": ts,
        "raw_value": None if value is None else str(value),
        "landed_at": ts + delay,
    }


def make_metrics_response(*results: dict) -> str:
    """Build the body of a successful metrics server response."""
    return json.dumps({"status": "success", "data": {"result": list(results)}})


def make_instant_result(
    value: str | None, model="wren", model_id="wren-1", **labels
) -> dict:
    """Build one series of an instant query response."""
    metric = {"model": model, "model_id": model_id} | labels
    return {"metric": metric, "value": [HORIZON.timestamp(), value]}


def make_range_result(
    points: dict[str, str | None], model="wren", model_id="wren-1"
) -> dict:
    """Build one series of a range query response from a mapping of time of day to value."""
    values = [
        [int(at(time_of_day).timestamp()), value]
        for time_of_day, value in points.items()
    ]
    return {"metric": {"model": model, "model_id": model_id}, "values": values}


def make_metric_pull(pull_id: int, *input_results: dict, **overrides) -> dict:
    """Build a metric pull for the last closed hour with the given input token results."""
    return {
        "pull_id": pull_id,
        "user_id": "ada",
        "query_kind": "instant",
        "range_start": HORIZON - HOUR,
        "range_end": HORIZON,
        "fetched_at": HORIZON + pull_id * SECOND,
        "http_status": 200,
        "input_body": make_metrics_response(*input_results),
        "output_body": make_metrics_response(),
        "cached_body": make_metrics_response(),
    } | overrides


def make_vendor_report(vendor: str, results_by_day: dict[datetime, list[dict]]) -> str:
    """Build a usage or cost report in the vendor's JSON format."""

    def make_bucket_bounds(day: datetime) -> dict:
        if vendor == "openai":
            return {
                "start_time": int(day.timestamp()),
                "end_time": int((day + DAY).timestamp()),
            }
        return {"starting_at": f"{day:%FT%TZ}", "ending_at": f"{day + DAY:%FT%TZ}"}

    buckets = [
        make_bucket_bounds(day) | {"results": results}
        for day, results in results_by_day.items()
    ]
    return json.dumps({"data": buckets})


def make_vendor_pull(
    pull_id: int, vendor: str, usage: list[dict], costs=(), **overrides
) -> dict:
    """Build a vendor pull with usage and cost reports for the last closed day."""
    return {
        "pull_id": pull_id,
        "source_system": f"{vendor}_api",
        "user_id": "ada",
        "range_start": YESTERDAY,
        "range_end": HORIZON,
        "fetched_at": HORIZON + pull_id * SECOND,
        "http_status": 200,
        "usage_body": make_vendor_report(vendor, {YESTERDAY: usage}),
        "cost_body": make_vendor_report(vendor, {YESTERDAY: list(costs)}),
    } | overrides


def make_copilot_report(
    report_id: int, body, day: date = YESTERDAY.date(), **overrides
) -> dict:
    """Build a Copilot report row. ``body`` is JSON-encoded unless it is a string or None."""
    return {
        "report_id": report_id,
        "org": "north",
        "report_day": day,
        "run_at": HORIZON + report_id * SECOND,
        "http_status": 200,
        "report_body": (
            body if body is None or isinstance(body, str) else json.dumps(body)
        ),
    } | overrides


def make_upload(
    file_id: int, text: str | None, source_format: str | None = "csv", **overrides
) -> dict:
    """Build a row for a manually uploaded file."""
    return {
        "file_id": file_id,
        "user_id": "ada",
        "source_path": f"uploads/{file_id}",
        "source_format": source_format,
        "uploaded_at": YESTERDAY + file_id * SECOND,
        "file_text": text,
    } | overrides


def span(span_id: str, started_at: str = "10:30", attributes=None, **overrides) -> dict:
    """Build a trace span. ``attributes`` is JSON-encoded unless it is a string or None."""
    skip_encoding = attributes is None or isinstance(attributes, str)
    return {
        "span_id": span_id,
        "trace_id": "trace",
        "user_id": "ada",
        "started_at": at(started_at),
        "attributes_json": attributes if skip_encoding else json.dumps(attributes),
    } | overrides


def make_subscription_plan(
    plan_id: int, name: str | None = "pro", cost=20, **overrides
) -> dict:
    """Build an enabled flat-rate subscription plan."""
    return {
        "plan_id": plan_id,
        "user_id": "ada",
        "plan_name": name,
        "enabled": True,
        "provider": "acme",
        "monthly_cost_usd": money(cost),
        "billing_day": 1,
    } | overrides


def price(model: str, *rates) -> dict:
    """Build a model price row from input, output and cache-read rates."""
    rate_columns = ("input_per_million", "output_per_million", "cache_read_per_million")
    return {"model": model} | dict(zip(rate_columns, map(money, rates), strict=True))


def mark(
    user: str | None, end: datetime | str, source: str = "litellm", **overrides
) -> dict:
    """Build a watermark row."""
    end = at(end) if isinstance(end, str) else end
    row = {"source_system": source, "user_id": user, "last_processed_end": end}
    return row | {"updated_at": YESTERDAY} | overrides


def make_status_row(
    source: str, status: str = "ok", threshold: int = 1800, **overrides
) -> dict:
    """Build a watchdog status row."""
    row = {"source_system": source, "status": status, "threshold_seconds": threshold}
    return row | {"last_check_at": NOW, "checked_by": "earlier"} | overrides


def money(amount) -> Decimal | None:
    """Convert an amount to an exact Decimal, preserving None."""
    return None if amount is None else Decimal(str(amount))
