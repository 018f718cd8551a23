"""Proxy usage computed from raw counter samples instead of metrics server query responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterbook.functions.clock import HOUR, TimeRange
from meterbook.functions.models import UNKNOWN, infer_provider_from_name, undated
from meterbook.functions.text import first_non_empty
from meterbook.operators import counters
from meterbook.schema import EXACT, PROXY, WINDOW_LENGTHS
from meterbook.sources.base import Capabilities, Reader, Source
from meterbook.sources.proxy import price_proxy_usage

_GRANULARITY_BY_LENGTH = {length: name for name, length in WINDOW_LENGTHS.items()}
# Providers for which the proxies report cache reads.
_CACHING_PROVIDERS = ("anthropic", "openai")


class CounterRollup(Source):
    """Priced usage per closed window, computed from the deltas between all consecutive samples.

    Args:
        segments: Output of ``operators.counters.window_segments`` for the windows to load.
    """

    source_system = PROXY
    feed = f"{PROXY}_counters"

    def __init__(
        self, segments: DataFrame, prices: DataFrame, width: timedelta
    ) -> None:
        self.capabilities = Capabilities(
            _GRANULARITY_BY_LENGTH[width], EXACT, reports_cache_reads=True
        )
        self._segments = segments
        self._prices = prices
        self._width = width

    def inputs(self, read: Reader) -> DataFrame:
        return self._segments

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        return price_proxy_usage(
            counters.window_totals(records, self._width), self._prices
        )


class CounterSnapshots(Source):
    """Unpriced hourly usage from one reading per series and hour, keyed only by model label.

    Args:
        segments: Hourly segments of the latest ``snapshot_readings`` for the hours to load.
    """

    source_system = PROXY
    feed = f"{PROXY}_snapshots"
    capabilities = Capabilities("hour", EXACT, reports_cache_reads=True)

    def __init__(self, segments: DataFrame) -> None:
        self._segments = segments

    def inputs(self, read: Reader) -> DataFrame:
        return self._segments

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        totals = counters.window_totals(records, HOUR)
        cache_reads = expr(
            f"IF(provider IN {_CACHING_PROVIDERS}, cached_read_tokens, NULL)"
        )
        return totals.withColumn(
            "provider", infer_provider_from_name(col("model_id"))
        ).withColumns({"model": undated("model_id"), "cached_read_tokens": cache_reads})


def snapshot_readings(samples: DataFrame, job: str) -> DataFrame:
    """Return the readings for one scrape job, using the model label as the model ID."""
    model_label = first_non_empty("model", default=UNKNOWN)
    return counters.readings(samples, job).withColumns(
        {"model": model_label, "model_id": model_label}
    )
