"""Sources of the kind that a user would write."""

from pyspark.sql.functions import col, lit, raise_error

from meterbook import Capabilities, Source


class SpanEstimateSource(Source):
    """A custom source that books each span of the cycle's hour as an estimate."""

    source_system = "requests"
    capabilities = Capabilities("hour", "derived_estimate", supports_backfill=False)

    def inputs(self, read):
        return read("trace_spans")

    def collect(self, inputs, window):
        return inputs.filter(window.holds("started_at"))

    def normalize(self, records, window):
        return records.withColumns(
            {
                "provider": lit("acme"),
                "model_id": lit("one"),
                "window_start": lit(window.start),
                "window_end": lit(window.end),
                "cached_read_tokens": lit(0),
                "input_id": col("span_id"),
            }
        )


class FailingSource(SpanEstimateSource):
    """A custom source whose tasks fail."""

    source_system = "exploding"

    def normalize(self, records, window):
        return (
            super()
            .normalize(records, window)
            .withColumn("model", raise_error("made up"))
        )
