"""Source for standalone collectors, which also serves as an example of a custom source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, when

from meterbook.functions.clock import TimeRange
from meterbook.functions.validity import rejection
from meterbook.schema import DERIVED_ESTIMATE, EXACT, MEASUREMENT_BASES
from meterbook.sources.base import Capabilities, Reader, Source

# Capabilities of the collectors that tail editor and desktop sessions.
SESSION_TAILERS = {
    "opencode": Capabilities(
        "hour", EXACT, reports_cache_reads=True, reports_cache_writes=True
    ),
    "copilot_otel": Capabilities("hour", EXACT, reports_cache_reads=True),
    "anthropic_desktop": Capabilities(
        "day", EXACT, reports_cache_reads=True, reports_cache_writes=True
    ),
}


class RelayedUsage(Source):
    """Ingests the rows that a standalone collector wrote to an exported usage table.

    The collector's declared capabilities are enforced: unsupported cache counts are set to null,
    and the measurement basis is capped at the declared level. Rows missing a token count are
    marked as estimates, and rows with an invalid window or a negative count are quarantined.
    """

    def __init__(self, source_system: str, capabilities: Capabilities) -> None:
        self.source_system = source_system
        self.capabilities = capabilities

    def inputs(self, read: Reader) -> DataFrame:
        return read("token_usage").filter(col("source_system") == self.source_system)

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        """Filter to rows whose usage window ends within ``window``."""
        end = col("window_end")
        return inputs.filter((end > window.start) & (end <= window.end))

    def parse(self, inputs: DataFrame) -> DataFrame:
        reason = expr(
            """CASE WHEN window_end <= window_start THEN 'bad_window'
                    WHEN least(input_tokens, output_tokens) < 0 THEN 'negative_count' END"""
        )
        payload = to_json(struct("*"), {"timeZone": "UTC"})
        rejection_col = rejection(
            reason, "id", payload, record_no=1, received_at="updated_at"
        )
        return inputs.withColumn("rejection", rejection_col)

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        return records.filter("rejection IS NULL").withColumnRenamed("id", "input_id")

    def measurement_basis(self) -> Column:
        declared_basis = self.capabilities.measurement_basis
        allowed_bases = MEASUREMENT_BASES[MEASUREMENT_BASES.index(declared_basis) :]
        reported_basis = col("measurement_basis")
        return (
            when(
                expr("input_tokens IS NULL OR output_tokens IS NULL"), DERIVED_ESTIMATE
            )
            .when(reported_basis.isin(*allowed_bases), reported_basis)
            .otherwise(declared_basis)
        )
