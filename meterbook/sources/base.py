"""Base interface for the built-in and custom sources that populate the fact table."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from meterbook.functions.clock import TimeRange
from meterbook.schema import GRANULARITIES, MEASUREMENT_BASES, USAGE_TYPES

# Reads a landing zone input by name.
Reader = Callable[[str], DataFrame]

_LINEAGE_TYPES = {
    "input_id": "bigint",
    "record_no": "bigint",
    "arrived_at": "timestamp",
}


@dataclass(frozen=True)
class Capabilities:
    """Describes the usage data a source can provide.

    Attributes:
        granularity: Default window length, used unless the rows specify their own.
        measurement_basis: How usage is measured, unless the source sets this per record.
        reports_cache_reads: If False, cache reads are stored as null regardless of the input.
        reports_cache_writes: If False, cache writes are stored as null regardless of the input.
        supports_backfill: Whether windows before the last closed hour can be requested.
    """

    granularity: str
    measurement_basis: str
    reports_cache_reads: bool = False
    reports_cache_writes: bool = False
    supports_backfill: bool = True

    def __post_init__(self) -> None:
        if self.granularity not in GRANULARITIES:
            raise ValueError(f"granularity must be one of {GRANULARITIES}")
        if self.measurement_basis not in MEASUREMENT_BASES:
            raise ValueError(f"measurement_basis must be one of {MEASUREMENT_BASES}")


class Source(ABC):
    """Transforms inputs into usage rows in four lazy steps: inputs, collect, parse, normalize.

    Sources never write. Validation, deduplication, quarantine and the upsert are shared by all
    sources and handled in ``plans.loading``.
    """

    source_system: str
    capabilities: Capabilities

    @property
    def feed(self) -> str:
        """Feed name for loaded and rejected rows. Input IDs are compared within a feed."""
        return self.source_system

    @abstractmethod
    def inputs(self, read: Reader) -> DataFrame:
        """Return all landed data for this source, one row per fetch, file or record."""

    def collect(self, inputs: DataFrame, window: TimeRange) -> DataFrame:
        """Filter the inputs to those needed by a collection cycle over ``window``."""
        return inputs

    def parse(self, inputs: DataFrame) -> DataFrame:
        """Parse inputs into records.

        To quarantine invalid records, keep them and populate a ``rejection`` column using
        ``functions.validity.rejection``.
        """
        return inputs

    @abstractmethod
    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        """Map records to the usage columns and filter out any that should be skipped.

        Columns derived from the capabilities may be omitted. Rows are later deduplicated on the
        usage key, keeping the highest ``input_id``, then ``record_no``, then model. Including
        ``arrived_at`` lets a catch-up run detect that a stored row has since been refetched.
        """

    def measurement_basis(self) -> Column:
        """Return the measurement basis expression for a normalized row."""
        return lit(self.capabilities.measurement_basis)

    def usage_rows(self, records: DataFrame, window: TimeRange) -> DataFrame:
        """Normalize records and project them to exactly the usage and lineage columns."""
        normalized_df = self.normalize(records, window)
        column_types = USAGE_TYPES | _LINEAGE_TYPES
        derived_columns = {
            "source_system": lit(self.source_system),
            "measurement_basis": self.measurement_basis(),
        }
        if "granularity" not in normalized_df.columns:
            derived_columns["granularity"] = lit(self.capabilities.granularity)
        available_columns = {*normalized_df.columns, *derived_columns}
        if not self.capabilities.reports_cache_reads:
            available_columns.discard("cached_read_tokens")
        if not self.capabilities.reports_cache_writes:
            available_columns.discard("cached_write_tokens")
        return normalized_df.withColumns(derived_columns).selectExpr(
            *(
                f"try_cast({name if name in available_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
        )
