"""Token usage and cost telemetry for AI services, on Apache Spark."""

from meterbook.functions.clock import TimeRange
from meterbook.settings import Settings
from meterbook.sources.base import Capabilities, Source
from meterbook.workspace import Workspace

__all__ = ["Capabilities", "Settings", "Source", "TimeRange", "Workspace"]
