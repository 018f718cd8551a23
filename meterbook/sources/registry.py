"""Registry of the sources available to a collection cycle."""

from collections.abc import Iterable

from meterbook.sources.base import Reader, Source
from meterbook.sources.copilot import CopilotReports
from meterbook.sources.manual import ManualFiles
from meterbook.sources.proxy import HourlyProxyPulls
from meterbook.sources.subscriptions import Subscriptions
from meterbook.sources.vendors import AnthropicReports, OpenAiReports


class SourceRegistry:
    """Holds the six built-in sources and any custom sources, keyed by source system.

    With ``past_periods``, flat-rate plans load for every billing period, not just the current one.
    """

    def __init__(self, read: Reader, past_periods: bool = False) -> None:
        self._sources: dict[str, Source] = {}
        self.register(
            HourlyProxyPulls(read),
            OpenAiReports(),
            AnthropicReports(),
            CopilotReports(),
            Subscriptions(past_periods),
            ManualFiles(),
        )

    def register(self, *sources: Source) -> "SourceRegistry":
        """Register sources, rejecting duplicate names as they would overwrite each other's rows."""
        for source in sources:
            if source.source_system in self._sources:
                raise ValueError(
                    f"source {source.source_system!r} is already registered"
                )
            self._sources[source.source_system] = source
        return self

    def select(self, names: Iterable[str] | None = None) -> list[Source]:
        """Return the named sources, or all sources if ``names`` is None."""
        selected_names = dict.fromkeys(self._sources if names is None else names)
        if unknown := selected_names.keys() - self._sources.keys():
            raise ValueError(
                f"unknown sources {sorted(unknown)}; known: {list(self._sources)}"
            )
        return [self._sources[name] for name in selected_names]
