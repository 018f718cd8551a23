"""Provider inference and name normalization for the model labels that proxies report."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

UNKNOWN = "unknown"

# (provider, model name regex, model id regex). The first match wins.
_ROUTING_PATTERNS = (
    ("anthropic", "claude", "anthropic"),
    ("openai", "gpt|^o[13]-", "openai"),
    ("google", "gemini", None),
)
# (provider, model name regex). The first match wins.
_NAME_PATTERNS = (
    ("anthropic", "claude"),
    ("openai", "gpt|o1|o3"),
    ("google", "gemini"),
    ("mistral", "mistral"),
)


def infer_provider_from_routing(model: Column, model_id: Column) -> Column:
    """Infer the provider from the model name or id, ignoring ASCII case.

    Self-hosted models fall back to the id prefix before the first hyphen, then to ``local``.
    """
    candidates = []
    for provider, name_pattern, id_pattern in _ROUTING_PATTERNS:
        matches = model.rlike(f"(?i){name_pattern}")
        if id_pattern:
            matches |= model_id.rlike(f"(?i){id_pattern}")
        candidates.append(when(matches, provider))
    host = nullif(substring_index(model_id, "-", 1), lit(""))
    return coalesce(*candidates, host, lit("local"))


def infer_provider_from_name(model: Column) -> Column:
    """Infer the provider from the model name alone, using case-sensitive matching."""
    candidates = [
        when(model.rlike(pattern), provider) for provider, pattern in _NAME_PATTERNS
    ]
    return coalesce(*candidates, lit(UNKNOWN))


def undated(model: Column | str) -> Column:
    """Strip the trailing ``-YYYYMMDD`` release date from a model name."""
    return regexp_replace(model, r"-[0-9]{8}\z", "")
