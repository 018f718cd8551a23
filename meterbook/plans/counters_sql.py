"""DuckDB SQL equivalents of the jobs in ``plans.counters``."""

from meterbook.plans.shared_sql import (
    HORIZON,
    ROUTED_PROVIDER,
    utc_date,
    floor_timestamp,
    number,
    proxy_usage,
    token_sums,
    undated,
)

IS_LATE = f"landed_at > {floor_timestamp('ts', 15)} + INTERVAL 20 MINUTE"

_LABEL_PAIR = " || '=' || ".join(
    rf"regexp_replace(l.{part}, '[\\,=]', '\\\0', 'g')" for part in ("key", "value")
)
_SAMPLES = f"""(
    SELECT *, list_sort(map_entries(label_set)) AS labels, {number("raw_value")} AS amount,
        coalesce(label_set['model'], '') AS model, coalesce(label_set['model_id'], '') AS model_id,
        regexp_extract(metric, '^litellm_(input|output|cached)_tokens_metric_total$', 1)
            AS token_kind
    FROM counter_samples)"""


def readings(condition: str = "true") -> str:
    """Build SQL for cleaned samples matching ``condition``, deduplicated by series and timestamp."""
    return f"""(
        SELECT user_id, metric, token_kind, labels, model, model_id, ts,
            greatest(max(amount), 0) AS counter_value
        FROM {_SAMPLES} WHERE token_kind <> '' AND amount IS NOT NULL AND {condition}
        GROUP BY ALL)"""


def with_deltas(readings_sql: str) -> str:
    """Build SQL that adds each reading's token delta, reset flag and time gap within its series."""
    return f"""(
        SELECT *, array_to_string([{_LABEL_PAIR} FOR l IN labels], ',') AS series_labels,
            coalesce(counter_value < lag(counter_value) OVER series, false) AS had_reset,
            counter_value - IF(had_reset, 0, lag(counter_value, 1, 0) OVER series) AS token_delta,
            epoch_us(ts) - epoch_us(lag(ts) OVER series) AS gap_micros
        FROM {readings_sql} WINDOW series AS (PARTITION BY user_id, metric, labels ORDER BY ts))"""


def quarter_hour_totals(condition: str) -> str:
    """Build SQL for nonzero 15-minute usage per user and model, from samples matching ``condition``."""
    return f"""(
        SELECT user_id, model, model_id, {floor_timestamp("ts", 15)} AS window_start,
            {floor_timestamp("ts", 15)} + INTERVAL 15 MINUTE AS window_end, {token_sums("token_delta")},
            count(*) FILTER (had_reset) AS resets
        FROM {with_deltas(readings(condition))}
        GROUP BY ALL HAVING input_tokens <> 0 OR output_tokens <> 0)"""


def _infer_provider(model: str) -> str:
    return f"""CASE WHEN contains({model}, 'claude') THEN 'anthropic'
        WHEN regexp_matches({model}, 'gpt|o1|o3') THEN 'openai'
        WHEN contains({model}, 'gemini') THEN 'google'
        WHEN contains({model}, 'mistral') THEN 'mistral' ELSE 'unknown' END"""


COUNTER_ROLLUP_SQL = proxy_usage(
    quarter_hour_totals(f"ts < {HORIZON}"), "15min", "model DESC"
)

_HOURLY_READINGS = f"""(
    SELECT *, {floor_timestamp("ts", 60)} AS window_start
    FROM {readings(f"label_set['job'] = 'litellm' AND ts < {HORIZON}")}
    QUALIFY ts = max(ts) OVER (PARTITION BY user_id, metric, labels, window_start))"""

COUNTER_SNAPSHOT_INGEST_SQL = f"""
WITH totals AS (
    SELECT user_id, window_start, coalesce(nullif(model, ''), 'unknown') AS label,
        {token_sums("token_delta")}
    FROM {with_deltas(_HOURLY_READINGS)} GROUP BY ALL
)
SELECT 'litellm' AS source_system, {_infer_provider("label")} AS provider,
    {undated("label")} AS model, label AS model_id, window_start,
    window_start + INTERVAL 1 HOUR AS window_end, 'hour' AS granularity,
    'exact' AS measurement_basis, input_tokens, output_tokens,
    IF(provider IN ('anthropic', 'openai'), cached_read_tokens, NULL) AS cached_read_tokens,
    NULL::BIGINT AS cached_write_tokens, NULL::DECIMAL(12, 6) AS cost_usd, user_id
FROM totals WHERE input_tokens <> 0 OR output_tokens <> 0
"""

COUNTER_DELTAS_SQL = f"""
SELECT user_id, metric, series_labels, ts, counter_value, token_delta, had_reset
FROM {with_deltas(readings())}
"""

COUNTER_SERIES_STATE_SQL = f"""
SELECT user_id, metric, any_value(series_labels) AS series_labels, count(*) AS samples,
    min(ts) AS first_ts, max(ts) AS last_ts, arg_max(counter_value, ts) AS last_counter,
    count(*) FILTER (had_reset) AS resets, sum(token_delta) AS total_increase,
    max(gap_micros) AS longest_gap_micros
FROM {with_deltas(readings())} GROUP BY user_id, metric, labels
"""

COUNTER_SAMPLE_AUDIT_SQL = f"""
SELECT coalesce(label_set['job'], '') AS scrape_job, metric, {utc_date("ts")} AS sample_date,
    count(*) AS samples, count(DISTINCT (user_id, labels)) AS series_count,
    count(*) FILTER (amount IS NULL) AS unusable, count(*) FILTER (amount < 0) AS negatives,
    count(*) - count(DISTINCT (user_id, labels, ts)) AS repeats,
    count(*) FILTER ({IS_LATE}) AS late_samples
FROM {_SAMPLES} GROUP BY ALL
"""

MODEL_PROVIDER_LABELS_SQL = f"""
SELECT model, model_id, count(*) AS samples, {ROUTED_PROVIDER} AS worker_provider,
    {_infer_provider("model")} AS label_provider,
    IF(model = '', 'unknown', {undated("model")}) AS friendly_model
FROM {_SAMPLES} GROUP BY model, model_id
"""
