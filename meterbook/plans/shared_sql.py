"""DuckDB SQL fragments shared across jobs. They assume the default settings."""

NOW = "TIMESTAMPTZ '2024-03-15 00:18:00+00'"
HORIZON = "TIMESTAMPTZ '2024-03-15 00:00:00+00'"
WEEK_AGO = "TIMESTAMPTZ '2024-03-08 00:18:00+00'"
HISTORY_START = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

KEY_COLUMNS = "source_system, model_id, window_start, window_end, user_id"
USAGE_SELECT_LIST = """source_system, provider, model, model_id, window_start, window_end, granularity,
    measurement_basis, input_tokens, output_tokens, cached_read_tokens, cached_write_tokens,
    cost_usd, user_id"""
DEDUPLICATED_USAGE = f"""(SELECT * FROM token_usage
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY id DESC) = 1)"""
IS_VALID = """coalesce(source_system IS NOT NULL AND provider IS NOT NULL AND model IS NOT NULL
    AND model_id IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
    AND granularity IN ('15min', 'hour', 'day', 'month')
    AND measurement_basis IN ('exact', 'provider_aggregate', 'derived_estimate'), false)"""
ROUTED_PROVIDER = """CASE
    WHEN model ILIKE '%claude%' OR model_id ILIKE '%anthropic%' THEN 'anthropic'
    WHEN model ILIKE '%gpt%' OR model ILIKE 'o1-%' OR model ILIKE 'o3-%'
        OR model_id ILIKE '%openai%' THEN 'openai'
    WHEN model ILIKE '%gemini%' THEN 'google'
    ELSE coalesce(nullif(split_part(model_id, '-', 1), ''), 'local') END"""


def floor_timestamp(timestamp: str, minutes: int) -> str:
    """Build SQL that rounds ``timestamp`` down to a multiple of ``minutes`` in UTC."""
    return f"(time_bucket(INTERVAL {minutes} MINUTE, {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def ceil_to_quarter_hour(timestamp: str) -> str:
    """Build SQL that rounds ``timestamp`` up to a 15-minute boundary."""
    return floor_timestamp(f"({timestamp} + INTERVAL 899999999 MICROSECOND)", 15)


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of ``timestamp``."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def start_of_day(day: str) -> str:
    """Build SQL for midnight UTC at the start of ``day``."""
    return f"(CAST({day} AS TIMESTAMP) AT TIME ZONE 'UTC')"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the number of seconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def number(text: str) -> str:
    """Build SQL that parses ``text`` as a finite decimal number, or null if invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"IF(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def as_json(text: str) -> str:
    """Build SQL that casts ``text`` to JSON, or null if invalid."""
    return f"TRY_CAST({text} AS JSON)"


def unnest_json_array(array: str, alias: str) -> str:
    """Build a lateral subquery that unnests a JSON array into the column ``alias``.

    The ``<alias>_no`` column holds each element's 1-based position.
    """
    items = f"json_extract({array}, '$[*]')"
    return f"(SELECT unnest({items}) AS {alias}, generate_subscripts({items}, 1)::INT AS {alias}_no)"


def undated(model: str) -> str:
    """Build SQL that strips the release date suffix from ``model``."""
    return f"regexp_replace({model}, '-[0-9]{{8}}$', '')"


def with_list_prices(relation: str) -> str:
    """Build SQL that adds ``price_key``, its three rates and ``list_cost`` to ``relation``."""
    return f"""(
        SELECT r.*, p.model AS price_key, p.* EXCLUDE (model),
            nullif(TRY_CAST(round(0.000001 * (
                coalesce(r.input_tokens * p.input_per_million, 0)
                + coalesce(r.output_tokens * p.output_per_million, 0)
                + coalesce(r.cached_read_tokens * p.cache_read_per_million, 0)
            ), 6) AS DECIMAL(12, 6)), 0) AS list_cost
        FROM {relation} r
        LEFT JOIN model_prices by_name ON by_name.model = r.model
        LEFT JOIN model_prices p ON p.model = coalesce(by_name.model, r.model_id))"""


def proxy_usage(
    totals: str, granularity: str, order_by: str, extra_columns: str = ""
) -> str:
    """Build SQL for priced usage rows from proxy ``totals`` with nonzero input or output tokens.

    Deduplicates by keeping the first row per key in ``order_by`` order.
    """
    return f"""
        SELECT 'litellm' AS source_system, {ROUTED_PROVIDER} AS provider, model, model_id,
            window_start, window_end, '{granularity}' AS granularity, 'exact' AS measurement_basis,
            input_tokens, output_tokens, cached_read_tokens, NULL::BIGINT AS cached_write_tokens,
            list_cost::DECIMAL(12, 6) AS cost_usd, user_id, {extra_columns}
        FROM {with_list_prices(totals)}
        WHERE input_tokens <> 0 OR output_tokens <> 0
        QUALIFY row_number() OVER (PARTITION BY user_id, window_end, model_id ORDER BY {order_by}) = 1
    """


def token_sums(amount: str) -> str:
    """Build SQL that sums ``amount`` by ``token_kind`` into the three token columns."""
    sum_template = f"round(sum({amount}) FILTER (token_kind = '{{}}'))::BIGINT"
    return f"""coalesce({sum_template.format("input")}, 0) AS input_tokens,
        coalesce({sum_template.format("output")}, 0) AS output_tokens,
        {sum_template.format("cached")} AS cached_read_tokens"""


def upserted(batch: str, created_at: str = NOW, updated_at: str = NOW) -> str:
    """Build SQL for the fact table after upserting ``batch``, which must have one row per key."""
    return f"""
        SELECT {USAGE_SELECT_LIST}, first(created_at) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY is_new) AS created_at,
            updated_at
        FROM (
            SELECT {USAGE_SELECT_LIST}, created_at, updated_at, false AS is_new FROM {DEDUPLICATED_USAGE}
            UNION ALL
            SELECT {USAGE_SELECT_LIST}, {created_at}, {updated_at}, true FROM {batch}
        )
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY is_new DESC) = 1
    """


def over(table: str, replacement_query: str, query: str) -> str:
    """Wrap ``query`` in a CTE that shadows ``table`` with the result of ``replacement_query``."""
    return f"""
        WITH replacement AS MATERIALIZED ({replacement_query})
        SELECT * FROM (WITH {table} AS (SELECT * FROM replacement) SELECT * FROM ({query}))"""
