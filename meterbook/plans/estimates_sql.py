"""DuckDB reference queries for the jobs in ``plans.estimates`` that have an exact result."""

from meterbook.plans.payloads_sql import (
    COPILOT_NORMALIZE_SQL,
    COPILOT_REPORT_RECORDS_SQL,
)
from meterbook.plans.shared_sql import DEDUPLICATED_USAGE, utc_date

PRICE_BACK_CALCULATION_SQL = """
WITH moments AS (
    SELECT source_system, model, count(*) AS training_rows, sum(x * x) AS xx, sum(x * y) AS xy,
        sum(y * y) AS yy, sum(x * cost_usd) AS xz, sum(y * cost_usd) AS yz,
        CASE WHEN xy * xy < 0.9999 * xx * yy THEN xx * yy - xy * xy END AS determinant
    FROM (SELECT *, input_tokens / 1e6 AS x, output_tokens / 1e6 AS y FROM token_usage)
    WHERE source_system IN ('openai_api', 'anthropic_api') AND x + y + cost_usd IS NOT NULL
    GROUP BY source_system, model HAVING count(*) >= 10
)
SELECT source_system, model, training_rows, (xz * yy - yz * xy) / determinant AS input_per_million,
    (yz * xx - xz * xy) / determinant AS output_per_million
FROM moments
"""

TOKENS_PER_LINE_FIT_SQL = f"""
SELECT n.model, count(*) AS training_records,
    sum(lines_accepted * input_tokens) / sum(lines_accepted * lines_accepted) AS input_per_line,
    sum(lines_accepted * output_tokens) / sum(lines_accepted * lines_accepted) AS output_per_line,
    avg(abs(output_tokens - 15 * lines_accepted)) AS fixed_rule_error
FROM ({COPILOT_NORMALIZE_SQL}) n JOIN ({COPILOT_REPORT_RECORDS_SQL}) USING (report_id, record_no)
WHERE measurement_basis = 'provider_aggregate' AND lines_accepted > 0 GROUP BY n.model
"""

# An intercept plus a weekend indicator is equivalent to separate weekday and weekend intercepts
# with a shared slope.
COST_BURN_FORECAST_SQL = f"""
WITH spent AS (
    SELECT provider, {utc_date("window_start")} - DATE '2024-01-01' AS day_no,
        sum(cost_usd)::DOUBLE AS cost
    FROM {DEDUPLICATED_USAGE}
    WHERE cost_usd IS NOT NULL AND source_system <> 'subscription' AND day_no BETWEEN 0 AND 73
    GROUP BY ALL
), days AS (
    SELECT provider, day_no, isodow(DATE '2024-01-01' + day_no::INT) > 5 AS is_weekend,
        coalesce(cost, 0) AS cost
    FROM (SELECT provider, unnest(range(81)) AS day_no FROM spent GROUP BY provider)
    LEFT JOIN spent USING (provider, day_no)
), kinds AS (
    SELECT provider, is_weekend, avg(day_no) AS mean_day, avg(cost) AS mean_cost,
        sum(regr_sxy(cost, day_no)) OVER same_provider
            / sum(regr_sxx(cost, day_no)) OVER same_provider AS slope,
        sum(sum(cost)) OVER same_provider / 74 AS mean_daily_cost_usd
    FROM days WHERE day_no < 74 GROUP BY provider, is_weekend
    WINDOW same_provider AS (PARTITION BY provider)
)
SELECT provider, DATE '2024-01-01' + day_no::INT AS forecast_date,
    greatest(mean_cost + slope * (day_no - mean_day), 0) AS forecast_cost_usd, mean_daily_cost_usd
FROM days JOIN kinds USING (provider, is_weekend) WHERE day_no >= 74
"""
