"""DuckDB SQL equivalents of the jobs in ``plans.payloads``."""

from meterbook.plans.shared_sql import as_json, utc_date, unnest_json_array, number

METRIC_PULLS = f"""(
    SELECT *, coalesce(http_status BETWEEN 200 AND 299
        AND ({as_json("input_body")} ->> 'status') = 'success'
        AND ({as_json("output_body")} ->> 'status') = 'success'
        AND ({as_json("cached_body")} ->> 'status') = 'success', false) AS is_sound
    FROM metric_pulls)"""

VENDOR_PULLS = """(
    SELECT *, coalesce(http_status BETWEEN 200 AND 299
        AND json_valid(usage_body) AND json_valid(cost_body), false) AS is_sound
    FROM vendor_pulls)"""

COPILOT_REPORTS = f"""(
    SELECT *, {as_json("report_body")} AS body,
        coalesce(body ->> 'download_url', '') <> '' AS is_linked,
        coalesce(http_status = 404 OR (http_status BETWEEN 200 AND 299 AND json_valid(report_body)
            AND NOT (is_linked AND download_body IS NULL)), false) AS is_sound,
        count(*) FILTER (http_status IN (401, 403)) OVER (PARTITION BY org, run_at) > 0 AS is_void
    FROM copilot_reports)"""

MANUAL_FILES = f"""(
    SELECT *, coalesce(lower(source_format) = 'json', false) AS is_json,
        {as_json("file_text")} AS body,
        file_text IS NOT NULL
            AND (NOT is_json OR coalesce(json_type(body) = 'ARRAY', false)) AS is_sound
    FROM manual_files)"""


def vendor_results(body_column: str) -> str:
    """Build SQL that unnests valid vendor pulls' ``body_column`` results with bucket bounds."""

    def parse_bound(field: str, fallback_field: str) -> str:
        text = f"coalesce(bucket ->> '{field}', bucket ->> '{fallback_field}')"
        return f"""CASE source_system
            WHEN 'openai_api' THEN to_timestamp(TRY_CAST({text} AS DOUBLE))
            ELSE TRY_CAST({text} AS TIMESTAMPTZ) END"""

    return f"""(
        SELECT pull_id, source_system, user_id, bucket_no, result_no, result,
            {parse_bound("start_time", "starting_at")} AS bucket_start,
            {parse_bound("end_time", "ending_at")} AS bucket_end,
            coalesce(nullif(result ->> 'model', ''), 'unknown') AS model
        FROM {VENDOR_PULLS}, {unnest_json_array(f"{as_json(body_column)} -> 'data'", "bucket")},
            {unnest_json_array("bucket -> 'results'", "result")}
        WHERE is_sound AND source_system IN ('openai_api', 'anthropic_api'))"""


def parse_timestamp(text: str) -> str:
    """Build SQL that parses a manual upload field as a timestamp, or null if invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    zone_pattern = r"(Z|[+-]\d\d:\d\d)"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]{time_pattern}{zone_pattern}?)?') THEN
        CASE WHEN regexp_matches({text}, '{zone_pattern}$') THEN TRY_CAST({text} AS TIMESTAMPTZ)
             ELSE TRY_CAST({text} AS TIMESTAMP) AT TIME ZONE 'UTC' END END"""


METRIC_RESPONSE_POINTS_SQL = f"""
WITH bodies AS (
    SELECT pull_id, user_id, unnest(['input', 'output', 'cached']) AS token_kind,
        unnest([input_body, output_body, cached_body]) AS body
    FROM {METRIC_PULLS} WHERE is_sound
), points AS (
    SELECT *, {number("(point ->> 1)")} AS amount
    FROM bodies, {unnest_json_array("body::JSON -> 'data' -> 'result'", "series")},
        {unnest_json_array("coalesce(series ->> 'values', json_array(series -> 'value')::TEXT)", "point")}
)
SELECT pull_id, token_kind, series_no, point_no, user_id,
    coalesce(series ->> '$.metric.model', '') AS model,
    coalesce(series ->> '$.metric.model_id', '') AS model_id,
    to_timestamp((point ->> 0)::DOUBLE) AS point_ts, greatest(amount, 0) AS tokens
FROM points WHERE amount IS NOT NULL
"""

COPILOT_REPORT_RECORDS_SQL = rf"""
WITH reports AS (
    SELECT *, CASE
        WHEN is_linked THEN [
            line FOR line IN string_split(download_body, chr(10)) IF regexp_matches(line, '\S')]
        WHEN json_type(body) = 'ARRAY' THEN json_extract_string(body, '$[*]')
        WHEN json_type(body, '$.models') = 'ARRAY' THEN json_extract_string(body, '$.models[*]')
        ELSE json_extract_string(body, '$.data[*]') END AS texts
    FROM {COPILOT_REPORTS} WHERE http_status BETWEEN 200 AND 299 AND json_valid(report_body)
), records AS (
    SELECT report_id, generate_subscripts(texts, 1)::INT AS record_no, org, report_day,
        {as_json("unnest(texts)")} AS record
    FROM reports
)
SELECT report_id, record_no, org, report_day,
    json_type(record) IS DISTINCT FROM 'OBJECT' AS is_malformed,
    record ->> 'model' AS model, record ->> 'model_name' AS model_name,
    record ->> 'model_id' AS model_id, record ->> 'model_version' AS model_version,
    (record ->> 'total_tokens_prompted')::BIGINT AS total_tokens_prompted,
    (record ->> 'total_tokens_generated')::BIGINT AS total_tokens_generated,
    (record ->> 'total_prompt_tokens')::BIGINT AS total_prompt_tokens,
    (record ->> 'total_completion_tokens')::BIGINT AS total_completion_tokens,
    (record ->> 'lines_accepted')::BIGINT AS lines_accepted,
    (record ->> 'lines_suggested')::BIGINT AS lines_suggested
FROM records
"""

COPILOT_NORMALIZE_SQL = f"""
WITH counted AS (
    SELECT *, coalesce(lines_accepted, lines_suggested) AS lines, CASE
        WHEN total_tokens_prompted + total_tokens_generated IS NOT NULL
            THEN [total_tokens_prompted, total_tokens_generated]
        WHEN total_prompt_tokens + total_completion_tokens IS NOT NULL
            THEN [total_prompt_tokens, total_completion_tokens] END AS reported
    FROM ({COPILOT_REPORT_RECORDS_SQL})
)
SELECT report_id, record_no, org, report_day,
    coalesce(nullif(model, ''), nullif(model_name, ''), 'copilot-completions') AS model,
    coalesce(nullif(model_id, ''), nullif(model_version, ''), 'github-copilot-org-daily')
        AS model_id,
    IF(reported IS NULL, 'derived_estimate', 'provider_aggregate') AS measurement_basis,
    coalesce(reported[1], 18 * lines) AS input_tokens,
    coalesce(reported[2], 15 * lines) AS output_tokens
FROM counted WHERE input_tokens <> 0 OR output_tokens <> 0
"""

COPILOT_MISSING_DAYS_SQL = f"""
WITH due AS (
    SELECT org, unnest(generate_series(
        greatest(min(report_day), DATE '2024-01-01'), DATE '2024-03-14', INTERVAL 1 DAY
    ))::DATE AS due_day
    FROM copilot_reports GROUP BY org
)
SELECT due.org, due_day AS report_day, count(report_id) AS attempts, max(run_at) AS last_run_at
FROM due LEFT JOIN {COPILOT_REPORTS} r ON r.org = due.org AND r.report_day = due_day
GROUP BY due.org, due_day HAVING count(*) FILTER (is_sound AND NOT is_void) = 0
"""

# Split CSV lines on commas, then rejoin quoted fields: a comma is a delimiter only if an even
# number of quotes precedes it.
MANUAL_FILE_RECORDS_SQL = rf"""
WITH csv_files AS (
    SELECT file_id, [line FOR line IN string_split_regex(
        regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'
    ) IF regexp_matches(line, '\S')] AS lines
    FROM {MANUAL_FILES} WHERE is_sound AND NOT is_json
), csv_lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT - 1 AS record_no,
        string_split(unnest(lines), ',') AS pieces
    FROM csv_files
), pieces AS (
    SELECT file_id, record_no, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
    FROM csv_lines
), quoting AS (
    SELECT *, coalesce(sum(len(piece) - len(replace(piece, '"', ''))) OVER (
        PARTITION BY file_id, record_no ORDER BY piece_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts_cell
    FROM pieces
), cells AS (
    SELECT file_id, record_no, cell_no, regexp_replace(replace(regexp_replace(
        string_agg(piece, ',' ORDER BY piece_no), '"((?:[^"]|"")*)"?', '\1', 'g'
    ), '""', '"'), '^\s+|\s+$', '', 'g') AS cell
    FROM (SELECT *, sum(starts_cell::INT) OVER (PARTITION BY file_id, record_no ORDER BY piece_no)
        AS cell_no FROM quoting)
    GROUP BY file_id, record_no, cell_no
), headers AS (
    SELECT file_id, cell AS field, max(cell_no) AS cell_no
    FROM cells WHERE record_no = 0 GROUP BY ALL
), json_records AS (
    SELECT file_id, record_no, record
    FROM {MANUAL_FILES}, {unnest_json_array("body", "record")} WHERE is_sound AND is_json
), fields AS (
    SELECT file_id, record_no, field, nullif(cell, '') AS content
    FROM cells LEFT JOIN headers USING (file_id, cell_no) WHERE record_no > 0
    UNION ALL
    SELECT file_id, record_no, field, CASE
        WHEN json_type(record -> field) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN nullif(record ->> field, '') END
    FROM json_records, (SELECT unnest(list_append(json_keys(record), 'none')) AS field)
)
SELECT file_id, record_no,
    max(content) FILTER (field = 'provider') AS provider,
    max(content) FILTER (field = 'model') AS model,
    max(content) FILTER (field = 'model_id') AS model_id,
    max(content) FILTER (field = 'date') AS date_text,
    max(content) FILTER (field = 'window_start') AS window_start_text,
    max(content) FILTER (field = 'window_end') AS window_end_text,
    max(content) FILTER (field = 'granularity') AS granularity,
    max({number("content")}) FILTER (field = 'input_tokens') AS input_tokens,
    max({number("content")}) FILTER (field = 'output_tokens') AS output_tokens,
    max({number("content")}) FILTER (field = 'cost_usd') AS cost_usd,
    max(content) FILTER (field = 'user_id') AS user_id,
    max(content) FILTER (field = 'notes') AS notes
FROM fields GROUP BY file_id, record_no
"""

CHECKED_MANUAL_RECORDS = f"""(
    SELECT r.*, f.user_id AS uploader, source_path,
        {parse_timestamp("date_text")} AS given_date,
        {parse_timestamp("window_start_text")} AS given_start,
        {parse_timestamp("window_end_text")} AS given_end,
        CASE WHEN date_text IS NULL AND window_start_text IS NULL THEN 'no_date'
             WHEN (date_text IS NULL) <> (given_date IS NULL)
                OR (window_start_text IS NULL) <> (given_start IS NULL)
                OR (window_end_text IS NULL) <> (given_end IS NULL) THEN 'bad_time'
             WHEN lower(granularity) NOT IN ('15min', 'hour', 'day', 'month')
                THEN 'bad_granularity' END AS reason
    FROM ({MANUAL_FILE_RECORDS_SQL}) r JOIN manual_files f USING (file_id))"""

MANUAL_QUARANTINE_SQL = f"""
SELECT file_id, record_no, source_path, reason FROM {CHECKED_MANUAL_RECORDS}
WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, source_path, 'bad_file' FROM {MANUAL_FILES} WHERE NOT is_sound
"""

VENDOR_BILLS = f"""(
    SELECT source_system, user_id, bucket_start, model, pull_id, count(*) AS cost_lines,
        round(sum(coalesce((result ->> 'cost')::DECIMAL(38, 18), 0)), 6) AS billed
    FROM {vendor_results("cost_body")} GROUP BY ALL)"""

VENDOR_COST_BY_MODEL_SQL = f"""
SELECT * EXCLUDE (billed), billed::DECIMAL(22, 6) AS cost_usd, EXISTS (
    SELECT 1 FROM {vendor_results("usage_body")} u
    WHERE u.pull_id = b.pull_id AND u.bucket_start = b.bucket_start AND u.model = b.model
) AS has_usage
FROM {VENDOR_BILLS} b
QUALIFY pull_id = max(pull_id) OVER (PARTITION BY source_system, user_id, bucket_start, model)
"""

SOURCE_FAILURE_REPORT_SQL = f"""
WITH fetches (source_system, received_at, http_status, is_sound) AS (
    SELECT 'litellm', fetched_at, http_status, is_sound FROM {METRIC_PULLS}
    UNION ALL SELECT source_system, fetched_at, http_status, is_sound FROM {VENDOR_PULLS}
    UNION ALL SELECT 'copilot', run_at, http_status, is_sound FROM {COPILOT_REPORTS}
    UNION ALL SELECT 'manual', uploaded_at, 200, is_sound FROM {MANUAL_FILES}
)
SELECT source_system, {utc_date("received_at")} AS run_date, count(*) AS inputs,
    count(*) FILTER (http_status IN (401, 403)) AS auth_failures,
    count(*) FILTER (NOT is_sound AND coalesce(http_status, 0) NOT IN (401, 403)
        AND coalesce(http_status, 0) NOT BETWEEN 200 AND 299) AS http_failures,
    count(*) FILTER (NOT is_sound AND http_status BETWEEN 200 AND 299) AS body_failures,
    max(received_at) FILTER (is_sound) AS last_success_at
FROM fetches GROUP BY ALL
"""

RAW_FETCH_INTAKE_SQL = f"""
WITH fetches AS (
    SELECT 'metric_pulls' AS feed, pull_id AS fetch_id, http_status, is_sound, false AS is_void,
        user_id AS asker, query_kind AS kind, range_start, range_end
    FROM {METRIC_PULLS}
    UNION ALL
    SELECT 'vendor_pulls', pull_id, http_status, is_sound, false, user_id, source_system,
        range_start, range_end
    FROM {VENDOR_PULLS}
    UNION ALL
    SELECT 'copilot_reports', report_id, http_status, is_sound, is_void, org, report_day::TEXT,
        NULL, NULL
    FROM {COPILOT_REPORTS}
), judged AS (
    SELECT *, CASE WHEN http_status IN (401, 403) OR is_void THEN 'refused'
        WHEN feed = 'copilot_reports' AND http_status = 404 THEN 'quiet'
        WHEN is_sound THEN 'ok' ELSE 'failed' END AS outcome
    FROM fetches
)
SELECT feed, fetch_id, http_status, outcome, fetch_id = max(fetch_id) OVER request
    AND bool_and(outcome IN ('refused', 'failed')) OVER request AS needs_retry
FROM judged WINDOW request AS (PARTITION BY feed, asker, kind, range_start, range_end)
"""
