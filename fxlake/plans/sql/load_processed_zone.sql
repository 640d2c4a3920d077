-- Mart rebuilt from the newest run date's processed files alone, nine decimal places.
WITH lines AS (
    SELECT file_path, line_no, line FROM fx_ndjson
    WHERE trim(line) <> ''
      AND regexp_extract(file_path, 'run_date=([0-9-]{10})', 1) =
          (SELECT max(regexp_extract(file_path, 'run_date=([0-9-]{10})', 1)) FROM fx_ndjson)
), typed AS (
    SELECT file_path, line_no,
        json_valid(line) AND json_type(line) = 'OBJECT' AS is_object,
        json_type(line, '$.fx_date') AS t_date, line ->> '$.fx_date' AS s_date,
        line ->> '$.base' AS base, line ->> '$.symbol' AS symbol,
        json_type(line, '$.rate') AS t_rate, line ->> '$.rate' AS s_rate,
        json_type(line, '$.load_ts') AS t_ts, line ->> '$.load_ts' AS s_ts
    FROM lines
), checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_date AS DATE) END AS fx_date,
        TRY_CAST(s_rate AS DECIMAL(37, 9)) AS rate,
        CASE WHEN regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(s_ts AS TIMESTAMPTZ) END AS load_ts
    FROM typed
), flagged AS (
    SELECT *,
        NOT coalesce(is_object, false)
        OR (t_date IS NOT NULL AND t_date <> 'NULL' AND fx_date IS NULL)
        OR (t_rate IS NOT NULL AND t_rate <> 'NULL' AND rate IS NULL)
        OR (t_ts IS NOT NULL AND t_ts <> 'NULL' AND load_ts IS NULL) AS bad
    FROM checked
)
SELECT file_path AS source_path, fx_date, base, symbol, rate,
       CAST(rate - lag(rate, 1) OVER w AS DECIMAL(38, 9)) AS change_1d,
       CAST(rate - lag(rate, 7) OVER w AS DECIMAL(38, 9)) AS change_7d
FROM flagged
WHERE file_path NOT IN (SELECT file_path FROM flagged WHERE bad)
WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
