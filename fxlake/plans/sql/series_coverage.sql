-- Span, observations and null rates of each pair's keyed series.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1
)
SELECT base, symbol, min(fx_date) AS first_date, max(fx_date) AS last_date,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS n_null_rates
FROM keyed GROUP BY base, symbol
