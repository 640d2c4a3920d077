-- Each pair's last observation with its 1- and 7-row changes.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1
), changes AS (
    SELECT fx_date, base, symbol, rate,
           CAST(rate - lag(rate, 1) OVER w AS DECIMAL(38, 18)) AS change_1d,
           CAST(rate - lag(rate, 7) OVER w AS DECIMAL(38, 18)) AS change_7d,
           row_number() OVER (PARTITION BY base, symbol ORDER BY fx_date DESC) AS rn
    FROM keyed
    WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
)
SELECT base, symbol, fx_date, rate, change_1d, change_7d FROM changes WHERE rn = 1
