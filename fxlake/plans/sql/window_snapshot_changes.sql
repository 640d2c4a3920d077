-- Changes counted only among keyed rows dated 2025-12-17 through 2025-12-31.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
          AND fx_date BETWEEN DATE '2025-12-31' - INTERVAL 14 DAY AND DATE '2025-12-31'
    ) WHERE rn = 1
)
SELECT fx_date, base, symbol, rate,
       CAST(rate - lag(rate, 1) OVER w AS DECIMAL(38, 18)) AS change_1d,
       CAST(rate - lag(rate, 7) OVER w AS DECIMAL(38, 18)) AS change_7d
FROM keyed
WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
