-- Mart rows whose stored changes disagree with the mart's own rates.
WITH expected AS (
    SELECT fx_date, base, symbol, change_1d, change_7d,
           CAST(rate - lag(rate, 1) OVER w AS DECIMAL(38, 18)) AS expected_1d,
           CAST(rate - lag(rate, 7) OVER w AS DECIMAL(38, 18)) AS expected_7d
    FROM fx_mart WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
)
SELECT fx_date, base, symbol, change_1d, expected_1d, change_7d, expected_7d FROM expected
WHERE change_1d IS DISTINCT FROM expected_1d OR change_7d IS DISTINCT FROM expected_7d
