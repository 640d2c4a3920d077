-- Rates of EUR expressed in USD, on the days on which EUR quotes USD.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1 AND rate > 0
), quoted AS (SELECT fx_date, symbol, CAST(rate AS DOUBLE) AS rate FROM keyed WHERE base = 'EUR' AND symbol <> 'EUR'),
unit AS (SELECT fx_date, rate FROM quoted WHERE symbol = 'USD')
SELECT q.fx_date, 'USD' AS base, q.symbol, q.rate / u.rate AS rate
FROM quoted q JOIN unit u ON q.fx_date = u.fx_date WHERE q.symbol <> 'USD'
UNION ALL
SELECT fx_date, 'USD', 'EUR', 1 / rate FROM unit
