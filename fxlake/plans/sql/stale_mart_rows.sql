-- Mart rows whose rate differs from the keyed staging rate (NULL counts as different).
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1
)
SELECT m.fx_date, m.base, m.symbol, m.rate AS mart_rate, k.rate AS staging_rate
FROM fx_mart m JOIN keyed k USING (fx_date, base, symbol)
WHERE k.rate IS DISTINCT FROM m.rate
