-- Every calendar day of a pair's series with the last rate published by then.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1 AND rate > 0
), days AS (
    SELECT base, symbol, CAST(unnest(generate_series(min(fx_date), max(fx_date), INTERVAL 1 DAY)) AS DATE) AS fx_date
    FROM keyed GROUP BY base, symbol
)
SELECT d.fx_date, d.base, d.symbol, k.rate, k.fx_date AS rate_date
FROM days d ASOF JOIN keyed k ON d.base = k.base AND d.symbol = k.symbol AND d.fx_date >= k.fx_date
