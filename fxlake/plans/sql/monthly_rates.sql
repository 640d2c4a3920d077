-- Mean, least, greatest and closing rate of each pair and month.
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1 AND rate > 0
)
SELECT CAST(date_trunc('month', fx_date) AS DATE) AS month, base, symbol, count(*) AS n_rates,
       avg(rate) AS avg_rate, min(rate) AS low_rate, max(rate) AS high_rate,
       arg_max(rate, fx_date) AS close_rate, max(fx_date) AS close_date
FROM keyed GROUP BY ALL
