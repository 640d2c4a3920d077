-- Mart rows from keyed staging: rate and its move over the last 1 and 7 observations.
WITH keyed AS (
    SELECT fx_date, base, symbol,
           max_by(rate, struct(load_ts, rate)) AS rate
    FROM stg_fx_rates
    WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    GROUP BY fx_date, base, symbol
)
SELECT fx_date, base, symbol, rate,
       rate - lag(rate, 1) OVER w AS change_1d,
       rate - lag(rate, 7) OVER w AS change_7d
FROM keyed
WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
