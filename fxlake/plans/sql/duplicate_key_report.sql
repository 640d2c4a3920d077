-- Keys in more than one staging row, with distinct rates and load span.
SELECT fx_date, base, symbol, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT rate) AS BIGINT) AS n_rates,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM fx_staging GROUP BY fx_date, base, symbol HAVING count(*) > 1
