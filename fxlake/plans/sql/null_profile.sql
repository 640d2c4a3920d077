-- Rows lacking each of date, base, symbol and rate (NULL sums on an empty table).
SELECT CAST(sum(CASE WHEN fx_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_fx_date,
       CAST(sum(CASE WHEN base IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_base,
       CAST(sum(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_symbol,
       CAST(sum(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rate
FROM fx_staging
