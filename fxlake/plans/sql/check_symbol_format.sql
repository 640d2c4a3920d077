-- Rows whose non-null symbol is not exactly three ASCII capitals.
SELECT observed, observed = 0 AS passed FROM (
    SELECT CAST(count(*) FILTER (WHERE NOT regexp_full_match(symbol, '[A-Z]{3}')) AS BIGINT) AS observed
    FROM fx_staging)
