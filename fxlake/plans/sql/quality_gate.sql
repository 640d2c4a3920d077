-- The five checks as rows; a NULL observation fails.
WITH checks AS (
    SELECT 'not_null' AS rule, CAST(sum(CASE WHEN fx_date IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN base IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS observed FROM fx_staging
    UNION ALL
    SELECT 'rate_positive', CAST(count(*) FILTER (WHERE rate <= 0) AS BIGINT) FROM fx_staging
    UNION ALL
    SELECT 'symbol_format', CAST(count(*) FILTER (WHERE NOT regexp_full_match(symbol, '[A-Z]{3}')) AS BIGINT)
    FROM fx_staging
    UNION ALL
    SELECT 'duplicate_keys', CAST(count(*) AS BIGINT) FROM (
        SELECT 1 FROM fx_staging GROUP BY fx_date, base, symbol HAVING count(*) > 1)
    UNION ALL
    SELECT 'rowcount_parity', CAST((SELECT count(*) FROM fx_staging) - (SELECT count(*) FROM fx_mart) AS BIGINT)
)
SELECT rule, observed, coalesce(observed = 0, false) AS passed FROM checks
