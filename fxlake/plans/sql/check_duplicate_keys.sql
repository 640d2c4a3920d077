-- Keys (NULL grouping with NULL) occurring in more than one row.
SELECT observed, observed = 0 AS passed FROM (
    SELECT CAST(count(*) AS BIGINT) AS observed FROM (
        SELECT 1 FROM fx_staging GROUP BY fx_date, base, symbol HAVING count(*) > 1))
