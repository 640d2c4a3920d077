-- Staging rows minus mart rows.
SELECT observed, observed = 0 AS passed FROM (
    SELECT CAST((SELECT count(*) FROM fx_staging) - (SELECT count(*) FROM fx_mart) AS BIGINT) AS observed)
