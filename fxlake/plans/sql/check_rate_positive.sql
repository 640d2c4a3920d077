-- Rows with a zero or negative rate.
SELECT observed, observed = 0 AS passed FROM (
    SELECT CAST(count(*) FILTER (WHERE rate <= 0) AS BIGINT) AS observed FROM fx_staging)
