-- Null cells over date, base, symbol and rate; NULL (failing) on an empty table.
SELECT observed, coalesce(observed = 0, false) AS passed FROM (
    SELECT CAST(sum(CASE WHEN fx_date IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN base IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END)
              + sum(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS observed
    FROM fx_staging)
