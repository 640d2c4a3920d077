-- Staging rows tagged with the first quality rule they break.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY fx_date, base, symbol) AS n FROM fx_staging
), tagged AS (
    SELECT fx_date, base, symbol, rate, load_ts,
           CASE WHEN fx_date IS NULL OR base IS NULL OR symbol IS NULL THEN 'null_key'
                WHEN rate IS NULL THEN 'null_rate'
                WHEN rate <= 0 THEN 'rate_not_positive'
                WHEN NOT regexp_full_match(symbol, '[A-Z]{3}') THEN 'symbol_format'
                WHEN n > 1 THEN 'duplicate_key' END AS rule
    FROM counted
)
SELECT * FROM tagged WHERE rule IS NOT NULL
