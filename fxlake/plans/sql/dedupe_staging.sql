-- Keyed staging: per exact key the latest load, ties to the greater rate (NULL lowest).
SELECT fx_date, base, symbol, rate, load_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
    FROM fx_staging
    WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
) WHERE rn = 1
