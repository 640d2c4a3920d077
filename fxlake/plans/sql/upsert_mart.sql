-- Changes over keyed staging merged into the published mart (full join formulation).
WITH keyed AS (
    SELECT fx_date, base, symbol, rate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fx_date, base, symbol ORDER BY load_ts DESC, rate DESC NULLS LAST) AS rn
        FROM fx_staging
        WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
    ) WHERE rn = 1
), src AS (
    SELECT fx_date, base, symbol, rate,
           CAST(rate - lag(rate, 1) OVER w AS DECIMAL(38, 18)) AS change_1d,
           CAST(rate - lag(rate, 7) OVER w AS DECIMAL(38, 18)) AS change_7d
    FROM keyed WINDOW w AS (PARTITION BY base, symbol ORDER BY fx_date)
)
SELECT coalesce(s.fx_date, m.fx_date) AS fx_date, coalesce(s.base, m.base) AS base,
       coalesce(s.symbol, m.symbol) AS symbol,
       CASE WHEN s.fx_date IS NULL THEN m.rate ELSE s.rate END AS rate,
       CASE WHEN s.fx_date IS NULL THEN m.change_1d ELSE s.change_1d END AS change_1d,
       CASE WHEN s.fx_date IS NULL THEN m.change_7d ELSE s.change_7d END AS change_7d,
       s.fx_date IS NOT NULL AS refreshed
FROM src s FULL JOIN fx_mart m USING (fx_date, base, symbol)
