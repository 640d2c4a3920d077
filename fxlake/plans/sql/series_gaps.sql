-- Weekdays inside each pair's keyed series with no row, and whether any pair covering
-- that date has a row for it (lost) or none does (holiday).
WITH keyed AS (
    SELECT DISTINCT fx_date, base, symbol
    FROM fx_staging
    WHERE fx_date IS NOT NULL AND base IS NOT NULL AND symbol IS NOT NULL
),
spans AS (
    SELECT base, symbol, min(fx_date) AS first_date, max(fx_date) AS last_date
    FROM keyed GROUP BY base, symbol
),
calendar AS (
    SELECT base, symbol, CAST(d AS DATE) AS fx_date
    FROM spans, LATERAL unnest(generate_series(CAST(first_date AS TIMESTAMP),
                                               CAST(last_date AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS t(d)
    WHERE isodow(CAST(d AS DATE)) <= 5
),
marked AS (
    SELECT c.base, c.symbol, c.fx_date, k.fx_date IS NULL AS missing
    FROM calendar c LEFT JOIN keyed k
      ON c.base = k.base AND c.symbol = k.symbol AND c.fx_date = k.fx_date
),
per_date AS (
    SELECT fx_date,
           CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS pairs_missing,
           CAST(count(*) AS BIGINT) AS pairs_spanning
    FROM marked GROUP BY fx_date
)
SELECT m.base, m.symbol, m.fx_date, strftime(m.fx_date, '%a') AS weekday,
       p.pairs_missing, p.pairs_spanning,
       CASE WHEN p.pairs_missing = p.pairs_spanning THEN 'holiday' ELSE 'lost' END AS gap_kind
FROM marked m JOIN per_date p ON m.fx_date = p.fx_date
WHERE m.missing
