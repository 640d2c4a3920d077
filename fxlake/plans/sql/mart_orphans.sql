-- Mart rows whose exact key has no staging row.
SELECT m.fx_date, m.base, m.symbol, m.rate FROM fx_mart m
WHERE NOT EXISTS (
    SELECT 1 FROM fx_staging s
    WHERE s.fx_date = m.fx_date AND s.base = m.base AND s.symbol = m.symbol)
