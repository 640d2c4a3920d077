-- Staging rows of the 15 calendar dates ending 2025-12-31.
SELECT fx_date, base, symbol, rate, load_ts FROM fx_staging
WHERE fx_date BETWEEN CAST(DATE '2025-12-31' - INTERVAL 14 DAY AS DATE) AND DATE '2025-12-31'
