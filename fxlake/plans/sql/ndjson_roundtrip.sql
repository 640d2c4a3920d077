-- An exact round trip returns staging unchanged.
SELECT fx_date, base, symbol, rate, load_ts FROM fx_staging
