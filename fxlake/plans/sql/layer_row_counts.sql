-- Rows held by each layer.
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM fx_payloads
UNION ALL SELECT 'processed', CAST(count(*) AS BIGINT) FROM fx_ndjson
UNION ALL SELECT 'staging', CAST(count(*) AS BIGINT) FROM fx_staging
UNION ALL SELECT 'mart', CAST(count(*) AS BIGINT) FROM fx_mart
