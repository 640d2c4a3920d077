-- Landing delay in UTC days and landing rank per path of each rates file.
SELECT payload_id, file_path, run_date,
       CAST(CAST(timezone('UTC', file_mtime) AS DATE) - run_date AS INTEGER) AS delay_days,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY file_mtime, payload_id) AS INTEGER) AS landing_no
FROM fx_payloads
WHERE regexp_extract(file_path, '[^/]*$') = 'fx_rates.json'
