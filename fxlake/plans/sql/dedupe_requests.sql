-- One request per distinct content, smallest id kept.
SELECT min(request_id) AS request_id, run_date, base, start_date, end_date, symbols,
       CAST(count(*) AS BIGINT) AS n_submitted
FROM fx_requests GROUP BY run_date, base, start_date, end_date, symbols
