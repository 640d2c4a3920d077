-- Files and UTF-8 bytes per run date and validation status.
SELECT run_date, status, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS n_bytes FROM (
WITH parsed AS (
    SELECT payload_id, run_date, payload, json_valid(payload) AS valid FROM fx_payloads
), typed AS (
    SELECT payload_id, run_date, octet_length(encode(payload)) AS n_bytes, valid,
        CASE WHEN valid THEN json_type(payload) END AS t_doc,
        CASE WHEN valid THEN json_type(payload, '$.base') END AS t_base,
        CASE WHEN valid THEN payload ->> '$.base' END AS base,
        CASE WHEN valid THEN json_type(payload, '$.rates') END AS t_rates,
        CASE WHEN valid AND json_type(payload, '$.rates') = 'OBJECT' THEN json_extract(payload, '$.rates') END AS rates
    FROM parsed
)
SELECT run_date, n_bytes,
    CASE WHEN NOT valid THEN 'bad_json'
         WHEN t_doc <> 'OBJECT' OR t_base IS DISTINCT FROM 'VARCHAR' OR base = '' THEN 'bad_base'
         WHEN t_rates IS DISTINCT FROM 'OBJECT' OR len(json_keys(rates)) = 0 THEN 'bad_rates'
         WHEN NOT coalesce(list_bool_or(list_transform(json_keys(rates),
                  lambda k: json_type(rates, '$."' || k || '"') = 'OBJECT'
                       AND len(json_keys(rates, '$."' || k || '"')) > 0)), false) THEN 'no_rows'
         ELSE 'ok' END AS status
FROM typed
) GROUP BY run_date, status
