-- Whole-document verdict of every valid document: conform, null, or accepted.
WITH parsed AS (
    SELECT payload_id, payload, json_valid(payload) AS valid FROM fx_payloads
), typed AS (
    SELECT payload_id, valid,
        CASE WHEN valid THEN json_type(payload) END AS t_doc,
        CASE WHEN valid THEN json_type(payload, '$.base') END AS t_base,
        CASE WHEN valid THEN payload ->> '$.base' END AS base,
        CASE WHEN valid THEN json_type(payload, '$.rates') END AS t_rates,
        CASE WHEN valid AND json_type(payload, '$.rates') = 'OBJECT' THEN json_extract(payload, '$.rates') END AS rates
    FROM parsed
), valid_docs AS (
    SELECT payload_id, rates,
        list_filter(json_keys(rates), lambda k: json_type(rates, '$."' || k || '"') = 'OBJECT'
                                            AND len(json_keys(rates, '$."' || k || '"')) > 0) AS days
    FROM typed
    WHERE valid AND t_doc = 'OBJECT' AND t_base = 'VARCHAR' AND base <> ''
      AND t_rates = 'OBJECT' AND len(json_keys(rates)) > 0
), observations AS (
    SELECT payload_id, day,
        json_type(rates, '$."' || day || '"."' || symbol || '"') AS t_rate,
        rates ->> ('$."' || day || '"."' || symbol || '"') AS s_rate
    FROM (SELECT payload_id, rates, unnest(days) AS day FROM valid_docs)
    CROSS JOIN LATERAL (SELECT unnest(json_keys(rates, '$."' || day || '"')) AS symbol)
), verdicts AS (
    SELECT payload_id,
        bool_or(NOT (regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL)
                OR (t_rate <> 'NULL' AND TRY_CAST(s_rate AS DECIMAL(37, 18)) IS NULL)) AS bad_value,
        bool_or(t_rate = 'NULL') AS null_rate
    FROM observations GROUP BY payload_id
)
SELECT d.payload_id,
       NOT coalesce(v.bad_value OR v.null_rate, false) AS accepted,
       CASE WHEN v.bad_value THEN 'conform' WHEN v.null_rate THEN 'null' END AS reason
FROM valid_docs d LEFT JOIN verdicts v USING (payload_id)
WHERE len(d.days) > 0
