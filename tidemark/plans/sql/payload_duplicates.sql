SELECT panel, upper(trim(source)) AS source, dataset, series_key, count(*) AS n_copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       list(payload_id ORDER BY landed_at, payload_id) AS payload_ids
FROM landed_payloads
WHERE body IS NOT NULL
GROUP BY panel, upper(trim(source)), dataset, series_key, body
HAVING count(*) > 1
