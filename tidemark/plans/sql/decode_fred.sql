WITH p AS (
  SELECT payload_id, panel, dataset, json_extract(body, '$.observations[*]') AS obs
  FROM landed_payloads
  WHERE status = 200 AND upper(trim(source)) = 'FRED' AND json_valid(body)
), e AS (
  SELECT payload_id, panel, dataset, unnest(obs) AS o, generate_subscripts(obs, 1) - 1 AS i FROM p
), t AS (
  SELECT payload_id, i::INTEGER AS element, panel, dataset AS series_id,
         json_extract_string(o, '$.date') AS d, json_extract_string(o, '$.value') AS v
  FROM e
)
SELECT payload_id, element, panel, series_id,
       try_strptime(d, '%Y-%m-%d') AS date,
       TRY_CAST(v AS DOUBLE) AS value
FROM t
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(v AS DOUBLE))
