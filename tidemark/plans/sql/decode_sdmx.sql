WITH p AS (
  SELECT payload_id, panel, upper(trim(source)) AS src, dataset, series_key, body::JSON AS j
  FROM landed_payloads
  WHERE status = 200 AND upper(trim(source)) IN ('ECB', 'BIS') AND json_valid(body)
), dims AS (
  SELECT payload_id, unnest(json_extract(j, '$.structure.dimensions.observation[*]')) AS d,
         generate_subscripts(json_extract(j, '$.structure.dimensions.observation[*]'), 1) - 1 AS i
  FROM p
), tdim AS (
  SELECT payload_id, min(i) AS t FROM dims
  WHERE json_extract_string(d, '$.id') IN ('TIME_PERIOD', 'TIME', 'PERIOD') GROUP BY payload_id
), labels AS (
  SELECT p.*, tdim.t,
         json_extract_string(json_extract(j, '$.structure.dimensions.observation[' || tdim.t || ']'), '$.values[*].id') AS labs
  FROM p JOIN tdim USING (payload_id)
  WHERE json_type(j, '$.dataSets[0]') IS NOT NULL
), series AS (
  SELECT l.*, unnest(json_keys(j, '$.dataSets[0].series')) AS s FROM labels l
  WHERE json_type(j, '$.dataSets[0].series') = 'OBJECT'
), obs AS (
  SELECT s2.*, unnest(json_keys(j, '$.dataSets[0].series."' || s || '".observations')) AS k FROM series s2
  WHERE json_type(j, '$.dataSets[0].series."' || s || '".observations') = 'OBJECT'
), v AS (
  SELECT payload_id, s AS body_series, k AS obs_key, panel, src AS source,
         dataset || '.' || series_key || '#' || s AS series_id,
         labs[TRY_CAST(string_split(k, ':')[t + 1] AS INTEGER) + 1] AS label,
         json_extract(j, '$.dataSets[0].series."' || s || '".observations."' || k || '"') AS raw
  FROM obs
), x AS (
  SELECT *, CASE WHEN json_type(raw) = 'ARRAY' THEN json_extract(raw, '$[0]') ELSE raw END AS val FROM v
), typed AS (
  SELECT *,
    CASE WHEN json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(val::VARCHAR AS DOUBLE)
         WHEN json_type(val) = 'VARCHAR' AND regexp_full_match(val ->> '$', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(val ->> '$' AS DOUBLE) END AS num,
    CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN try_strptime(label || '-01-01', '%Y-%m-%d')
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN try_strptime(label || '-01', '%Y-%m-%d')
         WHEN regexp_full_match(label, '[0-9]{4}-Q[1-4]') THEN make_timestamp(left(label, 4)::INT, (right(label, 1)::INT - 1) * 3 + 1, 1, 0, 0, 0)
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(label, '%Y-%m-%d') END AS date
  FROM x
)
SELECT payload_id, body_series, obs_key, panel, source, series_id, date, num AS value
FROM typed WHERE date IS NOT NULL AND num IS NOT NULL AND isfinite(num)
