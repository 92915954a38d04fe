WITH fred AS (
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
), sdmx AS (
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
), imf AS (
  WITH p AS (
    SELECT payload_id, panel, dataset, series_key, body::JSON AS j
    FROM landed_payloads
    WHERE status = 200 AND upper(trim(source)) = 'IMF' AND json_valid(body)
  ), s0 AS (
    SELECT *, json_extract(j, '$.CompactData.DataSet.Series') AS sv FROM p
  ), s1 AS (
    SELECT payload_id, panel, dataset, series_key,
           CASE WHEN json_type(sv) = 'ARRAY' THEN json_extract(sv, '$[*]') WHEN sv IS NOT NULL THEN [sv] END AS slist
    FROM s0
  ), s2 AS (
    SELECT payload_id, panel, dataset, series_key, unnest(slist) AS s, generate_subscripts(slist, 1) - 1 AS series_index FROM s1
  ), o0 AS (
    SELECT *, json_extract(s, '$.Obs') AS ov FROM s2
  ), o1 AS (
    SELECT *, CASE WHEN json_type(ov) = 'ARRAY' THEN json_extract(ov, '$[*]') WHEN ov IS NOT NULL THEN [ov] END AS olist FROM o0
  ), o2 AS (
    SELECT payload_id, panel, dataset, series_key, series_index, unnest(olist) AS o, generate_subscripts(olist, 1) - 1 AS obs_index FROM o1
  ), f AS (
    SELECT *,
      CASE WHEN json_extract(o, '$."@TIME_PERIOD"') IS NOT NULL THEN json_extract(o, '$."@TIME_PERIOD"') ELSE json_extract(o, '$.TIME_PERIOD') END AS pv,
      CASE WHEN json_extract(o, '$."@OBS_VALUE"') IS NOT NULL THEN json_extract(o, '$."@OBS_VALUE"') ELSE json_extract(o, '$.OBS_VALUE') END AS vv
    FROM o2
  ), typed AS (
    SELECT payload_id, series_index::INTEGER AS series_index, obs_index::INTEGER AS obs_index, panel,
      dataset || '.' || series_key || '#' || series_index AS series_id,
      CASE WHEN json_type(pv) = 'VARCHAR' THEN pv ->> '$' WHEN json_type(pv) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN pv::VARCHAR END AS label,
      CASE WHEN json_type(vv) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(vv::VARCHAR AS DOUBLE)
           WHEN json_type(vv) = 'VARCHAR' AND regexp_full_match(vv ->> '$', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(vv ->> '$' AS DOUBLE) END AS num
    FROM f
  ), dated AS (
    SELECT *,
      CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN try_strptime(label || '-01-01', '%Y-%m-%d')
           WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN try_strptime(label || '-01', '%Y-%m-%d')
           WHEN regexp_full_match(label, '[0-9]{4}-Q[1-4]') THEN make_timestamp(left(label, 4)::INT, (right(label, 1)::INT - 1) * 3 + 1, 1, 0, 0, 0)
           WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(label, '%Y-%m-%d') END AS date
    FROM typed
  )
  SELECT payload_id, series_index, obs_index, panel, series_id, date, num AS value
  FROM dated WHERE date IS NOT NULL AND num IS NOT NULL AND isfinite(num)
), decoded AS (
  SELECT payload_id, panel, series_id, date, value FROM fred
  UNION ALL SELECT payload_id, panel, series_id, date, value FROM sdmx
  UNION ALL SELECT payload_id, panel, series_id, date, value FROM imf
), marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
), arrivals AS (
  SELECT panel, series_id, date::TIMESTAMPTZ AS date, value, 0 AS tier, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS payload_id FROM cur
  UNION ALL
  SELECT d.panel, d.series_id, d.date::TIMESTAMP AT TIME ZONE 'UTC', d.value, 1, l.landed_at, d.payload_id
  FROM decoded d JOIN landed_payloads l USING (payload_id)
)
SELECT panel, series_id, date, value FROM arrivals
QUALIFY row_number() OVER (PARTITION BY panel, series_id, date ORDER BY tier DESC, landed_at DESC, payload_id DESC, value DESC) = 1
