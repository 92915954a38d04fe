WITH catalog AS (
  WITH e AS (
    SELECT entry_id, panel, upper(trim(source)) AS src, series_id AS sid, flow, series_key, name,
           trim(start) AS s, trim("end") AS t, start AS s_raw, "end" AS t_raw
    FROM catalog_entries
  ), b AS (
    SELECT *,
      CASE WHEN src = 'FRED' THEN sid WHEN src IN ('ECB', 'BIS', 'IMF') THEN flow || '.' || series_key END AS series_id,
      CASE WHEN regexp_full_match(s, '[0-9]{4}') THEN try_strptime(s || '-01-01', '%Y-%m-%d')
           WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN try_strptime(s || '-01', '%Y-%m-%d')
           WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d') END AS start_date,
      CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN try_strptime(t || '-01-01', '%Y-%m-%d')
           WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') THEN try_strptime(t || '-01', '%Y-%m-%d')
           WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d') END AS end_date
    FROM e
  ), r AS (
    SELECT *,
      CASE WHEN src IS NULL OR src NOT IN ('FRED', 'ECB', 'BIS', 'IMF') THEN 'unsupported_source'
           WHEN series_id IS NULL THEN 'missing_id'
           WHEN (s_raw IS NOT NULL AND start_date IS NULL) OR (t_raw IS NOT NULL AND end_date IS NULL) THEN 'bad_date'
      END AS early
    FROM b
  )
  SELECT entry_id, panel, src AS source, series_id,
         coalesce(name, CASE WHEN src IN ('ECB', 'BIS', 'IMF') THEN src || '_' || flow ELSE series_id END) AS name,
         start_date, end_date,
         coalesce(early, CASE WHEN max(entry_id) FILTER (WHERE early IS NULL) OVER (PARTITION BY panel, src, series_id) > entry_id
                              THEN 'superseded' END) AS reject_reason
  FROM r
), cur AS (
  WITH marks AS (
    SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
  ), live AS (
    SELECT o.* FROM observations o LEFT JOIN marks m USING (panel, series_id)
    WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
      AND (m.snap IS NULL OR o.batch_id >= m.snap)
  )
  SELECT panel, series_id, source, date, value, batch_id FROM live
  QUALIFY row_number() OVER (PARTITION BY panel, series_id, date ORDER BY batch_id DESC, position DESC) = 1
), fred AS (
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
), entries AS (
  SELECT panel, series_id, start_date, end_date FROM catalog WHERE reject_reason IS NULL AND source = 'FRED'
), in_range AS (
  SELECT f.*, l.landed_at FROM fred f
  JOIN entries e USING (panel, series_id)
  JOIN landed_payloads l USING (payload_id)
  WHERE (e.start_date IS NULL OR f.date >= e.start_date) AND (e.end_date IS NULL OR f.date <= e.end_date)
), chosen AS (
  SELECT panel, series_id, arg_max(payload_id, (landed_at, payload_id)) AS payload_id FROM in_range GROUP BY ALL
), loaded AS (
  SELECT r.panel, r.series_id, r.date::TIMESTAMP AT TIME ZONE 'UTC' AS date, max(r.value) AS value
  FROM in_range r JOIN chosen c USING (panel, series_id, payload_id) GROUP BY ALL
)
SELECT panel, series_id, date, value FROM cur
WHERE (panel, series_id) NOT IN (SELECT (panel, series_id) FROM chosen)
UNION ALL
SELECT panel, series_id, date, value FROM loaded
