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
), marks AS (
  SELECT panel, series_id, max(date) AS last_date FROM cur GROUP BY ALL
)
SELECT c.panel, c.series_id,
       CASE WHEN m.last_date IS NOT NULL THEN timezone('UTC', timezone('UTC', m.last_date) + INTERVAL 1 DAY) ELSE c.start_date::TIMESTAMPTZ END AS range_start,
       timezone('UTC', c.end_date) AS range_end
FROM catalog c LEFT JOIN marks m USING (panel, series_id)
WHERE c.reject_reason IS NULL AND c.source = 'FRED'
