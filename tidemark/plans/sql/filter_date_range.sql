WITH e AS (
  SELECT entry_id, panel, upper(trim(source)) AS src, series_id AS sid, flow, series_key,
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
), accepted AS (
  SELECT * FROM r
  WHERE early IS NULL
  QUALIFY entry_id = max(entry_id) OVER (PARTITION BY panel, src, series_id)
), marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
)
SELECT c.panel, c.series_id, c.date, c.value FROM cur c
WHERE EXISTS (
  SELECT 1 FROM accepted a
  WHERE a.panel = c.panel AND a.series_id = c.series_id
    AND (a.start_date IS NULL OR c.date >= timezone('UTC', a.start_date))
    AND (a.end_date IS NULL OR c.date <= timezone('UTC', a.end_date))
)
