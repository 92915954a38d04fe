WITH old AS (
  SELECT DISTINCT ON (obs_id) * FROM observations WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM old WHERE is_snapshot GROUP BY ALL
), kept AS (
  SELECT o.* FROM old o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value) AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC, o.obs_id DESC) = 1
), later AS (
  SELECT DISTINCT ON (obs_id) * FROM observations WHERE loaded_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT obs_id, panel, source, series_id, date, value, batch_id, position, is_snapshot, loaded_at
FROM (SELECT * FROM kept UNION ALL SELECT * FROM later)
