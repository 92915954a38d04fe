WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), live AS (
  SELECT o.* FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
)
SELECT panel, series_id, source, date, value, batch_id FROM live
QUALIFY row_number() OVER (PARTITION BY panel, series_id, date ORDER BY batch_id DESC, position DESC) = 1
