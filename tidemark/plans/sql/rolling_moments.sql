WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
)
SELECT panel, series_id, date, value,
  CASE WHEN count(value) OVER w90 = 90 THEN avg(value) OVER w90 END AS mean90,
  CASE WHEN count(value) OVER w90 = 90 THEN stddev_pop(value) OVER w90 END AS std90,
  CASE WHEN count(value) OVER w252 = 252 THEN avg(value) OVER w252 END AS mean252,
  CASE WHEN count(value) OVER w252 = 252 THEN stddev_pop(value) OVER w252 END AS std252
FROM cur
WINDOW w90 AS (PARTITION BY panel, series_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
       w252 AS (PARTITION BY panel, series_id ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
