WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT DISTINCT o.panel, o.series_id, o.date FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
), g AS (
  SELECT *, date_diff('day', timezone('UTC', lag(date) OVER (PARTITION BY panel, series_id ORDER BY date))::DATE, timezone('UTC', date)::DATE) AS gap FROM cur
)
SELECT panel, series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       max(gap)::INTEGER AS max_gap_days
FROM g GROUP BY ALL
